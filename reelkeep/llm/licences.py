"""Known licences in documents, by digest of their canonical text.

Case, punctuation, copyright lines and equivalent spellings do not change what a
licence says, so both sides are normalised before hashing.  The whole text, each
paragraph and each line of a document are looked up, so a licence is found as a
document of its own and as a notice inside one.
"""

from __future__ import annotations

import re
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings of one word: British and American forms, and split compounds.
SAME_WORDS = [
    (r"\blicenc(e|ed|es|ing)\b", "licens$1"),
    (r"\b(non|sub) (?=commercial|licens)", "$1"),
    (r"\b(acknowledg)e(ments?)\b", "$1$2"),
    (r"\b(organi|authori|recogni)s(?=e|ation|ing)", "$1z"),
    (r"\bcopyright (?:own|hold)ers?\b", "copyright holder"),
    (r"\bneither the name of .{1,200}? nor the names of its contributors\b", "neither name"),
]

# Lines that say whose work it is.  Wrapped sentences of a licence can begin with "copyright", too.
OWNER_LINES = (r"(?m)^(?:\W*+copyright\b(?!\W+(?:notices?|holders?|owners?|laws?|licen[cs]es?|statements?|interests?|treaty|"
               r"disclaimer|permission|and|as|by|in|is|of|on|or|to|the (?:software|program|library))\b)"
               r"|[^\w(©\n]*+(?:\(c\)|©)(?=.*\d{4})|\W*+all rights reserved\W*$).*$")

# Whole licences and standard file headers, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
# Titles that may stand above a licence whose own text has none.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "New BSD License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}

# Short notices and licences, with their SPDX identifiers.
LICENCES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licences, file headers and notices as (licence, text) rows.

    The first paragraph of a header names its licence, so it is a notice too."""
    known = [(k, t) for k, texts in LICENCES.items() for t in texts]
    for path in sorted(TEXTS.glob("texts/*.txt")):
        text = path.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        # Often without the advice after the terms, or with bullets for the numbers of a short list.
        forms = dict.fromkeys([text, terms + end, *([re.sub(r"(?m)^\d\. ", "", text)] if path.stem in TITLES else [])])
        titles = ["", *(f"{t}\n\n" for t in TITLES.get(path.stem, []))]
        known += [(path.stem, title + form) for title in titles for form in forms]
    for path in sorted(TEXTS.glob("headers/*.txt")):
        text = path.read_text("utf-8")
        known += [(path.stem, t) for t in dict.fromkeys([text, text.split("\n\n")[0]])]
    return spark.createDataFrame(known, "licence string, text string")


def digest(text: Column) -> Column:
    """Digest of the words without case, copyright lines, punctuation and spelling variants."""
    text = F.regexp_replace(F.lower(text), OWNER_LINES, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for variants, usual in SAME_WORDS:
        text = F.regexp_replace(text, variants, usual)
    # Never null, so that a join on it needs no null test, which would compute it twice.
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def find_licences(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Licences whose whole text is a document, a paragraph or a line of one.

    ``licences`` has columns ``licence`` and ``text``.  Returns a row per document
    and licence: the id, ``licence``, ``whole`` (the entire document is the
    licence) and ``places`` (different parts of the document that match).

    Null, empty and wordless texts match nothing.  Repeated rows are counted
    together, a null id like any other.  Other columns are ignored."""
    known = (licences.select("licence", digest(F.col("text")).alias("digest")).distinct()
             .where(~F.col("digest").isin("", sha256(b"").hexdigest())))
    text = F.col("text")
    parts = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n")))
    pieces = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .select("id", "text", F.explode(parts).alias("part"))
              .select("id", (F.col("part") == text).alias("whole"), digest(F.col("part")).alias("digest")))
    return (pieces.join(known, "digest").groupBy("id", "licence")
            .agg(F.max("whole").alias("whole"), F.count("*").alias("places")).withColumnRenamed("id", id_column))
