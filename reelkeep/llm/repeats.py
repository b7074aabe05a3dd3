"""Removal of passages that already stand earlier in the corpus.

A byte goes if it lies in a string of 100 bytes that also starts earlier.  Equal
strings are found as in suffix sorting by bucket refinement: every offset starts
in the bucket of its 8 bytes, and a bucket is refined by the identifiers of
buckets at later offsets, reused from one depth to the next (8, 16, 32, 64 and
100 bytes).  Identifiers are hashes, so tasks agree on them without a common
array, and full suffix order is never needed.

Few offsets are shuffled.  Each 100-byte string has one least 32-byte identifier
among those inside it, and neighbouring strings with the same one form a run;
equal strings fall in runs with equal marks.  Runs that are equal as a whole are
settled at once, and only where different runs share a mark - at the ends of
repeated passages - are single offsets compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import Steps
from reelkeep.llm.shingles import BASE, mix

LENGTH = 100
WINDOW = LENGTH - 32 + 1


CHUNK = 1 << 18


def refined(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of longer strings: those of each offset and of the one ``step`` later."""
    return ids[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + ids[step:]


def string_ids(data: bytes) -> np.ndarray:
    """Identifiers of the 32-byte string at every offset."""
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    return refined(refined(mix(eights), 8), 16)


def long_ids(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Identifiers of the 100-byte strings at ``offsets``."""
    places = offsets + np.array([[0], [32], [LENGTH - 64], [LENGTH - 32]])
    a, b, c, d = ids[places]
    by_32, by_36 = (np.uint64(pow(BASE, step, 1 << 64)) for step in (32, LENGTH - 64))
    return (a * by_32 + b) * by_36 + (c * by_32 + d)


def window_least(ids: np.ndarray) -> np.ndarray:
    """The least 32-byte identifier inside the 100-byte string at every offset."""
    for step in (1, 2, 4, 8, 16, 32):
        ids = np.minimum(ids[:-step], ids[step:])
    return np.minimum(ids[:64 - WINDOW], ids[WINDOW - 64:])


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of 100-byte strings with one mark, in texts of 100 bytes or more: number
    of the text, start, number of strings, mark, identifier of the whole run, and
    whether a string may recur inside the run."""
    ids = string_ids(b"".join(texts))
    least = window_least(ids)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.append(0, ends[:-1])
    new = np.append(True, least[1:] != least[:-1])
    new[begins] = True
    new[ends[:-1] - LENGTH + 1] = True  # strings from here on would leave their text
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(least)))
    # A run in periodic text can be long; cut, its ends still overlap and so identify it.
    for long in np.flatnonzero(sizes > WINDOW):
        new[starts[long]:starts[long] + sizes[long]:WINDOW] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(least)))

    # Where a string recurs inside a run the text is periodic, so an identifier that
    # is the least of those from its place on comes again at once.
    recurs = np.zeros(len(starts) + 1, dtype=bool)
    ahead = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
    for part in range(0, len(least), CHUNK):
        lowest = part + np.flatnonzero(ids[part:part + CHUNK][:len(least) - part] == least[part:part + CHUNK])
        again = lowest[(ahead[lowest][:, 1:] == ids[lowest, None]).any(axis=1)]
        run = np.searchsorted(starts, again, side="right") - 1
        recurs[run] = recurs[run - 1] = True

    text = np.searchsorted(begins, starts, side="right") - 1
    inside = starts < ends[text] - LENGTH + 1
    text, starts, sizes, recurs = text[inside], starts[inside], sizes[inside], recurs[:-1][inside]
    whole = mix(long_ids(ids, starts) * np.uint64(BASE) + long_ids(ids, starts + sizes - 1)) + sizes.astype(np.uint64)
    return text, starts - begins[text], sizes, least[starts].view(np.int64), mix(whole).view(np.int64), recurs


def blocks(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers of the 100-byte strings at ``offsets``, and of the core of each
    string's block, with its place.

    A block holds up to 8 neighbouring strings, and its core is the 93 bytes that
    they all contain.  It is placed by the last least 32-byte identifier inside the
    string, so equal strings have equal cores."""
    short = string_ids(data)
    windows = np.lib.stride_tricks.sliding_window_view(short, WINDOW)[:, ::-1]
    last = offsets + WINDOW - 1 - np.concatenate(
        [windows[part].argmin(axis=1) for part in np.array_split(offsets, len(offsets) // 4096 + 1)])
    at = last - (last - offsets) // 8 * 8
    # 93 bytes are covered by three overlapping strings of 32.
    core = refined(refined(np.stack([short[at], short[at + 32], short[at + 61]]), 1), 1)[0]
    return long_ids(short, offsets).view(np.int64), core.view(np.int64), at


def without(data: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all (start, end) spans, and the number of maximal removed runs."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, dtype=np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def text_mark(column: str) -> Column:
    """31 bits that tell apart texts under one id."""
    return F.shiftright(F.crc32(F.col(column).cast("binary")), 1)


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document (``id``, ``mark`` of its text) the ``spans`` (start, end) to remove."""
    id_type = docs.schema[id_column].dataType.simpleString()
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        f"id is not null and octet_length(text) >= {LENGTH}")

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode("utf-8", "replace") for text in batch["text"]]
            total = np.cumsum([len(t) for t in texts]) // CHUNK
            cuts = np.flatnonzero(np.diff(total)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(texts)]):
                if first < last:
                    some = texts[first:last]
                    text, start, size, mark, whole, recurs = runs(some)
                    crc = np.array([crc32(t) >> 1 << 32 for t in some], dtype=np.int64)
                    yield pd.DataFrame({"id": batch["id"].to_numpy()[first:last][text], "at": crc[text] | start,
                                        "size": size, "mark": mark, "whole": whole, "recurs": recurs})

    # ``at`` holds the mark of the text and the offset, so that rows that repeat
    # an id with another text stay apart.
    every = named.mapInPandas(
        find_runs, f"id {id_type}, at long, size int, mark long, whole long, recurs boolean")
    steps = Steps(docs.sparkSession)
    repeated = steps.store(every.groupBy("mark").agg(F.count("*").alias("n"), F.max("recurs").alias("r"))
                           .where("n > 1 or r").select("mark"), "marks")
    shared = steps.store(every.join(repeated, "mark"), "runs")
    steps.remove("marks")
    place = F.struct("id", "at")
    first = steps.store(shared.groupBy("whole").agg(
        F.min(place).alias("first"), F.first("mark").alias("mark"), F.first("size").alias("size"),
        F.max("recurs").alias("recurs"), F.count("*").alias("n")), "first-runs")
    later = steps.store(
        shared.join(first.where("n > 1").select("whole", "first"), "whole").where(place != F.col("first"))
        .select("id", "at", (F.col("size") + LENGTH - 1).alias("length")), "later-runs")
    steps.remove("runs")

    # Runs that differ as a whole can still share strings if they share a mark.
    mixed = first.groupBy("mark").agg(F.count("*").alias("runs"), F.max("recurs").alias("again")).where("runs > 1 or again")
    to_compare = (first.join(mixed, "mark").select("first.id", "first.at", "size")
                  .withColumn("crc", F.shiftrightunsigned("at", 32))
                  .groupBy("id", "crc").agg(F.collect_list(F.struct(F.col("at").bitwiseAND(F.lit(0xFFFFFFFF)).alias("start"),
                                                                   "size")).alias("runs")))

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, crc, asked in zip(batch["id"], batch["text"], batch["crc"], batch["runs"]):
                offsets = np.sort(np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in asked]))
                full, core, at = blocks(text.encode("utf-8", "replace"), offsets)
                cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(offsets) != 1)) + 1
                for first, last in zip([0, *cuts], [*cuts, len(offsets)]):
                    rows.append((core[first], doc_id, crc << 32 | int(offsets[first]), full[first:last]))
            yield pd.DataFrame(rows, columns=["core", "id", "at", "strings"])

    with_crc = named.withColumn("crc", text_mark("text"))
    single = steps.store(with_crc.join(to_compare, ["id", "crc"]).select("id", "text", "crc", "runs")
                    .mapInPandas(strings, f"core long, id {id_type}, at long, strings array<long>"), "blocks")
    steps.remove("first-runs")
    # Most blocks have a core that occurs once, and so no string that recurs.
    often = steps.store(single.groupBy("core").count().where("count > 1").select("core"), "repeated-cores")
    single = steps.store(single.join(often, "core").select("id", "at", F.posexplode("strings").alias("k", "string"))
                    .select("id", (F.col("at") + F.col("k")).alias("at"), "string"), "places")
    steps.remove("blocks", "repeated-cores")
    earliest = single.groupBy("string").agg(F.min(place).alias("first"))
    more = (single.join(earliest, "string").where(place != F.col("first"))
            .select("id", "at", F.lit(LENGTH).alias("length")))
    start = F.col("at").bitwiseAND(F.lit(0xFFFFFFFF))
    spans = steps.store(later.union(more)
            .groupBy("id", F.shiftrightunsigned("at", 32).alias("crc"))
            .agg(F.collect_list(F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("spans")), "spans")
    steps.remove("later-runs", "places")
    return spans


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, end in zip(texts, starts, ends):
        data = left = (text or "").encode("utf-8", "replace")
        n = 0
        if start is not None and len(start):
            left, n = without(data, np.stack([start, end], axis=1))
        rows.append((len(data), len(data) - len(left), n, left))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                carried: str | None = None) -> DataFrame:
    """Remove from every document each byte covered by a 100-byte string that also
    starts earlier: in a document with a smaller id, or further up in the same one.

    Strings are judged on the input, not on what is left, and never cross
    documents.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the remaining bytes) and the ``carried`` column.

    A null text counts as empty.  Equal rows that repeat an id are one document
    and are cut alike; different texts under one id are taken in order of a
    checksum.  Rows with a null id stay whole.  Other columns are ignored."""
    more = [carried] if carried else []
    spans = repeated_spans(docs, id_column, text_column)
    named = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                        *[F.col(c).alias("carried") for c in more])
    joined = named.withColumn("crc", text_mark("text")).join(spans, ["id", "crc"], "left")
    cut = F.pandas_udf(_cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    return (joined.withColumn("cut", cut("text", "spans.start", "spans.end"))
            .select(F.col("id").alias(id_column), "cut.*", *[F.col("carried").alias(c) for c in more]))
