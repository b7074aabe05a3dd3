"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings that occur more often in
toxic examples than chance allows, plus one constant component that stands for
ordinary text.  An inverted index over the examples keeps the largest weight of
each term per block of examples; blocks whose bound stays under the k-th best
cosine are never scored, so the neighbours found are exact.  Their labels vote
with weights that fall with distance, and the neighbours are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 9)
BLOCK = 64


def text_terms(text: str | None, heads: set[str] | None = None) -> Counter:
    """Occurrences of words and of word beginnings (marked ``*``) in a text.
    With ``heads``, only words beginning with one of these three letters count."""
    terms: Counter = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        if heads is None or word[:3] in heads:
            terms[word] += n
            for size in PREFIXES:
                if size < len(word):
                    terms[word[:size] + "*"] += n
    return terms


@dataclass
class ExampleIndex:
    """Block-max inverted index over labelled examples.

    Examples with equal vectors are one entry, with their number and the share
    of toxic ones among them."""

    weights: dict[str, float]
    ordinary: float
    ids: list = field(default_factory=list)
    labels: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def vector(self, terms: Counter) -> dict[str, float]:
        """The unit vector of a text; "" is the component of ordinary text."""
        found = {t: (1 + np.log(n)) * self.weights[t] for t, n in terms.items() if t in self.weights}
        found[""] = self.ordinary
        length = sum(w * w for w in found.values()) ** 0.5
        return {t: w / length for t, w in found.items()}

    def build(self, examples: list[tuple[object, int, dict[str, int]]]) -> ExampleIndex:
        """Index (id, label, term counts) rows."""
        groups: dict[tuple, list] = {}
        for doc_id, label, terms in examples:
            groups.setdefault(tuple(sorted(terms.items())), []).append((doc_id, label))
        # Texts that share their first terms are neighbours in the blocks, which keeps the bounds tight.
        keys = sorted(groups)
        self.ids = [min((i for i, _ in groups[k]), key=str) for k in keys]
        self.sizes = np.array([len(groups[k]) for k in keys])
        self.labels = np.array([np.mean([label for _, label in groups[k]]) for k in keys])
        postings: dict[str, list] = {}
        for row, key in enumerate(keys):
            for term, weight in self.vector(Counter(dict(key))).items():
                postings.setdefault(term, []).append((row, weight))
        self.blocks = -(-len(keys) // BLOCK)
        self.postings = {}
        for term, found in postings.items():
            rows, values = np.array([r for r, _ in found]), np.array([w for _, w in found], dtype=np.float32)
            largest = np.zeros(self.blocks, dtype=np.float32)
            np.maximum.at(largest, rows // BLOCK, values)
            self.postings[term] = (rows, values, largest)
        return self

    def cosines(self, query: dict[str, float], chosen: np.ndarray) -> np.ndarray:
        """Exact cosines with the examples of the chosen blocks, 0 elsewhere."""
        total = np.zeros(len(self.ids))
        for term, weight in query.items():
            if term in self.postings:
                rows, values, _ = self.postings[term]
                mine = chosen[rows // BLOCK]
                total[rows[mine]] += weight * values[mine]
        return total

    def nearest(self, query: dict[str, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest entries, nearest first, ties in index order, and their cosines."""
        bound = np.zeros(self.blocks)
        for term, weight in query.items():
            if term in self.postings:
                bound += weight * self.postings[term][2]
        chosen = np.zeros(self.blocks, dtype=bool)
        chosen[np.argsort(-bound)[:1 + k // BLOCK + 1]] = True
        total = self.cosines(query, chosen)
        least = np.partition(total, -k)[-k] if len(total) >= k else 0.0
        total = self.cosines(query, bound >= least - 1e-5)
        best = np.argsort(-total, kind="stable")[:k]
        return best, total[best]

    def score(self, terms: Counter, k: int, sharpness: float) -> tuple[float, list]:
        """Share of toxic votes among the k nearest examples, and the ids of the nearest three."""
        if not self.ids:
            return 0.0, []
        best, cosine = self.nearest(self.vector(terms), k)
        votes = np.minimum(self.sizes[best], np.maximum(k - (np.cumsum(self.sizes[best]) - self.sizes[best]), 0))
        weight = votes * np.maximum(cosine, 1e-6) ** sharpness
        return float(min(1.0, weight @ self.labels[best] / weight.sum())), [self.ids[i] for i in best[:3]]


def learn_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 1024,
                   least_z: float = 6.0, ordinary: float = 8.0, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> ExampleIndex:
    """Index up to ``max_examples`` labelled documents, taken by hash of their id.

    Terms are kept if toxic examples hold them ``least_z`` standard deviations
    more often than expected.  Null ids and null labels are left out."""
    spark = docs.sparkSession
    marks = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_examples))
    examples = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                      .join(F.broadcast(marks), "id"), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                terms = text_terms(text).keys()
                seen.update(terms)
                if label:
                    toxic.update(terms)
            yield pd.DataFrame([(t, n, seen[t]) for t, n in toxic.items()], columns=["term", "toxic", "seen"])
            yield pd.DataFrame([(t, 0, n) for t, n in seen.items() if t not in toxic], columns=["term", "toxic", "seen"])

    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total:
        return ExampleIndex({}, ordinary)
    share = bad / total
    chance = F.col("seen") * share
    spread = F.sqrt(chance * (1 - share) * (1 - F.col("seen") / total) + 1e-9)
    terms = (examples.mapInPandas(count, "term string, toxic long, seen long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
             .where("toxic >= 3").withColumn("z", (F.col("toxic") - chance) / spread)
             .where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(max_terms).collect())
    index = ExampleIndex({r["term"]: float(np.log((total + 1) / (r["seen"] + 1)) + 1) for r in terms}, ordinary)
    known, heads = set(index.weights), {t[:3] for t in index.weights}

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["terms"] = [{t: n for t, n in text_terms(x, heads).items() if t in known} for x in batch.pop("text")]
            yield batch

    id_type = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInPandas(shorten, f"id {id_type}, label int, terms map<string,int>").collect()
    return index.build(sorted(((r["id"], r["label"], r["terms"]) for r in rows), key=lambda r: str(r[0])))


def score_toxicity(docs: DataFrame, index: ExampleIndex, k: int = 31, sharpness: float = 8.0,
                   text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    Whole texts are scored; null and empty texts count as ordinary text.  Every
    row keeps its columns; existing columns of those two names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by max_examples and max_terms
    heads = {t[:3] for t in index.weights}

    @F.pandas_udf("struct<toxicity:double,evidence:array<string>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.score(text_terms(t, heads), k, sharpness) for t in texts]
        return pd.DataFrame({"toxicity": [s for s, _ in found], "evidence": [[str(i) for i in e] for _, e in found]})

    judged = docs.withColumn("_judged", judge(F.col(text_column)))
    return judged.withColumns({"toxicity": F.col("_judged.toxicity"), "evidence": F.col("_judged.evidence")}).drop("_judged")
