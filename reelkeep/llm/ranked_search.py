"""Ranked search turned around: the corpus streams past an index of the items.

Usually documents are indexed and items look them up.  Here the items' terms
make up the inverted index, which is small, and each document's term counts go
through it once.  Every task keeps the best documents it has seen in one bounded
heap per item; the heaps of all tasks are merged at the end.  The corpus is
never shuffled, and common words cost no more than rare ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.llm.common import stored
from reelkeep.llm.word_ids import slices

# A term is a run of ASCII letters, ASCII digits and characters beyond ASCII;
# only A-Z are lower-cased.  In UTF-8, characters beyond ASCII are bytes from 128 on.
TERM_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))

# Items are searched in blocks: each index broadcast holds at most this many
# items and, unless a single item has more, this many (term, item) pairs.
BLOCK_ITEMS, BLOCK_PAIRS = 4096, 1_000_000
# (document, item) scores and index entries that a task works on at a time.
SCORES_AT_ONCE = 2_000_000
NO_ID = (1 << 63) - 1


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_TABLE).split()


class ItemIndex:
    """Inverted index over the terms of a block of items.

    The items that hold term t, and how often, are entries ``first[t]`` to
    ``first[t + 1]`` of ``items`` and ``times``."""

    def __init__(self, counts: list[Counter]):
        vocabulary = sorted(set().union(*counts))
        self.size, self.number = len(counts), {term: n for n, term in enumerate(vocabulary)}
        entries = sorted((self.number[term], item, times) for item, own in enumerate(counts)
                         for term, times in own.items())
        term, self.items, self.times = np.array(entries, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(vocabulary) + 1))


def item_blocks(items: DataFrame) -> Iterator[tuple[list, ItemIndex]]:
    """The items' ids and index, block by block; the driver holds one block at a time."""
    ids, counts, pairs = [], [], 0
    for item_id, text in items.toLocalIterator():
        own = Counter(terms(bytes(text or b"")))
        if ids and (len(ids) == BLOCK_ITEMS or pairs + len(own) > BLOCK_PAIRS):
            yield ids, ItemIndex(counts)
            ids, counts, pairs = [], [], 0
        ids.append(item_id)
        counts.append(own)
        pairs += len(own)
    if ids:
        yield ids, ItemIndex(counts)


def count_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Per document: its number of terms, and the index terms it holds with their counts."""
    size = len(index.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, held, often = [], [], []
            for text in batch.column("text"):
                total, seen = 0, []
                for part in slices(text.as_py() or b""):
                    words = terms(part)
                    total += len(words)
                    seen.append(np.fromiter(map(index.number.get, words, repeat(size)), np.int32, len(words)))
                own, times = np.unique(np.concatenate(seen), return_counts=True)
                known = own < size
                totals.append(total)
                held.append(own[known])
                often.append(times[known])
            ends = pa.array(np.cumsum([0, *map(len, held)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(part), kind))
                     for part, kind in ((held, pa.int32()), (often, pa.int64())) if part]
            if lists:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), *lists],
                                                 ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


class Heaps:
    """The best ``k`` documents of every item: higher scores first, then lower ids."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores, self.ids = np.zeros((items, k), np.int64), np.full((items, k), NO_ID)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores by item, ``scores[document, item]``."""
        floor, last = self.scores[:, -1], self.ids[:, -1]
        doc, item = np.nonzero((scores > floor) | ((scores == floor) & (scores > 0) & (ids[:, None] < last)))
        touched = np.unique(item)
        all_items = np.r_[item, np.repeat(touched, self.k)]
        all_scores = np.r_[scores[doc, item], self.scores[touched].ravel()]
        all_ids = np.r_[ids[doc], self.ids[touched].ravel()]
        order = np.lexsort((all_ids, -all_scores, all_items))
        begin = np.searchsorted(all_items[order], touched)
        best = order[begin[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = all_scores[best], all_ids[best]


def best_of_tasks(counted: DataFrame, index: ItemIndex, weights: np.ndarray, documents: int, terms_in_all: int,
                  k: int) -> DataFrame:
    """The heaps of every task, as rows of item, task, id and score."""
    degree = np.diff(index.first)

    def scores_of(lengths: list[int], ends: np.ndarray, held: np.ndarray, times: np.ndarray) -> np.ndarray:
        norm = np.array([75 + 25 * n * documents // terms_in_all for n in lengths], np.int64)
        row = np.repeat(np.arange(len(lengths)), np.diff(ends))
        value = weights[held] * (1_000_000_000 * times // (1000 * times + 12 * norm[row]))
        each = degree[held]
        entry = np.arange(each.sum()) + np.repeat(index.first[held] - np.cumsum(each) + each, each)
        scores = np.zeros(len(lengths) * index.size, np.int64)
        np.add.at(scores, np.repeat(row, each) * index.size + index.items[entry],
                  np.repeat(value, each) * index.times[entry])
        return scores.reshape(len(lengths), index.size)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(index.size, k)
        for batch in batches:
            ids = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            lengths = batch.column("n").to_pylist()
            ends = batch.column("terms").offsets.to_numpy()
            held = batch.column("terms").values.to_numpy()
            times = batch.column("times").values.to_numpy()
            cost = np.r_[0, np.cumsum(degree[held])][ends] + index.size * np.arange(len(ends))
            start = 0
            while start < len(lengths):
                stop = max(int(np.searchsorted(cost, cost[start] + SCORES_AT_ONCE, side="right")) - 1, start + 1)
                part = slice(ends[start], ends[stop])
                scores = scores_of(lengths[start:stop], ends[start:stop + 1], held[part], times[part])
                heaps.offer(ids[start:stop], scores)
                start = stop
        item, place = np.nonzero(heaps.scores)
        task = np.full(len(item), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (item, task, heaps.ids[item, place], heaps.scores[item, place])],
            ["item", "task", "id", "score"])

    return counted.mapInArrow(rank, "item long, task long, id long, score long")


def _top(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_items(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id",
                 text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for every item.

    A term t of an item adds w * (10^9 tf div (1000 tf + 12 m)) to a document's
    score each time it stands in the item: tf is its count in the document, m
    grows with the document's length from 75 (100 at the average length), and
    w = floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with terms, df of
    them with t.  Whole texts and all documents count.

    Returns the item's id, ``rank`` from 1, the document's id (a whole number)
    and ``score``, above 0; equal scores are ranked by id, null ids last.

    A null or empty text has no terms and is never found; an item without terms
    gives no rows, nor does an empty table.  Repeated documents are ranked once
    each; equal rows of items are searched once, different texts under one item
    id each for themselves.  Other columns are ignored.
    Items are searched in blocks of bounded size, each with its own pass over
    the documents."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    wanted = items.select(F.col(item_column).alias(item_column),
                          F.col(item_text_column).cast("binary").alias("text")).distinct()
    spark, results = docs.sparkSession, []
    for ids, index in item_blocks(wanted):
        counted = stored(count_terms(texts, index), "term-counts")
        documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holding = np.zeros(len(index.number), np.int64)
        # At most one row per term of the block.
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                           np.int64)
        heaps = best_of_tasks(counted, index, weights, documents, all_terms, k)
        # Merge in two steps, so that no task gets the heaps of all tasks for an item.
        merged = _top(_top(heaps.withColumn("share", F.col("task") % 64), k, "item", "share"), k, "item")
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, name {wanted.schema[0].dataType.simpleString()}")
        results.append(stored(merged.join(F.broadcast(names), "item").select(
            F.col("name").alias(item_column), F.col("rank").cast("int").alias("rank"),
            F.nullif("id", F.lit(NO_ID)).alias(id_column), "score"), "ranked"))
    if not results:
        item_type = wanted.schema[0].dataType.simpleString()
        return spark.createDataFrame([], f"{item_column} {item_type}, rank int, {id_column} long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
