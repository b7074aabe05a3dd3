"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, and each decision has a context tree: one
Krichevsky-Trofimov (KT) estimator for every context of the last 0 to ``depth``
bytes.  A node's weight says how well its own estimate codes the training text
against the mixture of its longer contexts; mixing along the path weighs all
depths at once.

The trees hold every context of the corpus and live in Spark tables.  They are
worked on in sections of two depths: branches that share their shorter context
meet in one task, first from the longest contexts up to the root, to weigh the
nodes, then down again, to mix the estimates.  A branch of two bytes has at most
2**24 nodes, however large the corpus.  The result is one probability for every
different byte run (a byte and the bytes before it), which is joined to the texts
that hold the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import Steps, text_bytes
from reelkeep.llm.shingles import _word_hashes

END = 0xFF  # never occurs in UTF-8
END_WORD = 0
PIECE = 1 << 20
NODES = "node long, zeros double, ones double, mixed double"
STATES = "node long, settled double, left double, guess double"


def _mask(depth: int) -> int:
    """Keeps the last byte of a run or node and ``depth`` bytes of its context."""
    return (1 << 8 * (depth + 1)) - 1


def byte_runs(data: bytes, depth: int) -> np.ndarray:
    """Every byte of lower-cased texts joined by END with the ``depth`` bytes before
    it, as one number; nothing before a text's start counts as zeros."""
    padded = bytes(7) + data
    runs = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64) & np.uint64(_mask(depth))
    starts = np.append(0, np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == END) + 1)
    for k in range(depth):
        runs[starts[starts + k < len(data)] + k] &= np.uint64(_mask(k))
    return runs


class Piece:
    """Some whole texts of a batch: their byte runs and words, and the text that each belongs to."""

    def __init__(self, texts: list[bytes], first: int, depth: int):
        self.rows = slice(first, first + len(texts))
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.limits = np.concatenate([[0], np.cumsum(self.sizes)])
        self.run_of, runs = pd.factorize(byte_runs(bytes([END]).join([*texts, b""]), depth))
        self.runs = runs.view(np.int64)
        starts, words = _word_hashes(b"\n".join(texts))
        self.owner = np.searchsorted(self.limits, starts, side="right") - 1
        self.word_of, words = pd.factorize(words)
        self.words = words.view(np.int64)


def pieces(column: pa.Array | pa.ChunkedArray, depth: int) -> Iterator[Piece]:
    """The UTF-8 texts of a column in pieces of about ``PIECE`` bytes, so that a task
    never holds all of them as Python objects."""
    texts, first, size = [], 0, 0
    for row, text in enumerate(column):
        texts.append(text.as_py().lower())
        size += len(texts[-1])
        if size >= PIECE or row == len(column) - 1:
            yield Piece(texts, first, depth)
            texts, first, size = [], row + 1, 0


class KeyCounts:
    """Keys with their counts, added up whenever they have doubled."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows, self.limit = 0, 1 << 20

    def __len__(self) -> int:
        return self.rows

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.rows += len(keys)
        if self.rows > self.limit:
            self.merge()
            self.limit = max(1 << 20, 2 * self.rows)

    def merge(self) -> None:
        place, keys = pd.factorize(np.concatenate([k for k, _ in self.parts]))
        self.parts = [(keys, np.bincount(place, np.concatenate([n for _, n in self.parts]), len(keys)))]
        self.rows = len(keys)

    def take(self, unit: int, word: bool) -> pa.RecordBatch:
        """All counts so far as rows of one unit; nothing is left here."""
        self.merge()
        (keys, counts), = self.parts
        self.__init__()
        return pa.record_batch({"unit": np.full(len(keys), unit, np.int32), "word": np.full(len(keys), word),
                                "key": keys, "n": counts})


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the KT probability of ``zeros`` and ``ones``."""
    half = np.array([lgamma(i + 0.5) for i in range(4096)])
    whole = np.array([lgamma(i + 1.0) for i in range(8192)])

    def gamma(x: np.ndarray, table: np.ndarray, shift: float) -> np.ndarray:
        y = np.maximum(x + shift, 1.0)
        series = (y - 0.5) * np.log(y) - y + 0.5 * log(2 * np.pi) + 1 / (12 * y)
        return np.where(x < len(table), table[np.minimum(x, len(table) - 1).astype(np.int64)], series)

    return gamma(zeros, half, 0.5) + gamma(ones, half, 0.5) - gamma(zeros + ones, whole, 1.0) - log(np.pi)


class Section:
    """The part of the trees between two depths.

    A node is its context bytes and, in the last byte, a 1 followed by the bits
    decided so far.  ``levels`` lists, from the shortest context on, the nodes, their
    counts, the logarithm of their mixed probability and the place of each node's
    parent in the level before."""

    def __init__(self, nodes: pd.DataFrame, low: int, high: int):
        level = [nodes[c].to_numpy() for c in ("node", "zeros", "ones", "mixed")]
        self.levels = []
        for depth in range(high - 1, low - 1, -1):
            keys, parent = np.unique(level[0] & _mask(depth), return_inverse=True)
            self.levels.append((*level, parent))
            zeros, ones, longer = (np.bincount(parent, c, len(keys)) for c in level[1:])
            level = [keys, zeros, ones, np.logaddexp(kt_log(zeros, ones), longer) - log(2)]
        self.levels.append((*level, None))
        self.levels.reverse()

    def roots(self) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("node", "zeros", "ones", "mixed"), self.levels[0])))

    def descend(self, states: pd.DataFrame | None) -> pd.DataFrame:
        """Mix the estimates from the roots down.  A state is what shorter contexts have
        settled of the probability of a one, the share left to settle and the estimate of
        the node above, which stands in where training has never been."""
        keys = self.levels[0][0]
        if states is None:
            settled, left, guess = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        else:
            order = np.argsort(states["node"].to_numpy())
            settled, left, guess = (states[c].to_numpy()[order] for c in ("settled", "left", "guess"))
        for (_, zeros, ones, mixed, _), (*_, parent) in zip(self.levels, self.levels[1:]):
            guess = estimates(zeros, ones, guess)
            weight = np.exp(kt_log(zeros, ones) - log(2) - mixed)
            settled, left = settled + left * weight * guess, left * (1 - weight)
            settled, left, guess = settled[parent], left[parent], guess[parent]
        return pd.DataFrame({"node": self.levels[-1][0], "settled": settled, "left": left, "guess": guess})


def estimates(zeros: np.ndarray, ones: np.ndarray, guess: np.ndarray) -> np.ndarray:
    return np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), guess)


def run_nodes(runs: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The nodes with the longest contexts on the paths of (run, n) rows; the place
    of each run's node and its bit, for the eight decisions one after the other."""
    run, n = runs["run"].to_numpy(), runs["n"].to_numpy()
    byte = run & 255
    keys, place = np.unique(np.concatenate([run - byte | 1 << k | byte >> 8 - k for k in range(8)]), return_inverse=True)
    bits = np.concatenate([byte >> 7 - k & 1 for k in range(8)])
    ones = np.bincount(place, np.tile(n, 8) * bits, len(keys))
    zeros = np.bincount(place, np.tile(n, 8), len(keys)) - ones
    return pd.DataFrame({"node": keys, "zeros": zeros, "ones": ones, "mixed": kt_log(zeros, ones)}), place, bits


def run_probabilities(runs: DataFrame, steps: Steps, depth: int = 5, task_rows: int = 1 << 18) -> DataFrame:
    """log10 probability of the last byte of every run after the bytes before it.

    ``runs`` has each different ``run`` once, with ``n``, its number in the training
    text.  Runs with 0 get a probability and teach nothing.  A task takes about
    ``task_rows`` rows, or one branch if that is larger."""
    cuts = [*range(depth, 0, -2), 0]

    def branches(table: DataFrame, key: str, low: int, rows: int):
        context = F.shiftright(F.col(key).bitwiseAND(F.lit(_mask(low))), 8)
        return table.groupBy(F.pmod(F.xxhash64(context), F.lit(1 + rows // task_rows)).alias("branch"))

    def weigh_runs(part: pd.DataFrame) -> pd.DataFrame:
        return Section(run_nodes(part)[0], cuts[1], depth).roots()

    def weigh(low: int, high: int):
        return lambda part: Section(part, low, high).roots()

    def mix(low: int, high: int):
        return lambda part, above: Section(part, low, high).descend(above)

    def last_section(part: pd.DataFrame, states: pd.DataFrame | None) -> pd.DataFrame:
        nodes, place, bits = run_nodes(part)
        found = Section(nodes, cuts[1], depth).descend(states)
        one = found["settled"] + found["left"] * estimates(nodes["zeros"], nodes["ones"], found["guess"])
        one = one.to_numpy()[place]
        logs = np.log10(np.where(bits == 1, one, 1 - one)).reshape(8, -1).sum(axis=0)
        return pd.DataFrame({"run": part["run"], "log10": logs})

    sizes = [runs.count()]
    if len(cuts) == 2:
        return branches(runs, "run", 0, 0).applyInPandas(lambda p: last_section(p, None), "run long, log10 double")
    nodes = [steps.store(branches(runs, "run", cuts[1], sizes[0]).applyInPandas(weigh_runs, NODES), "context-nodes")]
    for high, low in zip(cuts[1:-2], cuts[2:-1]):
        sizes.append(nodes[-1].count())
        weighed = branches(nodes[-1], "node", low, sizes[-1]).applyInPandas(weigh(low, high), NODES)
        nodes.append(steps.store(weighed, f"context-nodes-{low}"))
    # The shortest contexts: at most 2**16 nodes of one byte each, or 2**24 of two.
    states = branches(nodes[-1], "node", 0, 0).applyInPandas(
        lambda part: Section(part, 0, cuts[-2]).descend(None), STATES)
    for level in range(len(nodes) - 2, -1, -1):
        high, low = cuts[level + 1], cuts[level + 2]
        states = (branches(nodes[level], "node", low, sizes[level + 1])
                  .cogroup(branches(states, "node", low, sizes[level + 1])).applyInPandas(mix(low, high), STATES))
    return (branches(runs, "run", cuts[1], sizes[0]).cogroup(branches(states, "node", cuts[1], sizes[0]))
            .applyInPandas(last_section, "run long, log10 double"))


def score_texts(docs: DataFrame, is_training: Column, depth: int = 5, unit_bytes: int = 32 << 20,
                most_keys: int = 1 << 23, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with context trees and with word frequencies, both learned
    from the rows where ``is_training`` holds.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability from smoothed
    word frequencies), ``score`` (log10 probability from the context trees, the
    text's end included) and ``bits_per_byte``.

    The texts are dealt into units of about ``unit_bytes``.  A unit asks for each of
    its byte runs and words once (again after ``most_keys`` of them), so what is shuffled
    stays well below one row a byte.

    Null texts count as empty.  Repeated rows are scored once each.  Without
    training rows every binary decision has probability 1/2.  Other columns are
    ignored."""
    steps = Steps(docs.sparkSession)
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"),
                        F.coalesce(is_training, F.lit(False)).alias("learn"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    units = 1 + size // unit_bytes
    unit = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(units)).cast("int")
    # Sorted, so that a task meets each of its units once.
    texts = steps.store(texts.withColumn("unit", unit).repartition(units, "unit").sortWithinPartitions("unit"), "units", "zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, runs, words = None, KeyCounts(), KeyCounts()
        for batch in batches:
            units = batch["unit"].to_numpy()
            turns = np.flatnonzero(np.diff(units)) + 1
            for first, last in zip([0, *turns], [*turns, len(units)]):
                part, at = batch.slice(first, last - first), int(units[first])
                learn = part["learn"].to_numpy(zero_copy_only=False).astype(float)
                for piece in pieces(part["text"], depth):
                    if at != unit or len(runs) + len(words) > most_keys:
                        yield from (kind.take(unit, kind is words) for kind in (runs, words) if len(kind))
                        unit = at
                    mine = learn[piece.rows]
                    runs.add(piece.runs, np.bincount(piece.run_of, np.repeat(mine, piece.sizes), len(piece.runs)))
                    words.add(np.append(piece.words, END_WORD),
                              np.append(np.bincount(piece.word_of, mine[piece.owner], len(piece.words)), mine.sum()))
        yield from (kind.take(unit, kind is words) for kind in (runs, words) if len(kind))

    asked = steps.store(texts.mapInArrow(count, "unit int, word boolean, key long, n double"), "unit-keys", "zstd")
    learned = steps.store(asked.groupBy("word", "key").agg(F.sum("n").alias("n")), "counts")
    tokens, kinds = learned.where("word and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.count("*")).first()
    scale = tokens + 0.5 * (kinds + 1)
    model = run_probabilities(learned.where("not word").select(F.col("key").alias("run"), "n"), steps, depth)
    known = model.select(F.lit(False).alias("word"), F.col("run").alias("key"), F.col("log10").alias("value")).union(
        learned.where("word").select("word", "key", "n"))
    answers = steps.store(asked.select("unit", "word", "key").join(known, ["word", "key"]), "unit-answers", "zstd")
    steps.remove(*(name for name in list(steps.paths) if name not in ("units", "unit-answers")))

    def score(part: pa.Table, values: pa.Table) -> pa.Table:
        word, keys, found = (values[c].to_numpy() for c in ("word", "key", "value"))
        runs, words = (pd.Series(found[kind], keys[kind]) for kind in (~word, word))
        # A key can be asked for twice.
        runs, words = runs[~runs.index.duplicated()], words[~words.index.duplicated()]
        logs, counts, end = runs.to_numpy(), words.to_numpy(), words[END_WORD]
        columns = []
        for piece in pieces(part["text"], depth):
            per_byte = logs[runs.index.get_indexer(piece.runs)][piece.run_of]
            c = counts[words.index.get_indexer(piece.words)][piece.word_of]
            texts = len(piece.sizes)
            columns.append((
                np.bincount(piece.owner, minlength=texts) + 1,
                np.bincount(piece.owner, c > 0, texts).astype(np.int64) + int(end > 0),
                np.bincount(piece.owner, np.log10((c + 0.5) / scale), texts) + log10((end + 0.5) / scale),
                np.add.reduceat(per_byte, piece.limits[:-1]), piece.sizes))
        names = ("n_tokens", "n_known", "base_score", "score", "n_bytes")
        return pa.table({"id": part["id"]} | {n: np.concatenate(c) for n, c in zip(names, zip(*columns))})

    schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double, n_bytes long"
    scored = texts.select("unit", "id", "text").groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", (-F.col("score") / log10(2) / F.col("n_bytes")).alias("bits_per_byte"))
