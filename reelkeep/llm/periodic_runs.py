"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words that repeats with some period, at least a given
number of times, and that no neighbouring word extends.  Every word of such a
run occurs in it at least that often.  So words that are rarer than that within
a segment cannot belong to a run and split the segment.  The parts are split
again, with their own counts, until none changes.  Ordinary prose falls apart
in a few rounds; what is left is compared with itself at every lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import text_groups

# Bytes of text whose words a task holds at a time (one text may be longer).
GROUP_BYTES = 4 << 20

BASE = 0x9E3779B97F4A7C15


def split_by_frequency(codes: np.ndarray, starts: np.ndarray, min_words: int,
                       min_repeats: int) -> list[tuple[int, int]]:
    """Segments (start, end) in which every word occurs ``min_repeats`` times.

    ``codes`` numbers the words of several texts, ``starts`` holds the place of
    each text's first word.  A round that takes only a few words from a long
    segment is cheap to follow by another, but not without end: once all rounds
    together have read the words 64 times, the segments left stay as they are.
    This loses nothing, as the later comparison is exact on any segment."""
    place = np.arange(len(codes))
    segment = np.searchsorted(starts, place, side="right")
    words, done, effort = int(codes.max(initial=0)) + 1, [], 64 * len(codes)
    while len(place):
        effort -= len(place)
        _, which, times = np.unique(segment * words + codes[place], return_inverse=True, return_counts=True)
        kept = times[which] >= min_repeats
        sizes = np.bincount(segment)
        place, segment = place[kept], segment[kept]
        if not len(place):
            break
        new = np.r_[True, (np.diff(place) > 1) | (np.diff(segment) > 0)]
        first = np.flatnonzero(new)
        length = np.diff(np.r_[first, len(place)])
        stable = (length == sizes[segment[first]]) | (effort < 0)
        long = length >= min_words
        done += [(int(place[at]), int(place[at] + n)) for at, n in
                 zip(first[stable & long], length[stable & long])]
        again = np.repeat(long & ~stable, length)
        place, segment = place[again], np.cumsum(new)[again]
    return done


def _reach(codes: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal."""
    start, step = at, 64
    while start > 0:
        low = max(start - step, 0)
        unequal = np.flatnonzero(codes[low:start] != codes[low + lag:start + lag])
        start = low + int(unequal[-1]) + 1 if len(unequal) else low
        if len(unequal):
            break
        step *= 2
    stop, step = at, 64
    while stop + lag < len(codes):
        high = min(stop + step, len(codes) - lag)
        unequal = np.flatnonzero(codes[stop:high] != codes[stop + lag:high + lag])
        stop = stop + int(unequal[0]) if len(unequal) else high
        if len(unequal):
            break
        step *= 2
    return start, stop + lag


def scan_lags(codes: np.ndarray, segments: list[tuple[int, int]], min_words: int,
              min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) within the segments.

    For lag q, the words are taken in blocks of q.  A run of period q covers
    ``min_repeats`` - 1 equal blocks in a row, found by comparing checksums; the
    words themselves then decide how far it reaches.  All blocks of all lags
    together are n log n in number.  As lags rise, a stretch that lies in a known
    run repeats that run's shorter period and is no new one."""
    segments = sorted(segments, key=lambda s: s[0] - s[1])
    if not segments:
        return []
    # One array for all segments, the longest first, each followed by a word of its own.
    own = -1 - np.arange(len(segments))
    line = np.concatenate([np.r_[codes[a:b], [w]] for (a, b), w in zip(segments, own)])
    lengths = np.array([b - a for a, b in segments])
    ends = np.cumsum(lengths + 1)
    shift = np.array([a for a, _ in segments]) - (ends - lengths - 1)
    with np.errstate(over="ignore"):
        mixed = (line.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(line) - 1, BASE, np.uint64)], dtype=np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(mixed * powers, dtype=np.uint64)]
    covered = np.zeros(len(line), np.int64)  # end of the run that reaches furthest from each word
    runs = []
    for lag in range(1, int(lengths[0]) // min_repeats + 1):
        # Only segments with room for a run of this period, which stand in front.
        limit = ends[np.searchsorted(-lengths, -lag * min_repeats, side="right") - 1]
        blocks = np.diff(sums[:limit + 1:lag])
        equal = blocks[:-1] * np.uint64(pow(BASE, lag, 1 << 64)) == blocks[1:]
        row = equal[:max(len(equal) - min_repeats + 3, 0)].copy()
        for more in range(1, min_repeats - 2):
            row &= equal[more:more + len(row)]
        places = np.flatnonzero(row) * lag
        span = (min_repeats - 1) * lag
        for at in places[covered[places] < places + span].tolist():
            if covered[at] >= at + span:
                continue
            start, stop = _reach(line, at, lag)
            if stop - start >= max(min_words, min_repeats * lag):
                covered[start:stop] = np.maximum(covered[start:stop], stop)
                runs.append((start + int(shift[np.searchsorted(ends, start, side="right")]), stop - start, lag))
    return runs


def runs_of_texts(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list[list[tuple]], list[bytes]]:
    """Per text, its runs (start, length, period) in order and what is left of it."""
    words = [text.split() for text in texts]  # bytes split at ASCII white space only
    number = defaultdict(count().__next__)
    total = sum(map(len, words))
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64, total)
    starts = np.cumsum([0, *map(len, words)])
    runs = scan_lags(codes, split_by_frequency(codes, starts[:-1], min_words, min_repeats), min_words, min_repeats)
    found: list[list[tuple]] = [[] for _ in texts]
    dropped = np.zeros(total, bool)
    for start, length, period in sorted(runs, key=lambda run: (run[0], run[2])):
        dropped[start + period:start + length] = True
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    left = [b" ".join(compress(own, ~dropped[a:a + len(own)]) if runs_here else own)
            for own, a, runs_here in zip(words, starts, found)]
    return found, left


def find_periodic_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Find the runs of every text and take out their repeats.

    Words are separated by ASCII white space and compared exactly.  A run has at
    least ``min_words`` words and ``min_repeats`` times its period, which is the
    smallest one that fits.  Returns a row per document: the id column, ``runs``
    (structs of start, length and period in words, by start, then period) and
    ``collapsed``: the words, joined by one space, without those that stand in a
    run after its first period.

    A null or empty text has no runs and collapses to an empty text.  Repeated
    rows are judged once each; a null id is kept.  An empty table gives no rows.
    A very long text is read whole by one task.  Other columns are ignored."""
    if min_repeats < 3:
        raise ValueError("a run repeats at least three times")
    id_type = docs.schema[id_column].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_groups(batches):
            runs, left = runs_of_texts(texts, min_words, min_repeats)
            structs = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(structs, run_type), pa.array(left, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    schema = f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts.mapInArrow(find, schema).withColumnRenamed("id", id_column)
