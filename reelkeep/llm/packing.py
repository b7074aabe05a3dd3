"""Packing documents into fixed-length training sequences by minimum bin slack.

Documents become token ids; only those longer than a sequence are cut.  The
number of different piece lengths is at most the sequence length, so the whole
packing problem fits in a histogram of that many counts, however many pieces
there are.  The plan is made on the histogram: for each sequence, a bitset of
reachable sums finds the fullest feasible combination of the lengths left,
around the longest one; that combination is used as often as the counts allow
and then removed.  Every piece looks up its place by its length and its rank
among pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.llm.common import stored

# The public split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of token ids that a task gathers before it hands them on.
FRAME_BYTES = 4 << 20

# White space of a thousand characters or more, as the split pattern knows it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
END_OF_TEXT = "<|endoftext|>"

_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Ids that the ``tokenizers`` library gives for ``byte_bpe_50k.json``.

    The rank file of the same vocabulary encodes several times faster.  The special
    token gets its own id where it stands in a text.  Long white space is encoded
    apart, as the split pattern would look back over all of it."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words, self.spaces = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                   for name, pattern in (("words", SPLIT_PATTERN), ("spaces", r"\s+")))
        self.end_of_text = len(ranks)

    def encode(self, text: str) -> list[int]:
        parts = text.split(END_OF_TEXT)
        ids = self._plain(parts[0])
        for part in parts[1:]:
            ids += [self.end_of_text, *self._plain(part)]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids."""
        parts: list[list[int]] = [[]]
        for i in ids:
            if i == self.end_of_text:
                parts.append([])
            else:
                parts[-1].append(i)
        return END_OF_TEXT.join(map(self.words.decode, parts))

    def _plain(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last space belongs to the word after it.
            stop = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[start:run.start()]) + self.spaces.encode_ordinary(text[run.start():stop])
            start = stop
        return ids + self.words.encode_ordinary(text[start:])


def encoder(folder: str) -> Encoder:
    """The encoder of the vocabulary in ``folder``, loaded once per process."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]


def token_pieces(docs: DataFrame, id_column: str, text_column: str, capacity: int, end_id: int,
                 tokenizer_dir: str, with_ids: bool) -> DataFrame:
    """Token pieces of at most ``capacity`` ids, each document ending in ``end_id``.

    ``nth`` counts the pieces of one length within the task that made them."""
    id_type = docs.schema[id_column].dataType.simpleString()
    columns = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids
    schema = (f"id {id_type}, piece int, start long, length int, ids_crc32 long, part int, nth long"
              + ", ids array<int>" * with_ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, seen, part = encoder(tokenizer_dir), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = np.array(bpe.encode(text or "") + [end_id], dtype="<u4")
                # The remainder comes first, so that all later pieces are full.
                stop = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    own = ids[start:stop]
                    row = (doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)])
                    rows.append((*row, own.astype(np.int32)) if with_ids else row)
                    seen[len(own)] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
                    held += own.nbytes * with_ids
                    if held >= FRAME_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(cut, schema)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths that fill ``room`` as far as the pieces left allow, longest first.

    ``reached[i]`` is a bitset of the sums that the first i lengths can make."""
    steps, reached, goal = [], 1, 1 << room
    mask = (goal << 1) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
            if reached & goal:
                break
        if reached & goal:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return sorted(chosen, reverse=True)


def packing_plan(histogram: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int]:
    """Places for all pieces of a length histogram, and the number of sequences.

    Each row covers the pieces of one ``length`` with ranks from ``rank`` on:
    ``each`` of them per sequence, side by side from ``offset``, in sequences
    numbered from ``sequence``."""
    left = {n: c for n, c in histogram.items() if c}
    used: Counter = Counter()
    rows, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = Counter([longest, *fullest(left, capacity - longest)])
        left[longest] += 1
        times = min(left[n] // each for n, each in combination.items())
        offset = 0
        for length, each in combination.items():
            rows.append((length, used[length], each, offset, sequence))
            used[length] += each * times
            offset += length * each
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "rank", "each", "offset", "sequence"], dtype="int64")
    return plan.sort_values(["length", "rank"], ignore_index=True), sequence


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` token ids.

    Returns a row per piece: the id column, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the little-endian
    unsigned 32-bit ids), ``sequence_id``, ``offset`` (place in the sequence,
    gapless from 0) and, ``with_ids``, the token ids.

    A null or empty text is one piece with the end id alone.  A very long text is
    encoded by one task, and its pieces are handed on as they are cut.  Repeated rows are
    packed once each; a null id is kept.  An empty table gives no sequence.
    Other columns of ``docs`` are ignored."""
    pieces = stored(token_pieces(docs, id_column, text_column, capacity, end_id, tokenizer_dir, with_ids), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = packing_plan(histogram, capacity)  # at most `capacity` lengths, so bounded
    keys = plan["length"].to_numpy() << 44 | plan["rank"].to_numpy()
    each, offset, sequence, first = (plan[c].to_numpy() for c in ("each", "offset", "sequence", "rank"))

    # Only lengths and ranks go to Python; the token ids stay where they are.
    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
        turn = rank - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("length", F.col("length").cast("long"))
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                         "place.sequence_id", "place.offset")
