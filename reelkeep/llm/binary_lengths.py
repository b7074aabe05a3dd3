"""Training sequences of power-of-two lengths, each from a single document.

A document's token ids are cut into pieces whose lengths are the powers of two
in its length: full pieces first, then ever shorter ones.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of one length form a bucket, from which equal batches can be drawn.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.word_ids import WordIds

# Bytes of token ids that a task gathers before it hands them on.
FRAME_BYTES = 4 << 20

_encoders: dict[str, WordIds] = {}


def binary_cuts(length: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``length`` ids, none over ``longest``."""
    cuts = [(start, longest) for start in range(0, length - longest + 1, longest)]
    start, size = len(cuts) * longest, longest
    while start < length:
        size //= 2
        if length - start >= size:
            cuts.append((start, size))
            start += size
    return cuts


def binary_sequences(docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut every document into sequences of power-of-two lengths up to ``longest``.

    ``vocabulary`` is the file of a lower-casing word vocabulary.  Returns a row
    per sequence: the id column, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the little-endian unsigned 32-bit ids),
    ``doc_tokens`` (the document's ids with its end id), ``sequence_id``,
    ``offset`` (0: a sequence holds one piece) and, ``with_ids``, the token ids.

    Sequence ids are unique; in their order the lengths rise, so a range of them
    holds one bucket.  They come from the task and the place in it, which takes
    no shuffle and no count over the whole table.

    A null or empty text is one sequence with the end id alone.  Repeated rows
    are cut once each; a null id is kept.  An empty table gives no sequence.
    Very long texts are encoded slice by slice.  Other columns are ignored."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * with_ids)

    def frame(ids: pa.Array, rows: list[tuple], taken: list[int]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[] for _ in fields]
        arrays = [pa.array(column, kind) for column, (_, kind) in zip(columns, fields)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(taken, pa.int64())), *arrays],
                                          ["id", *[name for name, _ in fields]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _encoders:
            _encoders[vocabulary] = WordIds(vocabulary)
        encode, end = _encoders[vocabulary].encode, np.array([end_id], "<u4").tobytes()
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text")
            rows, taken, held = [], [], 0
            for row in range(len(texts)):
                tokens = encode(texts[row].as_py() or b"") + end
                total = len(tokens) // 4
                for start, length in binary_cuts(total, longest):
                    own = tokens[4 * start:4 * (start + length)]
                    bucket = length.bit_length() - 1
                    sequence = bucket << 58 | task << 32 | made[bucket]
                    made[bucket] += 1
                    piece = (start, length, zlib.crc32(own), total, sequence, 0)
                    rows.append((*piece, np.frombuffer(own, "<i4")) if with_ids else piece)
                    taken.append(row)
                    held += 64 + len(own) * with_ids
                    if held >= FRAME_BYTES:
                        yield frame(ids, rows, taken)
                        rows, taken, held = [], [], 0
            yield frame(ids, rows, taken)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, ``length=1`` to the longest."""
    sequences.write.partitionBy("length").parquet(path)
