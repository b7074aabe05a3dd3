"""Shards cut from a Hilbert curve over metadata, so that files can be pruned
on several columns at once.

Each metadata column is quantised to ``2**bits`` levels of near-equal share.
The levels are the coordinates of a cell, and the cells are ordered along a
Hilbert curve, on which neighbours differ in one level of one column.  Cutting
the ordered rows into runs gives shards that each cover a small box of every
column, so their file statistics exclude them for most filters.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.common import global_ranks, text_bytes


def hilbert_index(axes: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point with ``bits``-bit coordinates."""
    x = [np.array(a, dtype=np.int64) for a in axes]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    fold = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        fold = np.where((x[n - 1] >> level) & 1, fold ^ ((1 << level) - 1), fold)
    x = [a ^ fold for a in x]
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for a in x:
            index = (index << 1) | ((a >> level) & 1)
    return index


def _ordered_number(df: DataFrame, column: str) -> Column:
    """A number that sorts like the column: itself, or a text's first 6 bytes."""
    kind = dict(df.dtypes)[column]
    if kind != "string":
        return F.col(column).cast("double")
    head = F.rpad(F.substring(F.encode(column, "utf-8"), 1, 6), 6, F.lit(b"\0"))
    return F.conv(F.hex(head), 16, 10).cast("double")


def hilbert_shards(df: DataFrame, dimensions: list[str], tie_order: list[str], shards: int,
                   bits: int = 4) -> DataFrame:
    """Add ``curve`` (cell number on the curve), ``shard`` (0 to ``shards`` - 1)
    and ``slot`` (place in the shard, from 0).  Shard sizes differ by one row at
    most.

    Nulls take the lowest level of their column.  Rows of one cell follow
    ``tie_order``; rows equal in all of it keep separate slots in any order.  An
    empty table gives an empty result.  ``dimensions`` * ``bits`` is bounded by
    16, so the table of cells has 65,536 rows at most."""
    if len(dimensions) * bits > 16:
        raise ValueError("len(dimensions) * bits must not exceed 16")
    spark, levels = df.sparkSession, 1 << bits
    cuts = [i / levels for i in range(1, levels)]
    numbers = df.select(*[_ordered_number(df, d).alias(f"_n{i}") for i, d in enumerate(dimensions)])
    found = numbers.agg(*[F.percentile_approx(c, cuts, 2000).alias(c) for c in numbers.columns]).first()
    coordinates = []
    for i, d in enumerate(dimensions):
        number = _ordered_number(df, d)
        level = sum((F.coalesce(number > F.lit(t), F.lit(False)).cast("int") for t in found[i] or []), F.lit(0))
        coordinates.append(level)
    cell = F.lit(0)
    for level in coordinates:
        cell = cell * levels + level
    grid = np.array(list(product(range(levels), repeat=len(dimensions))))
    curve = hilbert_index(list(grid.T), bits)
    cells = spark.createDataFrame([(i, int(c)) for i, c in enumerate(curve)], "_cell int, curve int")
    placed = df.withColumn("_cell", cell).join(F.broadcast(cells), "_cell").drop("_cell")
    ranked = global_ranks(placed, ["curve", *tie_order], "curve-order")
    total = ranked.count()
    shard = F.expr(f"cast(rank * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first).drop("rank")


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text",
                    dimensions: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Shard whole documents by text size and the given metadata columns.

    Returns the id, ``size`` (UTF-8 bytes plus 1; a null text has none),
    ``text_crc32``, ``curve``, ``shard`` and ``slot``.  Equal texts with equal
    metadata are neighbours on the curve.  Other columns of ``docs`` are ignored."""
    data = text_bytes(text_column)
    narrow = docs.select(
        F.col(id_column), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        *[F.col(d).alias(f"_dim{i}") for i, d in enumerate(dimensions)])
    dims = ["size", *[f"_dim{i}" for i in range(len(dimensions))]]
    return hilbert_shards(narrow, dims, ["size", "text_crc32", id_column], shards).select(
        id_column, "size", "text_crc32", "curve", "shard", "slot")
