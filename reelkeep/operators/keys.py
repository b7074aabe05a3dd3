"""Keyed writes over DataFrames: first-wins, last-wins, insert-ignore, upsert
and an ordered mix of inserts and upserts.

All of them pick one row per key with ``row_number() = 1``.  Spark plans that
filter as a ``WindowGroupLimit`` on both sides of the shuffle, so every map task
keeps at most one row per key before anything is exchanged.  A key that holds a
large share of the input is therefore reduced to one row per task early and
does not pile up in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_row_in_key"
RANK = ["_class", "_o1", "_o2"]


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one that comes first in ``order``."""
    w = Window.partitionBy(*key).orderBy(*_order(order, False))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one that comes last in ``order``."""
    w = Window.partitionBy(*key).orderBy(*_order(order, True))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def insert_ignore_rows(target: DataFrame, rows: DataFrame, key: Sequence[str],
                       order: Sequence[str | Column]) -> DataFrame:
    """The rows an insert-if-absent adds: per key the first row in ``order``,
    unless the key is already in ``target``.  Appending them is idempotent."""
    winners = first_per_key(rows, key, order)
    return winners.join(target.select(*key), list(key), "left_anti")


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """``target`` plus the new keys of ``rows``; existing rows and earlier arrivals win."""
    cols = target.columns
    new = insert_ignore_rows(target, rows, key, order).select(*cols)
    return target.unionByName(new)


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str],
           order: Sequence[str | Column]) -> DataFrame:
    """``target`` where every key of ``rows`` takes the values of its last row in
    ``order``, nulls included (values are replaced, never merged)."""
    cols = target.columns
    winners = last_per_key(rows, key, order).select(*cols)
    kept = target.join(winners.select(*key), list(key), "left_anti")
    return kept.unionByName(winners)


def apply_ordered(target: DataFrame, items: DataFrame, key: Sequence[str],
                  order: Sequence[str], is_upsert: str) -> DataFrame:
    """Apply ``items`` to ``target`` in ``order``, each as an upsert when its
    ``is_upsert`` column is true and as an insert-if-absent otherwise.

    Replaying the sequence one item at a time leaves, per key: the last upsert
    if any item upserted it, else the stored row, else the first insert.  That
    is one ranking, so the whole sequence is applied with a single shuffle."""
    return apply_moves(target, ranked_moves(items, target.columns, order, is_upsert), key)


def ranked_moves(items: DataFrame, cols: Sequence[str], order: Sequence[str], is_upsert: str) -> DataFrame:
    """``cols`` of the items with the ``RANK`` columns by which one of them wins its key.
    The winner of a set is the winner of its parts' winners, in whatever order those come."""
    o1, o2 = order
    up = F.col(is_upsert)
    return items.select(
        *cols,
        F.when(up, F.lit(2)).otherwise(F.lit(0)).alias("_class"),
        # Upserts: the latest wins.  Inserts: the earliest wins, so negate.
        F.when(up, F.col(o1)).otherwise(-F.col(o1)).cast("bigint").alias("_o1"),
        F.when(up, F.col(o2)).otherwise(-F.col(o2)).cast("bigint").alias("_o2"),
    )


def apply_moves(target: DataFrame, moves: DataFrame, key: Sequence[str]) -> DataFrame:
    """``target`` after ranked moves: a stored row gives way to upserts and stays before inserts."""
    cols = target.columns
    zero = F.lit(0).cast("bigint")
    stored = target.select(*cols, F.lit(1).alias("_class"), zero.alias("_o1"), zero.alias("_o2"))
    return last_per_key(stored.unionByName(moves.select(*cols, *RANK)), key, RANK).select(*cols)
