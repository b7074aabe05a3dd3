"""Referential and column-rule checks for candidate rows.

A candidate is judged in a fixed order:

1. **foreign keys** - every reference must be a key of its parent table, else
   the candidate is *orphaned* (a nullable reference may be null);
2. **column rules** - NOT NULL, length and range; a candidate that breaks any is
   *invalid* and goes to the quarantine with the rules it broke;
3. **conflicts** - among the remaining (*eligible*) candidates the first per
   key wins (see ``reelkeep.operators.keys``).

Foreign keys are checked with equi-joins against the parent's key columns;
the parent must hold each key once (true for every table the loader writes).
Spark picks broadcast or sort-merge at run time (AQE), and AQE's skew handling
splits a child partition that one hot reference makes large.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.specs import ForeignKey, TableSpec

VIOLATION_TYPE = "array<struct<column_name:string,rule:string>>"

ORPHANED, INVALID, ELIGIBLE = "orphaned", "invalid", "eligible"


def violations(rules: Sequence[tuple[str, str, Column]]) -> Column:
    """An array of ``(column_name, rule)`` for every rule whose predicate holds."""
    if not rules:
        return F.array().cast(VIOLATION_TYPE)
    tagged = [F.when(pred, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
              for col, rule, pred in rules]
    return F.array_compact(F.array(*tagged)).cast(VIOLATION_TYPE)


def too_long(c: Column, limit: int) -> Column:
    """Length rule: more than ``limit`` characters (Unicode code points)."""
    return F.coalesce(F.length(c) > limit, F.lit(False))


def bad_id(c: Column, limit: int = 20) -> Column:
    """Length rule for ids: empty or longer than ``limit``."""
    return F.coalesce((F.length(c) == 0) | (F.length(c) > limit), F.lit(False))


def reference_hits(df: DataFrame, fks: Sequence[ForeignKey],
                   parents: Mapping[str, DataFrame], absent: bool = False) -> DataFrame:
    """Add ``_fk_hits``: one boolean per foreign key, true when it resolves.

    With ``absent``, ``parents`` holds instead the distinct keys that ``df`` refers to
    and the parent tables lack.  These are few in most feeds, so that Spark can
    broadcast them where whole parents would have to be exchanged."""
    hits = []
    for i, fk in enumerate(fks):
        names = [f"_p{i}_{j}" for j in range(len(fk.parent_columns))]
        keys = parents[fk.parent].select(
            *[F.col(pc).alias(n) for pc, n in zip(fk.parent_columns, names)],
            F.lit(True).alias(f"_hit{i}"))
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(fk.columns, names)])
        df = df.join(keys, cond, "left").drop(*names)
        hit = F.col(f"_hit{i}").isNotNull()
        if absent:
            hit = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns]) & ~hit
        if fk.nullable:
            hit = hit | reduce(lambda a, b: a & b, [F.col(c).isNull() for c in fk.columns])
        hits.append(hit)
    arr = F.array(*hits) if hits else F.array().cast("array<boolean>")
    return df.withColumn("_fk_hits", arr).drop(*[f"_hit{i}" for i in range(len(fks))])


def judge(candidates: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
          absent: bool = False) -> DataFrame:
    """Classify every candidate as orphaned, invalid or eligible.

    ``candidates`` carries ``line_no``, ``item_no``, the table's columns and
    ``_violations`` (see ``violations``).  Adds ``_fk_hits`` and ``_status``.
    For ``absent`` see ``reference_hits``."""
    df = reference_hits(candidates, spec.foreign_keys, parents, absent)
    orphan = ~F.coalesce(F.aggregate("_fk_hits", F.lit(True), lambda acc, x: acc & x), F.lit(True))
    status = (F.when(orphan, F.lit(ORPHANED))
              .when(F.size("_violations") > 0, F.lit(INVALID))
              .otherwise(F.lit(ELIGIBLE)))
    return df.withColumn("_status", status)


def quarantine_rows(judged: DataFrame, table_name: str) -> DataFrame:
    """One row per invalid candidate and broken (column, rule)."""
    return (judged.where(F.col("_status") == INVALID)
            .select(F.lit(table_name).alias("table_name"), "line_no", "item_no",
                    F.explode("_violations").alias("v"))
            .select("table_name", "line_no", F.col("item_no").cast("int").alias("item_no"),
                    F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")))
