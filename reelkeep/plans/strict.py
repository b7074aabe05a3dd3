"""Loading a catalogue table all or nothing: one row that breaks a column rule
fails the load, and nothing is written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.constraints import INVALID, judge
from reelkeep.plans.catalog import CANDIDATES, judged_candidates, new_rows
from reelkeep.sources.tables import append_table, read_table, table_exists
from reelkeep.specs import TABLES


class RuleBroken(ValueError):
    """The first candidate, by line and place in its list, that breaks a rule."""

    def __init__(self, table: str, line_no: int, item_no: int, rules: list[str]):
        super().__init__(f"{table}: line {line_no}, item {item_no} breaks {', '.join(rules)}; nothing was loaded")
        self.table, self.line_no, self.item_no = table, line_no, item_no


def check_table(name: str, feeds: Mapping[str, DataFrame], parents: Mapping[str, DataFrame],
                absent: bool = False) -> None:
    """Raise ``RuleBroken`` if a candidate of ``name`` whose parents exist breaks a rule.

    The first of them is a minimum, so nothing is sorted.  With ``absent``, ``parents``
    holds the few keys that the parents lack; then all candidates are looked up, since
    a filter before that would parse every field once more.  Otherwise only those that
    break a rule are."""
    candidates = CANDIDATES[name](feeds)
    judged = judge(candidates if absent else candidates.where(F.size("_violations") > 0), TABLES[name], parents, absent)
    place = F.struct("line_no", "item_no", "_violations")
    first = judged.agg(F.min(F.when(F.col("_status") == INVALID, place))).first()[0]
    if first:
        raise RuleBroken(name, first["line_no"], first["item_no"],
                         [f"{v['column_name']} {v['rule']}" for v in first["_violations"]])


def strict_load(spark: SparkSession, name: str, feeds: Mapping[str, DataFrame], parents: Mapping[str, DataFrame],
                warehouse: str, absent: bool = False) -> None:
    """Append the new rows of table ``name``, or raise ``RuleBroken`` and write nothing.

    Orphans and repeated keys are left out as in a usual load and fail nothing.
    With ``absent``, ``parents`` holds the ``absent_keys`` of the parents."""
    check_table(name, feeds, parents, absent)
    stored = read_table(spark, warehouse, name) if table_exists(spark, warehouse, name) else None
    append_table(new_rows(judged_candidates(name, feeds, parents, absent), TABLES[name], stored), warehouse, name)
