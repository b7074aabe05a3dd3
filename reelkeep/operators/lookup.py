"""Key lookups on stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_by_key(table: DataFrame, key: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``key`` equals one of ``keys`` exactly; the whole table when
    ``keys`` is empty.  A repeated key does not repeat rows.  The ``IN`` list is
    pushed down to the Parquet scan, so row groups without the keys are skipped."""
    wanted = sorted(set(keys))
    if not wanted:
        return table
    return table.where(F.col(key).isin(wanted))
