"""Byte sizes written as text, such as ``12.5MB`` or `` 2 mb``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A size: optional spaces, a number of digits and at most one point, optional
# spaces, a unit, optional spaces; matched ignoring case.
SIZE_PATTERN = r"(?i)^\s*([0-9]+\.?[0-9]*|\.[0-9]+)\s*(B|KB|MB|GB|TB|PB)\s*$"

# Multipliers per unit (base 1024).  PB is recognised but has no multiplier,
# so a size in PB gives null.
UNIT_BYTES = {"B": 1, "KB": 1024, "MB": 1024 ** 2, "GB": 1024 ** 3, "TB": 1024 ** 4}


def size_bytes(c: Column) -> Column:
    """Convert a size text to a whole number of bytes, halves rounded to even.

    Null when absent, empty, unit-less (``1024``), malformed (``1.2.3MB``) or
    in petabytes."""
    number = F.regexp_extract(c, SIZE_PATTERN, 1)
    unit = F.upper(F.regexp_extract(c, SIZE_PATTERN, 2))
    multiplier = F.lit(None).cast("decimal(13,0)")
    for name, factor in reversed(list(UNIT_BYTES.items())):
        multiplier = F.when(unit == F.lit(name), F.lit(factor).cast("decimal(13,0)")).otherwise(multiplier)
    # The whole part and up to 25 decimals are scaled apart, so that no digit is lost.
    whole = F.concat(F.lit("0"), F.substring_index(number, ".", 1)).try_cast("decimal(25,0)") * multiplier
    decimals = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise("")
    part = F.concat(F.lit("0."), decimals, F.lit("0")).try_cast("decimal(25,25)") * multiplier
    value = whole.try_cast("decimal(20,0)") + part.cast("decimal(31,17)")
    return F.when(c.rlike(SIZE_PATTERN), F.bround(value, 0).try_cast("bigint"))
