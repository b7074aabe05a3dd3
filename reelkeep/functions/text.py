"""Column expressions that clean and type raw feed text.

Every function takes and returns a Spark ``Column`` built from built-in
expressions only, so the work stays inside whole-stage code generation.

* ``strip(c)``      - remove edge white space (the 29 characters below).
* ``clean(c)``      - ``strip``, then the null marker or empty text becomes null.
* ``int_value(c)``  - ``clean``, then an integer in any script's decimal digits.
* ``dec_value(c)``  - ``clean``, then a decimal rounded to one place.
* ``flag(c)``       - true exactly when the cleaned text is ``1``.
* ``list_items(c)`` - a comma list as an array of stripped, non-empty items.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space removed from field edges: the characters Python's str.strip()
# removes, i.e. U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000 (29 characters).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The feeds' null marker: a backslash followed by a capital N.
NULL_MARKER = "\\N"

# Decimal digits of every script other than ASCII, and the ASCII digit each one
# stands for, derived from the Unicode database (general category Nd).
_OTHER_DIGITS = "".join(
    chr(cp) for cp in range(sys.maxunicode + 1)
    if unicodedata.category(chr(cp)) == "Nd" and not 0x30 <= cp <= 0x39
)
_ASCII_OF_OTHER_DIGITS = "".join(str(unicodedata.decimal(ch)) for ch in _OTHER_DIGITS)

# Digits of any script, with single underscores between them.
_DIGITS = r"\p{Nd}+(_\p{Nd}+)*"
# An integer: optional sign and digits.
INT_PATTERN = rf"^[+-]?{_DIGITS}$"
# A decimal: optional sign, digits with at most one point, at least one digit, optional exponent.
DEC_PATTERN = rf"^[+-]?({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?$"
# Infinity as a float parser spells it, in any case.
INF_PATTERN = r"(?i)^[+-]?(inf|infinity)$"

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT16 = (-(2 ** 15), 2 ** 15 - 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """Strip, then turn the null marker and the empty text into null."""
    s = strip(c)
    return F.when((s == F.lit(NULL_MARKER)) | (s == F.lit("")), F.lit(None).cast("string")).otherwise(s)


def _int_text(c: Column | str) -> Column:
    """The cleaned text when it has the shape of an integer, else null."""
    s = clean(c)
    return F.when(s.rlike(INT_PATTERN), s)


def _ascii_number(s: Column) -> Column:
    """A number's text with ASCII digits and without underscores."""
    return F.translate(F.regexp_replace(s, "_", ""), _OTHER_DIGITS, _ASCII_OF_OTHER_DIGITS)


def int_of_cleaned(s: Column) -> Column:
    """``int_value`` of text that is already cleaned."""
    return F.when(s.rlike(INT_PATTERN), _ascii_number(s).try_cast("bigint"))


def int_value(c: Column | str) -> Column:
    """Parse an integer the way the loader does; bad text or a value beyond
    64 bits gives null.  ``007`` is 7, ``+5`` is 5, ``1_000`` is 1000 and
    full-width digits count; ``1.0``, ``1e3`` and ``n/a`` are null."""
    return int_of_cleaned(clean(c))


def int_overflow(c: Column | str) -> Column:
    """True when the text is an integer that does not fit in 64 bits."""
    return F.coalesce(_int_text(c).isNotNull() & int_value(c).isNull(), F.lit(False))


def in_range(v: Column, bounds: tuple[int, int]) -> Column:
    """True when the non-null value ``v`` lies within ``bounds``."""
    return v.between(bounds[0], bounds[1])


def out_of_range(c: Column | str, bounds: tuple[int, int]) -> Column:
    """True when the field holds an integer outside ``bounds`` (including one
    beyond 64 bits).  Never null."""
    v = int_value(c)
    return int_overflow(c) | F.coalesce(v.isNotNull() & ~in_range(v, bounds), F.lit(False))


def _dec_rounded(c: Column | str) -> Column:
    s = clean(c)
    # 35 fractional places keep the exact value for rounding; three integer
    # places are enough because anything of 100 or more does not fit anyway.
    parsed = F.when(s.rlike(DEC_PATTERN), _ascii_number(s).try_cast("decimal(38,35)"))
    return F.round(parsed, 1)


def dec_value(c: Column | str) -> Column:
    """Parse a decimal (``7.25``, ``.5``, ``7e0``, ``1_0``, digits of any script) and round it to one place, halves away from zero,
    as ``decimal(3,1)``; null when it is not a number or does not fit."""
    r = _dec_rounded(c)
    return F.when(F.abs(r) < 100, r).cast("decimal(3,1)")


def dec_out_of_range(c: Column | str) -> Column:
    """True when the field holds a number (or infinity) that does not fit in
    ``decimal(3,1)`` after rounding.  Never null."""
    s = clean(c)
    looks_numeric = s.rlike(DEC_PATTERN) | s.rlike(INF_PATTERN)
    fits = F.coalesce(F.abs(_dec_rounded(c)) < 100, F.lit(False))
    return F.coalesce(looks_numeric & ~fits, F.lit(False))


def flag(c: Column | str) -> Column:
    """True exactly when the cleaned text equals ``1``; never null."""
    return F.coalesce(clean(c) == F.lit("1"), F.lit(False))


def list_items(c: Column | str) -> Column:
    """Split a comma list into stripped, non-empty items (repeats kept).

    A field that cleans to null gives an empty array; a null-marker item inside
    a longer list is an ordinary item."""
    s = clean(c)
    pieces = F.transform(F.split(s, ","), strip)
    kept = F.filter(pieces, lambda x: x != F.lit(""))
    return F.when(s.isNull(), F.array().cast("array<string>")).otherwise(kept)


def utc_format(instant: Column | str, pattern: str) -> Column:
    """The instant as text in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), pattern)
