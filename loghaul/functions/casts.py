"""Casts from decoded JSON text to the typed columns of the target tables.

JSON fields are decoded as text first and cast afterwards, so a quoted "200"
and an unquoted 200 give the same integer.  Numbers pass through a wide
decimal, which makes fractions truncate toward zero (1.9 gives 1, 0.00075078
gives 0) instead of failing; text that is not a number, or a value out of the
target range, gives null.  Every step is a `try_cast`, so ANSI mode never
raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column

_WIDE_DECIMAL = "decimal(38,18)"


def text_to_int(text: Column) -> Column:
    return text.try_cast(_WIDE_DECIMAL).try_cast("int")


def text_to_long(text: Column) -> Column:
    return text.try_cast(_WIDE_DECIMAL).try_cast("bigint")


def is_invalid_cast(text: Column, typed: Column) -> Column:
    """True where a present value failed its cast (for data-quality reports)."""
    return text.isNotNull() & typed.isNull()
