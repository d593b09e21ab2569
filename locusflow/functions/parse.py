"""Strict text-to-number and text-to-date conversion.

The validity rules are shared by staging, which fails on a bad value, and by the
quarantine query, which lists the bad values instead, so the two always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_TEXT = r"\A[+-]?[0-9]+\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _trimmed(col: Column) -> Column:
    return F.trim(col)


def is_valid_long_text(col: Column) -> Column:
    """True when the text, without surrounding spaces, is a signed 64-bit integer.

    NULL input gives NULL, so callers decide whether NULL is acceptable.
    """
    t = _trimmed(col)
    return t.rlike(_LONG_TEXT) & t.try_cast("bigint").isNotNull()


def is_valid_date_text(col: Column) -> Column:
    """True when the text, without surrounding spaces, is a real ``YYYY-MM-DD`` date."""
    t = _trimmed(col)
    return t.rlike(_DATE_TEXT) & t.try_cast("date").isNotNull()


def parse_long_strict(col: Column, what: str) -> Column:
    """Convert to bigint; NULL stays NULL and any invalid text fails the job."""
    t = _trimmed(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("bigint"))
        .when(is_valid_long_text(col), t.try_cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid integer in {what}: "), col)).cast("bigint"))
    )


def parse_date_strict(col: Column, what: str) -> Column:
    """Convert ``YYYY-MM-DD`` text to a date; NULL stays NULL, invalid text fails."""
    t = _trimmed(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("date"))
        .when(is_valid_date_text(col), t.try_cast("date"))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid date in {what}: "), col)).cast("date"))
    )
