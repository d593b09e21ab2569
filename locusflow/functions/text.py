"""String helpers for delimited multi-valued fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator of every multi-valued field in the gene table.
LIST_SEPARATOR = "|"


def split_list(col: Column | str, sep: str = LIST_SEPARATOR) -> Column:
    """Split on a literal separator, keeping empty and trailing tokens.

    ``F.split`` takes a regular expression, so the separator is quoted; a bare ``|``
    would split between every character. NULL stays NULL.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, re.escape(sep), -1)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (tabs and line breaks stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def leading_match(col: Column | str, pattern: str) -> Column:
    """The match of ``pattern`` at the very start of the text; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c, F.lit("^(?:" + pattern + ")"))
