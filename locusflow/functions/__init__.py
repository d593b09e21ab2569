"""Column expressions shared by the jobs."""

from locusflow.functions.text import (
    leading_match,
    split_list,
    trim_spaces,
)
from locusflow.functions.parse import (
    is_valid_date_text,
    is_valid_long_text,
    parse_date_strict,
    parse_long_strict,
)
from locusflow.functions.ordering import (
    ascending_nulls_last_key,
    epoch_micros,
    latest_first_key,
    ntz_literal,
    wall_clock_text,
)

__all__ = [
    "ascending_nulls_last_key",
    "epoch_micros",
    "is_valid_date_text",
    "is_valid_long_text",
    "latest_first_key",
    "leading_match",
    "ntz_literal",
    "parse_date_strict",
    "parse_long_strict",
    "split_list",
    "trim_spaces",
    "wall_clock_text",
]
