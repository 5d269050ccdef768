"""Column expressions shared by the warehouse jobs."""

from starhouse.functions.columns import (
    TIME_PATTERN,
    code_points,
    day_key,
    hour_key,
    parse_time,
    round_half_away,
    round_to_int,
    trim_spaces,
)

__all__ = [
    "TIME_PATTERN",
    "code_points",
    "day_key",
    "hour_key",
    "parse_time",
    "round_half_away",
    "round_to_int",
    "trim_spaces",
]
