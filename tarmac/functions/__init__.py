"""Column expressions used across the library; all are built-in Spark functions."""

from tarmac.functions.parsing import integer_text_ok, parse_int, fraction_truncated
from tarmac.functions.clock import (
    clock_minutes, clock_hour, day_part, planned_speed, calendar_date,
    delay_class, weekday_matches,
)

__all__ = [
    "integer_text_ok", "parse_int", "fraction_truncated", "clock_minutes",
    "clock_hour", "day_part", "planned_speed", "calendar_date", "delay_class",
    "weekday_matches",
]
