"""Column expressions shared by the operators: time arithmetic, text and labels."""

from somnia.functions.time import (
    floor_seconds,
    floor_to_minute,
    from_micros,
    noon_date,
    second_of_day,
    to_micros,
)
from somnia.functions.text import clean_clock_time, parse_day_first, text_between
from somnia.functions.labels import binary_prediction

__all__ = [
    "binary_prediction",
    "clean_clock_time",
    "floor_seconds",
    "floor_to_minute",
    "from_micros",
    "noon_date",
    "parse_day_first",
    "second_of_day",
    "text_between",
    "to_micros",
]
