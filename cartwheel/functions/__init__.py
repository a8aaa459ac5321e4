"""Column expressions shared by the cleaning and reporting operators."""

from cartwheel.functions.parsing import (
    lower_trimmed,
    parse_instant,
    parse_order_instant,
    title_trimmed,
    to_double,
    to_int,
    trim_spaces,
    upper_trimmed,
)

__all__ = [
    "lower_trimmed",
    "parse_instant",
    "parse_order_instant",
    "title_trimmed",
    "to_double",
    "to_int",
    "trim_spaces",
    "upper_trimmed",
]
