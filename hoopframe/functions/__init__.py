"""Column expressions built only from Spark's built-in functions."""

from hoopframe.functions.columns import (
    cut_text,
    distinct_sorted,
    parse_dmy,
    percentage,
    valid_dmy_text,
)

__all__ = ["cut_text", "distinct_sorted", "parse_dmy", "percentage",
           "valid_dmy_text"]
