"""Scalar and aggregate column expressions.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopframe.schemas import TEXT_LIMIT

# Day and month of one or two digits, a four-digit year, '-' or '/' between.
DMY_PATTERN = r"^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_dmy_text(text: Column | str) -> Column:
    """True when the text has the day-month-year shape (not yet a real date)."""
    return _col(text).rlike(DMY_PATTERN)


def parse_dmy(text: Column | str) -> Column:
    """Day-month-year text to a DATE, NULL for NULL, malformed or impossible.

    '5-11-2018', '05-11-2018' and '05/11/2018' give the same date; 31-02-2019
    gives NULL.  Callers that must reject impossible dates compare NULL
    results against non-NULL inputs.
    """
    t = _col(text)
    return F.when(valid_dmy_text(t),
                  F.try_to_date(F.translate(t, "/", "-"), "d-M-yyyy"))


def percentage(made: Column | str, attempted: Column | str) -> Column:
    """100 * (made / attempted) in double precision, dividing first.

    NULL for a NULL operand or a zero divisor, never an error.
    """
    return F.lit(100.0) * F.try_divide(_col(made).cast("double"),
                                       _col(attempted).cast("double"))


def cut_text(text: Column | str, limit: int = TEXT_LIMIT) -> Column:
    """Cut text to ``limit`` characters.

    Used after a length check has confirmed that only trailing blanks lie past
    the limit, which is the case where a fixed-width text column accepts the
    value.
    """
    t = _col(text)
    return F.when(F.length(t) > limit, F.substring(t, 1, limit)).otherwise(t)


def distinct_sorted(c: Column | str) -> Column:
    """Aggregate: distinct non-NULL values in ascending order.

    ``collect_set`` is partially aggregated before the shuffle, so a heavy
    group never ships all its rows to one task.
    """
    return F.array_sort(F.collect_set(_col(c)))
