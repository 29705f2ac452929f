"""Where the mean of an ordered series changes for good, by repeated splitting.

Each round looks at every place where a stretch could be cut, for all keys at once: with
running totals at hand, the two sides of a cut need no further rows.  The best place of a
stretch is a plain maximum, so a series that holds a large share of all rows is still
spread over many tasks.  Stretches that are not cut leave the loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.sequences import running_totals

_STRETCH = ("lo", "hi", "lo_total", "hi_total")


def _whole(x: Column) -> Column:
    return x.cast("decimal(19,0)")


def _divided(x: Column, by: Column) -> tuple[Column, Column]:
    """Whole quotient and remainder of two whole decimals."""
    rest = _whole(x % by)
    return ((x - rest) / by).cast("decimal(38,0)"), rest


def _gain_times_rows() -> list[Column]:
    """The drop in squared deviations that a cut after ``position`` brings, times the
    stretch's number of rows: the whole part, then two groups of 18 decimal places.

    For sides of n and m rows this is (n * sum of all - (n + m) * sum of the first)^2 / (n * m).
    Whole numbers keep equal gains equal, so ties are found whatever the values are.  The
    stretch's end stands for no cut and has gain 0.
    """
    n, left, right = F.col("hi") - F.col("lo"), F.col("position") - F.col("lo"), F.col("hi") - F.col("position")
    all_, first = F.col("hi_total") - F.col("lo_total"), F.col("total") - F.col("lo_total")
    apart = _whole(_whole(left) * _whole(all_) - _whole(n) * _whole(first))
    by = _whole(F.greatest(left * right, F.lit(1)))
    places = F.lit(Decimal(10) ** 18).cast("decimal(19,0)")
    whole, rest = _divided(apart * apart, by)
    upper, rest = _divided(rest * places, by)
    lower, _ = _divided(rest * places, by)
    return [whole, upper, lower]


def level_changes(df: DataFrame, key: str, order: Sequence[str], value: str,
                  min_gain: int = 100) -> DataFrame:
    """The rows of ``df`` that start a new level of the whole number ``value``, with
    ``mean_before`` and ``mean_after``: the means of the levels that meet there.

    A stretch of a key's rows, in ``order``, is cut where the squared deviations from the
    means of its two sides are smallest in sum, at the earliest such place, if that takes
    at least ``min_gain`` off those from the common mean.  Both sides are then treated alike.
    ``order`` must be unique within a key, and ``value`` is never NULL.
    """
    if min_gain != int(min_gain) or min_gain < 1:
        raise ValueError("min_gain is a whole number of at least 1")
    placed = running_totals(df, key, order, {"total": F.col(value).cast("long")}).checkpoint()
    ends = placed.groupBy(key).agg(F.max(F.struct("position", "total")).alias("end"))
    rows = (placed.select(key, "position", "total").join(ends, key)
            .select(key, "position", "total", F.lit(0).cast("long").alias("lo"),
                    F.col("end.position").alias("hi"), F.lit(0).cast("long").alias("lo_total"),
                    F.col("end.total").alias("hi_total")))
    levels = None
    while True:
        whole, upper, lower = _gain_times_rows()
        best = (rows.groupBy(key, *_STRETCH)
                .agg(F.max(F.struct(whole.alias("gain"), upper.alias("upper"), lower.alias("lower"),
                                    (-F.col("position")).alias("earliest"), F.col("total"))).alias("best"))
                .checkpoint())
        cut = F.col("best.gain") >= _whole(F.lit(int(min_gain))) * _whole(F.col("hi") - F.col("lo"))
        kept = best.where(~cut).select(
            key, "lo", "hi", ((F.col("hi_total") - F.col("lo_total")) / (F.col("hi") - F.col("lo"))).alias("mean"))
        levels = kept if levels is None else levels.unionByName(kept)
        cuts = best.where(cut).select(key, "lo", (-F.col("best.earliest")).alias("at"),
                                      F.col("best.total").alias("at_total"))
        if cuts.isEmpty():
            break
        first = F.col("position") <= F.col("at")
        rows = (rows.join(cuts, [key, "lo"])
                .select(key, "position", "total",
                        F.when(first, F.col("lo")).otherwise(F.col("at")).alias("lo"),
                        F.when(first, F.col("at")).otherwise(F.col("hi")).alias("hi"),
                        F.when(first, F.col("lo_total")).otherwise(F.col("at_total")).alias("lo_total"),
                        F.when(first, F.col("at_total")).otherwise(F.col("hi_total")).alias("hi_total"))
                .checkpoint())
    before = levels.select(key, (F.col("hi") + 1).alias("position"), F.col("mean").alias("mean_before"))
    after = levels.select(key, (F.col("lo") + 1).alias("position"), F.col("mean").alias("mean_after"))
    return placed.drop("total").join(before.join(after, [key, "position"]), [key, "position"]).drop("position")
