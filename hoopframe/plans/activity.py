"""How many players were active over any range of days, from one small summary per day.

A day's summary is a HyperLogLog sketch of its active players.  Sketches of several days
merge without counting anyone twice, so ranges never go back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.sources.tableset import TableSet

ACTIVE_DAYS_SCHEMAS = {"active_days": T.StructType([
    T.StructField("active_date", T.DateType()), T.StructField("players", T.BinaryType())])}
# Estimates are off by 0.8% on average; 5% is then six times the usual error.
SKETCH_BITS = 14


def add_active_days(store: TableSet, plays: DataFrame, game: DataFrame) -> None:
    """Store a summary of every game date that has none yet; stored ones stay as they are."""
    if "active_days" not in store.manifest():
        store.commit({"active_days": []}, note="empty table")
    dates = game.where(F.col("game_date_est").isNotNull()).select(
        "game_id", F.col("game_date_est").alias("active_date"))
    new = dates.join(store.read("active_days"), "active_date", "left_anti")
    summaries = (plays.where(F.col("player_points").isNotNull()).join(new, "game_id")
                 .groupBy("active_date")
                 .agg(F.hll_sketch_agg("player_id", F.lit(SKETCH_BITS)).alias("players")))
    stored = store.manifest()["active_days"][0]
    store.commit({"active_days": [*stored, store.stage("active_days", summaries)]}, note="new days")


def active_players_by_day_range(active_days: DataFrame, days: int = 30) -> DataFrame:
    """``active_date, players_on_day, players_in_range``: estimates for every date from the
    first to the last summary, alone and with the ``days - 1`` dates before it.

    Ranges are put together from ranges of half their length, so their number of merges
    grows with the logarithm of ``days``.
    """
    if days < 1:
        raise ValueError("a range has at least one day")
    ends = active_days.agg(F.min("active_date").alias("first"), F.max("active_date").alias("last"))
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("active_date"))
    daily = calendar.join(active_days, "active_date", "left")

    def with_earlier(ranges: DataFrame, by: int) -> DataFrame:
        """Merge each date's range with the one that ends ``by`` days before."""
        earlier = ranges.select(F.date_add("active_date", by).alias("active_date"),
                                F.col("players").alias("before"))
        return ranges.join(earlier, "active_date", "left").select(
            "active_date", F.coalesce(F.hll_union("players", "before"), "players", "before").alias("players"))

    ranges, width = daily, 1
    while width < days:
        step = min(width, days - width)
        ranges, width = with_earlier(ranges, step), width + step

    def estimate(sketch: str):
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    return (daily.select("active_date", estimate("players").alias("players_on_day"))
            .join(ranges.select("active_date", estimate("players").alias("players_in_range")), "active_date"))
