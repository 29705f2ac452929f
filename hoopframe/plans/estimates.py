"""Approximate and sampled estimates.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial sketches across tasks, so their cost and memory do
not depend on how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.plans.analytics import lines_with_season

# Sketches of distinct players have two to this power of registers, for a relative
# standard deviation of less than one percent.
ROSTER_SKETCH_BITS = 14
# The one count of all names can afford a larger sketch, which keeps it within
# two percent at five standard deviations.
NAMES_RSD = 0.004
# Rank accuracy of approximate percentiles: the rank error is at most
# n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_player_names(player: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL player names."""
    return player.agg(
        F.approx_count_distinct("player_name", NAMES_RSD)
        .cast("double").alias("names_estimate"))


def approx_distinct_players_per_team_season(plays: DataFrame,
                                            game: DataFrame) -> DataFrame:
    """Estimated distinct players per team and season with lines.

    These sketches take as much memory as their players need, and a task keeps only a
    few open at a time, however many teams and seasons it meets.
    """
    sketch = F.hll_sketch_agg("player_id", F.lit(ROSTER_SKETCH_BITS))
    return (lines_with_season(plays, game).groupBy("team_id", "season")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("players_estimate")))


def approx_points_quantiles_by_season(plays: DataFrame,
                                      game: DataFrame) -> DataFrame:
    """Approximate quartiles of points per line for each season, with the
    exact number of lines that have points."""
    q = F.percentile_approx("player_points", [0.25, 0.5, 0.75],
                            QUANTILE_ACCURACY)
    return (lines_with_season(plays, game)
            .where(F.col("player_points").isNotNull())
            .groupBy("season")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("season", "lines",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def heavy_hitter_cities(plays_raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Line cities carrying at least ``share`` of all raw lines.

    Cities are few next to lines, so the counts are exact: one aggregation
    combined on every task before the shuffle, with the total attached by a
    one-row cross join; a city holding a large share of the lines costs no
    more than any other.
    """
    counts = plays_raw.groupBy("game_city").agg(F.count(F.lit(1)).alias("lines"))
    total = plays_raw.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("game_city").isNotNull()).crossJoin(total)
            .where(F.col("lines") >= F.lit(share) * F.col("_n"))
            .select("game_city", F.col("lines").cast("double").alias("lines_estimate")))


def sampled_free_throw_rate_by_season(plays: DataFrame, game: DataFrame,
                                      fraction: float = 0.1,
                                      seed: int = 17) -> DataFrame:
    """Each season's free-throw success rate estimated from a random sample of
    lines, with a standard error and a 95% interval.

    A line is in the sample if the hash of its key and ``seed`` is small, so
    the sample is the same however the table is partitioned, and the rest is
    left out before lines meet their games.

    The rate is a ratio estimator, sum(made) / sum(attempted) over sampled
    lines; its standard error uses the linearised variance of the ratio,
    and ``attempted_estimate`` scales the sampled attempts by 1 / fraction.
    """
    place = F.pmod(F.xxhash64("game_id", "team_id", "player_id", F.lit(seed)), F.lit(1 << 30))
    sample = lines_with_season(
        plays.where(F.col("free_throws_attempted").isNotNull()
                    & F.col("free_throws_successful").isNotNull()
                    & (place < int(fraction * (1 << 30)))), game)
    per_season = sample.groupBy("season").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum("free_throws_successful").alias("made"),
        F.sum("free_throws_attempted").alias("attempted"))
    rate = F.col("made") / F.col("attempted")
    resid = (sample.join(per_season.select("season", rate.alias("_r")), "season")
             .withColumn("_e", F.col("free_throws_successful")
                         - F.col("_r") * F.col("free_throws_attempted"))
             .groupBy("season").agg(F.sum(F.col("_e") * F.col("_e")).alias("_sse")))
    n = F.col("sampled_lines")
    std_error = F.sqrt(F.col("_sse") / (n - 1) * (1 - F.lit(fraction)) / n) \
        / (F.col("attempted") / n)
    return (per_season.join(resid, "season")
            .select("season", "sampled_lines", "made", "attempted",
                    (F.col("attempted") / F.lit(fraction)).alias("attempted_estimate"),
                    rate.alias("rate_estimate"),
                    F.when(n > 1, std_error).alias("std_error"))
            .withColumn("ci_low", F.col("rate_estimate") - 1.96 * F.col("std_error"))
            .withColumn("ci_high", F.col("rate_estimate") + 1.96 * F.col("std_error")))


# Reference SQL (DuckDB dialect) over the raw tables; the counts are exact.
HEAVY_HITTER_CITIES_SQL = """
SELECT game_city, CAST(COUNT(*) AS DOUBLE) AS lines_estimate
FROM plays_raw WHERE game_city IS NOT NULL
GROUP BY game_city
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM plays_raw)
"""
