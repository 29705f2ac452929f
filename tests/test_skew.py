"""Hot keys: a team holding a third of all lines gives exact results, and
the aggregations keyed by team combine on each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from hoopframe.operators.rows import latest_per_key
from hoopframe.plans import analytics, estimates
from hoopframe.plans.curated import curate_plays, curated_from
from hoopframe.sources.raw import RawTables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_copy(spark):
    """Curated lines with extra made-up lines for one team, so that it holds
    a third of all lines."""
    c = curated_from(spark, data_dir("sf0.01"))
    hot = c.plays.where(F.col("team_id") == 7000000007)
    total, hot_n = c.plays.count(), hot.count()
    copies = max(1, (total - 3 * hot_n) // (2 * hot_n) + 1)
    extra = hot.crossJoin(spark.range(1, copies + 1).withColumnRenamed("id", "_copy")) \
               .withColumn("player_id", F.col("player_id") * 1000 + F.col("_copy")) \
               .drop("_copy")
    return c, c.plays.unionByName(extra)


def test_hot_team_counts_exact(spark):
    c, plays = _hot_copy(spark)
    share = plays.where(F.col("team_id") == 7000000007).count() / plays.count()
    assert share >= 1 / 3
    sizes = {(r.team_id, r.season): r.players
             for r in analytics.team_roster_sizes(plays, c.game).collect()}
    exact = {(r.team_id, r.season): r.n for r in
             plays.join(c.game.select("game_id", "season"), "game_id")
             .groupBy("team_id", "season")
             .agg(F.countDistinct("player_id").alias("n")).collect()}
    assert sizes == exact


def test_team_aggregations_combine_before_the_shuffle(spark):
    c, plays = _hot_copy(spark)
    for df in (analytics.team_roster_sizes(plays, c.game),
               analytics.team_season_record(c.game),
               estimates.heavy_hitter_cities(plays)):
        plan = _plan(df)
        assert "partial_" in plan
    rows = spark.createDataFrame([(1, 2019, "a"), (1, None, "b")],
                                 "player_id int, season int, player_name string")
    plan = _plan(latest_per_key(rows, ["player_id"], "season", "player_name"))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_repeated_lines_are_looked_for_by_game(spark):
    """With broadcasts off the semi join deals lines by player; dropping repeats
    must not keep that layout, since one player may hold very many lines."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = RawTables(spark, data_dir("sf0.001"))
        plan = curate_plays(raw.plays_raw, raw.player_raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above_join = plan.split("SortMergeJoin")[0].split("ShuffledHashJoin")[0]
    assert "hashpartitioning(game_id" in above_join
