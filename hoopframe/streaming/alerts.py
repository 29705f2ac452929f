"""Alerts for games whose player lines stay incomplete after the result arrived.

Results and lines come in one feed in order of arrival, as a queue that both are sent to
delivers them, so every row moves the same clock.  A game is decided once any row arrives
after its deadline; it needs no further row of its own.  Only undecided games and their
lines are kept between micro-batches; of a decided game just the id stays, so that copies
of its result that are sent again do not open it once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.plans.curated import PLAY_COLUMNS
from hoopframe.schemas import GAME_RAW, PLAYS_RAW
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming.feeds import once_per_batch, run_to_end

ARRIVALS = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("result", GAME_RAW), T.StructField("line", PLAYS_RAW)])

ALERT_SCHEMAS = {
    "open_games": GAME_RAW,
    "open_lines": PLAYS_RAW,
    "decided_games": T.StructType([T.StructField("game_id", T.LongType())]),
    "alerts": T.StructType([
        T.StructField("game_id", T.LongType()), T.StructField("deadline", T.TimestampNTZType()),
        T.StructField("home_missing", T.LongType()), T.StructField("visitor_missing", T.LongType())]),
}


def arrivals(game_raw: DataFrame, plays_raw: DataFrame) -> DataFrame:
    """Both kinds of rows in one table with the columns of ``ARRIVALS``."""
    results = game_raw.select("received_at", F.struct(*GAME_RAW.names).alias("result"))
    lines = plays_raw.select("received_at", F.struct(*PLAYS_RAW.names).alias("line"))
    return results.unionByName(lines, allowMissingColumns=True)


def _missing_points(due: DataFrame, lines: DataFrame) -> DataFrame:
    """Alerts for the games in ``due`` whose lines in time fall short of either score."""
    def points_of(side: str):
        return F.coalesce(F.sum(F.when(F.col("team_id") == F.col(f"{side}_team_id"),
                                       F.col("player_points"))), F.lit(0))

    scored = due.where(F.col("points_home").isNotNull() & F.col("points_away").isNotNull())
    in_time = lines.withColumnRenamed("received_at", "line_received_at")
    sums = (scored.join(in_time, "game_id").where(F.col("line_received_at") <= F.col("deadline"))
            .groupBy("game_id").agg(points_of("home").alias("home"), points_of("visitor").alias("visitor")))

    def short(score: str, side: str):
        return F.greatest(F.col(score) - F.coalesce(F.col(side), F.lit(0)), F.lit(0)).cast("long")

    return (scored.join(sums, "game_id", "left")
            .select("game_id", "deadline", short("points_home", "home").alias("home_missing"),
                    short("points_away", "visitor").alias("visitor_missing"))
            .where("home_missing > 0 or visitor_missing > 0"))


def stream_incomplete_game_alerts(feed: DataFrame, store: TableSet, checkpoint: str,
                                  wait_days: int = 2) -> DataFrame:
    """One row per game whose lines, received up to ``wait_days`` times 24 hours after its
    result first arrived, hold fewer points than its score: ``game_id, deadline,
    home_missing, visitor_missing``.

    ``feed`` streams ``arrivals``.  Repeated lines count once.  Games without both scores
    raise no alert, and lines of a game without any result are kept until one arrives.
    The batch's alerts, what stays open and the batch's number are published in one commit,
    so each alert is raised once, also when the stream is stopped and started again.
    """
    if "alerts" not in store.manifest():
        store.commit({name: [] for name in store.schemas}, note="empty tables")

    def apply(batch: DataFrame, batch_id: int) -> dict[str, list[str]]:
        published = {name: paths for name, (paths, _) in store.manifest().items()}
        now = batch.agg(F.max("received_at")).first()[0]
        decided = store.read("decided_games")

        def with_open(kind: str, name: str) -> DataFrame:
            arrived = batch.where(F.col(kind).isNotNull()).select(f"{kind}.*")
            return store.read(name).unionByName(arrived.join(decided, "game_id", "left_anti"))

        first = F.min_by(F.struct(*GAME_RAW.names), "received_at").alias("first")
        games = (with_open("result", "open_games").groupBy("game_id").agg(first).select("first.*")
                 .withColumn("deadline", F.col("received_at") + F.make_dt_interval(days=F.lit(wait_days)))
                 .checkpoint())
        lines = (with_open("line", "open_lines").groupBy(*PLAY_COLUMNS)
                 .agg(F.min("received_at").alias("received_at")).checkpoint())
        over = F.col("deadline") < F.lit(now).cast("timestamp_ntz")
        due = games.where(over)
        return {
            "open_games": [store.stage("open_games", games.where(~over))],
            "open_lines": [store.stage("open_lines", lines.join(due, "game_id", "left_anti"))],
            "decided_games": [*published["decided_games"], store.stage("decided_games", due)],
            "alerts": [*published["alerts"], store.stage("alerts", _missing_points(due, lines))],
        }

    run_to_end(feed.writeStream.foreachBatch(once_per_batch(store, "arrivals", apply)), checkpoint)
    return store.read("alerts")
