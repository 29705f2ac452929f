"""Running totals over the raw line feed.

Each micro-batch first drops the lines that arrived before, whenever that was,
and appends the rest to ``seen``; what they add to the totals is appended to
``changes`` in the same commit.  The current result is the sum of the changes.
So no line is missed for being late or counted twice for being repeated, nothing
is kept in memory between batches, and a busy team's lines are added up on every
task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.operators.rows import keep_matching, split_by_doubt, split_by_possible_match
from hoopframe.plans.analytics import game_dates_from_raw
from hoopframe.plans.curated import PLAY_COLUMNS
from hoopframe.schemas import PLAYS_RAW
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming.feeds import once_per_batch, run_to_end

SEEN, CHANGES, TOO_LATE = "seen", "changes", "too_late"


def totals_store(spark: SparkSession, root: str, schema: T.StructType) -> TableSet:
    """Tables behind running totals whose rows have ``schema``."""
    return TableSet(spark, root, {SEEN: PLAYS_RAW, CHANGES: schema, TOO_LATE: PLAYS_RAW})


def _not_seen(store: TableSet, batch: DataFrame, columns: list[str],
              player: DataFrame | None) -> DataFrame:
    """The first arrival of each line of the batch that equals no earlier one in
    ``columns``; only lines of known players if ``player`` is given.  Of the earlier
    lines, those of the batch's games are dealt by game together with the batch."""
    seen, _ = split_by_possible_match(store.read(SEEN), batch, ["game_id"])
    lines = batch
    if player is not None:
        doubtful, known = split_by_doubt(batch, player, "player_id")
        lines = known.unionByName(keep_matching(doubtful, player, "player_id"))
    others = [F.min(c).alias(c) for c in ("received_at",) if c not in columns]
    return (lines.select(*PLAYS_RAW.names, F.lit(False).alias("_seen"))
            .unionByName(seen.withColumn("_seen", F.lit(True)))
            .repartition("game_id").groupBy(*columns).agg(F.max("_seen").alias("_seen"), *others)
            .where(~F.col("_seen")).drop("_seen"))


def _add_up(lines: DataFrame, store: TableSet, checkpoint: str, columns: list[str],
            changes: Callable[[DataFrame], dict[str, DataFrame]],
            player: DataFrame | None = None) -> None:
    """Run the stream; ``changes`` turns a batch's new lines into rows to append.
    With ``player``, lines of players not in it are left out."""
    if SEEN not in store.manifest():
        store.commit({name: [] for name in store.schemas}, note="empty totals")

    def apply(batch: DataFrame, batch_id: int) -> dict[str, list[str]]:
        published = {name: paths for name, (paths, _) in store.manifest().items()}
        new = store.stage(SEEN, _not_seen(store, batch, columns, player).sortWithinPartitions("game_id"))
        staged = {name: store.stage(name, rows)
                  for name, rows in changes(store.read_paths(SEEN, [new])).items()}
        return {name: published[name] + [path] for name, path in (staged | {SEEN: new}).items()}

    run_to_end(lines.writeStream.foreachBatch(once_per_batch(store, "player lines", apply)), checkpoint)


def current_totals(store: TableSet, key: list[str]) -> DataFrame:
    changes = store.read(CHANGES)
    return changes.groupBy(*key).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in key])


BOX_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("team_id", T.LongType()),
    T.StructField("lines", T.LongType()), T.StructField("players_played", T.LongType()),
    T.StructField("points", T.LongType()), T.StructField("ft_made", T.LongType()),
    T.StructField("ft_attempted", T.LongType())])


def stream_live_game_box(lines: DataFrame, player: DataFrame, store: TableSet,
                         checkpoint: str) -> DataFrame:
    """Running box score per game and team; returns the current totals."""
    def box(new: DataFrame) -> dict[str, DataFrame]:
        return {CHANGES: new.groupBy("game_id", "team_id").agg(
            F.count(F.lit(1)).alias("lines"), F.count("player_points").alias("players_played"),
            F.sum("player_points").alias("points"), F.sum("free_throws_successful").alias("ft_made"),
            F.sum("free_throws_attempted").alias("ft_attempted"))}

    _add_up(lines, store, checkpoint, PLAY_COLUMNS, box, player)
    return current_totals(store, ["game_id", "team_id"])


WINDOW_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()), T.StructField("points", T.LongType())])


def stream_arrival_windows(lines: DataFrame, store: TableSet, checkpoint: str) -> DataFrame:
    """Lines and points received per team per calendar day of arrival.  Rows equal
    in all columns, arrival time included, count once."""
    def days(new: DataFrame) -> dict[str, DataFrame]:
        start = F.to_date("received_at").cast("timestamp_ntz").alias("window_start")
        return {CHANGES: new.groupBy("team_id", start).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("player_points").alias("points"))}

    _add_up(lines, store, checkpoint, PLAY_COLUMNS + ["received_at"], days)
    return current_totals(store, ["team_id", "window_start"])


DATE_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()), T.StructField("game_date", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("points", T.LongType())])


def stream_points_by_game_date(lines: DataFrame, player: DataFrame, game: DataFrame,
                               store: TableSet, checkpoint: str, late_days: int = 7) -> DataFrame:
    """Lines and points per team and game date, counting lines that arrive before
    midnight starting the date plus ``late_days + 1`` days; later ones are set aside
    in the store's ``too_late`` table.  Lines of games without a date are left out."""
    dates = (game.select("game_id", F.col("game_date_est").alias("game_date"))
             .where(F.col("game_date").isNotNull()))
    on_time = F.col("day") <= F.date_add("game_date", late_days)

    def by_date(new: DataFrame) -> dict[str, DataFrame]:
        # The cutoff is a midnight, so sums per game and day of arrival are enough to
        # tell; only lines of games with late ones are then looked at again.
        arrived = new.withColumn("day", F.to_date("received_at"))
        sums = (arrived.groupBy("game_id", "team_id", "day")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("player_points").alias("points"))
                .join(dates, "game_id").checkpoint())
        late, _ = split_by_possible_match(arrived, sums.where(~on_time), ["game_id"])
        return {CHANGES: sums.where(on_time).groupBy("team_id", "game_date").agg(
                    F.sum("lines").alias("lines"), F.sum("points").alias("points")),
                TOO_LATE: late.join(dates, "game_id").where(~on_time)}

    _add_up(lines, store, checkpoint, PLAY_COLUMNS, by_date, player)
    return current_totals(store, ["team_id", "game_date"])


def stream_late_line_alerts(lines: DataFrame, game_raw: DataFrame, path: str,
                            checkpoint: str, late_days: int = 2) -> DataFrame:
    """An alert row for every arriving line received more than ``late_days``
    days after the midnight starting its game's date; written with the
    file sink's exactly-once log and returned from it."""
    dates = game_dates_from_raw(game_raw).select("game_id", "game_date")
    midnight = F.col("game_date").cast("timestamp_ntz")
    alerts = (lines.select("game_id", "team_id", "player_id", "received_at")
              .join(dates, "game_id")
              .where(F.col("received_at")
                     > midnight + F.make_dt_interval(days=F.lit(late_days)))
              .select("game_id", "team_id", "player_id", "received_at",
                      F.datediff(F.to_date("received_at"), F.col("game_date"))
                      .cast("int").alias("lag_days")))
    run_to_end(alerts.writeStream.format("parquet").option("path", path),
               checkpoint)
    return lines.sparkSession.read.parquet(path)
