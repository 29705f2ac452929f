"""Read copies of the curated tables, published in a catalog namespace.

A snapshot is a table of its own, written once and never refreshed, so
later changes to the curated tables do not show in reports run on it.  Two
layouts serve the reports' access paths: game and plays bucketed alike on
``game_id``, so the game-to-line join reads both sides without a shuffle,
and game and plays partitioned by season, so a season filter reads one
season's files only.  A published summary of the city report for every
nickname serves single-nickname requests from a small table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators.integrity import key_violations, require
from hoopframe.plans.curated import Curated
from hoopframe.plans.reports import team_points_by_city_all_nicknames
from hoopframe.schemas import CURATED_SPECS, GAME, LOAD_ORDER, PLAYS

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _namespace(spark: SparkSession, namespace: str, location: str) -> str:
    if not _IDENTIFIER.match(namespace):
        raise ValueError(f"not a plain namespace name: {namespace!r}")
    location = location.replace("'", "")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    return namespace


def _sizes(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    out = None
    for name, qualified in tables.items():
        part = spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")) \
                    .select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_tables(spark: SparkSession, curated: Curated, namespace: str,
                    location: str) -> DataFrame:
    """Copy each curated table, columns in declared order, to
    ``namespace.<table>``; return the snapshot sizes."""
    ns = _namespace(spark, namespace, location)
    tables = {}
    for name in LOAD_ORDER:
        qualified = f"{ns}.{name}"
        curated.table(name).select(*CURATED_SPECS[name].columns) \
               .write.mode("overwrite").saveAsTable(qualified)
        tables[name] = qualified
    return _sizes(spark, tables)


def snapshot_bucketed(spark: SparkSession, curated: Curated, namespace: str,
                      location: str, buckets: int | None = None) -> DataFrame:
    """Key-checked snapshots; game and plays bucketed by ``game_id`` into the
    same number of buckets and sorted by their keys within each bucket.

    Each table is repartitioned on its bucket column first, so every task
    writes one file per bucket instead of one per bucket per input split.
    """
    ns = _namespace(spark, namespace, location)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    require({f"{name} primary key": key_violations(
        curated.table(name), CURATED_SPECS[name].primary_key)
        for name in LOAD_ORDER})
    bucket_on = {"player": "player_id", "team": "team_id",
                 "game": "game_id", "plays": "game_id"}
    tables = {}
    for name in LOAD_ORDER:
        spec = CURATED_SPECS[name]
        qualified = f"{ns}.{name}"
        (curated.table(name).select(*spec.columns)
         .repartition(n, bucket_on[name])
         .write.mode("overwrite")
         .bucketBy(n, bucket_on[name]).sortBy(*spec.primary_key)
         .saveAsTable(qualified))
        tables[name] = qualified
    return _sizes(spark, tables)


def snapshot_partitioned_by_season(spark: SparkSession, curated: Curated,
                                   namespace: str, location: str) -> DataFrame:
    """Game and plays snapshots split by the game's season.

    Lines carry their game's season so that both tables prune on it.  One
    row per game season: games, and lines (0 if none).
    """
    ns = _namespace(spark, namespace, location)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning on (season, game_id) gives each task a slice of one
    # or two seasons: files stay few and no season lands on a single task.
    game = curated.game.select(*CURATED_SPECS["game"].columns)
    (game.repartitionByRange(n, "season", "game_id").write.mode("overwrite")
         .partitionBy("season").saveAsTable(f"{ns}.game"))
    plays = curated.plays.join(curated.game.select("game_id", "season"),
                               "game_id")
    (plays.select(*CURATED_SPECS["plays"].columns, "season")
          .repartitionByRange(n, "season", "game_id")
          .write.mode("overwrite").partitionBy("season")
          .saveAsTable(f"{ns}.plays"))
    games = read_season_game(spark, ns).groupBy("season").agg(
        F.count(F.lit(1)).alias("games"))
    lines = read_season_plays(spark, ns).groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"))
    return (games.join(lines, "season", "left")
                 .select("season", "games",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def read_season_game(spark: SparkSession, namespace: str) -> DataFrame:
    """The season-partitioned game snapshot in declared column order; the
    catalog keeps season as text."""
    return spark.table(f"{namespace}.game").select(*[f.name for f in GAME.fields])


def read_season_plays(spark: SparkSession, namespace: str) -> DataFrame:
    """The season-partitioned plays snapshot: declared columns, season last."""
    return spark.table(f"{namespace}.plays").select(
        *[f.name for f in PLAYS.fields], "season")


def publish_city_points(spark: SparkSession, curated: Curated, namespace: str,
                        location: str) -> DataFrame:
    """Publish the city report for every nickname as ``namespace.city_points``
    (one job over all lines), so a single-nickname request reads only that
    small table; return the published table."""
    ns = _namespace(spark, namespace, location)
    summary = team_points_by_city_all_nicknames(curated.team, curated.game, curated.plays)
    summary.write.mode("overwrite").saveAsTable(f"{ns}.city_points")
    return spark.table(f"{ns}.city_points")


def city_points_for(summary: DataFrame, nickname: str) -> DataFrame:
    """The city report for one nickname from the published summary, in the
    report's order; equal to running the report on the tables."""
    return (summary.where(F.col("nickname") == F.lit(nickname))
            .orderBy(F.desc_nulls_first("points"), F.asc_nulls_last("game_city")))
