"""Curation rules that turn the raw extracts into keyed tables.

Each ``curate_*`` function returns a lazy DataFrame of exactly the rows its
table holds after a successful load, and ``*_checks`` returns the checks that
must pass before it is written.  Reports take these DataFrames, or the
written tables, interchangeably.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import cut_text, parse_dmy
from hoopframe.operators.integrity import key_violations, length_violations, orphans
from hoopframe.operators.rows import keep_matching, latest_per_key
from hoopframe.schemas import (
    GAME_SPEC,
    PLAYER_SPEC,
    PLAYS_SPEC,
    TEAM_SPEC,
)
from hoopframe.sources.raw import RawTables

PLAY_COLUMNS = PLAYS_SPEC.columns
GAME_COLUMNS = GAME_SPEC.columns


def curate_team(team_wide: DataFrame) -> DataFrame:
    """The five team columns; league text '07' becomes 7.  No cleaning, so a
    repeated team is left for the key check to reject."""
    return team_wide.select(
        F.col("league_id").cast("int").alias("league_id"),
        "team_id",
        *[cut_text(c).alias(c) for c in TEAM_SPEC.text_columns],
    )


def team_checks(team_wide: DataFrame) -> dict[str, DataFrame]:
    return {
        "team primary key": key_violations(team_wide, TEAM_SPEC.primary_key),
        "team text length": length_violations(team_wide, TEAM_SPEC.text_columns),
    }


def curate_player(player_raw: DataFrame) -> DataFrame:
    """Each player's latest-season row: a NULL season is the latest, and ties
    go to the smallest name by code point, NULL names last."""
    names_cut = player_raw.select(cut_text("player_name").alias("player_name"),
                                  "player_id", "season")
    return latest_per_key(names_cut, ["player_id"], newest="season",
                          tie_break="player_name")


def player_checks(player_raw: DataFrame) -> dict[str, DataFrame]:
    # The latest-row rule leaves one row per id, so only NULL ids can break
    # the key; lengths are checked on every raw name, as the load sees them.
    return {
        "player primary key": player_raw.select("player_id")
                                        .where(F.col("player_id").isNull()),
        "player text length": length_violations(player_raw,
                                                PLAYER_SPEC.text_columns),
    }


def game_row_columns() -> list:
    """Curated game columns from raw ones: date parsed, season as text."""
    return [parse_dmy("game_date_est").alias("game_date_est"),
            F.col("game_id"), F.col("home_team_id"), F.col("visitor_team_id"),
            F.col("season").cast("string").alias("season"),
            F.col("points_home"), F.col("points_away"), F.col("home_team_wins")]


def convert_game_rows(game_raw: DataFrame) -> DataFrame:
    """Raw game rows with the date parsed and season as text, arrival time
    dropped; repeated games are still present."""
    return game_raw.select(*game_row_columns())


def curate_game(game_raw: DataFrame) -> DataFrame:
    """One row per game: rows equal after date parsing count once."""
    return convert_game_rows(game_raw).distinct()


def game_checks(game_raw: DataFrame) -> dict[str, DataFrame]:
    bad_dates = (game_raw.select("game_id", "game_date_est")
                 .where(F.col("game_date_est").isNotNull()
                        & parse_dmy("game_date_est").isNull()))
    return {
        "game date": bad_dates,
        "game primary key": key_violations(curate_game(game_raw),
                                           GAME_SPEC.primary_key),
    }


def play_row_columns() -> list:
    """Curated line columns from raw ones: text cut to its limit."""
    return [cut_text(c).alias(c) if c in PLAYS_SPEC.text_columns else F.col(c)
            for c in PLAY_COLUMNS]


def curate_plays(plays_raw: DataFrame, player_raw: DataFrame) -> DataFrame:
    """Lines of known players, exact repeats removed, in declared order."""
    return distinct_lines(keep_matching(plays_raw.select(*PLAY_COLUMNS), player_raw,
                                        "player_id"))


def distinct_lines(known: DataFrame) -> DataFrame:
    """Curated columns of raw lines, exact repeats removed.

    Repeats are looked for by game: a player may hold a large part of all
    lines, a game never does.
    """
    return known.select(*play_row_columns()).repartition("game_id").distinct()


def plays_checks(plays: DataFrame, plays_raw: DataFrame, games: DataFrame,
                 teams: DataFrame) -> dict[str, DataFrame]:
    """Checks on the curated lines: key, references to ``games`` and
    ``teams`` (by id), and text length.  The player reference holds by
    construction."""
    return {
        "plays primary key": key_violations(plays, PLAYS_SPEC.primary_key),
        "plays game reference": orphans(plays, games, "game_id"),
        "plays team reference": orphans(plays, teams, "team_id"),
        "plays text length": length_violations(
            plays_raw, PLAYS_SPEC.text_columns),
    }


@dataclass
class Curated:
    """The four curated tables, as lazy DataFrames or read from storage."""

    player: DataFrame
    team: DataFrame
    game: DataFrame
    plays: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [("player", self.player), ("team", self.team),
                ("game", self.game), ("plays", self.plays)]


def derive_curated(raw: RawTables) -> Curated:
    """Curated tables defined from the raw ones, unvalidated and unwritten."""
    return Curated(
        player=curate_player(raw.player_raw),
        team=curate_team(raw.team_wide),
        game=curate_game(raw.game_raw),
        plays=curate_plays(raw.plays_raw, raw.player_raw),
    )


def curated_from(spark: SparkSession, data_dir: str) -> Curated:
    return derive_curated(RawTables(spark, data_dir))


# Reference SQL (DuckDB dialect) for the curated tables, over views named
# after the raw tables.  Tests prepend it to a report's reference SQL and
# compare the result with the Spark job.
CURATED_TABLES_SQL = r"""
WITH team AS (
  SELECT CAST(league_id AS INTEGER) AS league_id, team_id,
         CASE WHEN length(nickname) > 255 THEN substr(nickname, 1, 255) ELSE nickname END AS nickname,
         CASE WHEN length(city) > 255 THEN substr(city, 1, 255) ELSE city END AS city,
         CASE WHEN length(arena) > 255 THEN substr(arena, 1, 255) ELSE arena END AS arena
  FROM team_wide
),
player AS (
  SELECT player_name, player_id, season FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id
                                 ORDER BY season DESC NULLS FIRST,
                                          player_name ASC NULLS LAST) AS rn
    FROM (SELECT CASE WHEN length(player_name) > 255 THEN substr(player_name, 1, 255)
                      ELSE player_name END AS player_name,
                 player_id, season FROM player_raw) AS cut
  ) AS ranked WHERE rn = 1
),
game AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(game_date_est, '^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$')
         THEN CAST(try_strptime(replace(game_date_est, '/', '-'), '%d-%m-%Y') AS DATE) END
      AS game_date_est,
    game_id, home_team_id, visitor_team_id, CAST(season AS VARCHAR) AS season,
    points_home, points_away, home_team_wins
  FROM game_raw
),
plays AS (
  SELECT DISTINCT game_id, team_id,
    CASE WHEN length(game_city) > 255 THEN substr(game_city, 1, 255) ELSE game_city END AS game_city,
    player_id, free_throws_successful, free_throws_attempted, player_points
  FROM plays_raw WHERE player_id IN (SELECT player_id FROM player_raw)
)
"""
