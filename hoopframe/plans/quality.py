"""Data-quality reports on the raw tables: conflicts that would fail a load,
orphaned references, over-long text, date parsing and repeat counts.

Each returns the offending rows as a DataFrame so that a load can
quarantine them; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.functions import parse_dmy
from hoopframe.operators.integrity import key_violations
from hoopframe.plans.curated import (
    PLAY_COLUMNS,
    convert_game_rows,
    curate_game,
    curate_plays,
    curate_team,
)
from hoopframe.schemas import TEXT_LIMIT


def _versions(distinct_rows: DataFrame, key: list[str]) -> DataFrame:
    return (distinct_rows.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def _flag_known(df: DataFrame, ids: DataFrame, key: str, id_col: str,
                flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` occurs among ``ids.id_col``."""
    known = ids.select(F.col(id_col).alias(key)).distinct() \
               .withColumn(flag, F.lit(True))
    return (df.join(known, key, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def game_key_conflicts(game_raw: DataFrame) -> DataFrame:
    """Game ids with two or more different rows once dates are parsed and
    arrival times ignored; empty means the game key check passes."""
    return _versions(convert_game_rows(game_raw).distinct(), ["game_id"])


def plays_key_conflicts(plays_raw: DataFrame, player_raw: DataFrame) -> DataFrame:
    """Line keys with two or more different rows, for known and unknown
    players, flagged by whether the player is known."""
    key = ["game_id", "team_id", "player_id"]
    conflicts = _versions(plays_raw.select(*PLAY_COLUMNS).distinct(), key)
    flagged = _flag_known(conflicts, player_raw, "player_id", "player_id",
                          "known_player")
    return flagged.select(*key, "versions", "known_player")


def line_reference_gaps(plays_raw: DataFrame, player_raw: DataFrame,
                        game_raw: DataFrame, team_wide: DataFrame) -> DataFrame:
    """Distinct raw lines with an unknown game, team or player: the
    quarantine of orphaned lines.

    Repeats are dropped last, among the few lines that are orphaned."""
    lines = plays_raw.select(*PLAY_COLUMNS)
    lines = _flag_known(lines, game_raw, "game_id", "game_id", "_game")
    lines = _flag_known(lines, team_wide, "team_id", "team_id", "_team")
    lines = _flag_known(lines, player_raw, "player_id", "player_id", "_player")
    return (lines.where(~F.col("_game") | ~F.col("_team") | ~F.col("_player"))
            .select(*PLAY_COLUMNS,
                    (~F.col("_game")).alias("missing_game"),
                    (~F.col("_team")).alias("missing_team"),
                    (~F.col("_player")).alias("missing_player"))
            .distinct())


def games_with_unknown_teams(game_raw: DataFrame, team_wide: DataFrame) -> DataFrame:
    """Games naming a home or visiting team id absent from the team file."""
    games = game_raw.select("game_id", "home_team_id", "visitor_team_id").distinct()
    games = _flag_known(games, team_wide, "home_team_id", "team_id", "home_known")
    games = _flag_known(games, team_wide, "visitor_team_id", "team_id",
                        "visitor_known")
    return (games.where(~F.col("home_known") | ~F.col("visitor_known"))
            .select("game_id", "home_team_id", "visitor_team_id",
                    "home_known", "visitor_known"))


# The text columns each raw table loads into a curated table.
LOADED_TEXT_COLUMNS = {
    "team_wide": ("nickname", "city", "arena"),
    "player_raw": ("player_name",),
    "game_raw": ("game_date_est",),
    "plays_raw": ("game_city",),
}


def long_text_values(tables: Mapping[str, DataFrame],
                     limit: int = TEXT_LIMIT) -> DataFrame:
    """Distinct text values longer than ``limit`` characters, with their
    length less trailing blanks and whether the limit rejects them."""
    out = None
    for table, columns in LOADED_TEXT_COLUMNS.items():
        for column in columns:
            part = (tables[table]
                    .select(F.col(column).alias("value"))
                    .where(F.length("value") > limit)
                    .distinct()
                    .select(F.lit(table).alias("table_name"),
                            F.lit(column).alias("column_name"), "value"))
            out = part if out is None else out.unionByName(part)
    trimmed = F.length(F.rtrim(F.col("value")))
    return out.select("table_name", "column_name", "value",
                      F.length("value").alias("length"),
                      trimmed.alias("trimmed_length"),
                      (trimmed > limit).alias("rejected"))


def parse_game_dates(game_raw: DataFrame) -> DataFrame:
    """Each distinct raw date text with the date it denotes, or invalid."""
    texts = (game_raw.select(F.col("game_date_est").alias("raw_text"))
             .where(F.col("raw_text").isNotNull()).distinct())
    return (texts.withColumn("game_date", parse_dmy("raw_text"))
                 .withColumn("valid", F.col("game_date").isNotNull()))


COUNTED_TABLES = ("team_wide", "player_raw", "game_raw", "plays_raw", "plays_corrections",
                  "extract_lines")


def raw_repeat_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows (NULL equal to NULL) of each raw table."""
    out = None
    for name, df in tables.items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        part = rows.crossJoin(distinct).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) over the raw tables.
_GAME_ROWS_SQL = """
WITH conv AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(game_date_est, '^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$')
         THEN CAST(try_strptime(replace(game_date_est, '/', '-'), '%d-%m-%Y') AS DATE) END AS d,
    game_id, home_team_id, visitor_team_id, season, points_home, points_away, home_team_wins
  FROM game_raw
)
"""

GAME_KEY_CONFLICTS_SQL = _GAME_ROWS_SQL + """
SELECT game_id, COUNT(*) AS versions FROM conv GROUP BY game_id HAVING COUNT(*) > 1
"""

PLAYS_KEY_CONFLICTS_SQL = """
WITH lines AS (
  SELECT DISTINCT game_id, team_id, game_city, player_id, free_throws_successful,
         free_throws_attempted, player_points FROM plays_raw
)
SELECT game_id, team_id, player_id, COUNT(*) AS versions,
       player_id IN (SELECT player_id FROM player_raw) AS known_player
FROM lines GROUP BY game_id, team_id, player_id HAVING COUNT(*) > 1
"""

LINE_REFERENCE_GAPS_SQL = """
WITH lines AS (
  SELECT DISTINCT game_id, team_id, game_city, player_id, free_throws_successful,
         free_throws_attempted, player_points FROM plays_raw
), flagged AS (
  SELECT *, game_id NOT IN (SELECT game_id FROM game_raw) AS missing_game,
            team_id NOT IN (SELECT team_id FROM team_wide) AS missing_team,
            player_id NOT IN (SELECT player_id FROM player_raw) AS missing_player
  FROM lines
)
SELECT * FROM flagged WHERE missing_game OR missing_team OR missing_player
"""

GAMES_WITH_UNKNOWN_TEAMS_SQL = """
WITH g AS (SELECT DISTINCT game_id, home_team_id, visitor_team_id FROM game_raw),
f AS (
  SELECT *, home_team_id IN (SELECT team_id FROM team_wide) AS home_known,
            visitor_team_id IN (SELECT team_id FROM team_wide) AS visitor_known
  FROM g
)
SELECT * FROM f WHERE NOT home_known OR NOT visitor_known
"""

LONG_TEXT_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'team_wide' AS table_name, 'nickname' AS column_name, nickname AS value FROM team_wide
  UNION SELECT DISTINCT 'team_wide', 'city', city FROM team_wide
  UNION SELECT DISTINCT 'team_wide', 'arena', arena FROM team_wide
  UNION SELECT DISTINCT 'player_raw', 'player_name', player_name FROM player_raw
  UNION SELECT DISTINCT 'game_raw', 'game_date_est', game_date_est FROM game_raw
  UNION SELECT DISTINCT 'plays_raw', 'game_city', game_city FROM plays_raw
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length,
       CAST(length(rtrim(value, ' ')) AS INTEGER) AS trimmed_length,
       length(rtrim(value, ' ')) > 255 AS rejected
FROM v WHERE length(value) > 255
"""

PARSE_GAME_DATES_SQL = """
SELECT raw_text,
  CASE WHEN regexp_matches(raw_text, '^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$')
       THEN CAST(try_strptime(replace(raw_text, '/', '-'), '%d-%m-%Y') AS DATE) END AS game_date,
  CASE WHEN regexp_matches(raw_text, '^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$')
       THEN try_strptime(replace(raw_text, '/', '-'), '%d-%m-%Y') IS NOT NULL ELSE false END AS valid
FROM (SELECT DISTINCT game_date_est AS raw_text FROM game_raw WHERE game_date_est IS NOT NULL) AS t
"""

RAW_REPEAT_COUNTS_SQL = """
SELECT 'team_wide' AS table_name, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM team_wide)) AS distinct_rows FROM team_wide
UNION ALL SELECT 'player_raw', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM player_raw)) FROM player_raw
UNION ALL SELECT 'game_raw', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_raw)) FROM game_raw
UNION ALL SELECT 'plays_raw', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plays_raw)) FROM plays_raw
UNION ALL SELECT 'plays_corrections', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plays_corrections)) FROM plays_corrections
UNION ALL SELECT 'extract_lines', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM extract_lines)) FROM extract_lines
"""


def primary_key_violations(player_raw: DataFrame, team_wide: DataFrame,
                           game_raw: DataFrame, plays_raw: DataFrame) -> DataFrame:
    """Keys that would break a table's primary key when loaded: a NULL part
    or several rows.  One row per (table_name, key): the key parts joined
    with '|', and rows."""
    tables = {
        "player": (player_raw.select("player_id"), ["player_id"]),
        "team": (curate_team(team_wide), ["team_id"]),
        "game": (curate_game(game_raw), ["game_id"]),
        "plays": (curate_plays(plays_raw, player_raw), ["game_id", "team_id", "player_id"]),
    }
    out = None
    for name, (df, key) in tables.items():
        if name == "player":
            part = (df.where(F.col("player_id").isNull())
                    .agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")
                    .select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("key"),
                            "rows"))
        else:
            part = key_violations(df, key).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key"),
                "rows")
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_orphans(plays_raw: DataFrame, player_raw: DataFrame,
                        game_raw: DataFrame, team_wide: DataFrame) -> DataFrame:
    """Ids named by raw lines but absent from their parent table: one row per
    (column_name, missing_id) with the number of raw lines naming it.

    Lines are counted per id before ids are looked up, so a join never holds the
    many lines of a busy team or player."""
    refs = {"game_id": game_raw, "team_id": team_wide, "player_id": player_raw}
    out = None
    for column, parent in refs.items():
        missing = (plays_raw.select(column).where(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
                   .join(parent.select(column), column, "left_anti")
                   .select(F.lit(column).alias("column_name"),
                           F.col(column).alias("missing_id"), "lines"))
        out = missing if out is None else out.unionByName(missing)
    return out


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'team' AS table_name, CAST(team_id AS VARCHAR) AS key, COUNT(*) AS rows FROM team
GROUP BY team_id HAVING COUNT(*) > 1 OR team_id IS NULL
UNION ALL
SELECT 'game', CAST(game_id AS VARCHAR), COUNT(*) FROM game
GROUP BY game_id HAVING COUNT(*) > 1 OR game_id IS NULL
UNION ALL
SELECT 'plays', concat_ws('|', game_id, team_id, player_id), COUNT(*) FROM plays
GROUP BY game_id, team_id, player_id
HAVING COUNT(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
UNION ALL
SELECT 'player', NULL, COUNT(*) FROM player_raw WHERE player_id IS NULL HAVING COUNT(*) > 0
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'game_id' AS column_name, game_id AS missing_id, COUNT(*) AS lines FROM plays_raw
WHERE game_id NOT IN (SELECT game_id FROM game_raw) GROUP BY game_id
UNION ALL
SELECT 'team_id', team_id, COUNT(*) FROM plays_raw
WHERE team_id NOT IN (SELECT team_id FROM team_wide) GROUP BY team_id
UNION ALL
SELECT 'player_id', player_id, COUNT(*) FROM plays_raw
WHERE player_id NOT IN (SELECT player_id FROM player_raw) GROUP BY player_id
"""
