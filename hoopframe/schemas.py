"""Table specifications: column types, keys, references and text limits.

Every schema is fixed here and nothing is inferred from the data.  Text
columns of the curated tables hold at most ``TEXT_LIMIT`` characters, the
width of the original ``VARCHAR(255)`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TEXT_LIMIT = 255

# Raw inputs as received.
TEAM_WIDE = T.StructType([
    T.StructField("league_id", T.StringType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("min_year", T.IntegerType()),
    T.StructField("max_year", T.IntegerType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("yearfounded", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("arena", T.StringType()),
    T.StructField("arenacapacity", T.IntegerType()),
    T.StructField("owner", T.StringType()),
    T.StructField("generalmanager", T.StringType()),
    T.StructField("headcoach", T.StringType()),
    T.StructField("dleagueaffiliation", T.StringType()),
])

PLAYER_RAW = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
])

GAME_RAW = T.StructType([
    T.StructField("game_date_est", T.StringType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("visitor_team_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("points_home", T.IntegerType()),
    T.StructField("points_away", T.IntegerType()),
    T.StructField("home_team_wins", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PLAYS_RAW = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("game_city", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("free_throws_successful", T.IntegerType()),
    T.StructField("free_throws_attempted", T.IntegerType()),
    T.StructField("player_points", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PLAYS_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("free_throws_successful", T.IntegerType()),
    T.StructField("free_throws_attempted", T.IntegerType()),
    T.StructField("player_points", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

EXTRACT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("as_of", T.TimestampNTZType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "team_wide": TEAM_WIDE,
    "player_raw": PLAYER_RAW,
    "game_raw": GAME_RAW,
    "plays_raw": PLAYS_RAW,
    "plays_corrections": PLAYS_CORRECTIONS,
    "extract_lines": EXTRACT_LINES,
    "archive_lines": EXTRACT_LINES,
    "score_requests": SCORE_REQUESTS,
}

# Curated, keyed tables.
TEAM = T.StructType([
    T.StructField("league_id", T.IntegerType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("arena", T.StringType()),
])

PLAYER = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
])

GAME = T.StructType([
    T.StructField("game_date_est", T.DateType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("visitor_team_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("points_home", T.IntegerType()),
    T.StructField("points_away", T.IntegerType()),
    T.StructField("home_team_wins", T.IntegerType()),
])

PLAYS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("game_city", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("free_throws_successful", T.IntegerType()),
    T.StructField("free_throws_attempted", T.IntegerType()),
    T.StructField("player_points", T.IntegerType()),
])

FREE_THROW_REPORT = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("attempted", T.LongType()),
    T.StructField("made", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])


@dataclass(frozen=True)
class TableSpec:
    """Schema plus the constraints a write must satisfy."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    # column -> (parent table, parent column)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    text_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TEAM_SPEC = TableSpec("team", TEAM, ("team_id",),
                      text_columns=("nickname", "city", "arena"))
PLAYER_SPEC = TableSpec("player", PLAYER, ("player_id",),
                        text_columns=("player_name",))
GAME_SPEC = TableSpec("game", GAME, ("game_id",))
PLAYS_SPEC = TableSpec(
    "plays", PLAYS, ("game_id", "team_id", "player_id"),
    foreign_keys={"game_id": ("game", "game_id"),
                  "team_id": ("team", "team_id"),
                  "player_id": ("player", "player_id")},
    text_columns=("game_city",))

CURATED_SPECS: dict[str, TableSpec] = {
    spec.name: spec for spec in (PLAYER_SPEC, TEAM_SPEC, GAME_SPEC, PLAYS_SPEC)
}

# Load order: lines reference the other three tables.
LOAD_ORDER = ("player", "team", "game", "plays")
