"""A small hand-made box-score data set with the dirt the loads exist for.

All names, ids and scores are made up for the tests.  It has a renamed
player (10), namesakes (11, 12), a NULL season (13), a tie on season (14), a
player without lines (15), a game repeated with different date padding
(100), games without lines (103, 104), an exact repeated line, zero and NULL
attempts, and a line of an unknown player (99).
"""

from __future__ import annotations

import datetime as dt
import os

from hoopframe.schemas import RAW_SCHEMAS

T0 = dt.datetime(2019, 11, 10, 12, 0, 0)


def _team(league, team_id, nickname, city, arena):
    return (league, team_id, 1990, 2023, nickname[:3].upper(), nickname, 1980,
            city, arena, 0, None, None, None, None)


TEAM_WIDE = [
    _team("00", 1, "Owls", "Northport", "North Hall"),
    _team("00", 2, "Foxes", "Southport", "South Hall"),
    _team("07", 3, "Yaks", "Southport", "South Hall"),
]

PLAYER_RAW = [
    ("Ana Old", 10, 2018), ("Ana", 10, 2019), ("Bo", 11, 2019), ("Bo", 12, 2019),
    ("Cy", 13, 2019), ("Cy Null", 13, None), ("Di B", 14, 2019), ("Di A", 14, 2019),
    ("Ed", 15, 2019),
]

GAME_RAW = [
    ("05-11-2018", 100, 1, 2, 2018, 100, 90, 1, T0),
    ("5-11-2018", 100, 1, 2, 2018, 100, 90, 1, T0 + dt.timedelta(days=1)),
    ("06-11-2019", 101, 1, 3, 2019, 110, 120, 0, T0),
    ("07/11/2019", 102, 2, 1, 2019, 95, 99, 0, T0),
    ("08-11-2019", 103, 1, 2, 2019, 80, 70, 1, T0),
    ("09-11-2019", 104, 2, 3, 2019, None, None, 0, T0),
]

PLAYS_RAW = [
    (100, 1, "Northport", 10, 2, 4, 12, T0),
    (100, 1, "Northport", 10, 2, 4, 12, T0),
    (100, 1, "Northport", 11, 1, 2, 5, T0),
    (100, 2, "Southport", 12, 0, 0, 4, T0),
    (101, 3, "Southport", 10, 1, 3, 9, T0),
    (101, 1, "Northport", 11, 3, 4, 7, T0),
    (101, 1, "Northport", 13, 0, 0, 2, T0),
    (102, 2, "Southport", 12, 3, 4, 11, T0),
    (102, 2, "Southport", 14, None, None, None, T0),
    (102, 1, "Northport", 99, 5, 5, 20, T0),
]

PLAYS_CORRECTIONS = [
    (1, 100, 1, 10, 3, 4, 13, T0 + dt.timedelta(days=2)),
    (2, 100, 1, 10, 4, 4, 14, T0 + dt.timedelta(days=3)),
    (3, 100, 1, 10, 1, 4, 11, T0 + dt.timedelta(days=1)),
    (4, 101, 1, 13, None, None, None, T0 + dt.timedelta(days=2)),
    (5, 999, 1, 10, 1, 1, 1, T0 + dt.timedelta(days=2)),
]

EXTRACT_LINES = [("team_extract.csv", 1, "league_id;team_id;nickname;city;arena")]

TABLES = {
    "team_wide": TEAM_WIDE, "player_raw": PLAYER_RAW, "game_raw": GAME_RAW,
    "plays_raw": PLAYS_RAW, "plays_corrections": PLAYS_CORRECTIONS,
    "extract_lines": EXTRACT_LINES,
}


def write_fixture(spark, folder: str, **overrides) -> str:
    """Write the fixture (with any table replaced or extended) as Parquet
    files named like the raw tables, and return the folder."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in TABLES.items():
        rows = overrides.get(name, rows)
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
