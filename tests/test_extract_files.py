"""Loads from delimited files: exact line numbers, and every line accounted for."""

from __future__ import annotations

import csv
import os
import re

import duckdb
import pytest

from hoopframe import jobs
from hoopframe.operators.integrity import IntegrityError
from hoopframe.plans import loads
from hoopframe.session import new_run_dir
from tests.conftest import data_dir

TEAM = ["league_id;team_id;nickname;city;arena", '00;1;Owls;Northport;"Hall; West"']
PLAYER = ["player_name;player_id;season", "Ann;10;2018", '"Ann ""Ace"" Lee";10;2019', "Bo;11;x"]
GAME = ["game_date_est;game_id;home_team_id;visitor_team_id;season;points_home;points_away;"
        "home_team_wins", "05-11-2018;100;1;1;2018;90;80;1", "5/11/2018;100;1;1;2018;90;80;1"]
PLAYS = ["game_id;team_id;game_city;player_id;free_throws_successful;free_throws_attempted;"
         "player_points", "100;1;Northport;10;1;2;7\r", "100;1;Northport;10;1;2;7",
         "100;1;Northport;99;1;2;7", "100;1;Northport;;1;2;7", "100;1", ""]


def _rows(spark, **files):
    rows = [(f"{kind}_extract_1", number, line) for kind, lines in files.items()
            for number, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_what_became_of_the_lines(spark):
    store = loads.curated_store(spark, new_run_dir(spark, "test-extracts"))
    got = loads.load_from_extracts(store, _rows(spark, team=TEAM, player=PLAYER, game=GAME,
                                                plays=PLAYS), f"{store.root}/staging")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("game", 2, 0, 0, 1), ("player", 3, 1, 0, 1), ("plays", 6, 2, 2, 1), ("team", 1, 0, 0, 1)]
    assert store.read("player").first().player_name == 'Ann "Ace" Lee'
    assert store.read("team").first().arena == "Hall; West"
    rejected = spark.read.parquet(f"{store.root}/staging/rejected_lines").collect()
    assert sorted((r.file_name, r.line_no) for r in rejected) == [
        ("player_extract_1", 4), ("plays_extract_1", 6), ("plays_extract_1", 7)]


def test_a_failed_check_publishes_nothing(spark):
    store = loads.curated_store(spark, new_run_dir(spark, "test-extracts"))
    with pytest.raises(IntegrityError):
        loads.load_from_extracts(store, _rows(
            spark, team=TEAM, player=PLAYER, game=GAME,
            plays=PLAYS + ["100;1;Northport;10;1;2;8"]), f"{store.root}/staging")
    assert store.manifest() == {}


def test_archive_against_the_csv_module(spark):
    """Count and clean the archive's lines with Python's own reader."""
    folder = data_dir("sf0.01")
    lines = duckdb.sql(f"SELECT * FROM '{os.path.join(folder, 'archive_lines.parquet')}'").fetchall()
    integers = {"team": (0, 1), "player": (1, 2), "game": (1, 2, 3, 4, 5, 6, 7), "plays": (0, 1, 3, 4, 5, 6)}
    width = {"team": 5, "player": 3, "game": 8, "plays": 7}
    total, good = dict.fromkeys(width, 0), {kind: [] for kind in width}
    for name, number, line in lines:
        if number == 1:
            continue
        kind = name.split("_")[0]
        total[kind] += 1
        fields = next(csv.reader([line.removesuffix("\r")], delimiter=";"), [])
        if len(fields) == width[kind] and all(re.fullmatch(" *[0-9]* *", fields[i]) for i in integers[kind]):
            good[kind].append(tuple(int(f) if i in integers[kind] and f.strip() else f.strip() if
                                    i in integers[kind] else f for i, f in enumerate(fields)))
    players = {row[1] for row in good["player"]}
    known = [row for row in good["plays"] if row[3] in players]
    rows = {"team": len(good["team"]), "player": len(players),
            "game": len({row[1] for row in good["game"]}), "plays": len(set(known))}
    expected = {(kind, total[kind], total[kind] - len(good[kind]),
                 len(good[kind]) - len(known) if kind == "plays" else 0, rows[kind]) for kind in width}
    assert {tuple(r) for r in jobs.load_from_extract_files(spark, folder).collect()} == expected
