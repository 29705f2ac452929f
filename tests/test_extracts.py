"""Extract parsing against a line-by-line parse with Python's csv module,
and the team export against its written file."""

from __future__ import annotations

import csv
import glob
import os
import re

import pyarrow.parquet as pq
import pytest

from hoopframe import jobs
from hoopframe.plans.extracts import trim_team_export
from tests.conftest import data_dir

INTEGER = re.compile(r"^ *[0-9]+ *$")


def test_rejects_keep_the_raw_line(spark):
    folder = data_dir("sf0.01")
    rows = jobs.extract_line_rejects(spark, folder).collect()
    assert rows
    lines = {(r["file_name"], r["line_no"]): r["line"] for r in
             pq.read_table(os.path.join(folder, "extract_lines.parquet")).to_pylist()}
    for r in rows:
        assert lines[(r.file_name, r.line_no)] == r.line
        assert r.reason


def test_team_export_file(spark):
    folder = data_dir("sf0.01")
    lines = {r.team_id: r.line for r in jobs.trim_team_export(spark, folder).collect()}
    team = pq.read_table(os.path.join(folder, "team_wide.parquet")).to_pylist()
    assert set(lines) == {t["team_id"] for t in team}
    for t in team:
        fields = next(csv.reader([lines[t["team_id"]]], delimiter=";"))
        assert int(fields[0]) == int(t["league_id"])
        assert fields[1] == str(t["team_id"])
        assert fields[2:] == [("" if t[c] is None else t[c])
                              for c in ("nickname", "city", "arena")]


def test_team_export_writes_header_and_lines(spark, tmp_path):
    from hoopframe.sources.raw import RawTables

    folder = data_dir("sf0.01")
    out = str(tmp_path / "team_export")
    lines = trim_team_export(RawTables(spark, folder).team_wide, out)
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            content = fh.read().split("\n")
        if content and content[-1] == "":
            content.pop()
        assert content[0] == "league_id;team_id;nickname;city;arena"
        written.extend(content[1:])
    assert sorted(written) == sorted(r.line for r in lines.collect())


def test_exported_line_breaks_stay_inside_quotes(spark, tmp_path):
    teams = spark.createDataFrame([("00", 1, "Two\nLines", "City", None), ("01", 2, "Plain", None, "A;B")],
                                  "league_id string, team_id bigint, nickname string, city string, arena string")
    trim_team_export(teams.coalesce(1), str(tmp_path / "out"))
    (part,) = glob.glob(str(tmp_path / "out" / "part-*"))
    with open(part, encoding="utf-8", newline="") as file:
        assert file.read() == ('league_id;team_id;nickname;city;arena\n'
                               '0;1;"Two\nLines";City;\n1;2;Plain;;"A;B"\n')
