"""Plan properties: built-in expressions only, pushdown to the scan, and
results independent of how the input is partitioned."""

from __future__ import annotations

import pytest

from hoopframe import jobs
from hoopframe.plans import loads, quality
from hoopframe.plans.curated import Curated
from hoopframe.session import new_run_dir
from hoopframe.sources.raw import RawTables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")

BUILT_IN_ONLY = ["team_points_by_city", "multi_team_players", "free_throw_accuracy",
                 "team_season_record", "league_standings", "player_season_totals",
                 "rolling_player_points", "scoring_streaks", "player_team_stints",
                 "line_reference_gaps", "parse_plays_extract", "heavy_hitter_cities",
                 "margin_percentiles_by_season", "box_score_reconciliation"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_no_python_in_plan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_lines_are_counted_before_their_ids_are_looked_up(spark):
    # As with parent tables too large to be sent to every task.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = jobs.foreign_key_orphans(spark, data_dir("sf0.001"))
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    below = [lines[i + 1] for i, line in enumerate(lines) if "Join LeftAnti" in line]
    assert len(below) == 3 and all("Aggregate" in line for line in below)


def test_repeats_are_looked_for_among_orphaned_lines_only(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    df = quality.line_reference_gaps(raw.plays_raw, raw.player_raw, raw.game_raw, raw.team_wide)
    assert df._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate")


def test_roster_sketches_are_not_all_held_at_once(spark):
    plan = _plan(jobs.approx_distinct_players_per_team_season(spark, data_dir("sf0.001")))
    sketches = [line for line in plan.splitlines() if "Aggregate" in line and "team_id" in line
                and "season" in line]
    # Only this aggregation sorts its rows once many groups are open.
    assert sketches and all("ObjectHashAggregate" in line for line in sketches[:2])


def test_a_full_load_finds_players_in_the_staged_table(spark, monkeypatch):
    given = []
    curate = loads.C.curate_plays
    monkeypatch.setattr(loads.C, "curate_plays", lambda lines, players: given.append(players) or curate(lines, players))
    store = loads.curated_store(spark, new_run_dir(spark, "test-plans"))
    loads.load_all_curated(store, RawTables(spark, data_dir("sf0.001")))
    assert all(store.root in path for path in given[0].inputFiles())
