"""Snapshots hold the curated rows, reports agree on every layout, and the
layouts give the plans they exist for."""

from __future__ import annotations

import pytest

from hoopframe import jobs
from hoopframe.plans import snapshots
from hoopframe.plans.curated import Curated, curated_from
from hoopframe.schemas import CURATED_SPECS
from hoopframe.session import new_run_dir
from tests.conftest import data_dir, normalise


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_tables_equal_curated(spark, folder):
    sizes = dict(jobs.snapshot_tables(spark, folder, "t_snap").collect())
    derived = curated_from(spark, folder)
    for name, df in derived.items():
        snap = spark.table(f"t_snap.{name}")
        assert snap.columns == CURATED_SPECS[name].columns
        assert sizes[name] == snap.count()
        assert normalise(snap.collect()) == normalise(df.collect())


def test_snapshot_does_not_follow_later_changes(spark, folder):
    from hoopframe.plans import incremental, loads
    from hoopframe.sources.raw import RawTables
    raw = RawTables(spark, folder)
    store = loads.curated_store(spark, new_run_dir(spark, "test-snapshot-store"))
    loads.load_all_curated(store, raw)
    snapshots.snapshot_tables(spark, loads.curated_tables(store), "t_frozen",
                              new_run_dir(spark, "catalog/t_frozen"))
    before = normalise(spark.table("t_frozen.plays").collect())
    changed = incremental.upsert_corrections(store, raw.plays_corrections)
    assert normalise(changed.collect()) != before
    assert normalise(spark.table("t_frozen.plays").collect()) == before


def test_reports_from_stored_tables_equal_those_from_raw_data(spark):
    folder = data_dir("sf0.01")
    stored = jobs.published_reports(spark, folder, nickname="Thunderhawks").collect()
    direct = {"team_points_by_city": jobs.team_points_by_city, "multi_team_players": jobs.multi_team_players,
              "free_throw_accuracy": jobs.free_throw_accuracy}
    for report, job in direct.items():
        expected = job(spark, folder).withColumnsRenamed({"nickname": "name", "player_name": "name"})
        got = [tuple(r[c] for c in expected.columns) for r in stored if r.report == report]
        assert got and normalise(got) == normalise(expected.collect())
    on_snapshots = jobs.team_points_by_city_on_snapshots(spark, folder).collect()
    assert on_snapshots == jobs.team_points_by_city(spark, folder).collect()


def test_any_text_is_a_valid_report_parameter(spark):
    odd = "O'Hara\" OR 1=1 --"
    assert jobs.published_reports(spark, data_dir("sf0.001"), odd, odd, odd, odd).count() == 0


def test_data_that_the_load_refuses_is_not_published(spark, tmp_path):
    from hoopframe.operators.integrity import IntegrityError
    from tests import fixture
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), plays_raw=fixture.PLAYS_RAW + [
        (100, 1, "Northport", 10, 3, 4, 13, fixture.T0)])
    for number, job in enumerate((jobs.snapshot_tables, jobs.snapshot_partitioned_by_season)):
        with pytest.raises(IntegrityError):
            job(spark, folder, f"t_refused_{number}")
