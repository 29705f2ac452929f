"""Corrections, player batches and arrival-ordered appends end where the
full load (plus corrections) ends."""

from __future__ import annotations

import datetime as dt

import pytest

from hoopframe.operators.integrity import IntegrityError
from hoopframe.plans import incremental, loads
from hoopframe.plans.curated import CURATED_TABLES_SQL
from hoopframe.session import new_run_dir
from hoopframe.sources.raw import RawTables
from tests import fixture
from tests.conftest import data_dir, duck_views, normalise


def _store(spark):
    return loads.curated_store(spark, new_run_dir(spark, "test-incremental"))


def test_corrections_on_fixture(spark, tmp_path):
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"))
    raw = RawTables(spark, folder)
    store = _store(spark)
    loads.load_all_curated(store, raw)
    out = {tuple(r[k] for k in ("game_id", "team_id", "player_id")): r
           for r in incremental.upsert_corrections(store, raw.plays_corrections).collect()}
    assert (out[(100, 1, 10)].free_throws_successful, out[(100, 1, 10)].player_points) == (4, 14)
    assert out[(101, 1, 13)].player_points is None
    assert out[(101, 1, 11)].player_points == 7
    assert len(out) == 8
    quarantined = store.read("corrections_rejected").collect()
    assert [r.correction_id for r in quarantined] == [5]


def test_corrections_rerun_is_stable(spark):
    folder = data_dir("sf0.01")
    raw = RawTables(spark, folder)
    store = _store(spark)
    loads.load_all_curated(store, raw)
    first = normalise(incremental.upsert_corrections(store, raw.plays_corrections).collect())
    second = normalise(incremental.upsert_corrections(store, raw.plays_corrections).collect())
    assert first == second


def test_player_batches_equal_full_load(spark):
    folder = data_dir("sf0.01")
    raw = RawTables(spark, folder)
    expected = normalise(duck_views(folder).execute(
        CURATED_TABLES_SQL + incremental.PLAYER_INCREMENTAL_MERGE_SQL).fetchall())
    for seed, order in ((1, 1), (2, -1)):
        store = _store(spark)
        batches = raw.player_raw.randomSplit([0.2, 0.5, 0.3], seed=seed)
        for batch in batches[::order]:
            result = incremental.merge_player_batch(store, batch)
        assert normalise(result.collect()) == expected


def test_arrival_batches_equal_full_load(spark):
    folder = data_dir("sf0.01")
    raw = RawTables(spark, folder)
    expected = normalise(duck_views(folder).execute(
        CURATED_TABLES_SQL + incremental.PLAYS_INCREMENTAL_BY_ARRIVAL_SQL).fetchall())
    store = _store(spark)
    for through in (dt.date(2010, 1, 1), dt.date(2016, 6, 30), None):
        result = incremental.append_lines_by_arrival(
            store, raw.plays_raw, raw.player_raw, raw.game_raw, raw.team_wide,
            through=through)
    assert normalise(result.collect()) == expected
    again = incremental.append_lines_by_arrival(
        store, raw.plays_raw, raw.player_raw, raw.game_raw, raw.team_wide)
    assert normalise(again.collect()) == expected


def test_arrival_batch_stops_at_first_bad_day(spark, tmp_path):
    late = fixture.T0 + dt.timedelta(days=3)
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), plays_raw=fixture.PLAYS_RAW + [
        (100, 1, "Northport", 10, 3, 4, 13, late)])
    raw = RawTables(spark, folder)
    store = _store(spark)
    with pytest.raises(IntegrityError):
        incremental.append_lines_by_arrival(store, raw.plays_raw, raw.player_raw,
                                            raw.game_raw, raw.team_wide)
    assert store.read("plays").count() == 8


def test_arrival_batch_with_a_text_over_its_limit_stops(spark, tmp_path):
    late = fixture.T0 + dt.timedelta(days=3)
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), plays_raw=fixture.PLAYS_RAW + [
        (101, 2, "x" * 256, 10, 3, 4, 13, late)])
    raw = RawTables(spark, folder)
    store = _store(spark)
    with pytest.raises(IntegrityError):
        incremental.append_lines_by_arrival(store, raw.plays_raw, raw.player_raw,
                                            raw.game_raw, raw.team_wide)
    assert store.read("plays").count() == 8
