"""Loads: golden results on the fixture, rejected loads leave the published
tables unchanged, and full loads match the curated definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from hoopframe.operators.integrity import IntegrityError
from hoopframe.plans import loads
from hoopframe.plans.curated import curated_from
from hoopframe.session import new_run_dir
from hoopframe.sources.raw import RawTables
from tests import fixture
from tests.conftest import data_dir, duck_views, normalise
from hoopframe.plans.curated import CURATED_TABLES_SQL


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return fixture.write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def _store(spark):
    return loads.curated_store(spark, new_run_dir(spark, "test-curated"))


def test_load_all_on_fixture(spark, fixture_dir):
    store = _store(spark)
    sizes = dict(loads.load_all_curated(store, RawTables(spark, fixture_dir)).collect())
    assert sizes == {"player": 6, "team": 3, "game": 5, "plays": 8}
    players = {r.player_id: (r.player_name, r.season)
               for r in store.read("player").collect()}
    assert players[10] == ("Ana", 2019)
    assert players[13] == ("Cy Null", None)
    assert players[14] == ("Di A", 2019)
    team = {r.team_id: r.league_id for r in store.read("team").collect()}
    assert team == {1: 0, 2: 0, 3: 7}
    game = {r.game_id: r for r in store.read("game").collect()}
    assert game[100].game_date_est == dt.date(2018, 11, 5)
    assert game[102].game_date_est == dt.date(2019, 11, 7)
    assert game[100].season == "2018"


LONG_NAME = "N" * 256

FAILURES = {
    "repeated team": {"team_wide": fixture.TEAM_WIDE + [fixture.TEAM_WIDE[0]]},
    "NULL player id": {"player_raw": fixture.PLAYER_RAW + [("Flo", None, 2019)]},
    "long name": {"player_raw": fixture.PLAYER_RAW + [(LONG_NAME, 16, 2019)]},
    "game key": {"game_raw": fixture.GAME_RAW + [
        ("05-11-2018", 100, 1, 2, 2018, 101, 90, 1, fixture.T0)]},
    "impossible date": {"game_raw": fixture.GAME_RAW + [
        ("31-02-2019", 105, 1, 2, 2019, 80, 70, 1, fixture.T0)]},
    "plays key": {"plays_raw": fixture.PLAYS_RAW + [
        (100, 1, "Northport", 10, 3, 4, 13, fixture.T0)]},
    "unknown game": {"plays_raw": fixture.PLAYS_RAW + [
        (999, 1, "Northport", 10, 1, 2, 3, fixture.T0)]},
    "unknown team": {"plays_raw": fixture.PLAYS_RAW + [
        (100, 9, "Northport", 10, 1, 2, 3, fixture.T0)]},
}


@pytest.mark.parametrize("case", sorted(FAILURES))
def test_rejected_load_changes_nothing(spark, tmp_path, fixture_dir, case):
    store = _store(spark)
    loads.load_all_curated(store, RawTables(spark, fixture_dir))
    before = store.manifest()
    bad = fixture.write_fixture(spark, str(tmp_path / "bad"), **FAILURES[case])
    with pytest.raises(IntegrityError):
        loads.load_all_curated(store, RawTables(spark, bad))
    assert store.manifest() == before


def test_accepted_oddities(spark, tmp_path):
    """A game with an unknown home team loads, and a line of an unknown
    player in an unknown game is dropped before the checks."""
    folder = fixture.write_fixture(
        spark, str(tmp_path / "ok"),
        game_raw=fixture.GAME_RAW + [("10-11-2019", 105, 42, 2, 2019, 80, 70, 1, fixture.T0)],
        plays_raw=fixture.PLAYS_RAW + [(999, 1, "Northport", 98, 1, 2, 3, fixture.T0)])
    sizes = dict(loads.load_all_curated(_store(spark), RawTables(spark, folder)).collect())
    assert sizes["game"] == 6 and sizes["plays"] == 8


def test_single_table_loads(spark, fixture_dir, tmp_path):
    store = _store(spark)
    raw = RawTables(spark, fixture_dir)
    assert loads.load_team(store, raw).count() == 3
    assert loads.load_player(store, raw).count() == 6
    assert loads.load_game(store, raw).count() == 5
    assert loads.load_plays(store, raw).count() == 8
    bad = RawTables(spark, fixture.write_fixture(
        spark, str(tmp_path / "bad"), team_wide=fixture.TEAM_WIDE + [fixture.TEAM_WIDE[1]]))
    with pytest.raises(IntegrityError):
        loads.load_team(store, bad)
    assert store.read("team").count() == 3


def test_odd_tables_are_rejected(spark):
    store = _store(spark)
    with pytest.raises(IntegrityError):
        loads.load_all_curated(store, RawTables(spark, data_dir("odd")))
    assert store.manifest() == {}


def test_full_load_matches_definitions(spark):
    folder = data_dir("sf0.01")
    store = _store(spark)
    sizes = dict(loads.load_all_curated(store, RawTables(spark, folder)).collect())
    con = duck_views(folder)
    reference = {"player": loads.LOAD_PLAYER_SQL, "team": loads.LOAD_TEAM_SQL,
                 "game": loads.LOAD_GAME_SQL, "plays": loads.LOAD_PLAYS_SQL}
    for name, sql in reference.items():
        expected = con.execute(CURATED_TABLES_SQL + sql).fetchall()
        assert sizes[name] == len(expected)
        assert normalise(store.read(name).collect()) == normalise(expected)
    derived = curated_from(spark, folder)
    assert derived.plays.count() == sizes["plays"]
