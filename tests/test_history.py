"""Line versions, report refreshes and archive updates in order of arrival."""

from __future__ import annotations

import datetime as dt

import pytest

from hoopframe import jobs
from hoopframe.plans import history, incremental, loads
from hoopframe.plans.curated import CURATED_TABLES_SQL, curated_from
from hoopframe.session import new_run_dir
from hoopframe.sources.raw import RawTables
from hoopframe.sources.tableset import TableSet
from tests import fixture
from tests.conftest import data_dir, duck_views, normalise


@pytest.mark.parametrize("job, sql", [
    (jobs.player_line_history, history.PLAYER_LINE_HISTORY_SQL),
    (jobs.box_scores_as_of, history.BOX_SCORES_AS_OF_SQL),
    (jobs.refresh_reports_after_corrections, incremental.REFRESH_REPORTS_SQL),
    (jobs.daily_archive_update, history.DAILY_ARCHIVE_UPDATE_SQL)])
def test_jobs_match_their_reference_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    expected = duck_views(folder).execute(CURATED_TABLES_SQL + sql).fetchall()
    got = normalise(job(spark, folder).collect())
    assert got and got == normalise(expected)


def test_versions_of_a_corrected_line(spark, tmp_path):
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"))
    rows = jobs.player_line_history(spark, folder).where("game_id = 100 AND player_id = 10").collect()
    days = [fixture.T0 + dt.timedelta(days=n) for n in range(4)]
    assert sorted((r.version, r.player_points, r.valid_from, r.valid_to) for r in rows) == [
        (1, 12, days[0], days[1]), (2, 11, days[1], days[2]), (3, 13, days[2], days[3]),
        (4, 14, days[3], None)]


def test_box_scores_at_and_around_the_instants_of_changes(spark, tmp_path):
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"))
    raw, c = RawTables(spark, folder), curated_from(spark, folder)
    versions = history.player_line_history(c.plays, raw.plays_raw, raw.plays_corrections).cache()
    stored = versions.where("game_id = 100").collect()
    times = sorted({v.valid_from for v in stored})
    asked = [None, *[t + dt.timedelta(seconds=s) for t in times for s in (-1, 0, 1)]]
    requests = spark.createDataFrame([(i, g, t) for i, t in enumerate(asked) for g in (100, 999)],
                                     "request_id bigint, game_id bigint, as_of timestamp_ntz")
    game = c.game.where("game_id = 100").first()
    rows = history.box_scores_as_of(requests, c.game, versions).collect()
    assert len(rows) == 2 * len(asked)
    for row in rows:
        now = row.as_of or dt.datetime(9999, 1, 1)
        valid = [v for v in stored if row.game_id == 100 and v.valid_from <= now
                 and (v.valid_to is None or v.valid_to > now)]
        points = [[v.player_points for v in valid if v.team_id == team and v.player_points is not None]
                  for team in (game.home_team_id, game.visitor_team_id)]
        assert (row.lines, row.home_points, row.visitor_points) == (
            len(valid), *[sum(p) if p else None for p in points])


def test_second_refresh_changes_nothing(spark, tmp_path):
    raw = RawTables(spark, fixture.write_fixture(spark, str(tmp_path / "fx")))
    store = loads.curated_store(spark, new_run_dir(spark, "test-refresh"))
    loads.load_all_curated(store, raw)
    first = incremental.refresh_free_throw_report(store, raw.plays_corrections).collect()
    assert [tuple(r) for r in first] == [("2018", "Ana", "changed", 4, 2, 4, 4)]
    assert incremental.refresh_free_throw_report(store, raw.plays_corrections).isEmpty()


def test_lines_wait_for_their_game_across_updates(spark, tmp_path):
    late = fixture.T0 + dt.timedelta(days=5)
    games = [(*g[:-1], late) if g[1] == 101 else g for g in fixture.GAME_RAW]
    raw = RawTables(spark, fixture.write_fixture(spark, str(tmp_path / "fx"), game_raw=games))
    store = TableSet(spark, new_run_dir(spark, "test-archive"), history.ARCHIVE_SCHEMAS)
    tables = raw.game_raw, raw.plays_raw, raw.player_raw, raw.team_wide
    history.update_archive(store, *tables, through=fixture.T0.date())
    assert (store.read("plays").count(), store.read("plays_waiting").count()) == (5, 3)
    for _ in range(2):
        days = history.update_archive(store, *tables).orderBy("arrival_date").collect()
        assert [tuple(d)[1:] for d in days] == [(4, 5, 3), (0, 0, 3), (1, 3, 0)]
        assert (store.read("plays").count(), store.read("plays_waiting").count()) == (8, 0)
