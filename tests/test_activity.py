"""Active players over ranges of days against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopframe import jobs
from hoopframe.plans import activity
from hoopframe.plans.curated import CURATED_TABLES_SQL, curated_from
from hoopframe.session import new_run_dir
from hoopframe.sources.tableset import TableSet
from tests.conftest import data_dir, duck_views


@pytest.mark.parametrize("days", [1, 7, 30])
def test_estimates_are_close_to_exact_counts(spark, days):
    folder = data_dir("sf0.01")
    active = {}
    for day, player in duck_views(folder).execute(CURATED_TABLES_SQL + """
            SELECT DISTINCT game_date_est, player_id FROM plays JOIN game USING (game_id)
            WHERE game_date_est IS NOT NULL AND player_points IS NOT NULL""").fetchall():
        active.setdefault(day, set()).add(player)
    rows = {r.active_date: r for r in jobs.active_players_by_day_range(spark, folder, days).collect()}
    first, last = min(active), max(active)
    assert sorted(rows) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day, row in rows.items():
        exact = len(set().union(*[active.get(day - dt.timedelta(days=i), set()) for i in range(days)]))
        assert row.players_on_day == pytest.approx(len(active.get(day, ())), rel=0.05)
        assert row.players_in_range == pytest.approx(exact, rel=0.05)


def test_new_days_leave_stored_summaries_alone(spark):
    c = curated_from(spark, data_dir("sf0.001"))
    store = TableSet(spark, new_run_dir(spark, "active-days"), activity.ACTIVE_DAYS_SCHEMAS)
    early = F.col("game_date_est") < "2015-01-01"
    activity.add_active_days(store, c.plays, c.game.where(early))
    stored = set(store.manifest()["active_days"][0])
    before = {r.active_date: r.players for r in store.read("active_days").collect()}
    activity.add_active_days(store, c.plays, c.game)
    after = {r.active_date: r.players for r in store.read("active_days").collect()}
    assert stored < set(store.manifest()["active_days"][0])
    assert before.items() < after.items()
