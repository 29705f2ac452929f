"""Alerts for incomplete games against a row-by-row rule, across a restart."""

from __future__ import annotations

import datetime as dt

from hoopframe.schemas import GAME_RAW, PLAYS_RAW
from hoopframe.session import new_run_dir
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming import alerts
from hoopframe.streaming.feeds import read_feed

T0 = dt.datetime(2020, 1, 1)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _result(game, hours, home=10, away=5):
    return ("01-01-2020", game, 1, 2, 2019, home, away, 1, _at(hours))


def _line(game, team, player, points, hours):
    return (game, team, "Northport", player, 0, 0, points, _at(hours))


# Made-up games; the comment says what becomes of each.
RESULTS = [
    _result(1, 0),              # complete: one line came before the result, one at the deadline
    _result(2, 0),              # 4 points short at home; its last line comes too late
    _result(2, 60),             # ... and its result is sent again after it was decided
    _result(3, 1),              # no line at all
    _result(4, 1, home=None),   # no score, no alert
    _result(5, 2),              # a repeated line counts once, a NULL one adds nothing
    _result(6, 99),             # deadline not reached
]
LINES = [
    _line(1, 1, 7, 10, -5), _line(1, 2, 8, 5, 48),
    _line(2, 1, 7, 6, 1), _line(2, 2, 8, 9, 1), _line(2, 1, 9, 4, 48.01),
    _line(5, 1, 7, 5, 3), _line(5, 1, 7, 5, 4), _line(5, 2, 8, None, 4), _line(5, 3, 9, 50, 4),
    _line(77, 1, 7, 5, 100),
]
EXPECTED = {(2, _at(48), 4, 0), (3, _at(49), 10, 5), (5, _at(50), 5, 5)}


def _run(spark, root, split_at):
    rows = alerts.arrivals(spark.createDataFrame(RESULTS, GAME_RAW), spark.createDataFrame(LINES, PLAYS_RAW))
    for part in (rows.where(rows.received_at <= split_at), rows.where(rows.received_at > split_at)):
        part.coalesce(1).write.mode("append").parquet(f"{root}/feed")
        store = TableSet(spark, f"{root}/out", alerts.ALERT_SCHEMAS)
        raised = alerts.stream_incomplete_game_alerts(
            read_feed(spark, f"{root}/feed", alerts.ARRIVALS), store, f"{root}/checkpoint")
    return store, raised


def test_alerts_do_not_depend_on_where_the_stream_stopped(spark):
    for hours in (3, 48, 61):
        store, raised = _run(spark, new_run_dir(spark, "test-alerts"), _at(hours))
        assert sorted(tuple(r) for r in raised.collect()) == sorted(EXPECTED)
        assert [r.game_id for r in store.read("open_games").collect()] == [6]
        assert [r.game_id for r in store.read("open_lines").collect()] == [77]
