"""Running totals count each line once and keep to the cutoff for late ones."""

from __future__ import annotations

import datetime as dt

from hoopframe.schemas import PLAYS_RAW
from hoopframe.session import new_run_dir
from hoopframe.streaming import aggregates
from hoopframe.streaming.feeds import read_feed


def _lines(spark, *rows):
    # Made-up lines: game, player, points, day of January 2020, hour.
    return spark.createDataFrame([(g, 1, None, p, 0, 0, points, dt.datetime(2020, 1, day, hour))
                                  for g, p, points, day, hour in rows], PLAYS_RAW)


def test_earlier_lines_of_other_games_stay_in_place(spark, monkeypatch):
    kept = []
    split = aggregates.split_by_possible_match
    monkeypatch.setattr(aggregates, "split_by_possible_match",
                        lambda *given: kept.append(split(*given)) or kept[-1])
    store = aggregates.totals_store(spark, new_run_dir(spark, "test-totals"), aggregates.BOX_SCHEMA)
    seen = store.stage("seen", _lines(spark, *[(game, 7, 5, 1, 0) for game in range(300)]))
    store.commit({"seen": [seen]})
    batch = _lines(spark, (3, 7, 5, 2, 0), (3, 8, 5, 3, 0), (3, 8, 5, 2, 0), (3, 9, 5, 2, 0))
    player = spark.createDataFrame([(7,), (8,)], "player_id bigint")
    new = aggregates._not_seen(store, batch, aggregates.PLAY_COLUMNS, player).collect()
    assert [(r.player_id, r.received_at.day) for r in new] == [(8, 2)]
    assert kept[0][0].count() < 5


def test_only_games_with_late_lines_are_looked_at_again(spark, monkeypatch):
    kept = []
    split = aggregates.split_by_possible_match
    monkeypatch.setattr(aggregates, "split_by_possible_match",
                        lambda *given: kept.append(split(*given)) or kept[-1])
    root = new_run_dir(spark, "test-totals")
    store = aggregates.totals_store(spark, f"{root}/out", aggregates.DATE_SCHEMA)
    # Seven days after 1 January: the last hour of the 8th is in time, midnight is not.
    _lines(spark, (1, 7, 5, 8, 23), (1, 8, 6, 9, 0), *[(game, 7, 1, 2, 0) for game in range(2, 300)]
           ).write.parquet(f"{root}/feed")
    games = spark.sql("SELECT id AS game_id, DATE'2020-01-01' AS game_date_est FROM range(300)")
    player = spark.createDataFrame([(7,), (8,)], "player_id bigint")
    totals = aggregates.stream_points_by_game_date(
        read_feed(spark, f"{root}/feed", PLAYS_RAW, 100), player, games, store, f"{root}/checkpoint")
    assert [(r.lines, r.points) for r in totals.collect()] == [(299, 303)]
    assert [r.player_points for r in store.read("too_late").collect()] == [6]
    assert kept[-1][0].count() < 5
