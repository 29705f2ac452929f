"""Streams survive a stop and restart, and a replayed micro-batch lands once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hoopframe.plans import curated, loads
from hoopframe.schemas import GAME_RAW, PLAYS_RAW
from hoopframe.session import new_run_dir
from hoopframe.sources.raw import RawTables
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming import ingest
from hoopframe.streaming.feeds import read_feed
from tests.conftest import data_dir, normalise


def _feed(df, folder, years):
    for year in years:
        (df.where(F.year("received_at") == year).coalesce(1)
           .write.mode("append").parquet(folder))


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("sf0.001"))


def test_ingest_restart_is_exactly_once(spark, raw):
    root = new_run_dir(spark, "test-stream")
    fixed = loads.curated_store(spark, f"{root}/curated")
    loads.load_all_curated(fixed, raw)
    c = loads.curated_tables(fixed)
    years = [r[0] for r in raw.plays_raw.select(F.year("received_at")).distinct()
             .orderBy(1).collect()]
    feed = f"{root}/feed"
    out = TableSet(spark, f"{root}/out", ingest.INGEST_SCHEMAS)
    _feed(raw.plays_raw, feed, years[: len(years) // 2])
    ingest.stream_plays_ingest(read_feed(spark, feed, PLAYS_RAW, 3), out,
                               c.player, c.game, c.team, f"{root}/checkpoint")
    _feed(raw.plays_raw, feed, years[len(years) // 2:])
    # A new process: a fresh handle on the same table set and checkpoint.
    out = TableSet(spark, f"{root}/out", ingest.INGEST_SCHEMAS)
    result = ingest.stream_plays_ingest(read_feed(spark, feed, PLAYS_RAW, 3), out,
                                        c.player, c.game, c.team, f"{root}/checkpoint")
    expected = curated.curate_plays(raw.plays_raw, raw.player_raw)
    assert normalise(result.collect()) == normalise(expected.collect())
    rejected = out.read("plays_rejected")
    assert rejected.where(F.col("reason") != "unknown player").count() == 0
    assert rejected.count() == raw.plays_raw.join(
        raw.player_raw.select("player_id"), "player_id", "left_anti").count()


def test_replayed_batch_is_skipped(spark, raw):
    root = new_run_dir(spark, "test-stream")
    store = TableSet(spark, f"{root}/out", ingest.GAME_SCHEMAS)
    store.commit({"game": [], "game_rejected": []}, note="empty tables")
    from hoopframe.streaming.feeds import once_per_batch
    handle = once_per_batch(store, "games", lambda b, i: ingest.ingest_games_batch(store, b))
    batch = raw.game_raw
    handle(batch, 0)
    handle(batch, 0)
    games = store.read("game")
    assert games.count() == games.select("game_id").distinct().count()
    assert normalise(games.collect()) == normalise(curated.curate_game(raw.game_raw).collect())


def test_game_stream_sets_conflicts_aside(spark, tmp_path):
    from tests import fixture
    later = fixture.T0 + dt.timedelta(days=400)
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), game_raw=fixture.GAME_RAW + [
        ("05-11-2018", 100, 1, 2, 2018, 101, 90, 1, later)])
    raw = RawTables(spark, folder)
    root = new_run_dir(spark, "test-stream")
    feed = os.path.join(root, "feed")
    _feed(raw.game_raw, feed, [2019, 2020])
    store = TableSet(spark, f"{root}/out", ingest.GAME_SCHEMAS)
    games = ingest.stream_game_results(read_feed(spark, feed, GAME_RAW), store,
                                       f"{root}/checkpoint")
    assert {r.game_id: r.points_home for r in games.collect()}[100] == 100
    assert [r.points_home for r in store.read("game_rejected").collect()] == [101]


def test_game_stream_sets_impossible_dates_aside(spark, raw):
    # A made-up result with a date that does not exist.
    row = ("31-02-2019", 1, 2, 3, 2018, 90, 80, 1, dt.datetime(2019, 3, 1))
    store = TableSet(spark, new_run_dir(spark, "test-stream"), ingest.GAME_SCHEMAS)
    store.commit({"game": [], "game_rejected": []})
    store.commit(ingest.ingest_games_batch(store, spark.createDataFrame([row], GAME_RAW)))
    assert store.read("game").count() == 0
    assert [r.reason for r in store.read("game_rejected").collect()] == ["impossible date"]


def test_corrections_stream_in_any_order_then_compaction(spark, raw):
    from hoopframe.plans.incremental import apply_corrections
    from hoopframe.schemas import CURATED_SPECS, PLAYS_CORRECTIONS
    root = new_run_dir(spark, "test-stream")
    schemas = {name: spec.schema for name, spec in CURATED_SPECS.items()}
    schemas.update(ingest.UPSERT_SCHEMAS)
    store = TableSet(spark, f"{root}/curated", schemas)
    loads.load_all_curated(store, raw)
    expected, unmatched = apply_corrections(store.read("plays"), raw.plays_corrections)
    feed = f"{root}/feed"
    # Newest arrivals first: the latest correction must still win.
    years = [r[0] for r in raw.plays_corrections.select(F.year("received_at")).distinct()
             .orderBy(F.desc(F.col("year(received_at)"))).collect()]
    _feed(raw.plays_corrections, feed, years)
    got = ingest.stream_corrections_upsert(read_feed(spark, feed, PLAYS_CORRECTIONS, 2),
                                           store, f"{root}/checkpoint")
    assert normalise(got.collect()) == normalise(expected.collect())
    assert store.read("corrections_rejected").count() == unmatched.count()
    compacted = ingest.compact_corrections(store)
    assert normalise(compacted.collect()) == normalise(expected.collect())
    log = store.read("corrections")
    assert log.count() == log.select("game_id", "team_id", "player_id").distinct().count() > 0


def test_corrections_after_compaction(spark, tmp_path):
    from hoopframe.schemas import PLAYS_CORRECTIONS
    from hoopframe.streaming.feeds import once_per_batch
    from tests import fixture
    raw = RawTables(spark, fixture.write_fixture(spark, str(tmp_path / "fx")))
    store = loads.curated_store(spark, new_run_dir(spark, "test-stream"))
    loads.load_all_curated(store, raw)
    store.commit({"corrections": [], "corrections_rejected": []})
    handle = once_per_batch(store, "corrections",
                            lambda b, i: ingest.upsert_corrections_batch(store, b))

    def correct(batch_id, points, day):
        received = fixture.T0 + dt.timedelta(days=day)
        handle(spark.createDataFrame([(batch_id, 100, 1, 10, 1, 1, points, received)],
                                     PLAYS_CORRECTIONS), batch_id)
        return store.read("plays").where("game_id = 100 and team_id = 1 and player_id = 10") \
                    .first().player_points

    assert correct(0, 50, day=10) == 50  # visible at once
    ingest.compact_corrections(store)
    assert correct(0, 60, day=20) == 50  # the same batch again is skipped
    assert correct(1, 10, day=5) == 50  # an older correction changes nothing
    assert correct(2, 70, day=11) == 70
    assert store.read("plays").count() == 8


def test_line_with_a_text_over_its_limit_is_set_aside(spark, tmp_path):
    from tests import fixture
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), plays_raw=[
        (100, 1, "x" * 256, 10, 3, 4, 13, fixture.T0),
        (100, 1, "y" * 255 + "  ", 11, 3, 4, 13, fixture.T0)])
    raw = RawTables(spark, folder)
    store = TableSet(spark, new_run_dir(spark, "test-stream"), ingest.INGEST_SCHEMAS)
    store.commit({"plays": [], "plays_rejected": []})
    store.commit(ingest.ingest_lines_batch(store, raw.plays_raw, raw.player_raw,
                                           curated.curate_game(raw.game_raw), raw.team_wide))
    assert [r.game_city for r in store.read("plays").collect()] == ["y" * 255]
    assert [r.reason for r in store.read("plays_rejected").collect()] == ["text too long"]


def test_live_box_state_survives_restart(spark, raw):
    from hoopframe.streaming import aggregates
    root = new_run_dir(spark, "test-stream")
    fixed = loads.curated_store(spark, f"{root}/curated")
    loads.load_all_curated(fixed, raw)
    c = loads.curated_tables(fixed)
    years = [r[0] for r in raw.plays_raw.select(F.year("received_at")).distinct()
             .orderBy(1).collect()]
    feed = f"{root}/feed"
    _feed(raw.plays_raw, feed, years[: len(years) // 2])
    store = aggregates.totals_store(spark, f"{root}/out", aggregates.BOX_SCHEMA)
    aggregates.stream_live_game_box(read_feed(spark, feed, PLAYS_RAW, 3), c.player,
                                    store, f"{root}/checkpoint")
    _feed(raw.plays_raw, feed, years[len(years) // 2:])
    store = aggregates.totals_store(spark, f"{root}/out", aggregates.BOX_SCHEMA)
    got = aggregates.stream_live_game_box(read_feed(spark, feed, PLAYS_RAW, 3), c.player,
                                          store, f"{root}/checkpoint")
    expected = c.plays.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("player_points").alias("players_played"),
        F.sum("player_points").alias("points"),
        F.sum("free_throws_successful").alias("ft_made"),
        F.sum("free_throws_attempted").alias("ft_attempted"))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_points_by_date_sets_late_lines_aside(spark, raw):
    from hoopframe.streaming import aggregates
    root = new_run_dir(spark, "test-stream")
    fixed = loads.curated_store(spark, f"{root}/curated")
    loads.load_all_curated(fixed, raw)
    c = loads.curated_tables(fixed)
    years = [r[0] for r in raw.plays_raw.select(F.year("received_at")).distinct()
             .orderBy(1).collect()]
    feed = f"{root}/feed"
    _feed(raw.plays_raw, feed, years)
    store = aggregates.totals_store(spark, f"{root}/out", aggregates.DATE_SCHEMA)
    counted = aggregates.stream_points_by_game_date(
        read_feed(spark, feed, PLAYS_RAW, 4), c.player, c.game, store,
        f"{root}/checkpoint", late_days=7)
    late = store.read(aggregates.TOO_LATE)
    first = (raw.plays_raw.join(raw.player_raw.select("player_id"), "player_id", "left_semi")
             .groupBy("game_id", "team_id", "game_city", "player_id", "free_throws_successful",
                      "free_throws_attempted", "player_points")
             .agg(F.min("received_at").alias("received_at"))
             .join(c.game.select("game_id", F.col("game_date_est").alias("game_date"))
                   .where(F.col("game_date").isNotNull()), "game_id"))
    cutoff = F.date_add("game_date", 8).cast("timestamp_ntz")
    assert late.count() == first.where(F.col("received_at") >= cutoff).count()
    assert counted.agg(F.sum("lines")).first()[0] == \
        first.where(F.col("received_at") < cutoff).count()


def test_late_repeats_count_once_and_late_lines_count(spark):
    """A repeat 30 days later adds nothing; a line three days out of order does."""
    from hoopframe.streaming import aggregates
    day = dt.timedelta(days=1)
    start = dt.datetime(2020, 1, 10)
    line = (100, 1, "City", 7, 1, 2, 10)
    arrivals = [[(*line, start)], [(*line, start + 30 * day), (100, 1, "City", 8, 0, 0, 5, start - 3 * day)]]
    root = new_run_dir(spark, "test-stream")
    for rows in arrivals:
        spark.createDataFrame(rows, PLAYS_RAW).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    store = aggregates.totals_store(spark, f"{root}/out", aggregates.BOX_SCHEMA)
    players = spark.createDataFrame([(7,), (8,)], "player_id bigint")
    box = aggregates.stream_live_game_box(read_feed(spark, f"{root}/feed", PLAYS_RAW), players, store,
                                          f"{root}/checkpoint").collect()
    assert [tuple(r) for r in box] == [(100, 1, 2, 2, 15, 1, 2)]
