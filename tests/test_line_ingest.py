"""Why lines are set aside when they are taken into the line table."""

from __future__ import annotations

from datetime import datetime

from hoopframe.schemas import PLAYS_RAW
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming.ingest import INGEST_SCHEMAS, ingest_lines_batch


def test_each_line_is_judged_once_against_batch_and_table(spark, tmp_path):
    def lines(*rows):  # made up for this test
        return spark.createDataFrame([dict(zip(PLAYS_RAW.names, (g, t, None, p, 1, 2, pts, datetime(2020, 1, n + 1)),
                                               strict=True)) for n, (g, t, p, pts) in enumerate(rows)], PLAYS_RAW)

    player, game, team = (spark.createDataFrame([(1,), (1,)], f"{c} long") for c in ("player_id", "game_id", "team_id"))
    store = TableSet(spark, str(tmp_path), INGEST_SCHEMAS)
    store.commit({"plays": [], "plays_rejected": []})
    for batch in (lines((1, 1, 1, 5), (1, 1, 1, 5), (1, 1, 1, 6)),
                  lines((1, 1, 1, 5), (1, 1, 1, 7), (9, 9, 1, 5), (1, 1, 9, 5))):
        store.commit(ingest_lines_batch(store, batch, player, game, team))
    assert [r.player_points for r in store.read("plays").collect()] == [5]
    assert sorted((r.reason, r.player_points) for r in store.read("plays_rejected").collect()) == [
        ("line key already loaded", 7), ("line key repeated in batch", 6), ("unknown game", 5),
        ("unknown player", 5), ("unknown team", 5)]
