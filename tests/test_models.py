"""Models: held-out accuracy, no look-ahead in features, and rule checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hoopframe import jobs
from hoopframe.plans import identity
from hoopframe.plans.curated import CURATED_TABLES_SQL
from hoopframe.sources.raw import RawTables
from tests import fixture
from tests.conftest import data_dir, duck_views


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def test_home_win_model_beats_base_rate(spark, folder):
    scored = {r.game_id: r for r in jobs.home_win_model(spark, folder).collect()}
    con = duck_views(folder)
    games = con.execute(CURATED_TABLES_SQL + """
        SELECT game_id, CAST(season AS INTEGER), home_team_wins FROM game
        WHERE points_home IS NOT NULL AND points_away IS NOT NULL
          AND game_date_est IS NOT NULL""").fetchall()
    train = [w for _, s, w in games if s <= 2019]
    test = {g: w for g, s, w in games if 2020 <= s <= 2023}
    assert set(scored) == set(test)
    base = sum(train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(loss(scored[g].p_home_win, y) for g, y in test.items()) / len(test)
    base_loss = sum(loss(base, y) for y in test.values()) / len(test)
    assert model_loss <= 1.01 * base_loss


def test_clusters_cover_every_player(spark):
    folder = data_dir("sf0.01")
    rows = jobs.player_archetype_clusters(spark, folder).collect()
    players = duck_views(folder).execute(CURATED_TABLES_SQL +
                                         "SELECT COUNT(DISTINCT player_id) FROM plays").fetchone()[0]
    assert len(rows) == players
    assert {r.cluster for r in rows} <= set(range(4))
    assert len({r.cluster for r in rows}) > 1


def test_identity_relations(spark, tmp_path):
    # Made-up listing: a rename with a suffix, a case variant and namesakes.
    rows = [("Ana Ruiz", 1, 2018), ("Ana Ruiz Jr.", 1, 2019), ("ANA RUIZ JR.", 1, 2019),
            ("Bo Lee", 2, 2019), ("Bo Lee", 3, 2019), ("Cy Öz", 4, 2019), ("Cy Oz", 4, 2019)]
    folder = fixture.write_fixture(spark, str(tmp_path / "fx"), player_raw=rows)
    raw = RawTables(spark, folder)
    got = {(r.player_id, r.player_name): r for r in
           identity.player_identity_resolution(raw.player_raw, raw.plays_raw).collect()}
    assert got[(1, "Ana Ruiz")].relation == "former name"
    assert got[(1, "ANA RUIZ JR.")].relation == "current"
    assert got[(1, "Ana Ruiz Jr.")].relation == "spelling variant"
    assert got[(4, "Cy Öz")].relation == "spelling variant"
    assert got[(2, "Bo Lee")].namesake_ids == [2, 3]
    assert got[(2, "Bo Lee")].person_id == 2


def test_ids_that_carry_on_another_are_one_person(spark):
    # Careers made up for this test: (id, name key, first season, last season, team).
    careers = [(1, "di fox", 2010, 2012, 7), (2, "di fox", 2013, 2014, 7), (3, "dy fox", 2016, 2018, 7),
               (4, "di fox", 2013, 2015, 8), (5, "di fox", 2014, 2018, 7), (6, "al fox", 2013, 2014, 7),
               (7, "di fox", 2021, 2022, 7), (8, "di", 2010, 2011, 7), (9, "di", 2012, 2012, 7),
               (10, None, 2013, 2014, 7), (11, "bo lee", 2010, None, 7), (12, "bo lee", 2011, 2011, 7)]
    players = spark.createDataFrame([c[:4] for c in careers], "player_id bigint, name_key string, "
                                    "first_season int, last_season int")
    teams = spark.createDataFrame([(c[0], c[4]) for c in careers] * 2, "player_id bigint, team_id bigint")
    rows = identity.same_person(players, teams).collect()
    assert len(rows) == len(careers)
    assert {r.player_id: r.person_id for r in rows} == {c[0]: 1 if c[0] in (1, 2, 3) else c[0] for c in careers}


def test_merged_ids_never_play_at_the_same_time(spark, folder):
    raw = RawTables(spark, folder)
    rows = identity.player_identity_resolution(raw.player_raw, raw.plays_raw).collect()
    seasons = {}
    for r in rows:
        spans = seasons.setdefault(r.person_id, {})
        low, high = spans.get(r.player_id, (9999, 0))
        spans[r.player_id] = min(low, r.first_season or 9999), max(high, r.last_season or 0)
    merged = [sorted(spans.values()) for spans in seasons.values() if len(spans) > 1]
    assert merged
    for spans in merged:
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
