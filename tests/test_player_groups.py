"""Players who often play together, and seasons that no other beats, against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hoopframe.operators.dominance import unbeaten
from hoopframe.operators.frequent_sets import frequent_sets
from hoopframe.plans.analytics import frequent_player_groups


def test_frequent_groups_equal_brute_force(spark):
    # Line-ups made up for this test.
    r = np.random.default_rng(1)
    lineups = {(game, team): set(r.choice(9, r.integers(0, 7), replace=False).tolist())
               for game in range(40) for team in (1, 2)}
    rows = [(g, t, p, 3) for (g, t), players in lineups.items() for p in players]
    plays = spark.createDataFrame([*rows, *rows[:9], (0, 1, 99, None)],
                                  "game_id long, team_id long, player_id long, player_points int")
    counts = Counter(group for players in lineups.values() for n in range(2, 7)
                     for group in combinations(sorted(players), n))
    for least in (3, 12, 500):
        got = {tuple(r.players): r.games for r in frequent_player_groups(plays, least).collect()}
        assert got == {group: n for group, n in counts.items() if n >= least}
    assert frequent_player_groups(plays.where("false")).collect() == []


def test_groups_pass_on_only_earlier_and_frequent_players(spark):
    # Two players in every line-up, each time with others who never return; made up for this test.
    rows = [(g, 1, p) for g in range(200) for p in (1, 2, 1000 + 2 * g, 1001 + 2 * g)]
    df = spark.createDataFrame(rows, "game_id long, team_id long, player_id long")
    assert [tuple(r) for r in frequent_sets(df, ["game_id", "team_id"], "player_id", 50).collect()] == [([1, 2], 200)]


@pytest.mark.parametrize("steps", [3, 1000])
def test_unbeaten_rows_equal_brute_force(spark, steps):
    r = np.random.default_rng(2)
    points = r.integers(0, steps, (600, 3)).astype(float).tolist()
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 1e9, 1e9)],
                               "id int, a double, b double, c double").repartition(5)
    expected = {i for i, p in enumerate(points)
                if not any(q != p and all(x >= y for x, y in zip(q, p, strict=True)) for q in points)}
    assert {row.id for row in unbeaten(df, ["a", "b", "c"]).collect()} == expected
    assert unbeaten(df.where("id > 9999"), ["a", "b", "c"]).collect() == []
