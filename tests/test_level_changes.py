"""Changes of scoring level against splitting in plain Python with exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from hoopframe import jobs
from hoopframe.operators.level_changes import level_changes
from hoopframe.plans.curated import CURATED_TABLES_SQL
from tests.conftest import data_dir, duck_views


def _cuts(values: list[int], min_gain: int) -> list[tuple[int, float, float]]:
    """(index of the first row after the cut, mean before, mean after)."""
    def split(lo: int, hi: int) -> list[int]:
        total, left, best, at = sum(values[lo:hi]), 0, Fraction(-1), None
        for i in range(lo + 1, hi):
            left += values[i - 1]
            gain = (Fraction(left ** 2, i - lo) + Fraction((total - left) ** 2, hi - i)
                    - Fraction(total ** 2, hi - lo))
            if gain > best:
                best, at = gain, i
        return [] if best < min_gain else [*split(lo, at), at, *split(at, hi)]

    edges = [0, *split(0, len(values)), len(values)]
    means = [sum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:])] if values else []
    return list(zip(edges[1:-1], means, means[1:]))


def test_splits_equal_exact_ones(spark):
    """Small values in short series bring many equal gains; large ones test the arithmetic."""
    rng = random.Random(5)
    series = {k: [rng.choice((0, 3, 6)) for _ in range(rng.randint(1, 12))] for k in range(60)}
    series |= {100: [7] * 30, 101: [2_000_000_000] * 3 + [-2_000_000_000] * 4, 102: [1],
               103: [0, 9, 0, 9], 104: [1_000_000 + 20 * (i // 50) + rng.randint(0, 1) for i in range(300)]}
    rows = [(k, i, v) for k, values in series.items() for i, v in enumerate(values)]
    got = level_changes(spark.createDataFrame(rows, "k long, i long, v int"), "k", ["i"], "v", min_gain=12)
    assert sorted((r.k, r.i, r.mean_before, r.mean_after) for r in got.collect()) == [
        (k, *cut) for k in sorted(series) for cut in _cuts(series[k], 12)]


def test_thresholds_that_mean_nothing_are_refused(spark):
    with pytest.raises(ValueError):
        level_changes(spark.createDataFrame([], "k long, i long, v int"), "k", ["i"], "v", min_gain=0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_players_of_the_archive(spark, scale):
    series = defaultdict(list)
    for player, *line in duck_views(data_dir(scale)).execute(CURATED_TABLES_SQL + """
            SELECT player_id, game_id, team_id, game_date_est, player_points FROM plays JOIN game USING (game_id)
            WHERE player_points IS NOT NULL AND game_date_est IS NOT NULL
            ORDER BY player_id, game_date_est, game_id, team_id""").fetchall():
        series[player].append(line)
    expected = [(player, *lines[i][:3], before, after) for player, lines in series.items()
                for i, before, after in _cuts([line[3] for line in lines], 100)]
    got = jobs.scoring_level_changes(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert expected
