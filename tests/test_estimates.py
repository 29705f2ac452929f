"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from hoopframe import jobs
from hoopframe.plans.curated import CURATED_TABLES_SQL, curated_from
from hoopframe.plans.estimates import sampled_free_throw_rate_by_season
from tests.conftest import data_dir, duck_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_names(spark, folder):
    est = jobs.approx_distinct_player_names(spark, folder).first().names_estimate
    exact = duck_views(folder).execute(CURATED_TABLES_SQL + (
        "SELECT COUNT(DISTINCT player_name) FROM player")).fetchone()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_players_per_team_season(spark, folder):
    got = {(r.team_id, r.season): r.players_estimate for r in
           jobs.approx_distinct_players_per_team_season(spark, folder).collect()}
    exact = dict(((t, s), n) for t, s, n in duck_views(folder).execute(
        CURATED_TABLES_SQL + """SELECT p.team_id, g.season, COUNT(DISTINCT p.player_id)
        FROM plays p JOIN game g USING (game_id) GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quartiles_are_values_near_their_rank(spark, folder):
    rows = jobs.approx_points_quantiles_by_season(spark, folder).collect()
    con = duck_views(folder)
    values = {}
    for season, pts in con.execute(CURATED_TABLES_SQL + """
            SELECT g.season, list(p.player_points ORDER BY p.player_points)
            FROM plays p JOIN game g USING (game_id)
            WHERE p.player_points IS NOT NULL GROUP BY 1""").fetchall():
        values[season] = pts
    assert {r.season for r in rows} == set(values)
    for r in rows:
        pts = values[r.season]
        n = len(pts)
        assert r.lines == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in pts
            lo = sum(1 for v in pts if v < q)
            hi = sum(1 for v in pts if v <= q)
            # some rank in [lo + 1, hi] is within 0.01 n of p * n
            assert lo + 1 - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters(spark, folder):
    got = {r.game_city: r.lines_estimate for r in jobs.heavy_hitter_cities(spark, folder).collect()}
    con = duck_views(folder)
    total = con.execute("SELECT COUNT(*) FROM plays_raw").fetchone()[0]
    counts = dict(con.execute("""SELECT game_city, COUNT(*) FROM plays_raw
                                 WHERE game_city IS NOT NULL GROUP BY 1""").fetchall())
    for city, n in counts.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.009 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.001 * total


def test_sampled_rate_interval_covers_exact_rate(spark):
    folder = data_dir("sf0.1")
    rows = jobs.sampled_free_throw_rate_by_season(spark, folder).collect()
    exact = dict(duck_views(folder).execute(CURATED_TABLES_SQL + """
        SELECT g.season, SUM(p.free_throws_successful) / SUM(p.free_throws_attempted)
        FROM plays p JOIN game g USING (game_id)
        WHERE p.free_throws_successful IS NOT NULL AND p.free_throws_attempted IS NOT NULL
        GROUP BY 1""").fetchall())
    covered = sum(1 for r in rows if r.ci_low <= exact[r.season] <= r.ci_high)
    # 95% intervals: allow a couple of the twenty seasons to miss.
    assert covered >= len(rows) - 3
    for r in rows:
        assert abs(r.rate_estimate - exact[r.season]) < 0.05


def test_sample_does_not_depend_on_partitions(spark):
    c = curated_from(spark, data_dir("sf0.01"))
    one, many = ({(r.season, r.sampled_lines, r.made) for r in sampled_free_throw_rate_by_season(
        c.plays.repartition(n), c.game).collect()} for n in (1, 13))
    assert one == many
