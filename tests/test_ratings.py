"""Ratings and graph jobs against brute-force computations in Python."""

from __future__ import annotations

import numpy as np
import pytest

from hoopframe import jobs
from hoopframe.plans.curated import CURATED_TABLES_SQL
from tests.conftest import data_dir, duck_views


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def games(folder):
    return duck_views(folder).execute(CURATED_TABLES_SQL + """
        SELECT game_date_est, game_id, home_team_id, visitor_team_id, points_home, points_away
        FROM game WHERE points_home IS NOT NULL AND points_away IS NOT NULL""").fetchall()


def test_pagerank(spark, folder, games):
    edges = {}
    for _, _, h, v, ph, pa in games:
        if ph == pa:
            continue
        loser, winner = (v, h) if ph > pa else (h, v)
        edges[(loser, winner)] = edges.get((loser, winner), 0) + 1
    nodes = sorted({x for e in edges for x in e})
    ix = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[ix[a], ix[b]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row.team_id: row.rank for row in jobs.win_graph_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for t in nodes:
        assert got[t] == pytest.approx(r[ix[t]], abs=1e-9)


def _components(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_massey(spark, folder, games):
    teams = sorted({t for g in games for t in (g[2], g[3])})
    ix = {t: i for i, t in enumerate(teams)}
    a = np.zeros((len(games), len(teams)))
    b = np.zeros(len(games))
    for k, (_, _, h, v, ph, pa) in enumerate(games):
        a[k, ix[h]], a[k, ix[v]], b[k] = 1.0, -1.0, ph - pa
    r = np.linalg.lstsq(a, b, rcond=None)[0]
    comps = _components([(g[2], g[3]) for g in games], teams)
    means = {}
    for t in teams:
        means.setdefault(comps[t][0], []).append(r[ix[t]])
    got = {row.team_id: row for row in jobs.massey_ratings(spark, folder).collect()}
    assert set(got) == set(teams)
    for t in teams:
        expected = r[ix[t]] - np.mean(means[comps[t][0]])
        assert got[t].rating == pytest.approx(expected, abs=1e-4)
        assert got[t].component_size == comps[t][1]


def test_player_impact_equals_a_direct_solution(spark):
    folder = data_dir("sf0.001")
    lines = duck_views(folder).execute(CURATED_TABLES_SQL + """
        SELECT g.game_id, p.player_id, points_home - points_away,
               SUM(CASE WHEN p.team_id = home_team_id THEN 1 ELSE -1 END)
        FROM game g JOIN plays p ON p.game_id = g.game_id
                                AND p.team_id IN (home_team_id, visitor_team_id)
        WHERE points_home - points_away IS NOT NULL AND player_points IS NOT NULL
        GROUP BY ALL""").fetchall()
    players = {p: i for i, p in enumerate(sorted({line[1] for line in lines}))}
    games = {g: i for i, g in enumerate(sorted({line[0] for line in lines}))}
    a, y = np.zeros((len(games), len(players))), np.zeros(len(games))
    for game, player, margin, side in lines:
        a[games[game], players[player]] = side
        y[games[game]] = margin
    exact = np.linalg.solve(a.T @ a + 100 * np.eye(len(players)), a.T @ y)
    got = {r.player_id: r for r in jobs.player_impact_ratings(spark, folder).collect()}
    assert set(got) == set(players)
    for player, i in players.items():
        assert got[player].rating == pytest.approx(exact[i], abs=2e-4)
        assert got[player].games == sum(line[1] == player for line in lines)


def test_elo(spark, folder, games):
    rating, played = {}, {}
    for _, _, h, v, ph, pa in sorted((g for g in games if g[0] is not None),
                                     key=lambda g: (g[0], g[1])):
        rh, rv = rating.get(h, 1500.0), rating.get(v, 1500.0)
        e = 1.0 / (1.0 + 10 ** ((rv - rh) / 400.0))
        s = 1.0 if ph > pa else 0.0 if ph < pa else 0.5
        rating[h], rating[v] = rh + 20 * (s - e), rv - 20 * (s - e)
        played[h], played[v] = played.get(h, 0) + 1, played.get(v, 0) + 1
    got = {row.team_id: row for row in jobs.elo_team_ratings(spark, folder).collect()}
    assert set(got) == set(rating)
    for t in rating:
        assert got[t].rating == pytest.approx(rating[t], abs=1e-9)
        assert got[t].games == played[t]


def test_bradley_terry_orders_like_win_share(spark, folder):
    rows = jobs.team_strength_bradley_terry(spark, folder).collect()
    assert rows
    best = max(rows, key=lambda r: r.log_strength)
    worst = min(rows, key=lambda r: r.log_strength)
    assert best.wins / best.games > worst.wins / worst.games
    assert sum(r.log_strength for r in rows) == pytest.approx(0.0, abs=1e-6)


@pytest.mark.parametrize("chosen", [None, -5, "other"])
def test_teammate_distance(spark, chosen):
    folder = data_dir("sf0.001")
    lines = duck_views(folder).execute(CURATED_TABLES_SQL + """
        SELECT player_id, game_id, team_id FROM plays""").fetchall()
    counts, groups = {}, {}
    for p, g, t in lines:
        counts[p] = counts.get(p, 0) + 1
        groups.setdefault((g, t), set()).add(p)
    start = min(counts, key=lambda p: (-counts[p], p)) if chosen is None else (
        max(counts) if chosen == "other" else chosen)
    distance, frontier, step = {}, {start} & set(counts), 0
    while frontier:
        distance |= dict.fromkeys(frontier, step)
        frontier = set().union(*[g for g in groups.values() if g & frontier]) - set(distance)
        step += 1
    rows = jobs.teammate_distance(spark, folder, None if chosen is None else start).collect()
    assert len(rows) == len(counts)
    assert {r.player_id: r.distance for r in rows} == {p: distance.get(p) for p in counts}


def test_teammate_components(spark, folder):
    lines = duck_views(folder).execute(CURATED_TABLES_SQL + """
        SELECT DISTINCT player_id, game_id, team_id FROM plays""").fetchall()
    groups = {}
    for p, g, t in lines:
        groups.setdefault((g, t), []).append(p)
    pairs = [(ps[0], q) for ps in groups.values() for q in ps[1:]]
    players = sorted({p for p, _, _ in lines})
    expected = _components(pairs, players)
    got = {r.player_id: (r.component, r.component_size)
           for r in jobs.teammate_components(spark, folder).collect()}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    from hoopframe.operators.graph import connected_components

    chain = spark.range(1000).selectExpr("id * 7919 % 1001 AS a", "(id + 1) * 7919 % 1001 AS b")
    found = connected_components(chain, "a", "b").collect()
    assert len(found) == 1001 and {r.component for r in found} == {0}
