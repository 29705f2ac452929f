"""Ridge solutions from a matrix dealt into many blocks."""

import random

import numpy as np
import pytest

from hoopframe.operators.least_squares import ridge_solution


def test_blocks_together_give_the_direct_solution(spark):
    draw = random.Random(5)
    rows, unknowns, penalty = 120, 40, 3.0
    a, y = np.zeros((rows, unknowns)), np.zeros(rows)
    entries = []
    for row in range(rows):
        y[row] = draw.randint(-30, 30)
        for unknown in draw.sample(range(unknowns), 6):
            a[row, unknown] = draw.choice([-1.0, 1.0, 0.5, 0.0])
            entries.append((row, 10 ** 12 + unknown, float(a[row, unknown]), float(y[row]), row % 7 or None))
    exact = np.linalg.solve(a.T @ a + penalty * np.eye(unknowns), a.T @ y)
    table = spark.createDataFrame(entries, "row long, unknown long, a double, y double, near int")
    got = {r.unknown - 10 ** 12: r for r in ridge_solution(table, penalty, block_entries=100).collect()}
    assert sorted(got) == list(range(unknowns))
    for unknown, row in got.items():
        assert row.value == pytest.approx(exact[unknown], abs=1e-4)
        assert row.rows == sum(e[1] == 10 ** 12 + unknown for e in entries)


def test_no_rows_give_no_unknowns(spark):
    table = spark.createDataFrame([], "row long, unknown long, a double, y double, near int")
    assert ridge_solution(table, 1.0).collect() == []
