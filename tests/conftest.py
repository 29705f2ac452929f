"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hoopframe.session import build_session

RAW_TABLES = ("team_wide", "player_raw", "game_raw", "plays_raw",
              "plays_corrections", "extract_lines", "score_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hoopframe-tests-")
    session = build_session(
        app_name="hoopframe-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows, float_digits: int = 9):
    """Rows as sorted tuples: lists become tuples, floats are rounded."""
    def cell(v):
        if isinstance(v, float):
            return round(v, float_digits)
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
