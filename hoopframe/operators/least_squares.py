"""Least squares with very many unknowns, solved on a matrix kept in blocks.

Rows are dealt into blocks and unknowns into slices.  A block holds its part of the matrix as
packed numbers; a slice holds its part of every vector.  Each step of the conjugate gradient
method sends every block the values of the unknowns it uses, and sends the block's products back
to the slices.  Three numbers a step reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATRIX = "block int, unknowns binary, places binary, lengths binary, a binary, y binary"
_FIRST_SUMS = "slice int, block int, unknowns binary, r binary, m binary, n binary"
_PIECES = "slice int, block int, piece binary"
_VECTORS = ("m", "x", "r", "p", "s", "w")
_STATE = ("slice int, unknowns binary, n binary, blocks array<int>, lengths array<int>, places binary, "
          + ", ".join(f"{v} binary" for v in _VECTORS) + ", rr double, ru double, wu double")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _slice_of(unknowns: np.ndarray, slices: int) -> np.ndarray:
    mixed = unknowns.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(slices)).astype(np.int32)


def _cut(values: np.ndarray, lengths) -> list[np.ndarray]:
    return np.split(values, np.cumsum(lengths)[:-1])


def _pack(slices: int):
    """Turn the rows of one block into packed numbers, with a place for each of its unknowns."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(f["block"].iloc[0], np.concatenate(f["unknown"].to_numpy()), f["unknown"].map(len).to_numpy(np.int32),
                  np.concatenate(f["a"].to_numpy()), f["y"].to_numpy(np.float64)) for f in frames if len(f)]
        if not parts:
            return
        known = np.unique(np.concatenate([np.unique(part[1]) for part in parts]))
        order = np.argsort(_slice_of(known, slices), kind="stable")
        place = np.empty(len(known), np.int32)
        place[order] = np.arange(len(known), dtype=np.int32)
        unknowns = known[order].tobytes()
        for block, unknown, lengths, a, y in parts:
            places = place[np.searchsorted(known, unknown)]
            yield _frame([(block, unknowns, places.tobytes(), lengths.tobytes(), a.tobytes(), y.tobytes())], _MATRIX)
            unknowns = None
    return run


def _first_sums(slices: int, kind: np.dtype):
    """A'y, the diagonal of A'A and each unknown's number of rows for one block, cut by slice."""
    def run(matrix: pd.DataFrame) -> pd.DataFrame:
        unknowns = np.frombuffer(matrix["unknowns"].dropna().iloc[0], np.int64)
        r, m, n = np.zeros(len(unknowns)), np.zeros(len(unknowns)), np.zeros(len(unknowns), np.int64)
        for part in matrix.itertuples():
            places, a = np.frombuffer(part.places, np.int32), np.frombuffer(part.a, kind).astype(np.float64)
            y = np.repeat(np.frombuffer(part.y), np.frombuffer(part.lengths, np.int32))
            np.add.at(r, places, a * y)
            np.add.at(m, places, a * a)
            np.add.at(n, places, 1)
        found, lengths = np.unique(_slice_of(unknowns, slices), return_counts=True)
        block = matrix["block"].iloc[0]
        return _frame([(number, block, *(v.tobytes() for v in vectors)) for number, *vectors in zip(
            found, *(_cut(v, lengths) for v in (unknowns, r, m, n)))], _FIRST_SUMS)
    return run


def _start(penalty: float):
    """The first state of a slice, whose ``places`` say which of its unknowns each block uses."""
    def run(sums: pd.DataFrame) -> pd.DataFrame:
        used = [np.frombuffer(u, np.int64) for u in sums["unknowns"]]
        unknowns = np.unique(np.concatenate(used))
        places = [np.searchsorted(unknowns, u).astype(np.int32) for u in used]
        state = {v: np.zeros(len(unknowns)) for v in _VECTORS}
        state["m"] += penalty
        rows = np.zeros(len(unknowns), np.int64)
        for at, r, m, n in zip(places, sums["r"], sums["m"], sums["n"]):
            state["r"][at] += np.frombuffer(r)
            state["m"][at] += np.frombuffer(m)
            rows[at] += np.frombuffer(n, np.int64)
        return _frame([(sums["slice"].iloc[0], unknowns.tobytes(), rows.tobytes(), sums["block"].tolist(), [len(u) for u in used],
                        np.concatenate(places).tobytes(), *(state[v].tobytes() for v in _VECTORS), 0.0, 0.0, 0.0)],
                      _STATE)
    return run


def _move(step: float, turn: float):
    """Go ``step`` along the new direction, which keeps ``turn`` times the last one."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, state in enumerate(frame.itertuples()):
                m, x, r, p, s, w = (np.frombuffer(getattr(state, v)) for v in _VECTORS)
                p, s = r / m + turn * p, w + turn * s
                moved = frame.iloc[[i]].copy()
                for name, vector in {"x": x + step * p, "r": r - step * s, "p": p, "s": s}.items():
                    moved[name] = [vector.tobytes()]
                yield moved
    return run


def _send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The values u = r / m that each block uses."""
    for frame in frames:
        for state in frame.itertuples():
            u = np.frombuffer(state.r) / np.frombuffer(state.m)
            places = _cut(np.frombuffer(state.places, np.int32), state.lengths)
            yield _frame([(state.slice, block, u[at].tobytes()) for block, at in zip(state.blocks, places)], _PIECES)


def _multiply(kind: np.dtype):
    """A'A u for the rows of one block."""
    def run(matrix: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("slice")
        values = [np.frombuffer(piece) for piece in pieces["piece"]]
        u = np.concatenate(values)
        w = np.zeros(len(u))
        for part in matrix.itertuples():
            places, lengths = np.frombuffer(part.places, np.int32), np.frombuffer(part.lengths, np.int32)
            a = np.frombuffer(part.a, kind)
            rows = np.add.reduceat(a * u[places], np.cumsum(lengths) - lengths)
            np.add.at(w, places, a * np.repeat(rows, lengths))
        cut = _cut(w, [len(v) for v in values])
        return _frame([(n, block, v.tobytes()) for n, block, v in zip(pieces["slice"], pieces["block"], cut)], _PIECES)
    return run


def _collect(penalty: float):
    """Add ``w``, the system's matrix (A'A + penalty) times u, and the products the next step needs."""
    columns = [c.split()[0] for c in _STATE.split(", ")]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        is_state = rows["block"].isna()
        state, pieces = rows.loc[is_state, columns], rows[~is_state]
        row = state.iloc[0]
        r = np.frombuffer(row["r"])
        u = r / np.frombuffer(row["m"])
        w = penalty * u
        products = dict(zip(pieces["block"], pieces["piece"]))
        for block, at in zip(row["blocks"], _cut(np.frombuffer(row["places"], np.int32), row["lengths"])):
            w[at] += np.frombuffer(products[block])
        return state.assign(w=[w.tobytes()], rr=r @ r, ru=r @ u, wu=w @ u)
    return run


def _values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for unknowns, x, n in zip(frame["unknowns"], frame["x"], frame["n"]):
            yield pd.DataFrame({"unknown": np.frombuffer(unknowns, np.int64), "value": np.frombuffer(x),
                                "rows": np.frombuffer(n, np.int64)})


def ridge_solution(entries: DataFrame, penalty: float, tolerance: float = 1e-4, max_steps: int = 1000,
                   block_entries: int = 16_000_000) -> DataFrame:
    """``unknown, value, rows``: the x that minimises the sum over rows of (y - A x)^2 plus
    ``penalty`` times the sum of x^2, and how many rows have an entry for each unknown.

    ``entries`` holds A as (row, unknown, a), with unknowns numbered by whole numbers, and the
    row's ``y`` and ``near`` beside each entry.  Rows are dealt into blocks of about
    ``block_entries`` entries in the order of ``near``: the fewer unknowns the rows of a block use,
    the less is sent at each step.  The result is within ``tolerance`` of the exact minimum: the
    error's length is at most that of the residual divided by the (positive) penalty, and steps
    go on until this bound holds.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    entry = F.struct(F.col("unknown").cast("long").alias("unknown"), "a")
    rows = (entries.groupBy("row").agg(F.first("y").cast("double").alias("y"), F.first("near").alias("near"),
                                       F.collect_list(entry).alias("_entries"))
            .select("row", "y", "near", F.col("_entries.unknown").alias("unknown"), F.col("_entries.a").alias("a"))
            .checkpoint())
    kind = np.dtype({"tinyint": "i1", "smallint": "i2", "int": "i4", "bigint": "i8", "float": "f4",
                     "double": "f8"}[entries.schema["a"].dataType.simpleString()])
    blocks = math.ceil((rows.agg(F.sum(F.size("unknown"))).first()[0] or 1) / block_entries)
    # Stored by block over more than one partition, the matrix is not shuffled again at each step.
    matrix = (rows.repartitionByRange(blocks, "near", "row")
              .select(F.spark_partition_id().alias("block"), "unknown", "a", "y")
              .mapInPandas(_pack(blocks), _MATRIX).repartition(blocks + 1, "block").persist(StorageLevel.DISK_ONLY))
    try:
        return _solve(matrix, blocks, kind, penalty, tolerance, max_steps)
    finally:
        matrix.unpersist()


def _solve(matrix: DataFrame, blocks: int, kind: np.dtype, penalty: float, tolerance: float,
           max_steps: int) -> DataFrame:
    parts = matrix.select("block", "places", "lengths", "a")

    def with_product(state: DataFrame) -> DataFrame:
        products = (parts.groupBy("block").cogroup(state.mapInPandas(_send, _PIECES).groupBy("block"))
                    .applyInPandas(_multiply(kind), _PIECES))
        # A union, as Spark takes a cogroup to be as large as the product of its sides: over many
        # steps that estimate would outgrow any number.
        return (state.unionByName(products, allowMissingColumns=True).groupBy("slice")
                .applyInPandas(_collect(penalty), _STATE).checkpoint())

    state = with_product(matrix.groupBy("block").applyInPandas(_first_sums(blocks, kind), _FIRST_SUMS)
                         .groupBy("slice").applyInPandas(_start(penalty), _STATE).checkpoint())
    step = ratio = 0.0
    for _ in range(max_steps):
        last = ratio
        residual, ratio, curvature = (v or 0.0 for v in state.agg(F.sum("rr"), F.sum("ru"), F.sum("wu")).first())
        if math.sqrt(residual) <= tolerance * penalty:
            return state.select("unknowns", "x", "n").mapInPandas(_values, "unknown long, value double, rows long")
        turn = ratio / last if last else 0.0
        step = ratio / (curvature - (turn * ratio / step if last else 0.0))
        state = with_product(state.mapInPandas(_move(step, turn), _STATE))
    raise RuntimeError(f"no solution within {max_steps} steps")
