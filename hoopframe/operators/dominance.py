"""Rows that no other row beats on every measure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2048
MERGING_TASKS = 16


def _beaten(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which rows some row of ``by`` equals or exceeds in all columns and exceeds in one."""
    if not len(by):
        return np.zeros(len(rows), bool)
    pairs = by[None, :, :], rows[:, None, :]
    return (np.greater_equal(*pairs).all(axis=2) & np.greater(*pairs).any(axis=2)).any(axis=1)


def unbeaten_rows(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The unbeaten among ``rows`` and ``found``, which holds none that another one beats."""
    for start in range(0, len(rows), ROWS_AT_ONCE):
        new = rows[start:start + ROWS_AT_ONCE]
        new = new[~_beaten(new, found)]
        new = new[~_beaten(new, new)]
        found = np.concatenate([found[~_beaten(found, new)], new])
    return found


def unbeaten(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that no other row equals or exceeds in all (double) ``measures`` and
    exceeds in at least one.  Equal rows all stay, or none does; rows with a NULL go.

    Each task first drops what its own rows beat, and few rows are left to compare between
    tasks: for independent measures their number grows with a power of the logarithm.
    """
    names = list(measures)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, len(names)))
        for batch in batches:
            found = unbeaten_rows(np.column_stack([c.to_numpy() for c in batch.columns]), found)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T.copy()], names)

    points = df.select(*names).na.drop().distinct()
    schema = ", ".join(f"`{name}` double" for name in names)
    for tasks in (None, MERGING_TASKS, 1):
        points = (points if tasks is None else points.repartition(tasks)).mapInArrow(keep, schema)
    return df.join(points, names, "left_semi")
