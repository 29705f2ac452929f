"""Integrity checks run as distributed jobs.

Each check returns the violating rows as a DataFrame, so a caller can
quarantine them; ``require`` turns non-empty results into one error that
carries a bounded sample of each, never the whole set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.schemas import TEXT_LIMIT

SAMPLE_ROWS = 5


class IntegrityError(RuntimeError):
    """A load or snapshot was refused; nothing was written or published."""

    def __init__(self, failures: Mapping[str, list]):
        self.failures = dict(failures)
        detail = "; ".join(f"{name}: {rows}" for name, rows in failures.items())
        super().__init__(f"integrity check failed: {detail}")


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys with a NULL part or more than one row: key columns and ``rows``."""
    key = list(key)
    null_part = F.lit(False)
    for c in key:
        null_part = null_part | F.col(c).isNull()
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
              .where((F.col("rows") > 1) | null_part))


def orphans(child: DataFrame, parent: DataFrame, child_key: str,
            parent_key: str | None = None) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent."""
    parent_key = parent_key or child_key
    keys = child.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias(child_key))
    return keys.join(parents, child_key, "left_anti")


def over_limit(column: str, limit: int = TEXT_LIMIT) -> Column:
    """Whether a text, less trailing blanks, has more than ``limit`` characters."""
    return F.coalesce(F.length(F.rtrim(F.col(column))) > limit, F.lit(False))


def length_violations(df: DataFrame, columns: Sequence[str],
                      limit: int = TEXT_LIMIT) -> DataFrame:
    """Rows of ``column, value, length`` whose text, less trailing blanks,
    exceeds ``limit`` characters."""
    parts = [
        df.where(over_limit(c, limit))
          .select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in columns
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("length", F.length("value"))


def require(checks: Mapping[str, DataFrame], parallel: int = 4) -> None:
    """Run every check; raise ``IntegrityError`` if any returns rows.

    The checks are independent jobs, submitted from a few threads so that
    Spark schedules them side by side; each brings back at most a small
    sample of its violations.
    """
    def sample(item):
        name, violations = item
        return name, [tuple(r) for r in violations.take(SAMPLE_ROWS)]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(sample, checks.items()))
    failures = {name: rows for name, rows in results if rows}
    if failures:
        raise IntegrityError(failures)
