"""Reading the corpus tables, and keeping their columns apart from an operator's own."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def own_underscore_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Leave names that start with an underscore to ``operator`` for its temporary columns.

    Columns of its input table that have such names bear others while it works, and come
    back under their own.  The table is the first DataFrame among the positional arguments.
    """
    @wraps(operator)
    def work(*args, **kwargs) -> DataFrame:
        at = next((i for i, arg in enumerate(args) if isinstance(arg, DataFrame)), None)
        given = [] if at is None else [c for c in args[at].columns if c.startswith("_")]
        if not given:
            return operator(*args, **kwargs)
        prefix = "aside"
        while any(c.lower().startswith(prefix) for c in args[at].columns):
            prefix += "_"
        table = args[at].withColumnsRenamed({c: prefix + c for c in given})
        result = operator(*args[:at], table, *args[at + 1:], **kwargs)
        return result.withColumnsRenamed({prefix + c: c for c in given})
    return work
