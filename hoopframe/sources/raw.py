"""Read the raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.schemas import RAW_SCHEMAS


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema; Parquet pushes filters and
    prunes columns, so callers select only what they use."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))


class RawTables:
    """Lazy access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)
