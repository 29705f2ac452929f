"""Stream sources and the exactly-once batch sink shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hoopframe.sources.tableset import TableSet


def read_feed(spark: SparkSession, folder: str, schema: T.StructType,
              files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``, taken
    oldest first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def once_per_batch(store: TableSet, feed: str,
                   apply: Callable[[DataFrame, int], dict[str, list[str]]]):
    """Wrap a micro-batch writer so that each batch id is published once.

    ``apply`` stages the batch's changes and returns the new folder lists;
    they are published in one commit that records the batch id as the progress
    of ``feed``.  A batch that is replayed after a restart (its id at or below
    that progress) is skipped, which makes the sink exactly-once, also when other
    commits came in between.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= int(store.progress(feed) or -1):
            return
        store.commit(apply(batch, batch_id), note=f"{feed} {batch_id}",
                     progress={feed: str(batch_id)})
    return handle


def run_to_end(writer, checkpoint: str) -> None:
    """Start the query on everything available, wait for it to finish."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
