"""A set of Parquet tables published together, all or nothing.

Parquet folders have no transactions, so a multi-table load needs its own
publication step.  Each run writes its tables into a fresh, unreferenced
folder; nothing there is visible.  Publication appends one commit record to
``<root>/_commits``, written through Spark's output committer, which either
leaves a complete record or none.  A reader takes the newest commit and reads
exactly the folders it lists, so a run that stops part way leaves no partial
or doubled rows visible, and a restarted run simply publishes a new commit.

A commit lists, for every table in the set, the folders holding its rows,
so appends add a folder and rewrites replace the list.  It also carries how far
each feed has been taken in, whatever was committed since.  One writer at a time
is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("progress", T.MapType(T.StringType(), T.StringType())),
])


class TableSet:
    """Tables under ``root`` that change only by whole commits."""

    def __init__(self, spark: SparkSession, root: str,
                 schemas: Mapping[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        # The single writer keeps the newest commit in memory after reading
        # or writing it once.
        self._state: tuple[int, dict, dict[str, str]] | None = None

    # -- reading -----------------------------------------------------------
    def _log(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(COMMIT_SCHEMA)
                    .option("recursiveFileLookup", True)
                    .json(f"{self.root}/_commits"))
        except AnalysisException:
            return None

    def _newest(self) -> tuple[int, dict, dict[str, str]]:
        """(sequence number, manifest, progress) of the newest commit; -1 if none.

        Only the newest commit's rows are collected: a few per table.
        """
        if self._state is not None:
            return self._state
        log = self._log()
        latest = None if log is None else log.agg(F.max("seq")).first()[0]
        if latest is None:
            self._state = (-1, {}, {})
        else:
            rows = log.where(F.col("seq") == latest).collect()
            self._state = (latest,
                           {r.table_name: (list(r.paths), r.rows) for r in rows},
                           dict(rows[0].progress or {}))
        return self._state

    def refresh(self) -> None:
        """Forget the cached commit, to see commits by another writer."""
        self._state = None

    def manifest(self) -> dict[str, tuple[list[str], int]]:
        """Table name -> (folders, rows) as of the newest commit."""
        return dict(self._newest()[1])

    def progress(self, feed: str) -> str | None:
        """How far ``feed`` was taken in, as its last commit said."""
        return self._newest()[2].get(feed)

    def read(self, name: str) -> DataFrame:
        paths, _ = self.manifest()[name]
        return self.read_paths(name, paths)

    def read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        # Folders may be laid out in partitions (an append by arrival day);
        # list their files directly rather than infer partition columns.
        reader = (self.spark.read.schema(self.schemas[name])
                  .option("recursiveFileLookup", True))
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        # Partition columns of a folder are not part of the table.
        return reader.parquet(*paths).select(
            *[f.name for f in self.schemas[name].fields])

    def files(self, name: str) -> list[str]:
        """The files that hold the table's rows."""
        return self.read(name).inputFiles() if self.manifest()[name][0] else []

    def sizes(self) -> DataFrame:
        """One row per published table: table_name, rows."""
        items = [(name, rows) for name, (_, rows) in self.manifest().items()]
        return self.spark.createDataFrame(
            items, "table_name string, rows bigint")

    # -- writing -----------------------------------------------------------
    def new_folder(self, name: str) -> str:
        """A fresh folder for one table's new rows; invisible until listed
        in a commit."""
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def stage(self, name: str, df: DataFrame) -> str:
        path = self.new_folder(name)
        df.select(*[f.name for f in self.schemas[name].fields]) \
          .write.mode("errorifexists").parquet(path)
        return path

    def count_paths(self, name: str, paths: Sequence[str]) -> int:
        return self.read_paths(name, paths).count() if paths else 0

    def commit(self, changes: Mapping[str, Sequence[str]], note: str = "",
               progress: Mapping[str, str] | None = None) -> dict[str, tuple[list[str], int]]:
        """Publish new folder lists for the changed tables and new progress of the
        named feeds; the others keep theirs.  Row counts come from the Parquet
        footers of the folders."""
        top, current, reached = self._newest()
        reached = reached | dict(progress or {})
        seq = top + 1
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        state = dict(current)
        for name, paths in changes.items():
            paths = list(paths)
            old_paths, old_rows = current.get(name, ([], 0))
            if paths[:len(old_paths)] == old_paths and old_paths:
                # An append: count only the new folders.
                rows = old_rows + self.count_paths(name, paths[len(old_paths):])
            else:
                rows = self.count_paths(name, paths)
            state[name] = (paths, rows)
        records = [(seq, now, name, paths, rows, note, reached)
                   for name, (paths, rows) in sorted(state.items())]
        (self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_commits/{seq:012d}"))
        self._state = (seq, state, reached)
        return state
