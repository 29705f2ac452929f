"""Row selection operators: latest row per key, semi-join filters, ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], newest: str,
                   tie_break: str) -> DataFrame:
    """One whole row per key: the greatest ``newest`` value, NULL counting as
    greater than any value; among ties the smallest ``tie_break`` (binary,
    so by Unicode code point), NULL last.

    Implemented as a ``min`` over an ordering struct, which Spark aggregates
    partially on each task before the shuffle.  A key with a huge number of
    rows therefore costs no more shuffle than any other key, unlike a ranking
    window, which must sort every row of a key in one task.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    order = F.struct(
        F.col(newest).isNotNull().alias("_newest_known"),   # NULL first
        (-F.col(newest)).alias("_newest_desc"),
        F.col(tie_break).isNull().alias("_tie_null"),        # NULL last
        F.col(tie_break).alias("_tie"),
        *[F.col(c).alias(c) for c in others],
    )
    best = df.groupBy(*key).agg(F.min(order).alias("_best"))
    return best.select(*[F.col(c) for c in key],
                       *[F.col("_best").getField(c).alias(c) for c in others]
                       ).select(*df.columns)


def keep_matching(child: DataFrame, parent: DataFrame, key: str,
                  parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` occurs in the parent, in the child's column
    order.  A left-semi join never multiplies child rows, whatever the
    parent's repeats."""
    parent_key = parent_key or key
    ids = parent.select(F.col(parent_key).alias(key))
    return child.join(ids, key, "left_semi").select(*child.columns)


# Slots that keys are dealt to. 64 slots share a row, so a filter has at most 524,288 rows.
KEY_SLOTS = 1 << 25


def split_by_possible_match(df: DataFrame, others: DataFrame, key: Sequence[str]
                            ) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may occur in ``others``, rows whose key surely does not).

    Keys are hashed to slots and the slots in use are broadcast, a table of limited
    size however large ``others`` is.  So a join of a large table with a few changes
    shuffles little more than the rows that change.  Key columns need equal types.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(KEY_SLOTS))
    bit = (slot % 64).cast("int")
    used = others.groupBy(F.shiftright(slot, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_used"))
    marked = df.withColumn("_word", F.shiftright(slot, 6)).join(F.broadcast(used), "_word", "left")
    possible = F.coalesce(F.getbit("_used", bit) == 1, F.lit(False))
    return marked.where(possible).select(*df.columns), marked.where(~possible).select(*df.columns)


def split_by_doubt(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(child rows that may lack a parent, child rows that surely have one).

    The keys without a parent are found first, so the second part, which should be
    most of a large table, needs no join.  Rows of one key are in the same part.
    """
    missing = child.select(key).distinct().join(parent.select(key), key, "left_anti")
    return split_by_possible_match(child, missing, [key])


def rank_desc(partition: Sequence[str], value: str | Column) -> Column:
    """1 plus the number of rows in the partition with a strictly greater
    value: ties share a rank and leave gaps."""
    v = F.col(value) if isinstance(value, str) else value
    return F.rank().over(Window.partitionBy(*partition).orderBy(v.desc()))


def top_n_with_ties(df: DataFrame, partition: Sequence[str], value: str,
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose descending rank within the partition is at most ``n``.

    Spark plans a per-partition group limit below the window
    (``InferWindowGroupLimit``), so each task keeps only its local top
    before the shuffle.
    """
    ranked = df.withColumn(rank_col, rank_desc(partition, value))
    return ranked.where(F.col(rank_col) <= n)
