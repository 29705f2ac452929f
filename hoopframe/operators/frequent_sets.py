"""Sets of items that often occur together, found by growing patterns.

Items are put in one order, frequent ones first, and every set is counted at its last
item: there only the earlier items of each basket matter.  Rare items come last, so what
is passed on for a common item stays short, and equal beginnings are passed on once with
their number.  The work of a task grows with the occurrences of the sets it finds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grow(baskets: dict[tuple[int, ...], int], least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Every set of items in at least ``least`` baskets, given as (items in order, number)."""
    times: dict[int, int] = defaultdict(int)
    for items, n in baskets.items():
        for item in items:
            times[item] += n
    earlier = {item: defaultdict(int) for item, n in times.items() if n >= least}
    for items, n in baskets.items():
        kept = tuple([item for item in items if item in earlier])
        for at in range(1, len(kept)):
            earlier[kept[at]][kept[:at]] += n
    for item, before in earlier.items():
        yield (item,), times[item]
        for found, n in _grow(before, least):
            yield (*found, item), n


def frequent_sets(df: DataFrame, basket: Sequence[str], item: str, least: int) -> DataFrame:
    """``items, times``: every set of two or more items (longs, ascending) that occur together
    in at least ``least`` baskets, the distinct values of the ``basket`` columns."""
    rows = df.select(*basket, F.col(item).alias("_item")).where(F.col("_item").isNotNull()).checkpoint()
    # Repeated rows can only raise this number, which no set with the item exceeds.
    common = rows.groupBy("_item").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= least)
    ordered = F.sort_array(F.collect_set(F.struct((-F.col("_rows")).alias("_order"), "_item")))
    baskets = rows.join(common, "_item").groupBy(*basket).agg(ordered["_item"].alias("items"))
    beginnings = (baskets.select("items", F.posexplode("items").alias("at", "last")).where("at > 0")
                  .groupBy("last", F.slice("items", F.lit(1), F.col("at")).alias("before"))
                  .agg(F.count(F.lit(1)).alias("n")))
    schema = pa.schema([("items", pa.list_(pa.int64())), ("times", pa.int64())])

    def sets_ending(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        last = key[0].as_py()
        baskets = dict(zip(map(tuple, group["before"].to_pylist()), group["n"].to_pylist(), strict=True))
        found = [(sorted([*items, last]), n) for items, n in _grow(baskets, least)]
        return pa.table([[items for items, _ in found], [n for _, n in found]], schema=schema)

    return beginnings.groupBy("last").applyInArrow(sets_ending, "items array<bigint>, times bigint")
