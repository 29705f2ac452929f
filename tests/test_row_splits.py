"""Large tables are split before joins, so that most of their rows stay in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from hoopframe.operators.rows import split_by_doubt, split_by_possible_match


def test_few_rows_may_match_few_keys(spark):
    rows = spark.range(20_000).select((F.col("id") % 1000).alias("a"), F.col("id").alias("b"))
    keys = rows.where("b in (7, 1007, 19999)").unionByName(rows.where("b = 7"))
    possible, others = split_by_possible_match(rows, keys, ["a", "b"])
    assert {7, 1007, 19999} <= {r.b for r in possible.collect()}
    assert possible.count() < 10
    assert possible.count() + others.count() == 20_000
    nothing, everything = split_by_possible_match(rows, keys.limit(0), ["a", "b"])
    assert (nothing.count(), everything.count()) == (0, 20_000)


def test_rows_with_a_parent_stay_in_place(spark):
    rows = spark.sql("SELECT id, IF(id = 5, NULL, id % 100) AS k FROM range(10000)")
    doubtful, sure = split_by_doubt(rows, spark.range(99).toDF("k"), "k")
    lacking = {r.id for r in rows.where("k = 99 OR k IS NULL").collect()}
    assert lacking <= {r.id for r in doubtful.collect()}
    assert doubtful.count() < 500 and doubtful.count() + sure.count() == 10_000
