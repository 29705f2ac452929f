"""Iterative graph operators on edge DataFrames.

Each iteration is a join and an aggregation; the state is checkpointed into
the shared checkpoint folder every few iterations, which cuts the lineage
and lets a lost executor recompute only the last few steps.  Only scalars
(a change count, a norm) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``least``, the smallest of ``a`` and its ``b``s.

    The minimum is combined on every task before the shuffle, and the join can
    split a vertex with very many links over several tasks.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_least_neighbour(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    found = _with_least_neighbour(links)
    return (found.select("a", F.col("least").alias("b"))
            .unionByName(found.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(edges: DataFrame, src: str, dst: str,
                         vertices: DataFrame | None = None,
                         vertex: str = "id") -> DataFrame:
    """Label each vertex with the smallest vertex id in its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond") until the links no longer change;
    they then join every vertex to its component's smallest id.  The number of
    rounds grows with the logarithm of the vertex count, also on long chains.
    Vertices without edges keep their own id.  Returns ``vertex, component``.
    """
    ends = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")) \
        .distinct().checkpoint()
    links = ends.where(F.col("a") != F.col("b"))
    fingerprint = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                         F.bit_xor(F.xxhash64("b", "a"))).first()
        if seen == fingerprint:
            break
        fingerprint = seen
        links = _small_star(_large_star(links)).checkpoint()
    ids = links.select(F.col("b").alias(vertex)).unionByName(
        ends.select(F.col("a").alias(vertex))).unionByName(ends.select(F.col("b").alias(vertex)))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(vertex))
    return (ids.distinct().join(links.select(F.col("a").alias(vertex), "b"), vertex, "left")
            .select(vertex, F.coalesce("b", vertex).alias("component")))


def components_through_groups(members: DataFrame, member: str,
                              group: Sequence[str]) -> DataFrame:
    """Components of members linked by sharing a group.

    Every member is linked to the smallest member of each of its groups, so a
    group of k members contributes k links instead of k * (k - 1) / 2 pairs.
    Returns ``member, component`` where component is the smallest member id.
    """
    rows = members.select(member, *group).distinct()
    least = rows.groupBy(*group).agg(F.min(member).alias("_least"))
    return connected_components(rows.join(least, list(group)), member, "_least", vertex=member)


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def pagerank(edges: DataFrame, src: str, dst: str, weight: str,
             damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 2000) -> DataFrame:
    """Weighted PageRank: ``node, rank`` with ranks summing to 1.

    Each node passes ``damping`` of its rank along its out-edges in
    proportion to weight; a node without out-edges spreads it over all
    nodes; every node also receives (1 - damping) / N.  Iterates until the
    L1 change between successive rank vectors is below ``tolerance``.

    The rank vector is checkpointed every iteration so that the plan stays
    one step deep; one aggregation over it yields both the change and the
    mass held by nodes without out-edges, the only values that reach the
    driver.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("_out"))
    share = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out"))
                                      .alias("p")).checkpoint()
    nodes = (e.select(F.col("src").alias("node"))
             .unionByName(e.select(F.col("dst").alias("node"))).distinct())
    sinks = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti") \
                 .withColumn("_sink", F.lit(True))
    nodes = nodes.join(sinks, "node", "left").select(
        "node", F.coalesce("_sink", F.lit(False)).alias("sink")).checkpoint()
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = nodes.select("node", "sink", F.lit(1.0 / n).alias("rank")).checkpoint()
    spread = ranks.where("sink").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iterations):
        flow = (ranks.join(share, ranks.node == share.src)
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        new = (ranks.select("node", "sink", F.col("rank").alias("_prev"))
               .join(flow, "node", "left")
               .select("node", "sink", "_prev",
                       (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                                        + F.lit(spread / n)))
                       .alias("rank"))).checkpoint()
        change, spread = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev"))),
            F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.drop("_prev")
        if change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError("PageRank did not converge")


def distances_through_groups(members: DataFrame, member: str, group: Sequence[str],
                             start: int | None) -> DataFrame:
    """``member, distance``: the fewest shared groups on a chain from ``start`` to each member.

    Breadth-first search: each round takes the groups of the members reached last, and
    everyone in them who is new is one step further.  Members that no chain reaches, or all
    if ``start`` is not a member, have a NULL distance.
    """
    rows = members.select(member, *group).distinct().checkpoint()
    reached = rows.select(member).distinct().withColumn(
        "distance", F.when(F.col(member) == F.lit(start), 0)).checkpoint()
    step = 0
    while not reached.where(F.col("distance") == step).isEmpty():
        last = reached.where(F.col("distance") == step)
        groups = rows.join(last, member, "left_semi").select(*group).distinct()
        near = rows.join(groups, list(group), "left_semi").select(member).distinct()
        step += 1
        reached = (reached.join(near.withColumn("_near", F.lit(step)), member, "left")
                   .select(member, F.coalesce("distance", "_near").alias("distance")).checkpoint())
    return reached
