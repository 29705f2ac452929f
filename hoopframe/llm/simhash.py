"""SimHash near-duplicates through a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on all but
``d`` of eight byte blocks.  Every distinct fingerprint is therefore dealt out
once for each choice of ``d`` blocks to mask, keyed by the bits left: the upper
nodes of the index.  Below such a node only the masked bits vary, so it holds at
most 2 ** (8 * d) distinct fingerprints, whatever the corpus (65,536 for two).

Inside a node fingerprints are sorted by Gray rank, which puts those with few
differing bits side by side.  Runs of them form the lower nodes, each with the
bit pattern that its members share.  A search adds up the differences between
the query and the patterns on its way down and leaves a whole group as soon as
the sum exceeds ``d`` (Tang et al., "Efficient Processing of Hamming-Distance-
Based Similarity-Search Queries Over MapReduce").
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.graph import connected_components

SEED = 42
FANOUT = 16
QUERIES_AT_ONCE = 16384


def fingerprint(text: str, shingle_words: int) -> int:
    """Bits set in more than half the XXH64 values of the text's word shingles,
    repeats included, as a signed 64-bit integer.  A to Z are lower-cased.

    A text of fewer words is one shingle; a text without words has zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], stops[:-shingle_words])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts, (stops[shingle_words - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of every whole text; a null text counts as empty."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()],
                        pa.int64())
    return of(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints that lie in groups, sorted by group and Gray
    rank.  Level 0 are the fingerprints; a node above covers up to ``FANOUT``
    nodes of its group below; each group has one top node."""

    def __init__(self, values: np.ndarray, group: np.ndarray):
        self.levels = [(values, np.full(len(values), ~np.uint64(0)), None)]
        every, some = values, values
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
            start = np.flatnonzero(place % FANOUT == 0)
            every = np.bitwise_and.reduceat(every, start)
            some = np.bitwise_or.reduceat(some, start)
            self.levels.append((every, ~(every ^ some), np.r_[start, len(group)]))
            group = group[start]
        self.top_group = group

    def links(self, queries: np.ndarray, values: np.ndarray, top: np.ndarray,
              distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, earlier fingerprint) within ``distance`` bits.
        ``queries`` are positions in ``values``, ``top`` their group's node."""
        node, query = top, queries
        shared, mask, _ = self.levels[-1]
        differing = np.bitwise_count((values[query] ^ shared[node]) & mask[node]).astype(np.int64)
        for level in range(len(self.levels) - 1, 0, -1):
            near = differing <= distance
            node, query, differing = node[near], query[near], differing[near]
            _, mask, children = self.levels[level]
            count = children[node + 1] - children[node]
            child = (np.repeat(children[node] - np.cumsum(count) + count, count)
                     + np.arange(count.sum()))
            query, parent = np.repeat(query, count), np.repeat(node, count)
            shared, child_mask, _ = self.levels[level - 1]
            fresh = child_mask[child] & ~mask[parent]
            differing = np.repeat(differing, count) + np.bitwise_count(
                (values[query] ^ shared[child]) & fresh)
            node = child
        near = (differing <= distance) & (node < query)
        return query[near], node[near]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions, and all that share their labels, one label."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def group_links(values: np.ndarray, group: np.ndarray, distance: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group connected by steps of at most
    ``distance`` bits: one for each fingerprint but the first of its cluster."""
    order = np.lexsort((gray_rank(values), group))
    values, group = values[order], group[order]
    index = GrayIndex(values, group)
    top = np.searchsorted(index.top_group, group)
    labels = np.arange(len(values))
    for start in range(0, len(values), QUERIES_AT_ONCE):
        queries = np.arange(start, min(start + QUERIES_AT_ONCE, len(values)))
        _merge(labels, *index.links(queries, values, top[queries], distance))
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return values[linked], values[labels[linked]]


def _search_nodes(distance: int):
    """Links inside every upper node of a partition sorted by node.  Rows are
    read in batches; the last node of a batch waits for the next one."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] * 3

        def found(masked: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, (masked[1:] != masked[:-1]) | (key[1:] != key[:-1])]
            alone = new & np.r_[new[1:], True]
            a, b = group_links(values[~alone], np.cumsum(new)[~alone], distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            columns = [np.concatenate((old, new.to_numpy(zero_copy_only=False).astype(np.int64)
                                       .view(np.uint64))) for old, new in zip(held, batch.columns)]
            masked, key, _ = columns
            if not len(key):
                continue
            last = np.flatnonzero((masked != masked[-1]) | (key != key[-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [c[cut:] for c in columns]
            if cut:
                yield found(*[c[:cut] for c in columns])
        if len(held[0]):
            yield found(*held)
    return search


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between distinct values of ``fingerprint`` that connect
    the same values as all pairs within ``distance`` bits would."""
    masks = []
    for blocks in combinations(range(8), distance):
        kept = sum(0xFF << (8 * k) for k in range(8) if k not in blocks)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    nodes = (fingerprints.select("fingerprint").distinct()
             .select(F.posexplode(F.array(*map(F.lit, masks))).alias("masked", "mask"), "fingerprint")
             .select("masked", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
                     "fingerprint"))
    return (nodes.repartition("masked", "key").sortWithinPartitions("masked", "key")
            .mapInArrow(_search_nodes(distance), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  Texts that are null or have no words have fingerprint zero
    and are linked like any other.  Rows may share a ``doc_id``; further columns
    are left out.  An empty table gives an empty table.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words)
                         .alias("fingerprint")).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    clusters = connected_components(fingerprint_links(smallest, distance), "a", "b",
                                    vertex="fingerprint")
    clustered = (smallest.join(clusters, "fingerprint", "left")
                 .select("fingerprint", "doc_id",
                         F.coalesce("component", "fingerprint").alias("component")))
    named = clustered.join(clustered.groupBy("component").agg(F.min("doc_id").alias("component_id")),
                           "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")
