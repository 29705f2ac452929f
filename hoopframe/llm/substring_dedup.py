"""Substring deduplication by relative Lempel-Ziv factors.

A document is parsed against the documents with smaller ids: a factor is a
stretch of words that can be copied from an earlier document, taken as long as
it goes.  Factors of at least ``window_words`` words are duplicate spans.

No task needs the whole reference.  Word windows are dealt into reference
blocks by a minimizer (the smallest hash among the five-word runs inside), so
equal windows always meet in the same block, and neighbouring windows mostly
travel together.  A block is an index sorted by window hash with each window's
first document; every window of every document is looked up in its block.  What
the blocks return are pieces of factors; pieces that continue each other in the
same source document are joined at their boundaries.

Before the shuffle, windows that already occur in a smaller document of the
same batch are answered on the spot, so a passage shared by a third of all
documents reaches its block once per batch and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.tables import own_underscore_columns

SEED_WORDS = 5
WORDS_AT_ONCE = 1_000_000
PIECES = "doc_id bigint, start int, windows int, source_doc bigint, source_start int"
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    for shift, factor in ((30, _MIX[0]), (27, _MIX[1])):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return _mixed(total)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _first_sources(hashes: np.ndarray) -> np.ndarray:
    """For every window the position of its first occurrence; windows must be
    in document order."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _pieces(doc: np.ndarray, start: np.ndarray, source_doc: np.ndarray,
            source_start: np.ndarray) -> dict[str, np.ndarray]:
    """Join windows that follow each other in both documents."""
    if not len(doc):
        return {"doc_id": doc, "start": start, "windows": start, "source_doc": doc,
                "source_start": start}
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
                | (source_doc[1:] != source_doc[:-1]) | (source_start[1:] != source_start[:-1] + 1)]
    at = np.flatnonzero(new)
    return {"doc_id": doc[at], "start": start[at], "windows": np.diff(np.r_[at, len(doc)]),
            "source_doc": source_doc[at], "source_start": source_start[at]}


def _deal(window_words: int, blocks: int):
    """Windows of a batch of documents: rows for the reference blocks, and
    pieces already found within the batch (their ``block`` is spread evenly)."""
    schema = pa.schema([("block", pa.int32()), ("runs", pa.binary()), ("hashes", pa.binary()),
                        ("pieces", pa.binary())])

    def windows(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch | None:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        texts = [texts[i] for i in order]
        sizes = np.array([len(t) for t in texts])
        words = np.fromiter((xxhash.xxh64_intdigest(w) for t in texts for w in t),
                            np.uint64, sizes.sum())
        if len(words) < window_words:
            return None
        hashes = run_hashes(words, window_words)
        seed = _sliding_min(run_hashes(words, SEED_WORDS), window_words - SEED_WORDS + 1)
        at = np.repeat(np.arange(len(texts)), sizes)
        inside = at[:len(hashes)] == at[window_words - 1:]
        hashes, seed, at = hashes[inside], seed[inside], at[:len(inside)][inside]
        if not len(hashes):
            return None
        start = np.flatnonzero(inside) - (np.cumsum(sizes) - sizes)[at]
        doc = np.array(ids, np.int64)[order][at]
        first = _first_sources(hashes)
        known = doc[first] < doc
        local = _pieces(doc[known], start[known], doc[first][known], start[first][known])
        block = (_mixed(seed) % np.uint64(blocks)).astype(np.int32)
        hashes, block, doc, start = (x[~known] for x in (hashes, block, doc, start))
        order = np.argsort(block, kind="stable")
        hashes, block, doc, start = (x[order] for x in (hashes, block, doc, start))
        new = np.r_[True, (block[1:] != block[:-1]) | (doc[1:] != doc[:-1])
                    | (start[1:] != start[:-1] + 1)][:len(block)]
        at = np.flatnonzero(new)
        runs = np.empty(len(at), RUN)
        runs["doc"], runs["start"] = doc[at], start[at]
        runs["windows"] = np.diff(np.r_[at, len(doc)])
        ends = np.flatnonzero(np.r_[block[1:] != block[:-1], True][:len(block)]) + 1
        run_ends = np.searchsorted(at, ends)
        rows = [(int(block[e - 1]), runs[ra:rb].tobytes(), hashes[a:e].tobytes(), None)
                for a, e, ra, rb in zip(np.r_[0, ends[:-1]], ends, np.r_[0, run_ends[:-1]], run_ends)]
        if len(local["doc_id"]):
            table = np.empty(len(local["doc_id"]), PIECE)
            for name in PIECE.names:
                table[name] = local[name]
            rows.append((int(ids[0] % blocks), None, None, table.tobytes()))
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema=schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode().split())
                held += len(texts[-1])
                if held >= WORDS_AT_ONCE:
                    if (found := windows(ids, texts)) is not None:
                        yield found
                    ids, texts, held = [], [], 0
        if ids and (found := windows(ids, texts)) is not None:
            yield found
    return deal


RUN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<i4")])
PIECE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4"),
                  ("source_doc", "<i8"), ("source_start", "<i4")])


def _search_block(rows: pa.Table) -> pa.Table:
    """Look every window of a reference block up in the block's index."""
    def joined(name: str, kind) -> np.ndarray:
        parts = [np.frombuffer(x, kind) for x in rows[name].to_pylist() if x is not None]
        return np.concatenate(parts) if parts else np.zeros(0, kind)

    done, runs, hashes = joined("pieces", PIECE), joined("runs", RUN), joined("hashes", np.uint64)
    columns = {name: done[name] for name in PIECE.names}
    if len(hashes):
        begin = np.cumsum(runs["windows"], dtype=np.int64) - runs["windows"]
        order = np.lexsort((runs["start"], runs["doc"]))
        runs, begin = runs[order], begin[order]
        count = runs["windows"]
        offset = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count)
        hashes = hashes[np.repeat(begin, count) + offset]
        doc, start = np.repeat(runs["doc"], count), np.repeat(runs["start"], count) + offset
        first = _first_sources(hashes)
        known = doc[first] < doc
        found = _pieces(doc[known], start[known], doc[first][known], start[first][known])
        columns = {name: np.concatenate((columns[name], found[name])) for name in columns}
    return pa.table({name: pa.array(values.astype(PIECE[name].base.newbyteorder("=")))
                     for name, values in columns.items()})


def factor_pieces(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Pieces of factors: ``windows`` consecutive word windows of ``doc_id`` from
    word ``start`` on that also stand in ``source_doc``, the smallest such
    document, from ``source_start`` on.

    Documents need distinct ids.  Ids may be of any integer type; a null text
    has no words.  There are four blocks for every shuffle partition; their
    number changes nothing but the size of a task.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (docs.where(F.col("doc_id").isNotNull())
             .select(F.col("doc_id").cast("bigint"), "text")
             .mapInArrow(_deal(window_words, blocks),
                         "block int, runs binary, hashes binary, pieces binary"))
    return dealt.groupBy("block").applyInArrow(_search_block, PIECES)


def join_factors(pieces: list[dict], window_words: int) -> list[tuple[int, int]]:
    """Word spans (first, end) that a document's factors cover; factors that meet or
    overlap at a boundary become one span."""
    spans: list[tuple[int, int]] = []
    for first, windows in sorted((p["start"], p["windows"]) for p in pieces):
        end = first + windows + window_words - 1
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((first, end))
    return spans


@own_underscore_columns
def remove_repeats(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """``docs`` with ``kept_text``: its words, joined by one space, without any
    word inside a window of ``window_words`` words that also starts in a document
    with a smaller ``doc_id``; also ``n_words`` and ``n_removed``.

    Windows are judged on the input texts.  Words are runs of characters other
    than ASCII white space, compared unchanged; a null text has none.  Columns
    that carry one of the new names are replaced, others stay.
    """
    found = (factor_pieces(docs, window_words).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.collect_list(F.struct("start", "windows")).alias("_pieces")))

    @F.arrow_udf("struct<kept_text: string, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        rows = []
        for text, parts in zip(texts.to_pylist(), pieces.to_pylist()):
            words = (text or "").encode().split()
            kept, place = [], 0
            for first, end in join_factors(parts or [], window_words):
                kept += words[place:first]
                place = end
            kept += words[place:]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        names = ("kept_text", "n_words", "n_removed")
        return pa.array([dict(zip(names, row)) for row in rows],
                        pa.struct([("kept_text", pa.string()), ("n_words", pa.int64()),
                                   ("n_removed", pa.int64())]))

    joined = docs.join(found, docs["doc_id"] == found["_doc"], "left")
    cut_rows = joined.withColumn("_cut", cut(F.col("text"), F.col("_pieces")))
    return (cut_rows.withColumns({name: F.col("_cut")[name]
                                  for name in ("kept_text", "n_words", "n_removed")})
            .drop("_cut", "_pieces", "_doc"))
