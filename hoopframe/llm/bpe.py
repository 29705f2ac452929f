"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded with the tiktoken library.  A long text is first cut where a
word is followed by white space: no match of the split pattern crosses such a
place, so the ids are those of the whole text.  Runs without such a place (a
megabyte of letters, say) are split by the pattern itself, and their long
pieces are merged with a heap, which takes n log n steps instead of n squared.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
CHUNK_CHARS = 4096
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=2)
def build_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: one base64 token and rank a line."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@lru_cache(maxsize=2)
def _ranks(encoding: tiktoken.Encoding) -> dict[bytes, int]:
    return {token: encoding.encode_single_token(token)
            for token in encoding.token_byte_values()}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE of one piece: merge the lowest-ranked pair, leftmost first, until
    no pair has a rank.  Pairs wait in a heap; stale entries are skipped."""
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    alive = [True] * n
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < n:
            rank = ranks.get(piece[start:end[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, end[middle]))

    for start in range(n):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        if not alive[start] or end[start] >= n or end[end[start]] != stop:
            continue
        alive[end[start]] = False
        end[start] = stop
        if stop < n:
            before[stop] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


def _chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = _SAFE_CUT.search(text, start + CHUNK_CHARS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, special-token strings being ordinary text."""
    parts = []
    for chunk in _chunks(text):
        if len(chunk) <= 2 * CHUNK_CHARS:
            parts.append(encoding.encode_to_numpy(chunk, disallowed_special=()))
            continue
        for match in regex.finditer(SPLIT_PATTERN, chunk):
            piece = match.group()
            if len(piece) <= CHUNK_CHARS:
                parts.append(encoding.encode_to_numpy(piece, disallowed_special=()))
            else:
                parts.append(merge_piece(piece.encode(), _ranks(encoding)))
    return np.concatenate(parts).astype(np.int32)


def _list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


class ByteBpe:
    """Spark columns that encode texts and decode ids by one rank file.

    The file is read once with Spark's reader, so it may lie in any store, and
    its content (about 16 bytes per vocabulary entry, whatever the corpus) is
    broadcast to the tasks.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        content = spark.read.format("binaryFile").load(rank_file).select("content").first()[0]
        self._content = spark.sparkContext.broadcast(bytes(content))

    def encode(self, text: Column) -> Column:
        """Ids of every text as an array of integers; a null text has none."""
        content = self._content

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = build_encoding(content.value)
            return _list_array([encode_text(encoding, t.as_py()) for t in texts])

        return encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The raw bytes that the ids stand for, which need not be valid text
        when the ids were cut.  Null ids give no bytes."""
        content = self._content

        @F.arrow_udf("binary")
        def decode(rows: pa.Array) -> pa.Array:
            encoding = build_encoding(content.value)
            return pa.array([encoding.decode_bytes(r.as_py() or ()) for r in rows], pa.binary())

        return decode(ids)

    def digests(self, text: Column) -> Column:
        """Encode each text and decode its ids: ``n_tokens``, ``ids_sha256`` (of the ids in
        decimal, joined by commas) and ``decoded_sha256`` (of the bytes).  A null text counts
        as empty.  A task holds the ids of one text at a time."""
        content = self._content
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]

        @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
        def digest(texts: pa.Array) -> pa.Array:
            encoding = build_encoding(content.value)
            found = []
            for text in texts:
                ids = encode_text(encoding, text.as_py()).tolist()
                found.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                              sha256(encoding.decode_bytes(ids)).hexdigest()))
            columns = zip(*found, strict=True) if found else [()] * 3
            return pa.StructArray.from_arrays(
                [pa.array(list(column), kind) for column, kind in
                 zip(columns, [pa.int64(), pa.string(), pa.string()], strict=True)], names)

        return digest(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of every whole ``text``.

    Other columns stay as they are; columns that already have these names are
    replaced.  An empty table gives an empty table.
    """
    bpe = ByteBpe(docs.sparkSession, rank_file)
    return (docs.withColumn("token_ids", bpe.encode(F.col("text")))
            .withColumn("n_tokens", F.size("token_ids").cast("bigint")))
