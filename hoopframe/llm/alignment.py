"""Which tokens of two tokenizers cover the same bytes of a text.

Where a token of both ends, the text can be cut into groups: the smallest stretches that
both tokenizers read as whole tokens.  The tokens of any stretch of text form a fragment: an
open prefix up to the first such place, closed groups, and an open suffix after the last.
Joining neighbouring fragments is associative, so a very long text is cut anywhere, its parts
are read by different tasks, and a tree of joins puts the groups together.

Each tokenizer is cut where it can be, near the same place but not always at it; what then
hangs over an edge is exactly what the open ends hold.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.llm.bpe import SPLIT_PATTERN, encode_text
from hoopframe.session import new_run_dir

PART_CHARS = 32_768
PARTS_PER_JOIN = 8
FREQUENT_PAIRS = 1 << 21
# The byte-level split pattern always parts a letter from what is not one.
_LETTERS_END = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=[^\s\x1c-\x1f])(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others numbered on from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer's file, whose ids follow the order of its merges.

    Strings of special tokens are ordinary text.
    """

    def __init__(self, content: bytes):
        file = json.loads(content)
        letters, names = byte_letters(), file["model"]["vocab"]
        merged = [names["".join(m) if isinstance(m, list) else m.replace(" ", "")]
                  for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids do not follow the order of merges")
        special = {token["content"] for token in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in names.items() if name not in special}
        self._encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._lengths[i] = len(token)

    def tokens(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text`` and the byte offsets where they end."""
        ids = encode_text(self._encoding, text)
        return ids, start + np.cumsum(self._lengths[ids])

    def cut(self, text: str, position: int) -> int:
        """The first place from ``position`` on where a token surely ends."""
        found = _LETTERS_END.search(text, position)
        return found.start() if found else len(text)


class PieceVocabulary:
    """A sentencepiece model with byte fallback."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._spelling = [bytes([int(b[1], 16)]) if (b := _BYTE_PIECE.fullmatch(piece))
                          else piece.replace("▁", " ").encode() for piece in pieces]
        self._lengths = np.array([len(s) for s in self._spelling], np.int64)
        self._joined = {piece[i:i + 2].replace("▁", " ") for piece in pieces
                        if not _BYTE_PIECE.fullmatch(piece) for i in range(len(piece) - 1)}
        if any("\n" in pair for pair in self._joined):
            raise ValueError("pieces reach over line ends, so a text cannot be read in parts")
        # The model puts a space before what it reads.  As no piece joins a line end to
        # anything, a text behind one is read as it would be inside a longer text.
        self._lead = len(self._model.encode("\n"))

    def tokens(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of ``text`` and the byte offsets where they end, if they spell it."""
        ids = self._model.encode("\n" + text)[self._lead:]
        if b"".join(map(self._spelling.__getitem__, ids)) != text.encode():
            return None
        ids = np.array(ids, np.int32)
        return ids, start + np.cumsum(self._lengths[ids])

    def cut(self, text: str, position: int) -> int:
        """The first place from ``position`` on whose two neighbours no piece holds together."""
        while 0 < position < len(text) and text[position - 1:position + 1] in self._joined:
            position += 1
        return position


@dataclass
class Tokens:
    """Neighbouring tokens of both tokenizers, with the byte offsets where the first ones
    begin and where each ends."""
    a: np.ndarray
    a_ends: np.ndarray
    a_start: int
    b: np.ndarray
    b_ends: np.ndarray
    b_start: int

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.a, other.a]), np.concatenate([self.a_ends, other.a_ends]),
                      self.a_start, np.concatenate([self.b, other.b]),
                      np.concatenate([self.b_ends, other.b_ends]), self.b_start)

    def slice(self, start: int | None, stop: int | None) -> Tokens:
        """The tokens between two byte offsets where both tokenizers end one; None is the
        open end on that side."""
        def part(ids, ends, begin):
            i = 0 if start is None else np.searchsorted(ends, start, "right")
            j = len(ends) if stop is None else np.searchsorted(ends, stop, "right")
            return ids[i:j], ends[i:j], begin if start is None else start

        return Tokens(*part(self.a, self.a_ends, self.a_start), *part(self.b, self.b_ends, self.b_start))


@dataclass
class Groups:
    """Closed groups: their written form, counts, and the linked id pairs."""
    written: str
    n_groups: int
    n_a: int
    n_b: int
    pairs: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(";".join(filter(None, (self.written, other.written))),
                      self.n_groups + other.n_groups, self.n_a + other.n_a, self.n_b + other.n_b,
                      np.concatenate([self.pairs, other.pairs]))


@dataclass
class Fragment:
    """Open prefix, closed groups, open suffix; without a place where tokens of both end,
    everything is prefix and ``groups`` is None."""
    prefix: Tokens
    groups: Groups | None = None
    suffix: Tokens | None = None

    def __add__(self, other: Fragment) -> Fragment:
        middle = fragment((self.prefix if self.groups is None else self.suffix) + other.prefix)
        if self.groups is None and other.groups is None:
            return middle
        if self.groups is None:
            return Fragment(middle.prefix, middle.groups + other.groups, other.suffix)
        if other.groups is None:
            return Fragment(self.prefix, self.groups + middle.groups, middle.suffix)
        return Fragment(self.prefix, self.groups + middle.groups + other.groups, other.suffix)


def linked_pairs(t: Tokens) -> np.ndarray:
    """One number for each two tokens whose bytes overlap: id of A times 2**32 plus id of B."""
    b_starts = np.concatenate([[t.b_start], t.b_ends[:-1]])
    a_starts = np.concatenate([[t.a_start], t.a_ends[:-1]])
    first = np.searchsorted(t.b_ends, a_starts, "right")
    times = np.searchsorted(b_starts, t.a_ends, "left") - first
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    b = t.b[np.repeat(first, times) + within]
    return (np.repeat(t.a, times).astype(np.int64) << 32) | b


@lru_cache(maxsize=8)
def _ids_with_marks(bits: int) -> list[str]:
    """``0,`` ``0|`` ``0;`` ``1,`` and so on, up to a number of that many bits."""
    return [f"{i // 3}{',|;'[i % 3]}" for i in range(1 << bits)]


def write_groups(t: Tokens, ends: np.ndarray) -> str:
    """Ids group by group: ``a1,a2|b1;a3|b2,b3``."""
    a_group, b_group = np.searchsorted(ends, t.a_ends), np.searchsorted(ends, t.b_ends)
    a_last = np.diff(a_group, append=len(ends)) > 0
    b_last = np.diff(b_group, append=len(ends)) > 0
    a_upto = np.searchsorted(a_group, np.arange(len(ends)), "right")
    b_before = np.searchsorted(b_group, np.arange(len(ends)), "left")
    places = np.empty(len(t.a) + len(t.b), np.int64)
    places[np.arange(len(t.a)) + b_before[a_group]] = 3 * t.a.astype(np.int64) + a_last
    places[np.arange(len(t.b)) + a_upto[b_group]] = 3 * t.b.astype(np.int64) + 2 * b_last
    table = _ids_with_marks(int(places.max()).bit_length())
    return "".join(map(table.__getitem__, places.tolist()))[:-1]


def fragment(tokens: Tokens) -> Fragment:
    """Cut tokens at the first and last place where tokens of both end."""
    places = np.intersect1d(np.append(tokens.a_start, tokens.a_ends),
                            np.append(tokens.b_start, tokens.b_ends), assume_unique=True)
    if not len(places):
        return Fragment(tokens)
    start, ends = places[0], places[1:]
    prefix = tokens.slice(None, start)
    if not len(ends):
        return Fragment(prefix, Groups("", 0, 0, 0, np.zeros(0, np.int64)), tokens.slice(start, None))
    closed = tokens.slice(start, ends[-1])
    groups = Groups(write_groups(closed, ends), len(ends), len(closed.a), len(closed.b),
                    linked_pairs(closed))
    return Fragment(prefix, groups, tokens.slice(ends[-1], None))


class Aligner:
    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a, self.b = ByteLevelVocabulary(byte_level), PieceVocabulary(pieces)

    def read(self, a_text: str, a_start: int, b_text: str, b_start: int) -> Fragment | None:
        """The fragment of a stretch of text, given as each tokenizer was cut; None if the
        pieces do not give back its bytes."""
        b = self.b.tokens(b_text, b_start)
        return b and fragment(Tokens(*self.a.tokens(a_text, a_start), a_start, *b, b_start))

    def parts(self, text: str, part_chars: int) -> Iterator[tuple[str, int, str, int]]:
        """Cut a text near every multiple of ``part_chars`` for each tokenizer."""
        begin, offset = [0, 0], [0, 0]
        for position in range(part_chars, len(text) + part_chars, part_chars):
            part = []
            for side, vocabulary in enumerate((self.a, self.b)):
                stop = vocabulary.cut(text, max(position, begin[side])) if position < len(text) else len(text)
                piece = text[begin[side]:stop]
                part += [piece, offset[side]]
                begin[side], offset[side] = stop, offset[side] + len(piece.encode())
            yield tuple(part)


@lru_cache(maxsize=1)
def worker_aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def join_fragments(fragments: list[Fragment | None]) -> Fragment | None:
    """Fragments of neighbouring parts as one; unreadable if any of them is."""
    if any(part is None for part in fragments):
        return None
    return reduce(Fragment.__add__, fragments)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema([*[(name, pa.int64()) for name in COUNTS], ("groups_sha256", pa.string()),
                     *[(name, pa.list_(pa.int32())) for name in ("pair_a", "pair_b", "times")]])
ALIGNED_SQL = (", ".join(f"{name} bigint" for name in COUNTS)
               + ", groups_sha256 string, pair_a array<int>, pair_b array<int>, times array<int>")
ROWS_AT_ONCE = 256


def _summary(whole: Fragment | None) -> tuple:
    """Counts, digest and distinct linked pairs of a whole text, as in ``ALIGNED``."""
    if whole is None:
        return 0, 0, 0, 0, "", [], [], []
    groups = whole.groups
    pairs, times = np.unique(groups.pairs, return_counts=True)
    return (groups.n_a, groups.n_b, groups.n_groups, len(groups.pairs),
            hashlib.sha256(groups.written.encode()).hexdigest(),
            pairs >> 32, pairs & 0xFFFFFFFF, times)


def _summaries(batches: Iterator[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
    """Replace the last column by the summary of what ``read`` makes of each value."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            rows = [_summary(read(value.as_py())) for value in part.columns[-1]]
            found = [pa.array(list(column), field.type)
                     for column, field in zip(zip(*rows, strict=True), ALIGNED, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found],
                                             [*part.schema.names[:-1], *ALIGNED.names])


def align_texts(texts: DataFrame, byte_level_file: str, piece_file: str,
                part_chars: int = PART_CHARS) -> DataFrame:
    """``texts`` (``row``, ``given``, ``text``) with the columns ``ALIGNED`` for the text.

    Texts of ``part_chars`` characters or more are cut, read in parts by different tasks and
    joined in a tree.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(tuple(
        bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
        for path in (byte_level_file, piece_file)))
    given = texts.schema["given"].dataType.simpleString()
    result = f"row bigint, given {given}, {ALIGNED_SQL}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*shared.value)
        return _summaries(batches, lambda text: aligner.read(f" {text}", 0, f" {text}", 0)
                          if text else None)

    def join_all(parts: list[bytes]) -> Fragment | None:
        return join_fragments([pickle.loads(part) for part in parts])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summaries(batches, join_all)

    @F.arrow_udf("array<struct<a_text: string, a_start: bigint, b_text: string, b_start: bigint>>")
    def cut(rows: pa.Array) -> pa.Array:
        aligner = worker_aligner(*shared.value)
        names = ("a_text", "a_start", "b_text", "b_start")
        return pa.array([[dict(zip(names, part, strict=True))
                          for part in aligner.parts(f" {text.as_py()}", part_chars)] for text in rows],
                        pa.list_(pa.struct(list(zip(
                            names, [pa.string(), pa.int64()] * 2, strict=True)))))

    @F.arrow_udf("binary")
    def read(a_text: pa.Array, a_start: pa.Array, b_text: pa.Array, b_start: pa.Array) -> pa.Array:
        aligner = worker_aligner(*shared.value)
        return pa.array([pickle.dumps(aligner.read(*[value.as_py() for value in part]))
                         for part in zip(a_text, a_start, b_text, b_start, strict=True)], pa.binary())

    @F.arrow_udf("binary")
    def join(rows: pa.Array) -> pa.Array:
        return pa.array([pickle.dumps(join_all(row.as_py())) for row in rows], pa.binary())

    size = F.coalesce(F.length("text"), F.lit(0))
    short = texts.where(size < part_chars).mapInArrow(align, result)
    long = texts.where(size >= part_chars)
    longest = long.agg(F.max(size)).first()[0]
    if longest is None:
        return short
    fragments = (long.select("row", "given", F.posexplode(cut("text")).alias("part", "cut"))
                 .select("row", "given", "part", "cut.*").repartition("row", "part")
                 .select("row", "given", "part",
                         read("a_text", "a_start", "b_text", "b_start").alias("fragment")))

    def neighbours(parts: DataFrame) -> DataFrame:
        """Up to ``PARTS_PER_JOIN`` neighbouring fragments of a text in one row, in order."""
        above = F.floor(F.col("part") / PARTS_PER_JOIN).cast("int")
        return (parts.groupBy("row", above.alias("part"))
                .agg(F.first("given").alias("given"),
                     F.sort_array(F.collect_list(F.struct("part", "fragment"))).alias("parts"))
                .select("row", "given", "part", F.col("parts.fragment").alias("fragments")))

    n_parts = longest // part_chars + 1
    while n_parts > PARTS_PER_JOIN:
        n_parts = -(-n_parts // PARTS_PER_JOIN)
        fragments = neighbours(fragments).select("row", "given", "part", join("fragments").alias("fragment"))
    return short.unionByName(
        neighbours(fragments).select("row", "given", "fragments").mapInArrow(finish, result))


def links_of(aligned: DataFrame) -> DataFrame:
    """(row, a, b, pair, times): the distinct linked id pairs of each text, ``pair`` being
    both ids as one number."""
    links = aligned.select("row", F.inline(F.arrays_zip("pair_a", "pair_b", "times")).alias("a", "b", "times"))
    return links.withColumn("pair", F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b"))


def score_links(aligned: DataFrame, folder: str) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs.

    Pairs that make up at least one in ``FREQUENT_PAIRS`` of all links are sent to every
    task, as there cannot be more of them than that; their links are summed where they are.
    The others, each rare by that measure, are joined.
    """
    links = links_of(aligned)
    links.groupBy("b", "pair").agg(F.sum("times").alias("count")).write.parquet(f"{folder}/counts")
    counts = aligned.sparkSession.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = counts.join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    is_frequent = F.col("count") >= total // FREQUENT_PAIRS + 1
    frequent = F.broadcast(pairs.where(is_frequent))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    rare = links.join(frequent, "pair", "left_anti").join(pairs.where(~is_frequent), "pair")
    scores = (sums(links.join(frequent, "pair")).unionByName(sums(rare))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (aligned.select("row", "given", *COUNTS, "groups_sha256").join(scores, "row", "left")
            .na.fill(0, ["n_best", "count_sum"]))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str,
                     part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` without ``text``, with what two tokenizers make of it.

    ``n_a`` and ``n_b`` tokens cover a space and the text; ``n_groups`` groups of them, whose
    ids ``groups_sha256`` digests, cover the same bytes; ``n_links`` token pairs overlap.  A
    link counts as often as its two ids are linked in the whole corpus: ``count_sum`` adds
    these counts, ``n_best`` says how many links have the highest count of their B id.

    A text that is null or empty, or that the pieces do not give back byte for byte,
    has zeros and an empty digest.  Repeated rows stay and count each time; other columns
    stay, and those with the names above are replaced.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    measures = [*COUNTS, "groups_sha256", "n_best", "count_sum"]
    given = [F.lit(None).cast("int").alias("text"), *[c for c in docs.columns if c not in ["text", *measures]]]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*given).alias("given"), "text")
    align_texts(texts, byte_level_file, piece_file, part_chars).write.parquet(f"{folder}/aligned")
    return score_links(spark.read.parquet(f"{folder}/aligned"), folder).select(
        "given.*", *measures).drop("text")
