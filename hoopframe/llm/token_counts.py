"""How many tokens every text has under a tokenizer that drops white space.

Such a tokenizer reads each run of other characters (a pre-token here) by itself,
so a text's length is the sum over its pre-tokens, and most of these are the same few
thousand words everywhere.  Their lengths form a small table that every task holds.
What the table lacks is encoded by the library where it turns up, and remembered there.
No pre-token ever travels between tasks: the table is made from one short summary of
each task, and only speed depends on what it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SUMMARY_WORDS = 10_000
COUNTED_WORDS = 500_000
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 64
_SPACE = regex.compile(r"\p{White_Space}+")
# str.split() also parts words at these four characters, which are not white space.
_CONTROL_SEPARATOR = regex.compile(r"[\x1c-\x1f]")


def pre_tokens(text: str) -> list[str]:
    """The runs of a text without white space, in order."""
    if _CONTROL_SEPARATOR.search(text):
        return [word for word in _SPACE.split(text) if word]
    return text.split()


class _Remembered(dict):
    """Lengths of the pre-tokens a worker has met, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        length = len(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = length
        return length


class WordLengths(dict):
    """Lengths of the frequent pre-tokens; others are asked from ``_Remembered``."""

    def __init__(self, tokenizer: Tokenizer, words: str = "", lengths: bytes = b""):
        super().__init__(zip(words.split(" "), lengths, strict=False))
        self._others = _Remembered(tokenizer)

    def __missing__(self, word: str) -> int:
        return self._others[word]

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


@lru_cache(maxsize=2)
def _worker_lengths(tokenizer: bytes, words: str, lengths: bytes) -> WordLengths:
    return WordLengths(Tokenizer.from_buffer(tokenizer), words, lengths)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pre-tokens that make up at least one in ``SUMMARY_WORDS`` of a task's, so at
    most that many.  Rare ones are forgotten on the way when too many differ."""
    counts: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for text in batch.column(0):
            words = pre_tokens(text.as_py() or "")
            total += len(words)
            counts.update(words)
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(SUMMARY_WORDS)))
    kept = [(word, n) for word, n in counts.items()
            if n * SUMMARY_WORDS >= total and len(word) <= REMEMBERED_CHARS]
    yield pa.RecordBatch.from_arrays([pa.array([word for word, _ in kept], pa.string()),
                                      pa.array([n for _, n in kept], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, text: str = "text", most: int = 50_000) -> list[str]:
    """Up to ``most`` pre-tokens that are frequent in the whole table."""
    summaries = docs.select(text).mapInArrow(_summaries, "word string, n bigint")
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    return [row.word for row in top.limit(most).collect()]


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """A column with the number of tokens of each whole ``text``.

    Begin and end tokens are not added; the strings of special tokens inside a text count
    as one token each, which is the library's default.  A null, empty or blank text has none.
    The file must describe a tokenizer whose pre-tokens never hold white space.
    """
    spark = docs.sparkSession
    file = spark.read.format("binaryFile").load(tokenizer_file).select("content").first()
    content = bytes(file.content)
    lengths = WordLengths(Tokenizer.from_buffer(content))
    table = [(word, n) for word in frequent_words(docs, text) if (n := lengths[word]) < 256]
    shared = spark.sparkContext.broadcast(
        (content, " ".join(word for word, _ in table), bytes(n for _, n in table)))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        known = _worker_lengths(*shared.value)
        return pa.array([known.count(t.as_py()) for t in texts], pa.int64())

    return count(F.coalesce(F.col(text), F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null texts count as empty: no bytes and no tokens.  Other columns and repeated rows stay
    as they are; columns that already have these names are replaced.  An empty table gives an
    empty table.
    """
    return (docs.withColumn("n_tokens", token_count(docs, tokenizer_file))
            .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
