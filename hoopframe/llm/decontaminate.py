"""Benchmark decontamination: find test items inside training documents.

The test items form a BM25 inverted index whose terms are pairs of neighbouring
words.  A weight is an item's BM25 weight of a term divided by the sum over the
item, so a passage that holds the whole item scores 1 whatever its length.
Every document is cut into overlapping passages, and each passage is a query.
Block-max WAND returns all items that score above the threshold: it skips those
whose upper bounds cannot add up to it.  A hit counts once the item's question
and its answer are both found in the passage as five-word shingles.  Short ones
are also compared word by word, since one changed word voids up to five shingles.

Items of a few words have too few pairs to be ranked.  They are looked up by the
hash of their question and count only where they stand word for word.

Documents are only scanned, never shuffled.  Items are indexed in blocks of a
bounded size, and one block's index at a time is broadcast to the tasks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scripts written without spaces, where each character counts as a word: Thai, Lao,
# Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e01-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u0f40-\u0f84\u0f90-\u0fbc\u1000-\u1049\u1050-\u109f"
            "\u1780-\u17d3\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
            "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff")
WORD = re.compile(r"\w+")
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SHINGLE_WORDS = 5
ALIGNED_WORDS = 30  # from here on, one changed word leaves four fifths of the shingles
K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 64
HITS = ("doc_id bigint, item_id bigint, score double, question_overlap double, "
        "answer_overlap double")


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    if text.isascii() or not CHARACTER.search(text):
        return WORD.findall(text)
    return WORD_OR_CHARACTER.findall(text)


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; of a shorter text, the whole."""
    return {tuple(words[i:i + SHINGLE_WORDS])
            for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


def words_in_order(part: list[str], passage: list[str]) -> float:
    """Share of the part's words that stay when the fewest words are changed, added
    or left out to find it in the passage."""
    number = {w: i for i, w in enumerate(part)}
    text = np.array([number.get(w, -1) for w in passage], np.int64)
    place = np.arange(len(text) + 1)
    edits = np.zeros(len(text) + 1, np.int64)
    for word in part:
        changed = np.minimum(edits[:-1] + (text != number[word]), edits[1:] + 1)
        edits = np.minimum.accumulate(np.r_[edits[0] + 1, changed] - place) + place
    return 1 - int(edits.min()) / len(part)


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's shingles in the passage, or of a short part's words if
    that is more; 1 for an empty part."""
    wanted = shingles(part)
    if not wanted:
        return 1.0
    length = min(len(part), SHINGLE_WORDS)
    found = {tuple(passage[i:i + length]) for i in range(len(passage) - length + 1)}
    share = len(wanted & found) / len(wanted)
    if share < 1 and len(part) < ALIGNED_WORDS:
        share = max(share, words_in_order(part, passage))
    return share


def is_copy(parts: Sequence[list[str]], overlaps: Sequence[float], similarity: float) -> bool:
    """Whether every part is similar enough.  A part of two to four words may lack
    one of them if the parts together are similar enough."""
    if min(overlaps) >= similarity:
        return True
    words = sum(map(len, parts))
    return (sum(len(p) * o for p, o in zip(parts, overlaps)) >= similarity * words
            and all(o >= similarity or len(p) > 1 and round((1 - o) * len(p)) <= 1
                    for p, o in zip(parts, overlaps)))


class Postings:
    """Items that hold a term, ascending, with weights and their maxima by block."""

    def __init__(self, entries: list[tuple[int, float]]):
        self.items = [item for item, _ in entries]
        self.weights = [weight for _, weight in entries]
        self.block_max = [max(self.weights[i:i + POSTINGS_PER_BLOCK])
                          for i in range(0, len(entries), POSTINGS_PER_BLOCK)]
        self.most = max(self.block_max)


class ItemIndex:
    """BM25 index over (item_id, question, answer) rows."""

    def __init__(self, rows: list[tuple[int, str | None, str | None]], min_words: int):
        parts = [(item_id, words_of(question), words_of(answer))
                 for item_id, question, answer in rows]
        self.parts = [p for p in parts if len(p[1]) + len(p[2]) >= min_words]
        short = [p for p in parts if 0 < len(p[1]) + len(p[2]) < min_words]
        texts = [question + answer for _, question, answer in self.parts]
        self.passage_words = 2 * max(map(len, texts), default=1)
        self.short_words = 2 * min_words
        self.vocabulary = {w: i for i, w in enumerate(sorted(
            {w for t in texts for w in t} | {w for _, *p in short for w in p[0] or p[1]}))}
        self.short = defaultdict(list)
        for item_id, question, answer in short:
            self.short[tuple(question or answer)].append((item_id, answer if question else []))
        runs = defaultdict(list)
        for first in self.short:
            runs[len(first)].append(int(self._runs(self.ids(first), len(first))[0]))
        self.short_runs = {length: np.unique(np.array(codes, np.uint64))
                           for length, codes in runs.items()}
        counts = [Counter(self._pairs(self.ids(t)).tolist()) for t in texts]
        holding = Counter(term for c in counts for term in c)
        mean = sum(map(len, texts)) / max(1, len(texts))
        postings = defaultdict(list)
        for item, (text, terms) in enumerate(zip(texts, counts)):
            norm = K1 * (1 - B + B * len(text) / mean)
            weight = {t: math.log(1 + (len(texts) - holding[t] + 0.5) / (holding[t] + 0.5))
                      * n * (K1 + 1) / (n + norm) for t, n in terms.items()}
            total = sum(weight.values())
            for term, w in weight.items():
                postings[term].append((item, w / total))
        self.terms = np.array(sorted(postings), np.int64)
        self.postings = [Postings(postings[t]) for t in self.terms.tolist()]
        self.most = np.array([p.most for p in self.postings])

    def ids(self, words: Sequence[str]) -> np.ndarray:
        """Number of each word; negative if it is unknown."""
        get = self.vocabulary.get
        return np.array([get(w, -1) for w in words], np.int64)

    @staticmethod
    def _runs(ids: np.ndarray, length: int) -> np.ndarray:
        """Hash of each run of ``length`` words."""
        n = max(0, len(ids) - length + 1)
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n].astype(np.uint64)
        return total

    def short_items(self, words: list[str], ids: np.ndarray) -> set[int]:
        """Short items that stand in ``words`` in full, the answer soon after the
        question."""
        found = set()
        for length, codes in self.short_runs.items():
            for at in np.flatnonzero(np.isin(self._runs(ids, length), codes)).tolist():
                following = words[at + length:at + self.short_words]
                for item_id, answer in self.short.get(tuple(words[at:at + length]), ()):
                    if item_id not in found and any(
                            following[i:i + len(answer)] == answer
                            for i in range(len(following) - len(answer) + 1)):
                        found.add(item_id)
        return found

    def _pairs(self, ids: np.ndarray) -> np.ndarray:
        """Code of each pair of neighbouring words; negative if one is unknown."""
        return np.where((ids[:-1] >= 0) & (ids[1:] >= 0),
                        ids[:-1] * len(self.vocabulary) + ids[1:], -1)

    def passages(self, ids: np.ndarray, threshold: float) -> Iterator[tuple[int, set[int]]]:
        """Start and known terms of every passage whose terms' largest weights
        add up to the threshold.  Passages overlap by half, so an item lies
        whole in at least one."""
        codes = self._pairs(ids)
        place = np.flatnonzero(codes >= 0)
        if not len(place) or not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, codes[place]), len(self.terms) - 1)
        known = self.terms[term] == codes[place]
        place, term = place[known], term[known]
        if not len(place):
            return
        step = self.passage_words // 2
        first = np.searchsorted(place, np.arange(0, len(ids), step))
        last = np.searchsorted(place, np.arange(0, len(ids), step) + self.passage_words - 1)
        bound = np.r_[0.0, np.cumsum(self.most[term])]
        for i in np.flatnonzero(bound[last] - bound[first] >= threshold - 1e-6):
            yield int(i) * step, set(term[first[i]:last[i]].tolist())

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose weights of ``terms`` add up to ``threshold`` or more,
        by block-max WAND."""
        threshold -= 1e-9
        lists = [[p.items[0], 0, p] for p in map(self.postings.__getitem__, terms)]
        found = []

        def advance(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
            cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else math.inf

        while True:
            lists = sorted((c for c in lists if c[0] < math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for place, cursor in enumerate(lists):
                bound += cursor[2].most
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            while place + 1 < len(lists) and lists[place + 1][0] == pivot:
                place += 1
            bound, block_end = 0.0, math.inf
            for _, at, postings in lists[:place + 1]:
                at = bisect_left(postings.items, pivot, at)
                if at < len(postings.items):
                    block = at // POSTINGS_PER_BLOCK
                    bound += postings.block_max[block]
                    last = min((block + 1) * POSTINGS_PER_BLOCK, len(postings.items)) - 1
                    block_end = min(block_end, postings.items[last])
            if bound < threshold:
                following = lists[place + 1][0] if place + 1 < len(lists) else math.inf
                target = min(max(block_end, pivot) + 1, following)
            else:
                target = pivot
                if lists[0][0] == pivot:
                    score = sum(p.weights[at] for _, at, p in lists[:place + 1])
                    if score >= threshold:
                        found.append((pivot, score))
                    target = pivot + 1
            for cursor in lists[:place + 1]:
                if cursor[0] < target:
                    advance(cursor, target)


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in items.select("item_id", "question", "answer").toLocalIterator():
        block.append(tuple(row))
        size += len(row.question or "") + len(row.answer or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, score: float = 0.6, similarity: float = 0.8,
               min_words: int = 8, block_chars: int = 16_000_000) -> DataFrame:
    """One row per document and test item found in it, with the BM25 score and
    the overlaps of the best passage.

    ``items`` has ``item_id, question, answer``.  A hit scores at least
    ``score`` and has at least ``similarity`` of the question's and of the
    answer's shingles or words; one changed word does not void a part of two words
    or more.  Case and punctuation do not count, and in scripts without
    spaces each character is a word.  Items of fewer than ``min_words`` words must
    stand in the document word for word, with the answer soon after the question;
    an item of a single word is thus found wherever that word stands.  Null or empty
    texts match nothing, and an item without an answer is judged by its question.
    Repeated rows give one result.  Each block of ``block_chars`` characters of
    items costs one scan of the documents.
    """
    spark = docs.sparkSession
    hits = [spark.createDataFrame([], HITS)]
    for block in _item_blocks(items, block_chars):
        index = spark.sparkContext.broadcast(ItemIndex(block, min_words))
        hits.append(docs.select(F.col("doc_id").cast("bigint"), "text")
                    .mapInArrow(_search_documents(index, score, similarity), HITS).checkpoint())
        index.destroy()
    return (reduce(DataFrame.unionByName, hits).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def _search_documents(shared, score: float, similarity: float):
    names = [column.split()[0] for column in HITS.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                ids = index.ids(words)
                rows += [(doc_id, item_id, 1.0, 1.0, 1.0) for item_id in index.short_items(words, ids)]
                for start, terms in index.passages(ids, score):
                    passage = words[start:start + index.passage_words]
                    for item, found in index.search(terms, score):
                        item_id, question, answer = index.parts[item]
                        overlaps = overlap(question, passage), overlap(answer, passage)
                        if is_copy((question, answer), overlaps, similarity):
                            rows.append((doc_id, item_id, found, *overlaps))
            columns = list(zip(*rows)) or [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return search


def question_and_answer(items: DataFrame) -> DataFrame:
    """Items given as one ``text``: the last sentence is taken as the answer and
    what stands before it as the question; a single sentence is all question."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    whole = F.coalesce("text", F.lit(""))
    split = whole.rlike(parts)
    return items.select(
        F.col("item_id").cast("bigint"),
        F.when(split, F.regexp_extract(whole, parts, 1)).otherwise(whole).alias("question"),
        F.when(split, F.regexp_extract(whole, parts, 2)).otherwise("").alias("answer"))
