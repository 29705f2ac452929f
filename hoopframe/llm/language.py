"""Language identification that allows for several languages in one text.

A language is a distribution over byte trigrams, counted over all labelled
documents.  A text is seen as a mixture of languages: expectation-maximisation
estimates the share of each, and a language joins the set only if it raises the
likelihood by more than a penalty (Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
BYTES_AT_ONCE = 1 << 22
UNDETERMINED = "und"


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased text."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data) - 2, BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a partition by language, one row for each that occurs."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in totals:
                totals[lang] = np.zeros(BUCKETS, np.int64)
            totals[lang] += trigram_counts(text.as_py())
    for lang, counts in totals.items():
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)),
             pa.array(counts[bucket])], ["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood`` has a row of trigram probabilities for each language.  A
    further language costs ``penalty`` times the logarithm of the text's length."""
    languages: list[str]
    likelihood: np.ndarray
    penalty: float

    def _fit(self, rows: np.ndarray, counts: np.ndarray, share: np.ndarray
             ) -> tuple[np.ndarray, float]:
        """Shares of the languages in ``rows`` by expectation-maximisation."""
        total = counts.sum()
        while True:
            mixed = share @ rows
            new = share * (rows @ (counts / mixed)) / total
            moved = np.abs(new - share).max()
            share = new
            if moved < 1e-3:
                return share, float(counts @ np.log(share @ rows))

    def shares(self, text: str) -> dict[str, float]:
        """The languages of ``text`` with their shares, largest first."""
        if not self.languages or not any(map(str.isalpha, text)):
            return {}
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        counts, rows = counts[seen].astype(np.float64), self.likelihood[:, seen]
        everywhere = np.full(len(rows), 1 / len(rows))
        order = np.argsort(-self._fit(rows, counts, everywhere)[0], kind="stable")
        cost = self.penalty * np.log(counts.sum() + 1)
        share, best = np.ones(1), float(counts @ np.log(rows[order[0]]))
        for size in range(2, len(order) + 1):
            fitted, likelihood = self._fit(rows[order[:size]], counts, np.full(size, 1 / size))
            if likelihood - best <= cost:
                break
            share, best = fitted, likelihood
        ranked = sorted(zip(share.tolist(), order.tolist()), key=lambda x: (-x[0], x[1]))
        return {self.languages[i]: s for s, i in ranked}


def learn_languages(docs: DataFrame, penalty: float = 3.0, smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of all rows with a ``lang`` and a ``text``.

    The counts are added up in Spark; what reaches the driver is one number for
    each language and trigram bucket, however large the corpus."""
    counted = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
               .select("lang", "text").mapInArrow(_count_languages, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counted["lang"].to_pylist(), object)
    languages = sorted(set(names))
    counts = np.full((len(languages), BUCKETS), smoothing)
    row = {name: i for i, name in enumerate(languages)}
    counts[[row[n] for n in names], counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True), penalty)


def language_column(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct ``lang_pred, score, languages`` for every whole text: the language
    with the largest share, that share, and all languages found.

    A text that is null or has no letters is ``und`` with score zero."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, languages: array<string>>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.shares(t or "") or {UNDETERMINED: 0.0} for t in texts.to_pylist()]
        return pa.array(
            [{"lang_pred": next(iter(f)), "score": min(1.0, next(iter(f.values()))),
              "languages": list(f)} for f in found],
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                       ("languages", pa.list_(pa.string()))]))
    return identify(text)
