"""Quality classifier: a small convolutional network over bytes, in numpy.

A text's bytes are embedded and passed through learned filters that look at
eight bytes at a time.  The strongest response of each filter is kept for every
chunk of 512 bytes; chunks overlap by half and cover the whole text.  The mean
over the chunks goes through a hidden layer into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT = 4            # bytes between two filter positions; a filter sees two segments
HALF = 256             # bytes in half a chunk
POSITIONS = HALF // SEGMENT
BYTES_AT_ONCE = 1 << 20


def _padded(text: bytes) -> np.ndarray:
    """The text with zeros at its end, in whole halves, at least two."""
    size = max(2, -(-(len(text) + SEGMENT) // HALF)) * HALF
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


class ByteConvNet:
    """Weights by name; ``score`` needs only numpy."""

    def __init__(self, seed: int = 0, width: int = 8, filters: int = 32, hidden: int = 16):
        random = np.random.default_rng(seed)
        shapes = {"embedding": (256, width), "first": (SEGMENT * width, filters),
                  "second": (SEGMENT * width, filters), "bias": (filters,),
                  "hidden": (filters, hidden), "hidden_bias": (hidden,), "out": (hidden,),
                  "out_bias": (1,)}
        self.weights = {name: (random.normal(0, 1 / np.sqrt(shape[0] if name != "embedding" else 4),
                                             shape) * (not name.endswith("bias"))).astype(np.float32)
                        for name, shape in shapes.items()}

    def _responses(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded segments, and filter responses by half chunk and position.
        ``ends`` are the texts' last positions, whose second segment is padding."""
        w = self.weights
        segments = w["embedding"][data].reshape(len(data) // SEGMENT, -1)
        responses = segments @ w["first"] + w["bias"]
        responses[:-1] += segments[1:] @ w["second"]
        responses[ends] = -1e9
        return segments, responses.reshape(-1, POSITIONS, responses.shape[1])

    def _pool(self, strongest: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Mean over each text's chunks of the strongest responses."""
        begin = np.cumsum(halves) - halves
        inside = np.ones(len(strongest), bool)
        inside[begin + halves - 1] = False
        left = np.flatnonzero(inside)
        text = np.repeat(np.arange(len(halves)), halves - 1)
        chunk = np.maximum(np.maximum(strongest[left], strongest[left + 1]), 0)
        first = np.cumsum(halves - 1) - (halves - 1)
        mean = np.add.reduceat(chunk, first) / (halves - 1)[:, None]
        return mean, chunk, left, text

    def _head(self, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        hidden = np.tanh(mean @ w["hidden"] + w["hidden_bias"])
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text.  Long texts are convolved
        piece by piece; only the strongest responses are held."""
        strongest, halves = [], []
        for text in texts:
            data = _padded(text)
            halves.append(len(data) // HALF)
            for start in range(0, len(data), BYTES_AT_ONCE):
                part = data[start:start + BYTES_AT_ONCE + SEGMENT]
                whole = len(part) // HALF * HALF
                last = whole // SEGMENT - 1
                if len(part) > whole:  # more of the text follows
                    part = np.concatenate((part, np.zeros(HALF - SEGMENT, np.uint8)))
                    last = len(part) // SEGMENT - 1
                strongest.append(self._responses(part, np.array([last]))[1].max(axis=1)[:whole // HALF])
        mean = self._pool(np.concatenate(strongest), np.array(halves))[0]
        return self._head(mean)[1].astype(np.float64)

    def gradients(self, texts: list[bytes], good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch."""
        w, padded = self.weights, [_padded(t) for t in texts]
        halves = np.array([len(p) // HALF for p in padded])
        data = np.concatenate(padded)
        segments, responses = self._responses(data, np.cumsum(halves) * POSITIONS - 1)
        strongest = responses.max(axis=1)
        mean, chunk, left, text = self._pool(strongest, halves)
        hidden, score = self._head(mean)
        error = (score - good) / len(good)
        back = np.outer(error, w["out"]) * (1 - hidden ** 2)
        at_chunk = (back @ w["hidden"].T / (halves - 1)[:, None])[text] * (chunk > 0)
        half = left[:, None] + (strongest[left + 1] > strongest[left])
        filters = np.broadcast_to(np.arange(chunk.shape[1]), chunk.shape)
        place = half * POSITIONS + responses.argmax(axis=1)[half, filters]
        grads = {"hidden": mean.T @ back, "hidden_bias": back.sum(axis=0), "out": hidden.T @ error,
                 "out_bias": error.sum(keepdims=True), "bias": at_chunk.sum(axis=0)}
        at_byte = np.zeros((256, w["embedding"].shape[1]))
        for name, offset in (("first", 0), ("second", 1)):
            grads[name] = np.einsum("cf,cfk->kf", at_chunk, segments[place + offset])
            seen = data.reshape(-1, SEGMENT)[place + offset].ravel()
            amounts = (at_chunk[:, :, None] * w[name].T).reshape(len(seen), -1)
            for k in range(at_byte.shape[1]):
                at_byte[:, k] += np.bincount(seen, amounts[:, k], 256)
        grads["embedding"] = at_byte
        return grads

    def fit(self, texts: list[bytes], good: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 0.003, seed: int = 0) -> ByteConvNet:
        """Adam over shuffled batches."""
        random, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                step += 1
                for k, g in self.gradients([texts[i] for i in chosen], good[chosen]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (rate * first[k] / (1 - 0.9 ** step) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000,
                  sample_bytes: int = 8192) -> ByteConvNet:
    """Train on the ``text`` of ``docs`` with the ``quality`` (1 good, 0 poor) that
    ``labels`` give by ``doc_id``.

    At most ``rows`` labels are used, those with the smallest hashes of their id,
    and a text longer than ``sample_bytes`` is represented by chunks taken at even
    distances over its whole length; this bounds the driver's memory.  Rows without
    text or label are left out; without any rows the network is untrained.
    """
    @F.arrow_udf("binary")
    def sampled(texts: pa.Array) -> pa.Array:
        parts = []
        for text in texts.to_pylist():
            data = text.encode()
            if len(data) > sample_bytes:
                starts = np.linspace(0, len(data) - 2 * HALF, sample_bytes // (2 * HALF)).astype(int)
                data = b"".join(data[s:s + 2 * HALF] for s in starts)
            parts.append(data)
        return pa.array(parts, pa.binary())

    chosen = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    # At most ``rows`` pairs of numbers, so the broadcast is small at any scale.
    known = (docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", sampled(F.col("text")).alias("data")).toArrow()
             .sort_by([("doc_id", "ascending"), ("data", "ascending")]))
    return ByteConvNet().fit([bytes(d) for d in known["data"].to_pylist()],
                             np.array(known["quality"].to_pylist(), np.float32))


def quality_column(docs: DataFrame, network: ByteConvNet, text: Column) -> Column:
    """Probability of good quality for every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score([(t.as_py() or "").encode()]) for t in texts]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))
    return score(text)
