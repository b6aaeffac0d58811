"""Score texts for quality with a convolutional network over their bytes.

The network looks at a text in overlapping chunks that together hold every window of bytes.
Learned filters run over each chunk, the strongest response of every filter counts, and the
mean of these over all chunks gives one probability. Labelled documents train it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes between two windows, steps in a window, and windows in a chunk.
STEP = 4
WINDOW_STEPS = 4
CHUNK_WINDOWS = 64
CHUNK_BYTES = STEP * (CHUNK_WINDOWS + WINDOW_STEPS - 1)
# Values that stand for a byte, and filters.
BYTE_VALUES = 8
FILTERS = 32
# Labelled documents that train the network, about, and chunks that each of them shows.
SAMPLE_DOCUMENTS = 3_000
SAMPLE_CHUNKS = 6
# Training: documents in a step, steps, and the learning rate.
BATCH_DOCUMENTS = 64
TRAINING_STEPS = 500
LEARNING_RATE = 0.02
# Chunks that are scored at once.
BLOCK_CHUNKS = 2_048


def chunk_count(size: int) -> int:
    """Chunks that a text of ``size`` bytes has; an empty text has one."""
    steps = -(-size // STEP)
    return max(1, -(-(steps - WINDOW_STEPS + 1) // CHUNK_WINDOWS))


def chunks(data: bytes, first: int, last: int) -> np.ndarray:
    """Chunks ``first`` to ``last - 1`` of a text, one per row, filled up with zeros."""
    move = STEP * CHUNK_WINDOWS
    part = data[first * move:(last - 1) * move + CHUNK_BYTES]
    padded = np.zeros((last - first - 1) * move + CHUNK_BYTES, np.uint8)
    padded[:len(part)] = np.frombuffer(part, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::move]


@dataclass
class ByteNetwork:
    """Values of each byte, filters over windows, and the weights of their responses."""

    values: np.ndarray     # (256, BYTE_VALUES)
    filters: np.ndarray    # (WINDOW_STEPS, STEP * BYTE_VALUES, FILTERS)
    bias: np.ndarray       # (FILTERS,)
    weights: np.ndarray    # (FILTERS,)
    offset: np.ndarray     # (1,)

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Random filters, whose responses don't count yet."""
        inputs = WINDOW_STEPS * STEP * BYTE_VALUES
        return cls(*(x.astype(np.float32) for x in (
            rng.normal(size=(256, BYTE_VALUES)),
            rng.normal(size=(WINDOW_STEPS, STEP * BYTE_VALUES, FILTERS)) * (2 / inputs) ** 0.5,
            np.zeros(FILTERS), np.zeros(FILTERS), np.zeros(1))))

    def parameters(self) -> list[np.ndarray]:
        return [self.values, self.filters, self.bias, self.weights, self.offset]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response to each window: (chunks, windows, filters)."""
        steps = self.values[data].reshape(-1, STEP * BYTE_VALUES)
        parts = (steps @ self.filters.transpose(1, 0, 2).reshape(STEP * BYTE_VALUES, -1)).reshape(
            len(data), -1, WINDOW_STEPS, FILTERS)
        total = parts[:, :CHUNK_WINDOWS, 0].copy()
        for step in range(1, WINDOW_STEPS):
            total += parts[:, step:step + CHUNK_WINDOWS, step]
        return total

    def probability(self, text: str | None) -> float:
        """The chance that a text is good, from all of its chunks."""
        data = (text or "").encode("utf-8", "surrogatepass")
        count, total = chunk_count(len(data)), np.zeros(FILTERS)
        for first in range(0, count, BLOCK_CHUNKS):
            strongest = self.responses(
                chunks(data, first, min(first + BLOCK_CHUNKS, count))).max(axis=1)
            total += np.maximum(strongest + self.bias, 0).sum(axis=0, dtype=np.float64)
        return float(chance(total / count @ self.weights + self.offset[0]))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the log loss; ``data`` is (documents, chunks, bytes)."""
        documents, shown, _ = data.shape
        flat = data.reshape(documents * shown, -1)
        responses = self.responses(flat)
        at = responses.argmax(axis=1)                                  # (chunks, filters)
        strongest = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + self.bias
        pooled = np.maximum(strongest, 0).reshape(documents, shown, FILTERS).mean(axis=1)
        error = (chance(pooled @ self.weights + self.offset[0]) - labels) / documents
        slope = np.repeat(error / shown, shown)[:, None] * self.weights * (strongest > 0)
        # Only the window of the strongest response passes the error on.
        window = at[..., None] * STEP + np.arange(WINDOW_STEPS * STEP)
        seen = flat[np.arange(len(flat))[:, None, None], window]       # (chunks, filters, bytes)
        filters = np.einsum("cfbv,cf->bvf", self.values[seen], slope, optimize=True)
        by_byte = self.filters.reshape(WINDOW_STEPS * STEP, BYTE_VALUES, FILTERS)
        back = np.einsum("bvf,cf->vcfb", by_byte, slope, optimize=True).reshape(BYTE_VALUES, -1)
        values = np.stack([np.bincount(seen.ravel(), part, 256) for part in back], axis=1)
        return [values, filters.reshape(self.filters.shape), slope.sum(axis=0),
                pooled.T @ error, error.sum(keepdims=True)]


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def train(data: np.ndarray, labels: np.ndarray, seed: int = 42) -> ByteNetwork:
    """Fit a network to documents, given by some of their chunks, with labels 0 and 1.

    Both labels are shown equally often, however rare one is, and the probabilities are those
    of such a mixture. The steps are those of Adam (Kingma and Ba), with a rate that falls to
    zero.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    chances = np.where(labels == 1, 1 / max(labels.sum(), 1), 1 / max((1 - labels).sum(), 1))
    chances = np.cumsum(chances / chances.sum())
    mean = [np.zeros_like(x) for x in network.parameters()]
    square = [np.zeros_like(x) for x in network.parameters()]
    for step in range(1, TRAINING_STEPS + 1):
        batch = np.searchsorted(chances, rng.random(BATCH_DOCUMENTS) * chances[-1])
        rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        for value, slope, m, s in zip(network.parameters(),
                                      network.gradients(data[batch], labels[batch]), mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def shown_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``SAMPLE_CHUNKS`` chunks of each text, evenly spread over all of it."""
    for batch in batches:
        found = []
        for text in batch.column(1):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            at = np.linspace(0, chunk_count(len(data)) - 1, SAMPLE_CHUNKS).round().astype(int)
            found.append(b"".join(chunks(data, i, i + 1).tobytes() for i in at.tolist()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                         names=["label", "shown"])


def fit_quality(texts: DataFrame, labels: DataFrame, seed: int = 42) -> ByteNetwork | None:
    """Train on about ``SAMPLE_DOCUMENTS`` random labelled texts, twice as many at most.

    ``texts`` has ``id, text``, ``labels`` has ``id, label`` with labels 0 and 1. Without any
    labelled text there is no network.
    """
    rows = labels.filter(F.col("label").isin(0, 1)).distinct()
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = rows.filter(draw < SAMPLE_DOCUMENTS / max(rows.count(), 1))  # bounded, so broadcast
    sample = (texts.join(F.broadcast(drawn), "id")
              .select(F.col("label").cast("int").alias("label"), "text")
              .mapInArrow(shown_chunks, "label int, shown binary")
              .orderBy(F.xxhash64("shown"), "label").limit(2 * SAMPLE_DOCUMENTS).toPandas())
    if sample.empty:
        return None
    data = np.frombuffer(b"".join(sample["shown"]), np.uint8).reshape(
        len(sample), SAMPLE_CHUNKS, CHUNK_BYTES)
    return train(data, sample["label"].to_numpy(np.float32), seed)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  least_score: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``id_col, score, predicted``.

    ``labels`` has ``id_col`` and ``label_col`` (1 for good texts, 0 for others; other values
    and null teach nothing). Only its rows where ``training``, a condition on ``id_col``, holds
    train the network. ``score`` is the probability of label 1 if both labels were equally
    frequent, from the whole text and nothing else; null counts as an empty text. ``predicted``
    is 1 from ``least_score`` on. Without labels all scores are 0.5.
    """
    taught = labels.filter(training).select(F.col(id_col).alias("id"),
                                            F.col(label_col).alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    network = fit_quality(texts, taught)
    if network is None:
        scored = texts.select("id", F.lit(0.5).alias("score"))
    else:
        shipped = docs.sparkSession.sparkContext.broadcast(network)  # of fixed size

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [shipped.value.probability(text.as_py()) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.float64())], names=["id", "score"])

        kind = docs.schema[id_col].dataType.simpleString()
        scored = texts.mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score",
                         (F.col("score") >= least_score).cast("int").alias("predicted"))
