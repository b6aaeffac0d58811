"""The byte network: its slopes, its view of whole texts, and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from capstan.llm import quality


def made_up_texts(rng, count):
    """Invented texts, of which a quarter have junk between their words."""
    for number in range(count):
        good = rng.random() < 0.75
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
                 for _ in range(rng.randint(5, 400))]
        yield number, (" " if good else " #%& ").join(words), int(good)


def test_chunks_hold_every_window_once():
    for size in (0, 1, 15, 16, 17, 267, 268, 269, 5000):
        data = bytes(i % 251 + 1 for i in range(size))
        found = quality.chunks(data, 0, quality.chunk_count(size))
        width = quality.STEP * quality.WINDOW_STEPS
        windows = [row[i:i + width].tobytes() for row in found
                   for i in range(0, quality.CHUNK_WINDOWS * quality.STEP, quality.STEP)]
        wanted = [data[i:i + width].ljust(width, b"\0") for i in range(0, max(size - 12, 1), 4)]
        assert windows[:len(wanted)] == wanted
        assert not any(map(any, windows[len(wanted):])) or size % 4 or size > 12


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    network = quality.ByteNetwork.untrained(rng)
    for name in ("values", "filters", "bias", "weights", "offset"):
        value = getattr(network, name).astype(np.float64)
        setattr(network, name, value + rng.normal(size=value.shape) * 0.1)
    data = rng.integers(0, 256, (3, 2, quality.CHUNK_BYTES)).astype(np.uint8)
    labels = np.array([0.0, 1.0, 1.0])

    def loss():
        pooled = np.maximum(network.responses(data.reshape(6, -1)).max(axis=1) + network.bias, 0)
        share = quality.chance(pooled.reshape(3, 2, -1).mean(axis=1) @ network.weights
                               + network.offset[0])
        return -np.mean(labels * np.log(share) + (1 - labels) * np.log(1 - share))

    for value, slope in zip(network.parameters(), network.gradients(data, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        step, before = 1e-6, value[at]
        value[at] = before + step
        above = loss()
        value[at] = before - step
        below = loss()
        value[at] = before
        assert np.isclose((above - below) / (2 * step), slope[at], rtol=1e-3)


def test_held_out_texts_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_STEPS", 120)
    rows = list(made_up_texts(random.Random(2), 400))
    rows += [(900, None, None), (901, "", None), (902, "x" * 2_000_000, None), (None, "abc", None)]
    docs = spark.createDataFrame([(i, t, 7.0) for i, t, _ in rows],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q, 1) for i, _, q in rows] + [(1, 5, 1), (None, 1, 1)],
                                   "doc_id long, quality int, text int")
    found = quality.score_quality(docs, labels, F.col("doc_id") % 5 != 0)
    again = quality.score_quality(docs.repartition(7), labels, F.col("doc_id") % 5 != 0)
    scores = {row.doc_id: row.score for row in found.collect()}
    assert scores == {row.doc_id: row.score for row in again.collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == q for i, _, q in rows[:400] if i % 5 == 0]
    assert np.mean(right) >= 0.95


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(1, 0.5, 1), (2, 0.5, 1)]
