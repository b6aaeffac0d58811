"""Composed jobs on corpora built in the test: clustering laws, resumable sweeps."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from capstan.functions.png import encode_rgb
from capstan.operators import inference as inf
from capstan.plans import jobs
from capstan.sources.assignments_csv import read_assignments_csv
from capstan.sources.corpus import NESTED_SCHEMA

WORDS = ["dog", "cat", "boat", "train", "kite", "pizza", "clock", "horse"]


def _corpus(spark, n=60):
    rows = []
    for i in range(n):
        text = " ".join(WORDS[(i + j) % len(WORDS)] for j in range(i % 3 + 1))
        rows.append((None, i % 4, i, (text if i % 11 else None, None, None)))
    rows.append(rows[5])
    return spark.createDataFrame(rows, NESTED_SCHEMA)


def test_cluster_captions_obeys_the_clustering_laws(spark, scratch):
    corpus = _corpus(spark)
    captions = jobs.eligible_captions(corpus, "nested")
    run = jobs.cluster_captions(captions, scratch, n=40, k=4, starts=3, seed=42)
    rows = run.assignments.collect()
    assert len(rows) == 40 and len({r.caption_id for r in rows}) == 40
    assert all(r.caption is not None for r in rows)
    assert run.fit.cost == min(run.fit.start_costs)
    texts = [r.caption for r in rows]
    vectors = inf.HashingSentenceEncoder().encode(texts).astype(np.float64)
    labels = np.array([r.cluster_id for r in rows])
    means = np.array([vectors[labels == c].mean(axis=0) for c in sorted(set(labels))])
    ids = sorted(set(labels))
    d = ((vectors[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(rows)), [ids.index(c) for c in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    written = read_assignments_csv(spark, run.csv_path)
    assert written.count() == 40
    assert sum(r.rows for r in run.sizes.collect()) == 40
    again = jobs.cluster_captions(captions.repartition(5), scratch + "/again", n=40, k=4,
                                  starts=3, seed=42)
    assert {r.caption_id for r in again.assignments.collect()} == {r.caption_id for r in rows}


def test_sweep_render_resumes_by_request_id(spark, scratch):
    requests = spark.range(6).select(
        F.col("id").alias("request_id"), F.lit("a fox").alias("prompt"),
        F.lit("a_fox").alias("slug"), (F.lit(30) + F.col("id")).cast("int").alias("steps"),
        F.lit(7.5).alias("guidance"), F.col("id").cast("int").alias("grid_row"),
        F.lit(0).alias("grid_col"))
    results = os.path.join(scratch, "results")
    first = jobs.sweep_render(requests.filter("request_id < 3"), results)
    assert first.count() == 3
    full = jobs.sweep_render(requests, results)
    assert sorted(r.request_id for r in full.collect()) == list(range(6))
    assert spark.read.parquet(results).count() == 6
    before = {r.request_id: r.image for r in first.collect()}
    after = {r.request_id: r.image for r in full.collect()}
    assert all(after[i] == before[i] for i in before)


def test_a_stopped_clustering_goes_on_in_its_work_folder(spark, scratch):
    captions = jobs.eligible_captions(_corpus(spark), "nested")

    class Unavailable:
        def encode(self, texts):
            raise RuntimeError("the model is gone")

    with pytest.raises(Exception, match="the model is gone"):
        jobs.cluster_captions(captions, scratch, n=30, k=3, starts=2, model_factory=Unavailable)
    first = jobs.cluster_captions(captions, scratch, n=30, k=3, starts=2)
    again = jobs.cluster_captions(captions, scratch, n=30, k=3, starts=2,
                                  model_factory=Unavailable)  # every step is finished
    assert sorted(first.assignments.collect()) == sorted(again.assignments.collect())
    assert again.assignments.count() == 30 and first.fit == again.fit


def test_a_work_folder_keeps_to_its_parameters(spark, scratch):
    captions = jobs.eligible_captions(_corpus(spark), "nested")
    jobs.cluster_captions(captions, scratch, n=30, k=3, starts=2)
    with pytest.raises(jobs.OtherParameters, match="other k, seed;"):
        jobs.cluster_captions(captions, scratch, n=30, k=4, starts=2, seed=1)
    _corpus(spark).write.parquet(scratch + "/corpus")
    stored = jobs.eligible_captions(spark.read.parquet(scratch + "/corpus"), "nested")
    with pytest.raises(jobs.OtherParameters, match="other files;"):
        jobs.cluster_captions(stored, scratch, n=30, k=3, starts=2)
