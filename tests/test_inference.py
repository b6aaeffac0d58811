"""Model jobs: batching, one model per task, one checkpoint load per task."""

import os
import struct

import numpy as np
from pyspark.sql import functions as F

from capstan.operators import inference as inf


def test_embedding_is_per_text_and_keeps_remainders(spark):
    texts = [f"caption number {i % 40}" for i in range(129)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "caption_id bigint, caption string")
    for size in (1, 7, 128):
        out = {r.caption_id: r.embedding for r in
               inf.embed_captions(rows.repartition(3), batch_size=size).collect()}
        assert len(out) == 130
        expected = inf.HashingSentenceEncoder().encode(texts[:129])
        assert np.allclose(np.array([out[i] for i in range(129)]), expected, atol=1e-6)
        assert out[1] == out[41]
    empty = inf.embed_captions(rows.limit(0))
    assert empty.count() == 0


def test_generation_loads_each_checkpoint_once(spark):
    class CountingGenerator:
        """Names in each image the load of its checkpoint."""

        def load(self, checkpoint):
            self.checkpoint, self.mark = checkpoint, os.urandom(8)

        def generate(self, prompt, steps, guidance):
            return struct.pack(">q", self.checkpoint) + self.mark

    requests = spark.range(60).select(
        F.col("id").alias("request_id"), F.format_string("f%d.png", "id").alias("file_name"),
        F.lit("a prompt").alias("prompt"), F.lit(32).alias("steps"),
        F.lit(7.5).alias("guidance"), (F.col("id") % 3 * 40000).alias("checkpoint"))
    for tasks, most in ((1, 1), (2, 2)):
        rows = inf.generate_batch(requests, CountingGenerator, tasks).collect()
        assert sorted(r.request_id for r in rows) == list(range(60))
        assert all(struct.unpack(">q", r.image[:8])[0] == r.checkpoint for r in rows)
        for checkpoint in (0, 40000, 80000):
            assert len({r.image[8:] for r in rows if r.checkpoint == checkpoint}) <= most


def test_tokenizer_job_matches_the_tokenizer(spark):
    rows = spark.createDataFrame([(1, "A dog"), (2, ""), (3, None), (4, " ".join(["w"] * 90))],
                                 "caption_id bigint, caption string")
    out = {r.caption_id: r for r in inf.tokenize_captions(rows).collect()}
    assert set(out) == {1, 2, 4}
    ids = inf.HashingWordTokenizer().encode(["A dog"])[0]
    assert out[1].input_ids[:4] == [49406] + ids + [49407]
    assert out[2].content_tokens == 0 and sum(out[2].attention_mask) == 2
    assert out[4].content_tokens == 90 and len(out[4].input_ids) == 77


def test_latent_scaling_keeps_length(spark):
    rows = spark.createDataFrame([(1, [1.0, -2.0]), (2, []), (3, [0.0, 0.0])],
                                 "caption_id bigint, latent array<float>")
    out = {r.caption_id: r.scaled for r in inf.latent_scale(rows).collect()}
    assert np.allclose(out[1], [0.18215, -0.3643]) and out[2] == [] and out[3] == [0.0, 0.0]
