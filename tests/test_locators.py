"""Rows are chosen by where they are stored, without moving their large columns."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capstan.functions.png import encode_rgb
from capstan.operators.locators import located, settled, stored
from capstan.plans import from_tables, jobs
from capstan.sources.corpus import NESTED_SCHEMA


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[:text.find("+- == Initial Plan ==")] if "== Initial Plan ==" in text else text


def moving_steps(plan: str, column: str) -> list[str]:
    """Sorts, aggregates and exchanges whose subtree scans the column."""
    lines, found = plan.splitlines(), []
    depth = [len(re.match(r"[\s:+\-|]*", line)[0]) for line in lines]
    for i, line in enumerate(lines):
        if re.search(r"\b(Sort|SortAggregate|HashAggregate|ObjectHashAggregate|Window|Exchange)\b",
                     line) and "Broadcast" not in line:
            below = []
            for j in range(i + 1, len(lines)):
                if depth[j] <= depth[i]:
                    break
                below.append(lines[j])
            if any("FileScan" in x and f"{column}#" in x.split("Batched")[0] for x in below):
                found.append(line.strip())
    return found


def test_copies_leave_one_row_each(spark, scratch):
    rows = [(1, "a", 5), (1, "a", 5), (2, "b", 1), (None, "c", 1), (None, "c", 1), (1, "z", 9)]
    table = spark.createDataFrame(rows, "key int, value string, time int")
    table.repartition(3).write.parquet(scratch + "/t")
    latest = F.max(F.struct("time", "_file", "_row"))
    for source in (table, spark.read.parquet(scratch + "/t")):  # made in memory, and stored
        kept = settled(located(source), "key", latest, F.count("value").alias("n"))
        assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
            [(1, "z", 9, 3), (2, "b", 1, None), (None, "c", 1, None), (None, "c", 1, None)],
            "key int, value string, time int, n long").collect()))


def test_content_of_old_versions_is_not_moved(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    plan = plan_of(from_tables.render_latest(spark, tables))
    assert "FileScan" in plan and not moving_steps(plan, "content"), plan
    # The check itself sees content that is moved.
    moved = spark.read.parquet(os.path.join(tables, "render_outputs.parquet")).groupBy("path").agg(
        F.max("content"))
    assert moving_steps(plan_of(moved), "content")


def test_quarantine_writes_whole_rows_once(spark, scratch):
    good = encode_rgb(np.zeros((3, 3, 3), np.uint8))
    # Truncated image bytes, made up for the test.
    rows = [((good, "p"), i, i, ("text", None, None)) for i in range(5)] * 2
    rows += [((good[:20], "p"), 9, 9, ("text", None, None))]
    corpus = spark.createDataFrame(rows, NESTED_SCHEMA)
    jobs.record_quarantine(corpus, "nested", scratch)
    valid, bad = jobs.quarantine_tables(spark, scratch, "nested")
    assert valid.columns == [*NESTED_SCHEMA.names, "caption"]
    assert bad.columns == [*NESTED_SCHEMA.names, "reason"]
    assert sorted(r.caption_id for r in valid.collect()) == [0, 1, 2, 3, 4]
    assert [(r.caption_id, r.reason) for r in bad.collect()] == [(9, "not_an_image")]


def test_batches_meet_their_pixels_without_a_shuffle(spark, scratch):
    rng = np.random.default_rng(2)
    pictures = [encode_rgb(rng.integers(0, 255, (5, 7, 3)).astype(np.uint8)) for _ in range(90)]
    # Image 0 has a third of all rows, the others one each.
    rows = [((pictures[i], None), i, i, ("x", None, None)) for i in range(90)]
    rows += [((pictures[0], None), 0, 100 + i, ("y", None, None)) for i in range(45)]
    corpus = spark.createDataFrame(rows, NESTED_SCHEMA)
    for folder in (scratch, scratch):  # the second run finds the tables of the first
        tables = jobs.training_examples(corpus, folder)
        batches = jobs.training_batches(tables)
        plan = plan_of(batches)
        assert not moving_steps(plan, "pixels"), plan
        found = {r.caption_id: bytes(r.pixels) for r in batches.collect()}
        assert len(found) == batches.count() == 135
        spark.catalog.clearCache()
        for table in spark.catalog.listTables():
            if table.name.startswith("capstan_"):
                spark.sql(f"DROP TABLE {table.name}")  # external: the files stay


def small_corpus(spark, images: int):
    rng = np.random.default_rng(4)
    pictures = [encode_rgb(rng.integers(0, 255, (5, 7, 3)).astype(np.uint8))
                for _ in range(images)]
    return spark.createDataFrame([((pictures[i // 2], None), i // 2, i, ("x", None, None))
                                  for i in range(2 * images)], NESTED_SCHEMA)


def test_pixels_are_not_read_to_plan_batches(spark, scratch, monkeypatch):
    plans, materialize = [], jobs.materialize

    def noted(df, path, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, path, *more)

    monkeypatch.setattr(jobs, "materialize", noted)
    tables = jobs.training_examples(small_corpus(spark, 20), scratch)
    assert tables.batches.count() == 40 and tables.images.columns == ["image_id", "pixels"]
    assert any("decoded" in plan for plan in plans)
    assert not [plan for plan in plans if "pixels" in plan]


def test_crops_are_stored_in_small_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "GROUP_ROWS", 2)
    tables = jobs.training_examples(small_corpus(spark, 40), scratch)
    assert jobs.training_batches(tables).count() == 80
    footers = [pq.read_metadata(file.removeprefix("file://"))
               for file in tables.images.inputFiles()]
    assert sum(footer.num_rows for footer in footers) == 40
    assert max(footer.row_group(i).num_rows for footer in footers
               for i in range(footer.num_row_groups)) == 2


def test_captions_meet_their_images_latents_without_a_shuffle(spark, scratch):
    tables = jobs.training_examples(small_corpus(spark, 90), scratch)
    features = jobs.training_feature_cache(tables, scratch)
    plan = plan_of(features)
    assert not moving_steps(plan, "latent_mean"), plan
    assert features.select("caption_id").distinct().count() == features.count() == 180
