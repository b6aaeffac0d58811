"""Streams equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from capstan.functions.png import encode_rgb
from capstan.operators import clustering as km
from capstan.operators.captions import extract_captions
from capstan.operators.renders import render_latest
from capstan.plans import from_tables as q
from capstan.sources.corpus import LIST_SCHEMA, NESTED_SCHEMA
from capstan.streaming import jobs as st


def _corpus(spark, ids):
    rows = [(None, i // 2, i, (f"caption {i}" if i % 5 else None, None, None)) for i in ids]
    return spark.createDataFrame(rows, NESTED_SCHEMA)


def test_captions_resume_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "in")
    _corpus(spark, range(0, 30)).coalesce(1).write.parquet(os.path.join(src, "part1"))
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    first = st.stream_captions(spark, os.path.join(src, "*"), out, chk)
    assert first.count() == 30
    # A second delivery repeats ten earlier annotations and adds twenty new ones.
    _corpus(spark, range(20, 50)).coalesce(1).write.parquet(os.path.join(src, "part2"))
    second = st.stream_captions(spark, os.path.join(src, "*"), out, chk)
    assert second.count() == 50
    assert second.select("caption_id").distinct().count() == 50
    batch = extract_captions(spark.read.schema(NESTED_SCHEMA).parquet(os.path.join(src, "*")),
                             "nested")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, batch.collect()))


def test_a_table_stored_as_a_folder_of_files_arrives_whole(spark, scratch):
    src = os.path.join(scratch, "in")
    _corpus(spark, range(30)).repartition(3).write.parquet(f"{src}/some.parquet")
    _corpus(spark, range(30, 40)).write.parquet(f"{src}/other.parquet")
    got = st.stream_captions(spark, src, scratch + "/out", scratch + "/chk",
                             file_glob="some.parquet", max_files_per_trigger=2)
    assert sorted(row.caption_id for row in got.collect()) == list(range(30))


def test_limited_stream_takes_n_distinct(spark, scratch):
    src = os.path.join(scratch, "in")
    _corpus(spark, list(range(12)) * 2).write.parquet(src)
    got = st.stream_captions(spark, src, scratch + "/out", scratch + "/chk", limit=7)
    assert got.count() == 7 and got.select("caption_id").distinct().count() == 7


def test_embed_stream_keeps_partial_batches(spark, scratch):
    for n in (0, 1, 128, 129):
        src = os.path.join(scratch, f"in{n}")
        rows = _corpus(spark, range(n)).withColumn(
            "sentences", F.struct(F.lit("text").alias("raw"),
                                  F.lit(None).cast("array<string>").alias("tokens"),
                                  F.lit(None).cast("array<bigint>").alias("token_ids")))
        rows.write.mode("overwrite").parquet(src)
        got = st.stream_embed(spark, src, os.path.join(scratch, f"out{n}"),
                              os.path.join(scratch, f"chk{n}"), batch_size=128)
        assert got.count() == n


def test_render_index_ignores_late_older_versions(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    schema = "path string, modification_time timestamp, length bigint, content binary"
    src = os.path.join(scratch, "in")
    newer = [("runs/run_000001/combos/all_combo_000.png", t + dt.timedelta(days=3), 2, b"NN")]
    spark.createDataFrame(newer, schema).write.parquet(os.path.join(src, "a"))
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    st.stream_render_index(spark, os.path.join(src, "*"), out, chk)
    older = [("runs/run_000001/combos/all_combo_000.png", t, 1, b"O"),
             ("runs/run_000001/combos/all_combo_000.png", t, 1, b"O")]
    spark.createDataFrame(older, schema).write.parquet(os.path.join(src, "b"))
    index = st.stream_render_index(spark, os.path.join(src, "*"), out, chk).collect()
    assert len(index) == 1 and index[0].content == b"NN" and index[0].versions == 2
    listing = spark.read.parquet(os.path.join(src, "*"))
    assert sorted(map(tuple, index)) == sorted(map(tuple, render_latest(listing).collect()))


def test_assignment_stream_counts_each_vector_once(spark, scratch):
    schema = "caption_id bigint, embedding array<float>"
    rows = [(i, [float(i % 3), 0.0]) for i in range(9)] + [(9, None), (10, [1.0])]
    src = os.path.join(scratch, "in")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(rows[:4], schema).write.parquet(os.path.join(src, "b"))
    centroids = [[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [5.0, 5.0]]
    got = st.stream_assign_clusters(spark, os.path.join(src, "*"), scratch + "/out",
                                    scratch + "/chk", centroids)
    sizes = {r.cluster_id: r.rows for r in got.collect()}
    assert sizes == {0: 3, 1: 3, 2: 3, 3: 0}
    usable = km.usable_vectors(spark.createDataFrame(rows, schema))
    batch = km.sizes_with_empty(km.assign(usable, centroids), spark, 4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_limited_embedding_stream_stops_at_n_across_restarts(spark, scratch):
    src = os.path.join(scratch, "in")
    _corpus(spark, [1, 2, 3]).coalesce(1).write.parquet(os.path.join(src, "a"))
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    first = st.stream_embed(spark, os.path.join(src, "*"), out, chk, limit=5)
    assert first.count() == 3
    _corpus(spark, [4, 6, 7, 8, 9]).coalesce(1).write.parquet(os.path.join(src, "b"))
    second = st.stream_embed(spark, os.path.join(src, "*"), out, chk, limit=5)
    assert second.count() == 5 and second.select("caption_id").distinct().count() == 5
    assert second.filter(F.col("caption_id").isin(1, 2, 3)).count() == 3


def test_vectors_in_a_folder_of_files_are_assigned(spark, scratch):
    rows = [(i, [float(i % 4), 1.0]) for i in range(20)]
    spark.createDataFrame(rows, st.VECTOR_SCHEMA).repartition(3).write.parquet(
        f"{scratch}/caption_vectors.parquet")
    got = q.stream_assign_clusters(spark, scratch, k=4).collect()
    assert sorted((row.cluster_id, row.rows) for row in got) == [(i, 5) for i in range(4)]


def test_captions_in_a_folder_of_files_are_extracted(spark, scratch):
    _corpus(spark, range(30)).repartition(3).write.parquet(f"{scratch}/caption_records.parquet")
    got = q.stream_captions(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [
        (i, i // 2, f"caption {i}" if i % 5 else None) for i in range(30)]


def test_captions_in_a_folder_of_files_are_embedded(spark, scratch):
    _corpus(spark, range(30)).repartition(3).write.parquet(f"{scratch}/caption_records.parquet")
    got = q.stream_embed(spark, scratch).collect()
    assert sorted(row.caption_id for row in got) == [i for i in range(30) if i % 5]


def test_assignments_in_a_folder_of_files_are_counted(spark, scratch):
    rows = [(i, "text", i % 3) for i in range(30)]
    spark.createDataFrame(rows, st.ASSIGNMENT_SCHEMA).repartition(3).write.parquet(
        f"{scratch}/caption_clusters.parquet")
    got = q.stream_cluster_sizes(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [(0, 10), (1, 10), (2, 10)]


def test_listings_in_a_folder_of_files_are_indexed(spark, scratch):
    rows = [(f"runs/run_000001/combos/all_combo_{i % 5:03d}.png", dt.datetime(2024, 1, 1 + i), 1,
             bytes([i])) for i in range(20)]
    spark.createDataFrame(rows, st.LISTING_SCHEMA).repartition(3).write.parquet(
        f"{scratch}/render_outputs.parquet")
    got = q.stream_render_index(spark, scratch).collect()
    assert sorted((row.content, row.versions) for row in got) == [
        (bytes([i]), 4) for i in range(15, 20)]


def test_annotations_in_folders_of_files_are_validated(spark, scratch):
    _corpus(spark, range(9)).repartition(3).write.parquet(f"{scratch}/caption_records.parquet")
    spark.createDataFrame([(None, i, i, ["text"]) for i in range(6)], LIST_SCHEMA).repartition(
        2).write.parquet(f"{scratch}/caption_lists.parquet")
    got = q.stream_validate_quarantine(spark, scratch).collect()
    assert sorted((row.layout, row.caption_id) for row in got) == [
        ("list", i) for i in range(6)] + [("nested", i) for i in range(9)]


def test_captions_in_a_folder_of_files_are_clustered(spark, scratch):
    _corpus(spark, range(30)).repartition(3).write.parquet(f"{scratch}/caption_records.parquet")
    got = q.cluster_captions_streaming(spark, scratch, k=2, starts=2).collect()
    assert sorted(row.caption_id for row in got) == [i for i in range(30) if i % 5]
