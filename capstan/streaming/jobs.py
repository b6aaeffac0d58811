"""Structured Streaming versions of the ingest and index jobs.

Sources are folders that receive parquet files; every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off without losing or
repeating rows. Sinks are parquet tables written either by the exactly-once file
sink or by ``foreachBatch`` into one folder per micro-batch id (a replayed batch
overwrites its own folder). Re-delivered copies are removed with streaming
de-duplication, whose state holds only the keys, or told by their ids where rows are wide.

Each job runs with ``trigger(availableNow=True)``: it processes what has arrived
and stops. Scheduled repeatedly it keeps the outputs current as files arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators import clustering as km
from capstan.operators import inference as inf
from capstan.operators import renders as rd
from capstan.operators import validation as val
from capstan.operators._util import broadcast_if_small
from capstan.operators.captions import caption_column
from capstan.operators.locators import located, settled, stored
from capstan.plans.jobs import cluster_captions
from capstan.session import is_folder, path_exists
from capstan.sources.corpus import LAYOUT_SCHEMAS

VECTOR_SCHEMA = T.StructType([T.StructField("caption_id", T.LongType()),
                              T.StructField("embedding", T.ArrayType(T.FloatType()))])
ASSIGNMENT_SCHEMA = T.StructType([T.StructField("image_id", T.LongType()),
                                  T.StructField("caption", T.StringType()),
                                  T.StructField("cluster_id", T.IntegerType())])
LISTING_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                               T.StructField("modification_time", T.TimestampType()),
                               T.StructField("length", T.LongType()),
                               T.StructField("content", T.BinaryType())])


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (matching ``file_glob``) as a stream.

    If ``file_glob`` names a table that is itself a folder of files, all of its files arrive.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = os.path.join(folder, file_glob)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def run_available(writer) -> None:
    """Process everything that has arrived, then stop; re-raise a failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_parquet(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append a stream to a parquet table with the exactly-once file sink."""
    run_available(stream.writeStream.format("parquet").outputMode("append")
                  .option("path", out_dir).option("checkpointLocation", checkpoint))


def latest_snapshot(out_dir: str):
    """A ``foreachBatch`` writer for complete-mode results: keep the newest snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"snapshot={batch_id:012d}"))
    return write


def read_latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by ``latest_snapshot``."""
    table = spark.read.parquet(out_dir)
    newest = table.agg(F.max("snapshot")).first()[0]
    return table.filter(F.col("snapshot") == newest).drop("snapshot")


# ---------------------------------------------------------------- captions

def caption_stream(spark: SparkSession, folder: str, layout: str = "nested",
                   file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Arriving annotations as caption rows, each caption_id once."""
    corpus = read_stream(spark, folder, LAYOUT_SCHEMAS[layout], file_glob,
                         max_files_per_trigger)
    return (corpus.select("caption_id", "image_id",
                          caption_column(layout).alias("caption"))
            .dropDuplicates(["caption_id"]))


def stream_captions(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, *,
                    layout: str = "nested", file_glob: str = "*.parquet",
                    limit: int | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract one caption per annotation as files arrive (optionally the first n)."""
    captions = caption_stream(spark, folder, layout, file_glob, max_files_per_trigger)
    if limit is not None:
        captions = captions.limit(limit)
    append_parquet(captions, out_dir, checkpoint)
    return spark.read.parquet(out_dir)


def stream_embed(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, *,
                 layout: str = "nested", file_glob: str = "*.parquet",
                 model_factory: Callable = inf.HashingSentenceEncoder,
                 batch_size: int = inf.EMBED_BATCH, limit: int | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Embed arriving non-null captions into a table of (caption row, embedding).

    With ``limit`` only the first n eligible captions to arrive are taken; they are stored
    beside ``out_dir`` first, so the model sees no others.
    """
    captions = (caption_stream(spark, folder, layout, file_glob, max_files_per_trigger)
                .filter(F.col("caption").isNotNull()))
    if limit is not None:
        taken = f"{out_dir}-captions"
        append_parquet(captions.limit(limit), taken, f"{checkpoint}-captions")
        captions = read_stream(spark, taken, captions.schema)
    encode = inf.embedding_udf(model_factory, batch_size)
    vectors = captions.withColumn("embedding", encode(F.col("caption")))
    append_parquet(vectors, out_dir, checkpoint)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- validation

def stream_validate_quarantine(spark: SparkSession, folder: str, out_dir: str,
                               checkpoint: str, *, layout: str = "nested",
                               file_glob: str = "*.parquet",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving annotations; valid rows and bad rows with reasons go to
    separate tables. Annotations that were delivered before are told by their ids, so whole
    rows are neither shuffled nor kept as state. Returns layout, caption_id, image_id, reason over both."""
    corpus = located(read_stream(spark, folder, LAYOUT_SCHEMAS[layout], file_glob,
                                 max_files_per_trigger))
    columns = list(LAYOUT_SCHEMAS[layout].names)
    valid_dir = os.path.join(out_dir, "valid")
    bad_dir = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = settled(batch, "caption_id", F.min(F.struct("_file", "_row")))
        for folder in (valid_dir, bad_dir):
            if path_exists(session, folder):  # only ids meet, and repeats are few
                earlier = session.read.parquet(folder).filter(F.col("batch") < batch_id)
                repeats = stored(batch.select("caption_id").join(
                    earlier.select("caption_id"), "caption_id", "left_semi").distinct(), "repeats")
                rows = rows.join(broadcast_if_small(repeats), "caption_id", "left_anti")
        checked = val.with_reason(rows, layout).persist()
        try:
            name = f"batch={batch_id}"
            (checked.filter(F.col("reason").isNull()).select(*columns, "caption")
             .write.mode("overwrite").parquet(os.path.join(valid_dir, name)))
            (checked.filter(F.col("reason").isNotNull()).select(*columns, "reason")
             .write.mode("overwrite").parquet(os.path.join(bad_dir, name)))
        finally:
            checked.unpersist()

    run_available(corpus.writeStream.foreachBatch(write)
                  .option("checkpointLocation", checkpoint))
    valid = spark.read.parquet(valid_dir).select(
        "caption_id", "image_id", F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(bad_dir).select("caption_id", "image_id", "reason")
    return valid.unionByName(bad).select(F.lit(layout).alias("layout"), "*")


# ---------------------------------------------------------------- clusters

def stream_assign_clusters(spark: SparkSession, folder: str, out_dir: str,
                           checkpoint: str, centroids: list[list[float]], *,
                           file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Assign arriving vectors to fixed centroids; return the cluster sizes so far.

    Assignments (caption_id, cluster_id, distance) are appended to a table, and the sizes
    are counted from it. Vectors of another length than the centroids, or null, count
    nowhere.
    """
    length = len(centroids[0])
    vectors = (read_stream(spark, folder, VECTOR_SCHEMA, file_glob, max_files_per_trigger)
               .filter(F.col("embedding").isNotNull()
                       & (F.size("embedding") == F.lit(length)))
               .dropDuplicates(["caption_id"]))
    assigned = km.assign(vectors, centroids).select("caption_id", "cluster_id", "distance")
    assignments_dir = os.path.join(out_dir, "assignments")
    append_parquet(assigned, assignments_dir, checkpoint)
    return km.sizes_with_empty(spark.read.parquet(assignments_dir), spark, len(centroids))


def stream_cluster_sizes(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         *, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row counts per cluster id as assignment rows arrive (every row counts)."""
    rows = read_stream(spark, folder, ASSIGNMENT_SCHEMA, file_glob, max_files_per_trigger)
    counts = rows.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("rows"))
    run_available(counts.writeStream.outputMode("complete")
                  .foreachBatch(latest_snapshot(out_dir))
                  .option("checkpointLocation", checkpoint))
    return read_latest_snapshot(spark, out_dir).select("cluster_id", "rows")


# ---------------------------------------------------------------- render index

def stream_render_index(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        *, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every listed file version as listings arrive; the index is the latest
    version per path, decided by modification time only (late rows never lose data
    and never replace a newer version). Repeats are settled when the index is read, so
    content isn't shuffled."""
    listing = read_stream(spark, folder, LISTING_SCHEMA, file_glob, max_files_per_trigger)
    versions_dir = os.path.join(out_dir, "versions")
    append_parquet(listing, versions_dir, checkpoint)
    return rd.render_latest(spark.read.parquet(versions_dir))


# ---------------------------------------------------------------- clustering from a stream

def cluster_captions_streaming(spark: SparkSession, folder: str, work_dir: str, *,
                               layout: str = "nested", file_glob: str = "*.parquet",
                               n: int = 50_000, k: int = 50, starts: int = 10,
                               seed: int = 42,
                               model_factory: Callable = inf.HashingSentenceEncoder,
                               batch_size: int = inf.EMBED_BATCH,
                               max_files_per_trigger: int | None = None):
    """Take the first n eligible captions as they arrive, embed them, then cluster
    once and write the assignments CSV. Returns the clustering run.

    Run again in the same ``work_dir``, the job goes on after its last finished step.
    """
    captions = (caption_stream(spark, folder, layout, file_glob, max_files_per_trigger)
                .filter(F.col("caption").isNotNull()).limit(n))
    arrived = os.path.join(work_dir, "arrived")
    append_parquet(captions, arrived, os.path.join(work_dir, "checkpoint"))
    return cluster_captions(spark.read.schema(captions.schema).parquet(arrived), work_dir, k=k,
                            starts=starts, seed=seed, model_factory=model_factory,
                            batch_size=batch_size, sample=False)
