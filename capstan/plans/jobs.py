"""Composed jobs: clustering with report files, training data, generation runs.

Expensive intermediate results (model outputs, sampled corpora) are written to a
table in the shared checkpoint folder and read back, so a lost executor costs a
re-read rather than a re-run of the model, and iterative stages see a short lineage.
A job that is run again in the same work folder takes up its finished steps. The folder keeps
the job's input files and parameters, and a run with others is an error.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.functions.png import PngCodec
from capstan.functions.text import prompt_slug, style_tag, zero_pad
from capstan.operators import captions as cap
from capstan.operators import clustering as km
from capstan.operators import images as img
from capstan.operators import inference as inf
from capstan.operators import reports as rep
from capstan.operators import sampling as smp
from capstan.operators import sheets
from capstan.operators import validation as val
from capstan.operators._util import parallelism
from capstan.session import path_exists, step_folder
from capstan.sources.assignments_csv import (read_assignments_any_id,
                                             write_assignments_csv)
from capstan.sources.corpus import LAYOUT_SCHEMAS


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The table at ``path``; ``df`` is written there unless an earlier run finished it."""
    spark = df.sparkSession
    folder, finished = step_folder(spark, path)
    if not finished:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# Rows in a row group of a table whose rows are large: readers hold a group's rows at once.
GROUP_ROWS = 256


def bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """``materialize`` as a table in buckets by ``key``, which joins on it without a shuffle.

    ``df`` should be partitioned by ``key`` into ``bucket_count`` partitions, so that every
    task writes one bucket. The table is registered in the session's catalog, under a name made
    from its folder.
    """
    spark = df.sparkSession
    folder, finished = step_folder(spark, path)
    name = "capstan_" + hashlib.sha256(folder.encode()).hexdigest()[:24]
    buckets = bucket_count(spark, path)
    if not finished:
        (df.write.bucketBy(buckets, key).option("path", folder).option("compression", "zstd")
         .option("parquet.block.row.count.limit", GROUP_ROWS).saveAsTable(name))
    elif not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}"
                            for field in df.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) "
                  f"INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(name)


def bucket_count(spark: SparkSession, path: str) -> int:
    """Buckets of the table at ``path``: the task slots there were when it was first made."""
    slots = spark.createDataFrame([(parallelism(spark),)], "buckets int")
    return materialize(slots, f"{path}-buckets").first()[0]


class OtherParameters(ValueError):
    """A work folder holds the steps of a job with another input or other parameters."""


def keep_to(work_dir: str, source: DataFrame, **parameters) -> None:
    """Record what the steps in ``work_dir`` are made from, or raise if it isn't that."""
    files = sorted(source.inputFiles())
    made_from = parameters | {"columns": source.columns, "files": files}
    record = source.sparkSession.createDataFrame([(json.dumps(made_from, sort_keys=True),)],
                                                 "made_from string")
    earlier = json.loads(materialize(record, os.path.join(work_dir, "made_from")).first()[0])
    changed = [name for name in sorted(made_from) if earlier.get(name) != made_from[name]]
    if changed:
        raise OtherParameters(f"{work_dir} holds the steps of a run with other "
                              f"{', '.join(changed)}; use another work folder")


# ---------------------------------------------------------------- clustering

@dataclass
class ClusterRun:
    """Outputs of a clustering run."""

    assignments: DataFrame
    sizes: DataFrame
    csv_path: str
    fit: km.KMeansFit


def eligible_captions(corpus: DataFrame, layout: str) -> DataFrame:
    """Distinct caption_ids with a non-null caption (empty strings stay)."""
    return cap.extract_captions(corpus, layout).filter(F.col("caption").isNotNull())


def cluster_captions(captions: DataFrame, work_dir: str, *, n: int = 50_000, k: int = 50,
                     starts: int = 10, seed: int = 42,
                     model_factory: Callable = inf.HashingSentenceEncoder,
                     batch_size: int = inf.EMBED_BATCH, sample: bool = True) -> ClusterRun:
    """Sample, embed, cluster, write the assignments CSV and count rows per cluster.

    ``captions`` has caption_id, image_id, caption (one row per caption_id, no nulls).
    With ``sample`` false the rows are used as given (already taken upstream).
    """
    # Rows that were taken upstream can come to lie in more files when a stream goes on.
    keep_to(work_dir, captions if sample else captions.sparkSession.range(0), n=n, k=k,
            starts=starts, seed=seed)
    chosen = smp.seeded_sample(captions, n, seed) if sample else captions
    chosen = materialize(chosen, os.path.join(work_dir, "captions"))
    if chosen.limit(1).count() == 0:
        raise km.EmptyInput("no eligible captions to cluster")
    vectors = materialize(inf.embed_captions(chosen, model_factory, batch_size),
                          os.path.join(work_dir, "vectors"))
    fit = stored_fit(vectors, os.path.join(work_dir, "fit"), k, starts, seed)
    assigned = km.assign(vectors, fit.centroids).select("caption_id", "cluster_id")
    assignments = chosen.join(assigned, "caption_id").select(
        "caption_id", "image_id", "caption", "cluster_id")
    assignments = materialize(assignments, os.path.join(work_dir, "assignments"))
    csv_path, finished = step_folder(vectors.sparkSession,
                                     os.path.join(work_dir, "assignments_csv"))
    if not finished:
        write_assignments_csv(assignments, csv_path)
    sizes = materialize(rep.cluster_sizes(assignments), os.path.join(work_dir, "sizes"))
    return ClusterRun(assignments, sizes.orderBy("cluster_id"), csv_path, fit)


FIT_TYPE = "centroids array<array<double>>, cost double, start_costs array<double>, k int"


def stored_fit(vectors: DataFrame, path: str, k: int, starts: int, seed: int) -> km.KMeansFit:
    """The k-means fit kept at ``path``, made first if it isn't there yet."""
    spark = vectors.sparkSession
    folder, finished = step_folder(spark, path)
    if not finished:
        fit = km.kmeans_fit(vectors, k, starts, seed)
        spark.createDataFrame([(fit.centroids, fit.cost, fit.start_costs, fit.k)],
                              FIT_TYPE).write.parquet(folder)
    return km.KMeansFit(**spark.read.schema(FIT_TYPE).parquet(folder).first().asDict())


def cluster_report(spark: SparkSession, csv_path: str, n: int = 5, seed=42) -> DataFrame:
    """Per cluster: size and up to n random example rows, from an assignments file."""
    frame = read_assignments_any_id(spark, csv_path)
    rows = frame.select(F.expr("try_cast(image_ref as bigint)").alias("image_id"),
                        "caption", "cluster_id")
    return rep.cluster_preview(rows, n, seed)


def labelled_cluster_report(spark: SparkSession, csv_path: str, labels: DataFrame,
                            work_dir: str, n: int = 5, seed=42) -> tuple[DataFrame, DataFrame]:
    """(examples per labelled cluster, rows per label largest first), both stored."""
    frame = read_assignments_any_id(spark, csv_path)
    rows = frame.select(F.expr("try_cast(image_ref as bigint)").alias("image_id"),
                        "caption", "cluster_id")
    examples = materialize(rep.labelled_preview(rows, labels, n, seed),
                           os.path.join(work_dir, "examples"))
    counts = materialize(rep.label_counts(rows, labels), os.path.join(work_dir, "label_counts"))
    return examples, counts


# ---------------------------------------------------------------- training data

def record_quarantine(corpus: DataFrame, layout: str, work_dir: str,
                      abort: bool = False, codec_factory: Callable = PngCodec) -> DataFrame:
    """Write valid and quarantined rows; return rows per outcome.

    Rows are written once, split by outcome; ``quarantine_tables`` reads both tables. In abort
    mode any bad row fails the job before anything is written.
    """
    if abort:
        val.raise_on_fault(val.record_validate(corpus, layout, codec_factory), layout)
    columns = corpus.columns
    checked = val.checked_rows(corpus, layout, codec_factory)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    written = materialize(checked.select(*columns, "caption", "reason", outcome.alias("outcome")),
                          quarantine_path(work_dir, layout), ("outcome",))
    return val.outcome_counts(written, layout)


def quarantine_path(work_dir: str, layout: str) -> str:
    return os.path.join(work_dir, f"{layout}_checked")


def quarantine_tables(spark: SparkSession, work_dir: str, layout: str
                      ) -> tuple[DataFrame, DataFrame]:
    """What ``record_quarantine`` wrote: (valid rows + caption, quarantined rows + reason)."""
    folder, _ = step_folder(spark, quarantine_path(work_dir, layout))
    return val.split_valid(spark.read.parquet(folder), LAYOUT_SCHEMAS[layout].names)


def training_rows(corpus: DataFrame, quarantine_dir: str, layout: str = "nested",
                  n: int = 300_000, seed=42, abort: bool = False,
                  codec_factory: Callable = PngCodec) -> DataFrame:
    """A seeded sample of n annotations, keeping only those that pass validation.

    The sample is drawn first and not refilled. The validated sample is written to
    ``quarantine_dir`` once, split by outcome (``valid`` or ``quarantined``, the latter with
    each row's reason); in abort mode an invalid sampled row fails the job instead, before
    anything is written.
    """
    captions = cap.extract_captions(corpus, layout)
    sampled = smp.seeded_sample(captions, n, seed).select("caption_id")
    checked = val.record_validate(corpus.join(sampled, "caption_id", "left_semi"), layout,
                                  codec_factory)
    if abort:
        val.raise_on_fault(checked, layout)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    checked = materialize(checked.withColumn("outcome", outcome), quarantine_dir, ("outcome",))
    keep = checked.filter(F.col("outcome") == "valid").select("caption_id")
    return captions.join(keep, "caption_id").select("caption_id", "image_id", "caption")


@dataclass
class TrainingTables:
    """Tables written for a trainer: tokenised captions, image crops, batch plan."""

    examples: DataFrame
    images: DataFrame
    batches: DataFrame


def training_examples(corpus: DataFrame, work_dir: str, *, layout: str = "nested",
                      n: int = 300_000, epochs: int = 1, batch_size: int = 8, seed=42,
                      tokenizer_factory: Callable = inf.HashingWordTokenizer,
                      codec_factory: Callable = PngCodec, abort: bool = False
                      ) -> TrainingTables:
    """Validated, tokenised examples; one crop per image; shuffled batches per epoch.

    Image crops are stored once per image, not flipped; ``training_batches`` flips them as
    each epoch's batch plan says. Rows whose image can't be decoded after all are left out and
    kept in the folder ``undecodable``.
    """
    keep_to(work_dir, corpus, layout=layout, n=n, epochs=epochs, batch_size=batch_size, seed=seed)
    rows = materialize(
        training_rows(corpus, os.path.join(work_dir, "quarantine"), layout, n, seed, abort,
                      codec_factory),
        os.path.join(work_dir, "rows"))
    spark, images_path = corpus.sparkSession, os.path.join(work_dir, "images")
    crops = img.training_crops(corpus, codec_factory, rows, bucket_count(spark, images_path))
    # Whether there are pixels is a column of its own, so that asking doesn't read them.
    images = bucketed(crops.withColumn("decoded", F.col("pixels").isNotNull()), images_path,
                      "image_id")
    # A codec can accept an image's header and still fail on its pixels.
    failed = images.filter(~F.col("decoded")).select("image_id")
    broken = materialize(rows.join(failed, "image_id", "left_semi").withColumn(
        "reason", F.lit("not_an_image")), os.path.join(work_dir, "undecodable"))
    if abort:
        val.raise_on_fault(broken, layout)
    rows = rows.join(failed, "image_id", "left_anti").select("caption_id", "image_id", "caption")
    tokens = inf.tokenize_captions(rows, tokenizer_factory)
    examples = materialize(
        rows.join(tokens, "caption_id").select("caption_id", "image_id", "caption",
                                               "content_tokens", "input_ids",
                                               "attention_mask"),
        os.path.join(work_dir, "examples"))
    batches = materialize(smp.epoch_batches(rows, epochs, batch_size, seed),
                          os.path.join(work_dir, "batches"))
    return TrainingTables(examples, images.filter("decoded").drop("decoded"), batches)


# An image with more than this part of all training rows is joined by broadcast.
COMMON_IMAGES = 64


def beside_images(rows: DataFrame, examples: DataFrame, per_image: DataFrame) -> DataFrame:
    """``rows`` of the examples joined to what a table in buckets by image_id has on their image.

    That table stays in its buckets, and the rows come to it; the few images with a large share
    of all examples are sent to every task instead, so that their rows needn't meet in one.
    """
    total = examples.count()
    common = [row.image_id for row in examples.groupBy("image_id").count()
              .filter(F.col("count") * COMMON_IMAGES > total).collect()]  # fewer than that many
    is_common = F.col("image_id").isin(common)
    rare = rows.filter(~is_common).hint("shuffle_hash").join(per_image, "image_id")
    return rare if not common else rare.unionByName(rows.filter(is_common).join(
        F.broadcast(per_image.filter(is_common)), "image_id"))


def training_batches(tables: TrainingTables) -> DataFrame:
    """The rows of every batch with pixels, token ids and mask together.

    Each image is mirrored where its epoch's draw for that row says so. Pixels are 8-bit
    crops, which ``images.crop_tensor`` turns into tensors.
    """
    planned = tables.batches.join(tables.examples, "caption_id")
    return beside_images(planned, tables.examples, tables.images).select(
        "epoch", "batch_id", "pos", "caption_id", "image_id", "flip", "input_ids",
        "attention_mask", img.flipped("pixels", "flip").alias("pixels"))


def training_feature_cache(tables: TrainingTables, work_dir: str,
                           encoders_factory: Callable = inf.SketchFeatureEncoders
                           ) -> DataFrame:
    """Frozen-encoder latents, stored once per image, and text states, once per caption;
    returns them side by side for every example."""
    latents = bucketed(inf.encode_images(tables.images, encoders_factory),
                       os.path.join(work_dir, "latents"), "image_id")
    states = materialize(inf.encode_texts(tables.examples, encoders_factory),
                         os.path.join(work_dir, "text_states"))
    texts = tables.examples.select("caption_id", "image_id").join(states, "caption_id")
    return beside_images(texts, tables.examples, latents).select(
        "image_id", "caption_id", *states.columns[1:], *latents.columns[1:])


# ---------------------------------------------------------------- generation runs

def render(requests: DataFrame, out_dir: str,
           generator_factory: Callable = inf.SketchImageGenerator) -> DataFrame:
    """Generate every request and store (request_id, file_name, image) under out_dir."""
    return materialize(inf.generate_batch(requests, generator_factory),
                       os.path.join(out_dir, "images"))


def matrix_requests(matrix: DataFrame) -> DataFrame:
    """Prompt-matrix requests named matrix_subj{r}_sett{c}_{tag}.png."""
    return matrix.select(
        F.col("idx").cast("bigint").alias("request_id"), "prompt", "steps", "guidance",
        F.format_string("matrix_subj%d_sett%d_%s.png", "subj", "sett",
                        style_tag(F.col("style"))).alias("file_name"))


def combo_requests(product: DataFrame, columns: int = 5) -> DataFrame:
    """Combination requests named all_combo_NNN.png with their grid cell."""
    return product.select(
        F.col("idx").cast("bigint").alias("request_id"), "prompt", "steps", "guidance",
        F.concat(F.lit("all_combo_"), zero_pad(F.col("idx"), 3), F.lit(".png"))
        .alias("file_name"),
        (F.col("idx") / columns).cast("int").alias("grid_row"),
        (F.col("idx") % columns).cast("int").alias("grid_col"))


def list_requests(prompt_list: DataFrame) -> DataFrame:
    """Prompt-list requests named specific_NNN.png with their grid cell."""
    return prompt_list.select(F.col("idx").cast("bigint").alias("request_id"), "prompt",
                              "steps", "guidance", "file_name", "grid_row", "grid_col")


def checkpoint_requests(sweep: DataFrame) -> DataFrame:
    """Checkpoint comparison requests, stored under each checkpoint's model folder."""
    return sweep.select(
        F.col("idx").cast("bigint").alias("request_id"), "prompt", "steps", "guidance",
        "checkpoint",
        F.concat_ws("/", "model_dir",
                    F.concat(prompt_slug(F.col("prompt")), F.lit(".png"))).alias("file_name"))


def sweep_render(requests: DataFrame, results_dir: str,
                 generator_factory: Callable = inf.SketchImageGenerator) -> DataFrame:
    """Render a parameter sweep, resuming from results already in ``results_dir``.

    Requests that already have a non-empty image (by request_id) are skipped; new
    results are appended as their own part. Returns one row per request with its
    steps-by-guidance grid cell and its image (null if none is stored yet).
    """
    spark = requests.sparkSession
    named = requests.withColumn("file_name", F.format_string(
        "steps_%d/guidance_%.1f/%s.png", "steps", "guidance", "slug"))
    todo = named
    if path_exists(spark, results_dir):
        done = spark.read.schema(inf.GENERATED_TYPE).parquet(results_dir)
        todo = named.join(done.filter(F.length("image") > 0).select("request_id"),
                          "request_id", "left_anti")
    if todo.limit(1).count() > 0:
        inf.generate_batch(todo, generator_factory).write.mode("append").parquet(results_dir)
    results = (spark.read.schema(inf.GENERATED_TYPE).parquet(results_dir).filter(F.length("image") > 0)
               .dropDuplicates(["request_id"]))
    return named.join(results.select("request_id", "image"), "request_id", "left").select(
        "request_id", "slug", "prompt", "steps", "guidance", "grid_row", "grid_col",
        "file_name", "image")


def sweep_sheets(results: DataFrame, sheets_dir: str) -> DataFrame:
    """Save one steps-by-guidance grid per prompt slug of ``sweep_render``'s results.

    A run that has rendered more since the last grids were saved gets new ones.
    """
    rendered = results.filter(F.col("image").isNotNull()).count()
    cells = results.select(
        F.lit("sweep").alias("run"), F.lit("sweep").alias("kind"), "slug",
        # Prompts that share a slug share its files; the first request's image counts.
        F.format_string("%020d", "request_id").alias("path"), F.lit(None).cast("int").alias("columns"),
        F.col("steps").cast("double").alias("row"), F.col("guidance").cast("double").alias("col"),
        F.lit(None).cast("string").alias("col_text"), "image")
    return materialize(sheets.contact_sheets(cells).withColumn(
        "file_name", F.concat("slug", F.lit(".png"))), os.path.join(sheets_dir, f"of-{rendered}"))


def write_requests(requests: DataFrame, path: str) -> DataFrame:
    """Store a request table; a stopped generation run resumes by request_id from it."""
    return materialize(requests, path)
