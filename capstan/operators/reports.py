"""Reports over an assignments table (image_id, caption, cluster_id).

An assignments table has no row key: identical rows are separate rows. Random
examples are drawn in the seeded order of ``hash(seed, image_id, caption)``;
identical rows tie and are interchangeable, so the draw is repeatable whatever the
partitioning. Per-cluster windows filter on the rank directly, which lets Spark
cut each cluster to n rows before the shuffle, so a dominant cluster stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions.keys import seeded_hash
from capstan.operators._util import broadcast_if_small


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Rows per cluster id (identical rows and null captions included), by id."""
    return (assignments.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("cluster_id"))


def cluster_ids(assignments: DataFrame) -> DataFrame:
    """Distinct cluster ids in ascending order, numbered from 1 in ``position``."""
    ids = assignments.select("cluster_id").distinct()
    return ids.select(F.row_number().over(Window.orderBy("cluster_id"))
                      .cast("int").alias("position"), "cluster_id")


def cluster_members(assignments: DataFrame, cluster_id: int) -> DataFrame:
    """Every row of one cluster, identical rows kept."""
    return assignments.filter(F.col("cluster_id") == F.lit(cluster_id))


def _draw(assignments: DataFrame, n: int, seed) -> DataFrame:
    order = Window.partitionBy("cluster_id").orderBy(
        seeded_hash(seed, "image_id", "caption"), "image_id", "caption")
    return (assignments.withColumn("sample_rank", F.row_number().over(order))
            .filter(F.col("sample_rank") <= n)
            .withColumn("sample_rank", F.col("sample_rank").cast("int")))


def cluster_preview(assignments: DataFrame, n: int = 3, seed=42) -> DataFrame:
    """Per cluster with rows: min(n, size) rows without replacement and its full size."""
    sizes = assignments.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"))
    examples = _draw(assignments, n, seed)
    return (examples.join(sizes, "cluster_id")
            .select("cluster_id", "cluster_size", "sample_rank", "image_id", "caption"))


def label_attach(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row with its dictionary label; unmapped clusters keep a null label."""
    return assignments.join(broadcast_if_small(labels), "cluster_id", "left").select(
        "image_id", "caption", "cluster_id", "cluster_label")


def labelled_preview(assignments: DataFrame, labels: DataFrame, n: int = 3,
                     seed=42) -> DataFrame:
    """As ``cluster_preview``, only for clusters with rows and a dictionary entry."""
    preview = cluster_preview(assignments, n, seed)
    return (preview.join(broadcast_if_small(labels), "cluster_id")
            .select("cluster_id", "cluster_label", "cluster_size", "sample_rank",
                    "image_id", "caption"))


def label_counts(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows per label, largest first (ties by label); unlabelled rows are dropped.

    Counts are taken per cluster first, so the join only sees one row per cluster.
    """
    per_cluster = assignments.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"))
    per_label = (per_cluster.join(labels, "cluster_id")
                 .groupBy("cluster_label").agg(F.sum("rows").cast("bigint").alias("rows")))
    order = Window.orderBy(F.col("rows").desc(), F.col("cluster_label").asc())
    return per_label.select("cluster_label", "rows",
                            F.row_number().over(order).cast("int").alias("rank"))


def label_coverage(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cluster id with rows or an entry: rows, label, status and shared-label flag."""
    per_cluster = assignments.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"))
    shared = labels.withColumn(
        "shared", F.count(F.lit(1)).over(Window.partitionBy("cluster_label")) > 1)
    joined = per_cluster.join(shared, "cluster_id", "full")
    status = (F.when(F.col("rows").isNotNull() & F.col("cluster_label").isNotNull(),
                     "labelled")
              .when(F.col("rows").isNotNull(), "unlabelled")
              .otherwise("unused"))
    return joined.select(
        "cluster_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "cluster_label", status.alias("status"),
        F.coalesce("shared", F.lit(False)).alias("shared"))


# Words that say nothing about what a cluster shows.
STOP_WORDS = ("a an and are as at behind by for from in inside is it its near next of on one or "
              "over some that the their this to two under up with").split()


def label_suggestions(assigned_tokens: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent content words of each cluster, to help name its label.

    ``assigned_tokens`` has cluster_id, caption_id and tokens, each caption once. A word
    counts once per caption; ties go to the lower word.
    """
    words = F.array_distinct(F.transform("tokens", F.lower))
    counts = (assigned_tokens.select("cluster_id", F.explode(words).alias("word"))
              .filter((F.col("word") != "") & ~F.col("word").isin(STOP_WORDS))
              .groupBy("cluster_id", "word").agg(F.count(F.lit(1)).alias("captions")))
    order = Window.partitionBy("cluster_id").orderBy(F.desc("captions"), "word")
    best = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    sizes = assigned_tokens.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_size"))
    return best.join(sizes, "cluster_id").select(
        "cluster_id", "rank", "word", "captions", (F.col("captions") / F.col("_size")).alias("share"))
