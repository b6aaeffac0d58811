"""The cluster label dictionary: cluster id -> human-readable label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _key_to_id(key):
    return (F.when(key.rlike(r"^-?[0-9]+$"), key.cast("int"))
            .otherwise(F.raise_error(F.concat(
                F.lit("cluster key is not a decimal integer: "),
                F.coalesce(key, F.lit("null"))))))


def label_dictionary(entries: DataFrame, key_col: str = "cluster_key",
                     label_col: str = "cluster_label") -> DataFrame:
    """One row per entry: cluster_id (the key as an integer) and the label unchanged.

    A key that is not a decimal integer fails the job with the offending key.
    """
    return entries.select(_key_to_id(F.col(key_col)).alias("cluster_id"),
                          F.col(label_col).alias("cluster_label"))


def read_label_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary stored as one JSON object ``{"0": "label", ...}``."""
    text = spark.read.text(path, wholetext=True)
    pairs = text.select(F.explode(F.from_json("value", "map<string,string>"))
                        .alias("cluster_key", "cluster_label"))
    return label_dictionary(pairs)
