"""Caption tables from the two corpus layouts.

Every operator here keeps one row per caption_id: stored copies of an annotation
carry the same caption_id and identical values, so de-duplicating the projected row
keeps exactly one per id, as a hash aggregation on the row (no sort). Only the
needed columns are selected first, so image bytes are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def caption_column(layout: str):
    """The caption of a row: ``sentences.raw`` (nested) or the first list element.

    Null when the struct, text, list or first element is null, or the list is empty;
    an empty string stays empty.
    """
    if layout == "nested":
        return F.col("sentences.raw")
    if layout == "list":
        return F.get(F.col("sentences_raw"), 0)
    raise ValueError(f"unknown corpus layout {layout!r}")


def extract_captions(corpus: DataFrame, layout: str) -> DataFrame:
    """One row per distinct caption_id: caption_id, image_id, caption (text unchanged)."""
    return (corpus
            .select("caption_id", "image_id", caption_column(layout).alias("caption"))
            .distinct())


def caption_table(nested: DataFrame, listed: DataFrame) -> DataFrame:
    """Both layouts as one table keyed by (layout, caption_id)."""
    return (extract_captions(nested, "nested").select(F.lit("nested").alias("layout"), "*")
            .unionByName(extract_captions(listed, "list")
                         .select(F.lit("list").alias("layout"), "*")))


def corpus_count(corpus: DataFrame, layout: str) -> DataFrame:
    """stored_rows, distinct captions, distinct images and null captions of one layout."""
    per_caption = (corpus
                   .select("caption_id", "image_id", caption_column(layout).alias("caption"))
                   .groupBy("caption_id", "image_id", "caption")
                   .agg(F.count(F.lit(1)).alias("copies")))
    return per_caption.agg(
        F.lit(layout).alias("layout"),
        F.sum("copies").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("captions"),
        F.countDistinct("image_id").alias("images"),
        F.count_if(F.col("caption").isNull()).alias("null_captions"))


def captions_per_image(captions: DataFrame) -> DataFrame:
    """Distinct captions per image and the image's share of all captions.

    A dominant image is one group of a partially aggregated count, so it never
    concentrates rows in one task.
    """
    per_image = captions.groupBy("image_id").agg(F.count(F.lit(1)).alias("captions"))
    total = captions.agg(F.count(F.lit(1)).alias("_total"))
    return (per_image.crossJoin(F.broadcast(total))
            .select("image_id", "captions",
                    (F.col("captions") / F.col("_total")).alias("share")))


def duplicate_captions(captions: DataFrame) -> DataFrame:
    """Texts that two or more captions share, as stored and with case and space folded.

    ``captions`` has source, caption_id, image_id and caption, each caption once; an image is
    a source and an image_id. Null captions are left out.
    """
    folded = F.trim(F.regexp_replace(F.lower("caption"), r"[\x09-\x0D\x20]+", " "))
    texts = captions.filter(F.col("caption").isNotNull()).select(
        "source", "image_id", "caption", F.explode(F.array(
            F.struct(F.lit("exact").alias("match"), F.col("caption").alias("text")),
            F.struct(F.lit("folded").alias("match"), folded.alias("text")))).alias("_t"))
    return (texts.groupBy("_t.match", "_t.text")
            .agg(F.count(F.lit(1)).alias("captions"),
                 F.countDistinct("source", "image_id").alias("images"),
                 F.countDistinct("caption").alias("variants"))
            .filter("captions > 1"))


# Tokens that fit between the start and end markers of a training example.
TRAINED_TOKENS = 75


def caption_lengths(captions: DataFrame) -> DataFrame:
    """Each non-null caption with its length in characters and in tokens (runs of letters
    and numbers)."""
    return captions.filter(F.col("caption").isNotNull()).select(
        "layout", "caption_id", F.char_length("caption").alias("characters"),
        F.regexp_count("caption", F.lit(r"[\p{L}\p{N}]+")).alias("tokens"))


def length_profile(lengths: DataFrame) -> DataFrame:
    """Distribution of caption lengths per layout and unit.

    A percentile is the smallest occurring length that at least that share of captions
    doesn't exceed. It comes from the counts per length, so no list of captions is sorted.
    """
    counts = (lengths.select("layout", (F.col("tokens") > TRAINED_TOKENS).alias("long"),
                             F.explode(F.create_map(
                                 F.lit("characters"), "characters", F.lit("tokens"), "tokens"))
                             .alias("unit", "length"))
              .groupBy("layout", "unit", "length")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("long").alias("long")))
    group = Window.partitionBy("layout", "unit")
    running = counts.withColumn("up_to", F.sum("n").over(group.orderBy("length"))) \
        .withColumn("total", F.sum("n").over(group))
    percentiles = [F.min(F.when(F.col("up_to") * 100 >= F.col("total") * p, F.col("length")))
                   .alias(f"p{p}") for p in (25, 50, 75, 95, 99)]
    return running.groupBy("layout", "unit").agg(
        F.sum("n").alias("captions"), F.min("length").alias("min_length"), *percentiles,
        F.max("length").alias("max_length"),
        (F.sum(F.col("length") * F.col("n")) / F.sum("n")).alias("mean_length"),
        F.sum("long").alias("long_captions"))
