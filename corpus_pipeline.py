"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept, written to shared storage in between:
documents in a known language, without copies, without near copies, mixed by source, and
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm import exact_dedup, language_id, mixing, packing, queries, simhash
from capstan.llm.storage import stored
from capstan.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known; texts without letters or like no language go."""
    return language_id.keep_identified(docs, queries.teaches_languages())


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mixture of sources, repeated or cut where their source's budget is."""
    taken = mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE,
                                   queries.MOST_EPOCHS)
    return taken.withColumn("n_chars", F.least("n_chars", F.length("text").cast("long")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full sequences."""
    return packing.pack(docs, queries.tokenizer_path("byte_bpe_50k.json"),
                        queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identified),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
