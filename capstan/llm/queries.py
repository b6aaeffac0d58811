"""Training-data jobs over a folder of tables, with their production parameters.

Every job is a function of (spark, folder) and works on all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm import (exact_dedup, language_id, mixing, nearest, packing, phrases, quality,
                         sharding, simhash, substring_dedup, token_counts, url_filter)
from capstan.llm.storage import stored
from capstan.llm.text import word_count
from capstan.sources.tables import read_table

# Addresses that are known to be wanted or not, by host and start of the path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 40
MODEL_TOKENS = 4096
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
MOST_EPOCHS = 2.0


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def teaches_languages(id_col: str = "doc_id"):
    """Three quarters of the documents, chosen by id, may train language models."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_table(spark, sf_dir, "embeddings"),
                                      F.col("vec_id") % 20 == 0, k=20)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a model's context."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"),
                                     tokenizer_path("piece_bpe_32k.model"), MODEL_TOKENS)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and place in it; the id and the number of shards decide."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document in training sequences with an even mixture of sources."""
    return packing.pack(read_table(spark, sf_dir, "documents"),
                        tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, with_ids=False)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays."""
    return exact_dedup.find_copies(read_table(spark, sf_dir, "documents")).drop("text_hash")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of documents before it."""
    return substring_dedup.remove_repeats(read_table(spark, sf_dir, "documents"), with_text=False)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    teaches = teaches_languages()
    found = language_id.identify_languages(docs, teaches)
    return found.select("doc_id", (~teaches).alias("held_out"), "lang_pred", "score", "bits",
                        "rejected")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the training mixture takes."""
    sizes = stored(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mixed = mixing.mix_sources(sizes, "size", "source", ["doc_id", "size"], SOURCE_WEIGHTS,
                               MIX_SHARE, MOST_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of them."""
    def place(id_col: str):
        return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5

    scored = quality.score_quality(read_table(spark, sf_dir, "documents"),
                                   read_table(spark, sf_dir, "labels"), place("doc_id") != 0)
    return scored.select("doc_id", (place("doc_id") == 0).alias("held_out"), "score", "predicted")
