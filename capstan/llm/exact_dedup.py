"""Exact duplicates, found through an extendible-hash index on shared storage.

The index maps the hash of each text to the bucket that owns it. A directory over the
leading bits of the hash doubles wherever a bucket would hold too many texts, so buckets
stay even at any size. Texts with equal hashes form a chain: they are told apart by their
bytes, never by the hash alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.running_totals import hash_range
from capstan.llm.storage import stored
from capstan.llm.text import single_spaced

# Most doublings of the directory, and hashes that a bucket may hold before it splits.
DIRECTORY_BITS = 14
BUCKET_HASHES = 50_000


def directory(hashes: DataFrame, bits: int = DIRECTORY_BITS,
              capacity: int = BUCKET_HASHES) -> DataFrame:
    """Map each of the directory's slots to its bucket: ``slot, bucket``.

    ``hashes`` has one row per distinct ``text_hash``. A slot is the hash's leading
    ``bits`` bits. Its bucket is the shortest prefix of it that holds at most ``capacity``
    hashes (else the slot itself), named by its first slot. The table has at most
    ``2 ** bits`` rows.
    """
    slots = (hashes.groupBy(hash_range("text_hash", bits).alias("slot"))
             .agg(F.count(F.lit(1)).alias("_n")))
    prefixes = slots.select("slot", "_n", F.explode(
        F.sequence(F.lit(0), F.lit(bits))).alias("_depth")).withColumn(
            "_first", F.expr(f"shiftleft(shiftright(slot, {bits} - _depth), {bits} - _depth)"))
    held = Window.partitionBy("_depth", "_first")
    fits = (F.sum("_n").over(held) <= capacity) | (F.col("_depth") == bits)
    return (prefixes.withColumn("_fits", fits).filter("_fits").groupBy("slot")
            .agg(F.min_by("_first", "_depth").alias("bucket")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its text's group and the row that stays.

    Texts are equal if they are identical after each run of ASCII white space became one
    space; null counts as empty. Returns ``id_col, keep_id, group_size, kept,
    text_sha256`` and ``text_hash``. The smallest id of a group stays, once, even if its
    row is repeated. Null ids come after all others.

    However many copies a text has, they are added up where they are read, and they meet the
    group's result in joins that nothing follows on the same key, so Spark may split them.
    """
    text = single_spaced(F.col(text_col))
    entries = stored(docs.select(
        F.col(id_col).alias("_id"), text.alias("_text")).select(
            "_id", F.monotonically_increasing_id().alias("_row"),
            F.xxhash64("_text").alias("text_hash"),
            F.sha2("_text", 256).alias("text_sha256")), "text-index-entries")

    hashes = entries.groupBy("text_hash").agg(F.count(F.lit(1)).alias("_n"))
    slots = F.broadcast(directory(hashes))  # at most 2 ** DIRECTORY_BITS rows
    index = stored(
        hashes.withColumn("slot", hash_range("text_hash", DIRECTORY_BITS)).join(slots, "slot")
        .select("bucket", "text_hash", "_n").repartitionByRange("bucket", "text_hash")
        .sortWithinPartitions("bucket", "text_hash"), "text-index")

    # Only texts whose hash occurs again can have a copy; their bytes decide.
    repeated = entries.select("_id", "text_hash").distinct().join(
        index.filter("_n > 1").select("text_hash", "bucket"), "text_hash")
    compared = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
                .join(repeated, F.col("_doc").eqNullSafe(F.col("_id")))
                .select("_id", "bucket", "text_hash", single_spaced(F.col("_text")).alias("_text"))
                .filter(F.xxhash64("_text") == F.col("text_hash")))
    chains = (compared.groupBy("bucket", "text_hash", "_text")
              .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("text_hash", F.sha2("_text", 256).alias("text_sha256"),
                      "keep_id", "group_size"))

    # Ids can repeat, so the row that stays is told by its place in the index's entries.
    first = (entries.groupBy("text_hash", "text_sha256")
             .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("_first"),
                  F.count(F.lit(1)).alias("_n"))
             .filter("_n > 1")
             .select("text_hash", "text_sha256", F.col("_first._row").alias("_kept_row")))
    groups = chains.join(first, ["text_hash", "text_sha256"])
    grouped = entries.join(groups, ["text_hash", "text_sha256"], "left")
    alone = F.col("group_size").isNull()
    return grouped.select(
        F.col("_id").alias(id_col), F.when(alone, F.col("_id")).otherwise(F.col("keep_id"))
        .alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("_kept_row"))).alias("kept"),
        "text_sha256", "text_hash")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the smallest id."""
    kept = find_copies(docs, id_col, text_col).filter("kept").select(
        F.col(id_col).alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    hashed = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                         F.xxhash64(single_spaced(F.col(text_col))).alias("hash"))
    once = Window.partitionBy("id", "hash").orderBy("id")
    return (hashed.join(kept, F.col("id").eqNullSafe(F.col("kept_id"))
                        & (F.col("hash") == F.col("kept_hash")))
            .withColumn("nth", F.row_number().over(once)).filter("nth = 1")
            .select("document.*"))
