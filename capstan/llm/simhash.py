"""Near duplicates by SimHash: texts whose fingerprints differ in few bits.

Fingerprints are embedded as their bit counts in 32 two-bit segments. The Manhattan
distance of two embeddings is never above the number of differing bits, so fingerprints
within two bits lie within distance two, and then both reach a common cell of the grid in
one step. Cells reached by a single fingerprint are ruled out. The fingerprints left are
verified exactly: two differ in at most two bits if changing at most one bit in each gives
a common value. A value is reached by at most 65 fingerprints, so no group of copies, of
any size, meets in one task, and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.components import connected_components
from capstan.llm.storage import stored
from capstan.llm.text import word_blocks

LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int, seed: int) -> int:
    """64-bit SimHash over the XXH64 hashes of all word shingles, repeats included.

    A-Z count as lower case. A text with fewer words than a shingle is one shingle; a text
    without words has the fingerprint 0. A bit is set if over half the hashes set it.
    """
    from xxhash import xxh64_intdigest

    set_bits, count = np.zeros(64, np.int64), 0
    short: list[bytes] = []
    for words in word_blocks(text, shingle_words - 1):
        words = [w.lower() for w in words]
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
        hashes = np.fromiter((xxh64_intdigest(s, seed) for s in shingles), "<u8")
        for start in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            set_bits += bits.sum(axis=0, dtype=np.int64)
        count += len(hashes)
        short = words
    if not count and short:
        return xxh64_intdigest(b" ".join(short), seed)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, seed: int, id_col: str,
                 text_col: str) -> DataFrame:
    """``id_col, fingerprint`` (a signed long with the same bits) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words, seed)
                               for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(compute, f"id {kind}, fingerprint long")
            .withColumnRenamed("id", id_col))


def cells(bits: Column) -> Column:
    """The grid cells within one step of a fingerprint's embedding.

    Two bits of the cell hold the bit count (0, 1 or 2) of each two-bit segment.
    """
    low = bits.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    one, two = low.bitwiseXOR(high), low.bitwiseAND(high)
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    steps = []
    for at in range(0, 64, 2):
        segment = F.shiftrightunsigned(counts, at).bitwiseAND(F.lit(3))
        unit, full = (F.lit(n << at if n << at < 1 << 63 else (n << at) - (1 << 64)).cast("long")
                      for n in (1, 3))
        steps += [F.when(segment < 2, counts.bitwiseXOR(unit)),    # 0 to 1, or 1 to 0
                  F.when(segment > 0, counts.bitwiseXOR(full))]    # 1 to 2, or 2 to 1
    return F.array_compact(F.array(counts, *steps))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within two bits of each other.

    ``prints`` has one row per distinct ``fingerprint``. Fingerprints that share a value
    are linked to the smallest of them, which is also within two bits.
    """
    reached = prints.select("fingerprint", F.explode(cells(F.col("fingerprint"))).alias("cell"))
    cell = Window.partitionBy("cell")
    candidates = (reached.withColumn("shared", F.min("fingerprint").over(cell)
                                     < F.max("fingerprint").over(cell))
                  .filter("shared").select("fingerprint").distinct())
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    near = candidates.select("fingerprint", F.explode(F.transform(
        F.array(*[F.lit(f).cast("long") for f in flips]),
        lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("value"))
    groups = (near.groupBy("value").agg(F.collect_set("fingerprint").alias("members"))
              .filter(F.size("members") > 1))
    return groups.select(F.array_min("members").alias("b"), F.explode("members").alias("a")).filter(
        "a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, fingerprint, component_id``.

    Fingerprints (16 hex digits) are linked if they differ in at most two bits;
    ``component_id`` is the smallest id that links lead to, the row's own included. Null
    texts count as texts without words, which all share the fingerprint 0. Null ids are
    never the smallest unless a component has no other.
    """
    rows = stored(fingerprints(docs, shingle_words, seed, id_col, text_col), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")),
                     "fingerprint-classes")
    roots = connected_components(linked_fingerprints(classes))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    ids = rooted.join(components, "root").select("fingerprint", "component_id")
    return rows.join(ids, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, seed: int = 42,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the text of the smallest id of each near-duplicate group.

    Ids can be null, which come last, or repeated: a hash tells their texts apart. Rows with
    equal id and text stay or go together; remove exact copies first.
    """
    # The first field orders null ids after all others.
    key = F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"),
                   F.xxhash64(text_col).alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")),
                             shingle_words, seed, "key", "text")
    dropped = groups.filter(F.col("key") != F.col("component_id")).select(
        F.col("key.id").alias("dropped_id"), F.col("key.text_hash").alias("dropped_hash"))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"])
                     & (F.xxhash64(docs[text_col]) == dropped["dropped_hash"]), "left_anti")
