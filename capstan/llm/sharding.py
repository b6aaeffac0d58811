"""Assign rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard: no table of ranges is kept, and
adding a shard moves rows only into the new one, about one row in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.running_totals import hash_range, with_running_total

# Parts of a shard that are numbered in separate tasks, as bits of the key's hash.
SLOT_BITS = 10


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach's jump consistent hash)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        shard[open_] = target[open_]
        state[open_] = state[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = (state[open_] >> np.uint64(33)).astype(np.float64) + 1.0
        target[open_] = ((shard[open_] + 1) * (float(1 << 31) / spread)).astype(np.int64)
        open_ = open_[target[open_] < shards]
    return shard.astype(np.int32)


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard if there were one more. Rows with equal keys share
    a shard; all null keys count as one key. Shards of an empty table are empty. Select
    only the columns that are needed first: rows move once to be numbered.
    """
    @F.pandas_udf("shard int, grown_shard int")
    def place(hashes: pd.Series) -> pd.DataFrame:
        keys = hashes.to_numpy()
        return pd.DataFrame({"shard": jump_hash(keys, shards),
                             "grown_shard": jump_hash(keys, shards + 1)})

    placed = (rows.withColumn("_hash", F.xxhash64(key)).withColumn("_place", place("_hash"))
              .select("*", "_place.shard", "_place.grown_shard",
                      hash_range("_hash", SLOT_BITS).alias("_part"),
                      F.lit(1).cast("long").alias("_one")))
    return (with_running_total(placed, "_one", ["shard"], "_part", ["_hash", key], "slot")
            .drop("_hash", "_place", "_part", "_one"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=N`` under ``path``."""
    (sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000))
     .write.partitionBy("shard").parquet(path))
