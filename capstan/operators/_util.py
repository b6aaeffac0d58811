"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking its row count; otherwise leave the join
    strategy to the planner (shuffle join, with AQE skew splitting)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def parallelism(spark) -> int:
    """Task slots to spread compute-heavy stages over: the larger of the cluster's
    default parallelism and the shuffle partition count."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` evenly over all task slots before a CPU-heavy Python stage.

    A stage that is small in bytes but expensive per row (image decoding, model
    inference) would otherwise be merged into very few tasks by adaptive execution,
    and a key-hashed layout it inherits may be uneven. A fixed-count round-robin
    exchange is kept as requested and is made repeatable by Spark's local sort.
    """
    return df.repartition(parallelism(df.sparkSession))


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """``spread`` by a key with distinct values, which needs no sort of the rows."""
    return df.repartition(parallelism(df.sparkSession), F.xxhash64(key))
