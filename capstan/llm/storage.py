"""Intermediate tables on the shared storage of a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from capstan.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The table replaces the lineage before it, so a lost executor costs only the tasks
    that were running, and several readers share one computation.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
