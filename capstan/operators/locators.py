"""Choose stored rows by where they lie, so that large columns are never moved to choose.

A row's locator is its file and its number in that file. Which copy or version of a row counts
follows from ids and locators alone; images and other large values are read where they are
stored, in the one scan that returns the chosen rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.operators._util import broadcast_if_small
from capstan.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(table: DataFrame) -> DataFrame:
    """``table`` with ``_file`` (its path's hash) and ``_row``: where each row is stored.

    A table that isn't read from files is stored first.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"),
             F.col("_metadata.row_index").alias("_row")]
    try:
        return table.select("*", *place)
    except AnalysisException:  # no scan to ask
        return stored(table, "located").select("*", *place)


def settled(rows: DataFrame, key: str, best: Column, *more: Column) -> DataFrame:
    """One stored row for each ``key`` of the ``located`` rows.

    ``best`` is an aggregate that returns a struct with the ``_file`` and ``_row`` to keep;
    ``more`` are aggregates to add, null for keys that have a single row. Only the keys with
    several rows are joined to the table, so its other columns are neither sorted nor shuffled
    as long as these can be broadcast. Rows with a null key all stay.
    """
    repeated = stored(rows.groupBy(key).agg(best.alias("_best"), F.count(F.lit(1)).alias("_n"),
                                            *more).filter("_n > 1").drop("_n"), "repeated-rows")
    return (rows.join(broadcast_if_small(repeated), key, "left")
            .filter("_best is null or (_best._file = _file and _best._row = _row)")
            .drop("_best", "_file", "_row"))
