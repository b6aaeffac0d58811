"""Running sums over large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_range(key: str, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash column, in the hash's unsigned order."""
    return F.shiftrightunsigned(F.col(key), 64 - bits)


def totals_before(df: DataFrame, value: str, groups: list[str], bucket: str) -> DataFrame:
    """For each group and bucket, the group's sum of ``value`` in lower buckets."""
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.groupBy(*groups, bucket).agg(F.sum(value).alias("_sum"))
            .select(*groups, bucket,
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))


def with_running_total(df: DataFrame, value: str, groups: list[str], bucket: str,
                       order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    Rows are ordered by ``bucket``, then by ``order``. Only a bucket's rows meet in one
    task; the totals of earlier buckets come from one row per bucket. Columns in
    ``groups`` must not be null. ``df`` is read twice, so store it if it is costly.
    """
    inside = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.join(totals_before(df, value, groups, bucket), [*groups, bucket])
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_offset"))
