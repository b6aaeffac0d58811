"""Prompt axes of any length are numbered in many tasks."""

from pyspark.sql import functions as F

from capstan.operators import prompts


def test_long_axes_are_numbered_without_gaps(spark, monkeypatch):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    monkeypatch.setattr(prompts, "ORDINALS_PER_RANGE", 100_000)
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # else Spark joins small tasks
    parts = spark.range(0, 1_000_000, 1, 8).select(
        F.lit("prompt").alias("axis"), (F.col("id") * 3 - 7).cast("int").alias("ordinal"),
        F.when(F.col("id") % 10 > 0, F.col("id").cast("string")).alias("value"))
    numbered = prompts.long_axis(parts, "prompt", "rank", "value", "size").withColumn(
        "task", F.spark_partition_id())
    # Of every ten values the first is null.
    expected = F.expr("cast(value as int) - cast(value as int) div 10 - 1")
    row = numbered.agg(F.count("*").alias("n"), F.countDistinct("rank").alias("ranks"),
                       F.count_if(F.col("rank") == expected).alias("right"),
                       F.max("size").alias("size"),
                       F.countDistinct("task").alias("tasks")).first()
    assert (row.n, row.ranks, row.right, row["size"]) == (900_000,) * 4
    spark.conf.set(merge, before)
    assert row.tasks > 1


def test_long_and_short_axes_agree(spark, data_dir):
    parts = spark.read.parquet(f"{data_dir}/odd/prompt_parts.parquet")
    long, short = (f(parts, "prompt", "rank", "value", size_col="size").collect()
                   for f in (prompts.long_axis, prompts.axis))
    assert sorted(long) == sorted(short) and long
