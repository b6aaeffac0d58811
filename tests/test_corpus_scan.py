"""Declared-schema corpus reads: exact rows, and clear failures on other schemas."""

import os

import pytest
from pyspark.sql import functions as F

from capstan.sources.corpus import NESTED_SCHEMA, SchemaMismatch, scan_corpus


def _rows(spark):
    # A few annotation rows with nulls at every level, made up for the test.
    return spark.createDataFrame(
        [((b"\x89PNG", "a.png"), 1, 10, (" Two  spaces\n", ["two", "spaces"], [5, 6])),
         ((None, None), 1, 11, (None, None, None)), (None, 2, 12, None),
         ((b"", "c.png"), 2, 12, None)], NESTED_SCHEMA)


def test_rows_come_back_exactly(spark, scratch):
    path = os.path.join(scratch, "ok")
    _rows(spark).write.parquet(path)
    got = scan_corpus(spark, path, "nested").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, _rows(spark).collect()))


def test_missing_field_is_an_error(spark, scratch):
    path = os.path.join(scratch, "missing")
    _rows(spark).drop("image_id").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing field 'image_id'"):
        scan_corpus(spark, path, "nested")


def test_other_type_is_an_error(spark, scratch):
    path = os.path.join(scratch, "typed")
    _rows(spark).withColumn("caption_id", F.col("caption_id").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="caption_id"):
        scan_corpus(spark, path, "nested")
    nested = os.path.join(scratch, "nested_type")
    _rows(spark).withColumn("sentences", F.struct(F.lit(1).alias("raw"))).write.parquet(nested)
    with pytest.raises(SchemaMismatch, match="sentences"):
        scan_corpus(spark, nested, "nested")


@pytest.mark.parametrize("lost", ["sentences", "image.path"])
def test_one_file_without_a_field_is_an_error(spark, scratch, lost):
    rows = spark.createDataFrame([((b"x", "p"), 1, 1, ("a", ["a"], [1]))], NESTED_SCHEMA)
    rows.write.parquet(scratch + "/corpus/part=1")
    bad = (rows.drop("sentences") if lost == "sentences"
           else rows.withColumn("image", rows.image.dropFields("path")))
    assert scan_corpus(spark, scratch + "/corpus", "nested").count() == 1
    bad.write.parquet(scratch + "/corpus/part=2")
    with pytest.raises(SchemaMismatch, match=lost):
        scan_corpus(spark, scratch + "/corpus", "nested")
