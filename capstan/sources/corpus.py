"""The two corpus layouts and their declared schemas.

``nested``: one row per caption annotation with ``sentences{raw, tokens, token_ids}``.
``list``:   one row per annotation with ``sentences_raw`` (only the first caption counts).

Both are read with a declared schema. A file whose stored schema differs (missing
field, other type) is an error rather than a silently null column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from capstan.operators._util import spread

IMAGE_TYPE = T.StructType([
    T.StructField("bytes", T.BinaryType()),
    T.StructField("path", T.StringType()),
])

NESTED_SCHEMA = T.StructType([
    T.StructField("image", IMAGE_TYPE),
    T.StructField("image_id", T.LongType()),
    T.StructField("caption_id", T.LongType()),
    T.StructField("sentences", T.StructType([
        T.StructField("raw", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("token_ids", T.ArrayType(T.LongType())),
    ])),
])

LIST_SCHEMA = T.StructType([
    T.StructField("image", IMAGE_TYPE),
    T.StructField("image_id", T.LongType()),
    T.StructField("caption_id", T.LongType()),
    T.StructField("sentences_raw", T.ArrayType(T.StringType())),
])

LAYOUT_SCHEMAS = {"nested": NESTED_SCHEMA, "list": LIST_SCHEMA}


class SchemaMismatch(ValueError):
    """Stored files do not carry the declared corpus schema."""


def _shape(dtype: T.DataType):
    """A data type with nullability removed, for comparison."""
    if isinstance(dtype, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared field is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing field {field.name!r}")
        elif _shape(stored[field.name]) != _shape(field.dataType):
            problems.append(
                f"field {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def _field_paths(struct: T.StructType, above: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all declared fields, those inside structs included."""
    found = []
    for field in struct.fields:
        found.append((*above, field.name))
        if isinstance(field.dataType, T.StructType):
            found += _field_paths(field.dataType, found[-1])
    return found


def _lacks(schema: pa.Schema, path: tuple[str, ...]) -> bool:
    fields = {field.name: field.type for field in schema}
    for name in path:
        if name not in fields:
            return True
        inside = fields[name]
        fields = ({inside.field(i).name: inside.field(i).type for i in range(inside.num_fields)}
                  if pa.types.is_struct(inside) else {})
    return False


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` if any file lacks a declared field.

    Spark's merged schema hides a field that only some files lack, so tasks read each
    file's own footer.
    """
    paths = _field_paths(declared)

    def faults(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for uri in frame["file"]:
                storage, name = fs.FileSystem.from_uri(uri)
                schema = pq.read_schema(name, filesystem=storage)
                rows += [(uri, ".".join(path)) for path in paths if _lacks(schema, path)]
            yield pd.DataFrame(rows, columns=["file", "field"])

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    bad = spread(listed).mapInPandas(faults, "file string, field string").first()
    if bad is not None:
        raise SchemaMismatch(f"{bad['file']}: missing field {bad['field']!r}")


def scan_corpus(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a corpus split stored as parquet under ``path`` in the given layout.

    Every stored row is returned unchanged, repeats included. The schema of every file is
    checked against the declared one before any data is read.
    """
    declared = LAYOUT_SCHEMAS[layout]
    found = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(found.schema, declared, f"{layout} corpus at {path}")
    files = found.inputFiles()
    if len(files) > 1:  # the merged schema of one file is its own
        check_files(spark, files, declared)
    return spark.read.schema(declared).parquet(path)
