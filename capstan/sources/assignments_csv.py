"""The assignments exchange file: a fully quoted CSV with a header.

Written with every field quoted, doubled quotes inside fields and no trimming, so
commas, quotes, newlines, backslashes, outer spaces and non-ASCII text survive a
round trip. A null caption is written as an empty field; on reading, empty fields
(quoted or not) become null, while the text ``NA`` stays text. Files are written
as parallel part files, each with the header; readers take columns by header name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT_COLUMNS = ("image_id", "caption", "cluster_id")
TYPES = {"image_id": "bigint", "imgid": "bigint", "caption": "string", "cluster_id": "int"}

_WRITE_OPTIONS = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n", "nullValue": "", "emptyValue": "",
}
_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST", "nullValue": "", "emptyValue": "",
    # A part file with its columns in another order fails instead of swapping values.
    "enforceSchema": "false",
}


class AssignmentsFileError(IOError):
    """The assignments file is missing or unreadable."""


def write_assignments_csv(assignments: DataFrame, path: str,
                          columns=ASSIGNMENT_COLUMNS, mode: str = "errorifexists") -> None:
    """Write the given columns, in that order, as a fully quoted CSV with a header."""
    writer = assignments.select(*columns).write.mode(mode)
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read the file with every column as text, failing clearly if it is unusable."""
    reader = spark.read
    for key, value in _READ_OPTIONS.items():
        reader = reader.option(key, value)
    try:
        frame = reader.csv(path)
        columns = frame.columns
    except AnalysisException as exc:
        raise AssignmentsFileError(
            f"assignments file {path!r} is missing or unreadable: {exc}") from None
    if not columns or "cluster_id" not in columns:
        raise AssignmentsFileError(
            f"assignments file {path!r} has no cluster_id column (header: {columns})")
    return frame


def _typed(frame: DataFrame, name: str):
    raw = F.nullif(F.col(name), F.lit(""))
    if TYPES[name] == "string":
        return raw.alias(name)
    return raw.cast(TYPES[name]).alias(name)


def read_assignments_csv(spark: SparkSession, path: str) -> DataFrame:
    """image_id bigint, caption string, cluster_id int, taken by header name."""
    frame = read_csv_strings(spark, path)
    missing = [c for c in ASSIGNMENT_COLUMNS if c not in frame.columns]
    if missing:
        raise AssignmentsFileError(f"assignments file {path!r} lacks columns {missing}")
    return frame.select(*[_typed(frame, c) for c in ASSIGNMENT_COLUMNS])


def resolve_id_column(frame: DataFrame) -> DataFrame:
    """image_ref (text), caption and cluster_id: the id from ``imgid``, else
    ``image_id``, else the text 'N/A'; chosen once per file from its header."""
    if "imgid" in frame.columns:
        ref = F.nullif(F.col("imgid"), F.lit("")).cast("bigint").cast("string")
    elif "image_id" in frame.columns:
        ref = F.nullif(F.col("image_id"), F.lit("")).cast("bigint").cast("string")
    else:
        ref = F.lit("N/A")
    caption = (_typed(frame, "caption") if "caption" in frame.columns
               else F.lit("N/A").alias("caption"))
    return frame.select(ref.alias("image_ref"), caption, _typed(frame, "cluster_id"))


def read_assignments_any_id(spark: SparkSession, path: str) -> DataFrame:
    """Read an assignments file whose id column may be imgid, image_id or absent."""
    return resolve_id_column(read_csv_strings(spark, path))
