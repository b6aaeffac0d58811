"""Contact sheets: the images of a run laid out in a grid, to compare settings at a glance.

A sheet is one image, so its cells meet in one task; different sheets are made in parallel.
Which file stands in which cell follows from the paths, before any image is moved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.functions.png import PngCodec, encode_rgb
from capstan.operators.images import image_info
from capstan.operators.renders import parse_path

# Columns of the sheets whose images are only numbered.
NUMBERED_COLUMNS = {"combos": 5, "specific": 2}

SHEET_TYPE = ("run string, kind string, slug string, file_name string, row_values array<string>, "
              "col_values array<string>, missing int, width int, height int, image binary")


def file_cells(latest: DataFrame) -> DataFrame:
    """The cell of each current file: ``run, kind, slug, path, columns, row, col, col_text,
    image``.

    ``row`` and ``col`` are the values on the axes; a checkpoint sheet's columns are slugs, in
    ``col_text``. Files that belong on no sheet are left out.
    """
    part = parse_path()
    kind = part["kind"]
    index = F.nullif(F.regexp_extract("path", r"/(?:all_combo|specific)_([0-9]+)\.png$", 1),
                     F.lit("")).cast("int")
    columns = F.coalesce(*[F.when(kind == name, F.lit(n)) for name, n in NUMBERED_COLUMNS.items()])
    cells = latest.select(
        part["run"].alias("run"), kind.alias("kind"),
        F.when(kind == "sweep", part["slug"]).alias("slug"), "path", columns.alias("columns"),
        F.coalesce(part["steps"], part["checkpoint"], part["subj"], F.floor(index / columns))
        .cast("double").alias("row"),
        F.coalesce(part["guidance"], part["sett"], index % columns,
                   F.when(kind == "checkpoints", 0)).cast("double").alias("col"),
        F.when(kind == "checkpoints", part["slug"]).alias("col_text"),
        F.col("content").alias("image"))
    return cells.filter("run is not null and row is not null and col is not null")


def axis_text(number: float, text: str | None) -> str:
    return text if text is not None else f"{number:g}" if number % 1 else str(int(number))


def contact_sheets(cells: DataFrame, codec_factory: Callable = PngCodec) -> DataFrame:
    """One sheet per run, kind and slug, with the values of both axes.

    ``cells`` is as from ``file_cells``. Axes hold the sheet's own values in ascending order; a
    numbered sheet has all its ``columns`` and every row down to the last. The first path counts
    where several share a cell. Cells are as large as the sheet's largest images, which stand at
    their top left on white, unscaled. ``missing`` counts cells without a decodable image.
    """
    def compose(frame: pd.DataFrame) -> pd.DataFrame:
        codec, images = codec_factory(), {}
        frame = frame.sort_values("path", key=lambda paths: paths.str.encode("utf-8"))
        for row, col, text, data in zip(frame["row"], frame["col"], frame["col_text"],
                                        frame["image"]):
            cell = row, (col, text if isinstance(text, str) else None)
            if cell not in images:
                try:
                    images[cell] = codec.decode(data)
                except Exception:  # codecs differ in what they raise for bytes they reject
                    images[cell] = None
        first = frame.iloc[0]
        if pd.notna(first["columns"]):
            rows = [float(i) for i in range(int(frame["row"].max()) + 1)]
            cols = [(float(i), None) for i in range(int(first["columns"]))]
        else:
            rows = sorted({row for row, _ in images})
            cols = sorted({col for _, col in images}, key=lambda c: (c[0], c[1] or ""))
        found = [image for image in images.values() if image is not None]
        height, width = (max((image.shape[i] for image in found), default=0) for i in (0, 1))
        sheet = np.full((height * len(rows), width * len(cols), 3), 255, np.uint8)
        for i, row in enumerate(rows):
            for j, col in enumerate(cols):
                image = images.get((row, col))
                if image is not None:
                    top, left = i * height, j * width
                    sheet[top:top + image.shape[0], left:left + image.shape[1]] = image
        slug = first["slug"] if isinstance(first["slug"], str) else None
        name = f"{first['kind']}.png" if slug is None else f"{first['kind']}/{slug}.png"
        return pd.DataFrame([(
            first["run"], first["kind"], slug, f"{first['run']}/sheets/{name}",
            [axis_text(row, None) for row in rows], [axis_text(*col) for col in cols],
            len(rows) * len(cols) - len(found), sheet.shape[1], sheet.shape[0],
            encode_rgb(sheet) if found else None)], columns=SHEET_COLUMNS)

    return cells.groupBy("run", "kind", "slug").applyInPandas(compose, SHEET_TYPE)


SHEET_COLUMNS = [field.split()[0] for field in SHEET_TYPE.split(", ")]


@F.pandas_udf(T.BinaryType())
def rgb_bytes(images: pd.Series) -> pd.Series:
    """Red, green and blue of each pixel of stored sheets, row by row; empty without an image."""
    codec = PngCodec()
    return pd.Series([b"" if data is None else codec.decode(data).tobytes() for data in images],
                     dtype="object")


def one_colour(codec_factory: Callable = PngCodec):
    """A UDF: whether all pixels of an image have the same colour; null if it can't be decoded."""
    @F.pandas_udf("boolean")
    def same(images: pd.Series) -> pd.Series:
        codec = codec_factory()

        def check(data):
            try:
                pixels = codec.decode(data).reshape(-1, 3)
            except Exception:  # codecs differ in what they raise for bytes they reject
                return None
            return bool((pixels == pixels[0]).all())
        return pd.Series([check(data) for data in images], dtype="object")

    return same


def render_faults(listing: DataFrame, codec_factory: Callable = PngCodec) -> DataFrame:
    """Files to render again: those whose latest version is empty, broken or of one colour.

    One row per such path: ``path, run, kind, fault, written, last_good``, the last being the
    time of its latest sound version, if any. Versions are judged where they are stored.
    """
    content, parts = F.col("content"), parse_path()
    image = F.when(F.length(content) > 0, content)
    sound = image_info(codec_factory)(image)["ok"]
    same = one_colour(codec_factory)(image)
    fault = (F.when(image.isNull(), "empty").when(~sound | same.isNull(), "not_an_image")
             .when(same, "single_colour"))
    judged = listing.select("path", "modification_time", fault.alias("fault"))
    return (judged.groupBy("path").agg(
        F.max(F.struct("modification_time", "fault")).alias("latest"),
        F.max(F.when(F.col("fault").isNull(), F.col("modification_time"))).alias("last_good"))
        .filter("latest.fault is not null")
        .select("path", parts["run"].alias("run"), parts["kind"].alias("kind"),
                F.col("latest.fault").alias("fault"),
                F.col("latest.modification_time").alias("written"), "last_good"))
