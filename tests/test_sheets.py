"""Contact sheets and faults of generated images against plain loops."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from capstan.functions.png import PngCodec, encode_rgb
from capstan.operators import sheets
from capstan.plans import from_tables, jobs

AXES = {"sweep": r"steps_(\d+)/guidance_([\d.]+)/(.*)\.png$",
        "checkpoints": r"unet_step_(\d+)/(.*)\.png$", "matrix": r"matrix_subj(\d+)_sett(\d+)_",
        "combos": r"all_combo_(\d+)", "specific": r"specific_(\d+)"}


def pixels_of(data):
    try:
        return PngCodec().decode(data)
    except Exception:
        return None


@pytest.fixture(scope="module")
def versions(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/run_images.parquet")
    return {(r.path, r.modification_time): bytes(r.content) for r in table.collect()}


def latest_of(versions):
    newest = {}
    for path, time in versions:
        newest[path] = max(newest.get(path, time), time)
    return newest


def test_sheets_match_plain_loops(spark, data_dir, versions):
    grids = {}
    for path, time in sorted(latest_of(versions).items(), key=lambda item: item[0].encode()):
        top, run, kind, name = path.split("/", 3)
        found = re.search(AXES[kind], name).groups()
        slug = found[2] if kind == "sweep" else None
        if kind in sheets.NUMBERED_COLUMNS:
            cell = divmod(int(found[0]), sheets.NUMBERED_COLUMNS[kind])
        else:
            cell = float(found[0]), found[1] if kind == "checkpoints" else float(found[1])
        grids.setdefault((f"{top}/{run}", kind, slug), {}).setdefault(
            cell, pixels_of(versions[path, time]))
    rows = from_tables.contact_sheets(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.run, r.kind, r.slug) for r in rows} == set(grids) and len(rows) == len(grids)
    for sheet in rows:
        cells = grids[sheet.run, sheet.kind, sheet.slug]
        down, across = (sorted({cell[i] for cell in cells}) for i in (0, 1))
        if sheet.kind in sheets.NUMBERED_COLUMNS:
            down, across = range(max(down) + 1), range(sheets.NUMBERED_COLUMNS[sheet.kind])
        images = [image for image in cells.values() if image is not None]
        high = max((image.shape[0] for image in images), default=0)
        wide = max((image.shape[1] for image in images), default=0)
        assert (sheet.grid_rows, sheet.grid_cols) == (len(down), len(across))
        assert (sheet.width, sheet.height) == (wide * len(across), high * len(down))
        assert sheet.missing == len(down) * len(across) - len(images)
        got = np.frombuffer(sheet.pixels, np.uint8).reshape(sheet.height, sheet.width, 3)
        for i, row in enumerate(down):
            for j, col in enumerate(across):
                want = np.full((high, wide, 3), 255)
                if cells.get((row, col)) is not None:
                    image = cells[row, col]
                    want[:image.shape[0], :image.shape[1]] = image
                assert (got[i * high:(i + 1) * high, j * wide:(j + 1) * wide] == want).all()


def test_faults_match_plain_loops(spark, data_dir, versions):
    def fault(data):
        image = pixels_of(data)
        if not data or image is None:
            return "not_an_image" if data else "empty"
        return "single_colour" if (image == image[0, 0]).all() else None

    want = set()
    for path, time in latest_of(versions).items():
        if fault(versions[path, time]):
            good = [t for (p, t), data in versions.items() if p == path and not fault(data)]
            top, run, kind, _ = path.split("/", 3)
            want.add((path, f"{top}/{run}", kind, fault(versions[path, time]), time,
                      max(good, default=None)))
    found = from_tables.render_faults(spark, f"{data_dir}/sf0.01").collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want) > 0


def test_a_resumed_sweep_has_one_grid_per_slug(spark, scratch):
    requests = spark.range(8).select(
        F.col("id").alias("request_id"), F.lit("a fox").alias("prompt"),
        F.when(F.col("id") < 4, "fox").otherwise("owl").alias("slug"),
        (F.lit(30) + F.col("id") % 2).cast("int").alias("steps"),
        (F.floor(F.col("id") / 2) % 2 + 7.5).alias("guidance"),
        F.lit(0).alias("grid_row"), F.lit(0).alias("grid_col"))

    def saved(part):
        results = jobs.sweep_render(part, scratch + "/results")
        return {r.file_name: r for r in jobs.sweep_sheets(results, scratch + "/sheets").collect()}

    first = saved(requests.filter("request_id < 5"))
    assert (first["fox.png"].missing, first["owl.png"].row_values) == (0, ["30"])
    grids = saved(requests)
    assert sorted(grids) == ["fox.png", "owl.png"]
    for grid in grids.values():
        assert (grid.row_values, grid.col_values, grid.missing) == (["30", "31"], ["7.5", "8.5"], 0)
        assert PngCodec().decode(grid.image).shape == (grid.height, grid.width, 3)


def test_sheets_without_images(spark):
    time, schema = dt.datetime(2024, 1, 1), ("path string, modification_time timestamp, "
                                             "length long, content binary")
    white = encode_rgb(np.full((2, 3, 3), 255, np.uint8))
    rows = [("runs/run_1/combos/all_combo_006.png", time, 0, b""),
            ("runs/run_2/specific/specific_000.png", time, 9, white),
            ("runs/run_2/notes.txt", time, 1, b"x")]
    latest = spark.createDataFrame(rows, schema)
    found = {r.run: r for r in sheets.contact_sheets(sheets.file_cells(latest)).collect()}
    assert len(found) == 2
    empty, half = found["runs/run_1"], found["runs/run_2"]
    assert (len(empty.row_values), empty.missing, empty.width, empty.image) == (2, 10, 0, None)
    assert (half.missing, half.width, half.height) == (1, 6, 2)
    assert sheets.contact_sheets(sheets.file_cells(latest.limit(0))).count() == 0
