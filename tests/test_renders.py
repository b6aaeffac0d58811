"""Generated-file listings: latest versions and comparison grids."""

import datetime as dt

from capstan.operators import renders as rd

T0 = dt.datetime(2024, 3, 1)
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _latest(spark, rows):
    return rd.render_latest(spark.createDataFrame(rows, SCHEMA))


def test_checkpoint_grid_uses_latest_non_empty_versions(spark):
    base = "runs/run_000001/checkpoints"
    rows = [(f"{base}/unet_step_040000/fox.png", T0, 1, b"a"),
            (f"{base}/unet_step_040000/fox.png", T0 + dt.timedelta(days=1), 0, b""),
            (f"{base}/unet_step_080000/fox.png", T0, 1, b"b"),
            (f"{base}/unet_step_1234567/owl.png", T0, 1, b"c"),
            (f"{base}/unet_step_200000/.png", T0, 1, b"d")]
    grid = {(r.run, r.slug): r for r in rd.result_grid(_latest(spark, rows)).collect()}
    assert set(grid) == {("runs/run_000001", "fox"), ("runs/run_000001", "owl"),
                         ("runs/run_000001", "")}
    fox = grid[("runs/run_000001", "fox")]
    assert fox.step_040000 is None and bytes(fox.step_080000) == b"b"
    assert all(grid[("runs/run_000001", "owl")][c] is None
               for c in ("step_040000", "step_080000", "step_120000", "step_160000",
                         "step_200000"))
    assert bytes(grid[("runs/run_000001", "")].step_200000) == b"d"


def test_sweep_grid_keeps_the_two_guidance_scales(spark):
    base = "runs/run_000002/sweep"
    rows = [(f"{base}/steps_50/guidance_5.0/fox.png", T0, 1, b"x"),
            (f"{base}/steps_50/guidance_7.5/fox.png", T0, 0, b""),
            (f"{base}/steps_75/guidance_10.0/fox.png", T0, 1, b"y")]
    grid = rd.sweep_result_grid(_latest(spark, rows)).collect()
    assert [(r.slug, r.steps) for r in grid] == [("fox", 50)]
    assert bytes(grid[0].guidance_5_0) == b"x" and grid[0].guidance_7_5 is None


def test_latest_version_wins_whatever_the_arrival_order(spark):
    path = "runs/run_000003/combos/all_combo_001.png"
    rows = [(path, T0 + dt.timedelta(days=40), 2, b"NN"), (path, T0, 1, b"O"),
            (path, T0, 1, b"O")]
    out = _latest(spark, rows).collect()
    assert len(out) == 1 and bytes(out[0].content) == b"NN" and out[0].versions == 2
