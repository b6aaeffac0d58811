"""Scalar expressions: slugs, names, token padding, crop geometry, grid cells."""

import random
import re

from pyspark.sql import functions as F
from capstan.functions.text import model_dir, prompt_slug, zero_pad
from capstan.operators.prompts import grid_position


def test_slug_examples(spark):
    rows = spark.createDataFrame(
        [("  Women’s tennis!! ",), ("???",), ("Café terrace at night",), (None,),
         ("A cat, sleeping",), ("a cat sleeping",)], "p string")
    got = [r[0] for r in rows.select(prompt_slug(F.col("p"))).collect()]
    assert got == ["women_s_tennis", "", "caf_terrace_at_night", None, "a_cat_sleeping",
                   "a_cat_sleeping"]


def test_zero_padding_never_cuts(spark):
    rows = spark.createDataFrame([(40000,), (1234567,), (7,)], "c bigint")
    got = [r[0] for r in rows.select(model_dir(F.col("c"))).collect()]
    assert got == ["unet_step_040000", "unet_step_1234567", "unet_step_000007"]
    assert rows.select(zero_pad(F.col("c"), 3)).collect()[2][0] == "007"


def test_grid_of_27_items_in_5_columns(spark):
    items = spark.range(27).select(F.col("id").cast("int").alias("idx"))
    cells = {r.idx: r for r in grid_position(items, "combo", 5).collect()}
    assert cells[26].grid_row == 5 and cells[26].grid_col == 1
    assert {r.grid_rows for r in cells.values()} == {6}
    assert len({(r.grid_row, r.grid_col) for r in cells.values()}) == 27


def test_slug_matches_the_plain_rule_on_generated_text(spark):
    alphabet = "aZ09 _-!?’'.,éÉçß\t\nxyz"
    rng = random.Random(3)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))
             for _ in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    got = {r.i: r.s for r in rows.select("i", prompt_slug(F.col("p")).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_"), text
