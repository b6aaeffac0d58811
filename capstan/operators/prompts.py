"""Generation request tables from prompt and setting axes.

Axes are small parameter tables (axis, ordinal, value). Each axis is cleaned
(copies of an (axis, ordinal) pair count once, null values dropped) and ranked from
0 by ordinal. Requests are the product of the axes: the prompt side stays
distributed and the setting axes are broadcast, so the product is built in place
without a shuffle of the prompt side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.functions.text import model_dir, prompt_slug, style_tag, zero_pad
from capstan.operators._util import broadcast_if_small

# Denoising steps of the prompt matrix and combination jobs, the prompt-list job and
# the checkpoint comparison, and the guidance scale all three use.
MATRIX_STEPS = 150
LIST_STEPS = 50
CHECKPOINT_STEPS = 32
GUIDANCE = 7.5


def axis(parts: DataFrame, name: str, rank_col: str, value_col: str,
         value_type: str | None = None, size_col: str | None = None) -> DataFrame:
    """One axis: values of ``name`` without nulls, ranked from 0 by ordinal, with the
    axis length in ``size_col`` when asked for."""
    rows = (parts.filter((F.col("axis") == name) & F.col("value").isNotNull())
            .dropDuplicates(["axis", "ordinal"]))
    value = F.col("value") if value_type is None else F.col("value").cast(value_type)
    per_axis = Window.partitionBy("axis")
    columns = [(F.row_number().over(per_axis.orderBy("ordinal")) - 1).cast("int")
               .alias(rank_col), value.alias(value_col)]
    if size_col:
        columns.append(F.count(F.lit(1)).over(per_axis).cast("int").alias(size_col))
    return rows.select(*columns)


# Ordinals that are numbered in one task.
ORDINALS_PER_RANGE = 10_000


def long_axis(parts: DataFrame, name: str, rank_col: str, value_col: str,
              size_col: str | None = None) -> DataFrame:
    """``axis`` for any number of values: each range of ordinals is numbered by itself, from
    the number of values in the ranges before it."""
    ranges = F.floor(F.col("ordinal") / ORDINALS_PER_RANGE)
    rows = (parts.filter((F.col("axis") == name) & F.col("value").isNotNull())
            .dropDuplicates(["axis", "ordinal"]).withColumn("_range", ranges))
    everything = Window.partitionBy()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(  # one row a range
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(everything).alias("_all"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy("ordinal"))
    columns = [(F.col("_before") + inside - 1).cast("int").alias(rank_col),
               F.col("value").alias(value_col)]
    if size_col:
        columns.append(F.col("_all").cast("int").alias(size_col))
    return rows.join(offsets, "_range").select(*columns)


def prompt_matrix(parts: DataFrame, keep_style: bool = False) -> DataFrame:
    """Subjects x settings with the rank-0 style: prompt 'subject style setting'."""
    subjects = axis(parts, "subject", "subj", "subject")
    settings = axis(parts, "setting", "sett", "setting", size_col="n_settings")
    style = axis(parts, "style", "style_rank", "style").filter("style_rank = 0")
    grid = subjects.crossJoin(F.broadcast(settings)).crossJoin(F.broadcast(style))
    out = grid.select(
        (F.col("subj") * F.col("n_settings") + F.col("sett")).cast("int").alias("idx"),
        "subj", "sett",
        F.concat_ws(" ", "subject", "style", "setting").alias("prompt"),
        F.lit(MATRIX_STEPS).alias("steps"), F.lit(GUIDANCE).alias("guidance"),
        "style")
    return out if keep_style else out.drop("style")


def prompt_product(parts: DataFrame) -> DataFrame:
    """Every subject, style and setting; idx numbers settings fastest."""
    subjects = axis(parts, "subject", "subj", "subject")
    styles = axis(parts, "style", "style_rank", "style", size_col="n_styles")
    settings = axis(parts, "setting", "sett", "setting", size_col="n_settings")
    grid = subjects.crossJoin(F.broadcast(styles)).crossJoin(F.broadcast(settings))
    idx = ((F.col("subj") * F.col("n_styles") + F.col("style_rank")) * F.col("n_settings")
           + F.col("sett"))
    return grid.select(
        idx.cast("int").alias("idx"), "subj", "style_rank", "sett",
        F.concat_ws(" ", "subject", "style", "setting").alias("prompt"),
        F.lit(MATRIX_STEPS).alias("steps"), F.lit(GUIDANCE).alias("guidance"))


def prompt_list_requests(parts: DataFrame, columns: int = 2) -> DataFrame:
    """The prompt list at 50 steps and guidance 7.5, named specific_NNN.png."""
    prompts = axis(parts, "prompt", "idx", "prompt")
    return prompts.select(
        "idx", "prompt", F.lit(LIST_STEPS).alias("steps"),
        F.lit(GUIDANCE).alias("guidance"),
        F.concat(F.lit("specific_"), zero_pad(F.col("idx"), 3), F.lit(".png"))
        .alias("file_name"),
        (F.col("idx") / columns).cast("int").alias("grid_row"),
        (F.col("idx") % columns).cast("int").alias("grid_col"))


def parameter_sweep(parts: DataFrame, settings: DataFrame) -> DataFrame:
    """Every prompt x step count x guidance scale, numbered prompt-major."""
    prompts = long_axis(parts, "prompt", "prompt_rank", "prompt")
    steps = axis(settings, "steps", "step_rank", "steps", "int", size_col="n_steps")
    guidance = axis(settings, "guidance", "guidance_rank", "guidance", "double",
                    size_col="n_guidance")
    grid = prompts.crossJoin(F.broadcast(steps)).crossJoin(F.broadcast(guidance))
    idx = ((F.col("prompt_rank") * F.col("n_steps") + F.col("step_rank"))
           * F.col("n_guidance") + F.col("guidance_rank"))
    return grid.select(idx.cast("int").alias("idx"), "prompt_rank", "step_rank",
                       "guidance_rank", "prompt", "steps", "guidance")


def checkpoint_sweep(parts: DataFrame, settings: DataFrame) -> DataFrame:
    """Every saved checkpoint x comparison prompt at 32 steps, guidance 7.5."""
    checkpoints = axis(settings, "checkpoint", "checkpoint_rank", "checkpoint", "bigint")
    prompts = long_axis(parts, "checkpoint_prompt", "prompt_rank", "prompt", "n_prompts")
    grid = prompts.crossJoin(broadcast_if_small(checkpoints))
    return grid.select(
        (F.col("checkpoint_rank") * F.col("n_prompts") + F.col("prompt_rank"))
        .cast("int").alias("idx"),
        "checkpoint_rank", "prompt_rank", "checkpoint", "prompt",
        F.lit(CHECKPOINT_STEPS).alias("steps"), F.lit(GUIDANCE).alias("guidance"),
        model_dir(F.col("checkpoint")).alias("model_dir"))


def prompt_slugs(parts: DataFrame) -> DataFrame:
    """Every prompt part with its file-name slug (null value, null slug)."""
    return (parts.dropDuplicates(["axis", "ordinal"])
            .select("axis", "ordinal", "value", prompt_slug(F.col("value")).alias("slug")))


def generation_requests(parts: DataFrame, settings: DataFrame) -> DataFrame:
    """The parameter sweep as a request table: ids, slugs and grid cells."""
    sweep = parameter_sweep(parts, settings)
    return sweep.select(
        F.col("idx").cast("bigint").alias("request_id"), "prompt",
        prompt_slug(F.col("prompt")).alias("slug"), "steps", "guidance",
        F.col("step_rank").alias("grid_row"), F.col("guidance_rank").alias("grid_col"))


def grid_position(items: DataFrame, kind: str, columns: int) -> DataFrame:
    """Contact-grid cell of each numbered item: row idx div columns, column idx mod."""
    total = F.broadcast(items.agg(F.count(F.lit(1)).cast("int").alias("_items")))
    return items.select("idx").crossJoin(total).select(
        F.lit(kind).alias("kind"), "idx",
        (F.col("idx") / columns).cast("int").alias("grid_row"),
        (F.col("idx") % columns).cast("int").alias("grid_col"),
        F.ceil(F.col("_items") / columns).cast("int").alias("grid_rows"))


def artifact_names(parts: DataFrame, settings: DataFrame) -> DataFrame:
    """File or folder name of every output the generation jobs write, per kind."""
    matrix = prompt_matrix(parts, keep_style=True).select(
        F.lit("matrix").alias("kind"), "idx",
        F.format_string("matrix_subj%d_sett%d_%s.png", "subj", "sett",
                        style_tag(F.col("style"))).alias("name"))
    combo = prompt_product(parts).select(
        F.lit("combo").alias("kind"), "idx",
        F.concat(F.lit("all_combo_"), zero_pad(F.col("idx"), 3), F.lit(".png")).alias("name"))
    specific = prompt_list_requests(parts).select(
        F.lit("specific").alias("kind"), "idx", F.col("file_name").alias("name"))
    checkpoint = checkpoint_sweep(parts, settings).select(
        F.lit("checkpoint").alias("kind"), "idx", F.col("model_dir").alias("name"))
    sweep = axis(parts, "prompt", "idx", "prompt").select(
        F.lit("sweep").alias("kind"), "idx",
        F.concat(prompt_slug(F.col("prompt")), F.lit(".png")).alias("name"))
    return matrix.unionByName(combo).unionByName(specific).unionByName(
        checkpoint).unionByName(sweep)
