"""The generated-file listing: latest versions, parsed paths, run summaries, grids.

A listing row is one version of a file (path, modification_time, length, content).
The version on disk is the latest write per path; exact repeats count once. Versions are
chosen by their times and places in storage, and only the winners' content is read on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.operators.locators import located, settled

# Saved-checkpoint steps and guidance scales that the comparison grids lay out.
GRID_CHECKPOINTS = [40000, 80000, 120000, 160000, 200000]
GRID_GUIDANCE = [5.0, 7.5]


def _versions():
    return F.size(F.collect_set("modification_time")).cast("bigint").alias("versions")


def _path_versions(listing: DataFrame) -> DataFrame:
    return listing.groupBy("path").agg(
        F.max(F.struct("modification_time", "length")).alias("_latest"),
        _versions(), F.min("modification_time").alias("first_write"))


def render_latest(listing: DataFrame) -> DataFrame:
    """One row per path: its latest version and the number of distinct versions.

    A listing without ``content`` gives a result without it.
    """
    if "content" not in listing.columns:
        return _path_versions(listing).select("path", "_latest.*", "versions")
    latest = F.max(F.struct("modification_time", "length", "_file", "_row"))
    return settled(located(listing), "path", latest, _versions()).select(
        "path", "modification_time", "length", "content",
        F.coalesce("versions", F.lit(1)).cast("bigint").alias("versions"))


def _nonempty(pattern: str, group: int = 1):
    return F.nullif(F.regexp_extract(F.col("path"), pattern, group), F.lit(""))


def parse_path(path_col: str = "path") -> dict:
    """Column expressions for the parts of ``runs/RUN/<kind>/...`` paths."""
    kind = F.split(F.col(path_col), "/").getItem(2)
    return {
        "run": _nonempty(r"^(runs/[^/]+)/"),
        "kind": kind,
        "steps": F.when(kind == "sweep", _nonempty(r"/sweep/steps_([0-9]+)/").cast("int")),
        "guidance": F.when(kind == "sweep",
                           _nonempty(r"/guidance_([0-9]+(\.[0-9]+)?)/").cast("double")),
        "checkpoint": F.when(kind == "checkpoints",
                             _nonempty(r"/unet_step_([0-9]+)/").cast("bigint")),
        "slug": F.when(kind.isin("sweep", "checkpoints"),
                       F.regexp_extract(F.col(path_col), r"/([^/]*)\.png$", 1)),
        "subj": F.when(kind == "matrix", _nonempty(r"/matrix_subj([0-9]+)_").cast("int")),
        "sett": F.when(kind == "matrix",
                       _nonempty(r"/matrix_subj[0-9]+_sett([0-9]+)_").cast("int")),
        "combo_index": F.when(kind == "combos",
                              _nonempty(r"/all_combo_([0-9]+)\.png$").cast("int")),
    }


def render_manifest(latest: DataFrame) -> DataFrame:
    """Each current file with its run, kind and request settings parsed from the path."""
    parts = parse_path()
    return latest.select(
        "path", *[expr.alias(name) for name, expr in parts.items()],
        F.col("modification_time").alias("written"),
        (F.col("length") == 0).alias("empty"))


def render_run_summary(listing: DataFrame) -> DataFrame:
    """Per run: files, versions, rewritten files, empty files and the write span."""
    per_path = _path_versions(listing.drop("content")).select(
        "path", "versions", "first_write",
        F.col("_latest.modification_time").alias("last_write"),
        (F.col("_latest.length") == 0).alias("empty"))
    return (per_path.groupBy(parse_path()["run"].alias("run"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("versions").cast("bigint").alias("versions"),
                 F.count_if(F.col("versions") > 1).alias("rewritten"),
                 F.count_if("empty").alias("empty_files"),
                 F.min("first_write").alias("first_write"),
                 F.max("last_write").alias("last_write")))


def result_grid(latest: DataFrame, checkpoints=GRID_CHECKPOINTS) -> DataFrame:
    """Checkpoint comparison: one row per run and slug, one column per checkpoint.

    A cell is null when the file is missing or its current version is empty.
    """
    parts = parse_path()
    files = (latest.filter(F.col("path").rlike(r"^runs/[^/]+/checkpoints/unet_step_[0-9]+/[^/]*\.png$"))
             .select(parts["run"].alias("run"), parts["slug"].alias("slug"),
                     parts["checkpoint"].alias("checkpoint"),
                     F.when(F.col("length") > 0, F.col("content")).alias("content")))
    grid = (files.groupBy("run", "slug")
            .pivot("checkpoint", list(checkpoints))
            .agg(F.first("content", ignorenulls=True)))
    return grid.select("run", "slug", *[
        F.col(str(c)).alias(f"step_{c:06d}") for c in checkpoints])


def sweep_result_grid(latest: DataFrame, guidance_values=GRID_GUIDANCE) -> DataFrame:
    """Parameter sweep: one row per run, slug and steps, one column per guidance."""
    parts = parse_path()
    files = (latest.filter(F.col("path").rlike(
        r"^runs/[^/]+/sweep/steps_[0-9]+/guidance_[0-9.]+/[^/]*\.png$"))
             .select(parts["run"].alias("run"), parts["slug"].alias("slug"),
                     parts["steps"].alias("steps"), parts["guidance"].alias("guidance"),
                     F.when(F.col("length") > 0, F.col("content")).alias("content"))
             .filter(F.col("guidance").isin(list(guidance_values))))
    grid = (files.groupBy("run", "slug", "steps")
            .pivot("guidance", list(guidance_values))
            .agg(F.first("content", ignorenulls=True)))
    names = {str(g): "guidance_" + str(g).replace(".", "_") for g in guidance_values}
    return grid.select("run", "slug", "steps",
                       *[F.col(f"`{k}`").alias(v) for k, v in names.items()])


def sweep_file_path(run: str):
    """Expected output path of a sweep request inside run folder ``run``."""
    return F.format_string(f"{run}/sweep/steps_%d/guidance_%.1f/%s.png",
                           F.col("steps"), F.col("guidance"), F.col("slug"))


def pending_requests(requests: DataFrame, latest: DataFrame, run: str) -> DataFrame:
    """Requests of a sweep run whose output file is missing or currently empty."""
    files = (latest.filter(F.col("path").startswith(run + "/sweep/"))
             .select(F.col("path").alias("expected_path"), "length"))
    with_path = requests.withColumn("expected_path", sweep_file_path(run))
    return (with_path.join(files, "expected_path", "left")
            .filter(F.col("length").isNull() | (F.col("length") == 0))
            .select("request_id", "prompt", "slug", "steps", "guidance", "expected_path"))


def render_results(manifest: DataFrame, prompts: DataFrame) -> DataFrame:
    """Each file with the prompt and settings that made it; one row per matching prompt.

    ``manifest`` has the parsed paths and content. ``prompts`` has kind, name and prompt: the
    slug or file name that a prompt's files of that kind carry. A file without a match keeps
    one row with a null prompt.
    """
    by_slug = F.col("kind").isin("sweep", "checkpoints")
    name = F.when(by_slug, F.col("slug")).otherwise(F.element_at(F.split("path", "/"), -1))
    steps = (F.when(F.col("kind") == "checkpoints", 32)
             .when(F.col("kind").isin("matrix", "combos"), 150).otherwise(F.col("steps")))
    guidance = (F.when(F.col("kind").isin("checkpoints", "matrix", "combos"), 7.5)
                .otherwise(F.col("guidance")))
    return manifest.withColumn("name", name).join(prompts.distinct(), ["kind", "name"], "left") \
        .select("path", "run", "kind", "prompt", steps.alias("steps"),
                guidance.alias("guidance"), "checkpoint",
                F.when(F.length("content") > 0, F.col("content")).alias("content"))
