"""Physical plans: pruned scans, broadcast lookups, partitioned and cut windows."""

import os

from capstan.plans import from_tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_caption_jobs_do_not_read_image_bytes(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for job in (from_tables.caption_extract_nested, from_tables.caption_table,
                from_tables.seeded_sample, from_tables.corpus_count):
        plan = _plan(job(spark, tables))
        assert "bytes:binary" not in plan and "image:struct" not in plan, job.__name__


def test_label_lookups_are_broadcast(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for job in (from_tables.label_attach, from_tables.labelled_preview):
        plan = _plan(job(spark, tables))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, job.__name__


def test_per_cluster_windows_are_partitioned_and_cut_before_the_shuffle(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    plan = _plan(from_tables.cluster_preview(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for job in (from_tables.cluster_preview, from_tables.seeded_sample,
                from_tables.cluster_examples_by_distance):
        plan = _plan(job(spark, tables))
        for line in plan.splitlines():
            if "Window [" in line and "row_number()" in line:
                partitioned = ("windowspecdefinition(cluster_id" in line
                               or "windowspecdefinition(_b" in line)
                assert partitioned, line
