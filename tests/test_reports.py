"""Cluster previews, labels and coverage on small tables built in the test."""

from capstan.operators import reports as rep
from capstan.sources.labels import label_dictionary, read_label_json

ROWS = [(1, "a", 0), (1, "a", 0), (2, "b", 0), (3, None, 0), (4, "d", 0), (5, "e", 1),
        (6, "f", 2), (7, "g", 2), (8, "h", 9)]
LABELS = [("0", "Zero"), ("1", "Shared"), ("2", "Shared"), ("3", "Unused")]


def _tables(spark):
    rows = spark.createDataFrame(ROWS, "image_id bigint, caption string, cluster_id int")
    labels = label_dictionary(spark.createDataFrame(LABELS, "cluster_key string, cluster_label string"))
    return rows, labels


def test_preview_draws_without_replacement_and_keeps_small_clusters_whole(spark):
    rows, _ = _tables(spark)
    out = rep.cluster_preview(rows, n=3).collect()
    by = {}
    for r in out:
        by.setdefault(r.cluster_id, []).append(r)
    assert sorted(len(v) for v in by.values()) == [1, 1, 2, 3]
    assert {r.cluster_size for r in by[0]} == {5}
    assert sorted(r.sample_rank for r in by[0]) == [1, 2, 3]
    assert sorted(r.image_id for r in by[2]) == [6, 7]
    again = rep.cluster_preview(rows.repartition(4), n=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_labels_attach_count_and_cover(spark):
    rows, labels = _tables(spark)
    attached = rep.label_attach(rows, labels).collect()
    assert len(attached) == len(ROWS)
    assert [r.cluster_label for r in attached if r.cluster_id == 9] == [None]
    counts = [tuple(r) for r in rep.label_counts(rows, labels).orderBy("rank").collect()]
    assert counts == [("Zero", 5, 1), ("Shared", 3, 2)]
    cover = {r.cluster_id: r for r in rep.label_coverage(rows, labels).collect()}
    assert cover[9].status == "unlabelled" and cover[3].status == "unused"
    assert cover[3].rows == 0 and cover[1].shared and not cover[0].shared
    labelled = rep.labelled_preview(rows, labels, n=5).collect()
    assert {r.cluster_id for r in labelled} == {0, 1, 2}


def test_ids_and_members(spark):
    rows, _ = _tables(spark)
    assert [tuple(r) for r in rep.cluster_ids(rows).orderBy("position").collect()] == [
        (1, 0), (2, 1), (3, 2), (4, 9)]
    assert rep.cluster_members(rows, 0).count() == 5
    assert rep.cluster_members(rows, 37).count() == 0


def test_label_json_file_is_read_by_key(spark, scratch):
    path = scratch + "/labels.json"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('{"0": "Zero", "1": "Caf\\u00e9 scenes", "12": "Zero"}')
    got = sorted(tuple(r) for r in read_label_json(spark, path).collect())
    assert got == [(0, "Zero"), (1, "Café scenes"), (12, "Zero")]


def test_label_suggestions_count_each_word_once_per_caption(spark):
    rows = spark.createDataFrame(
        [(1, 10, ["A", "Dog", "dog", "runs", ""]), (1, 11, ["dog", None, "barks"]), (1, 12, None),
         (2, 13, ["the"])], "cluster_id int, caption_id bigint, tokens array<string>")
    found = rep.label_suggestions(rows, n=2).orderBy("rank").collect()
    assert [(r.cluster_id, r.rank, r.word, r.captions) for r in found] == [
        (1, 1, "dog", 2), (1, 2, "barks", 1)]
    assert abs(found[0].share - 2 / 3) < 1e-12
