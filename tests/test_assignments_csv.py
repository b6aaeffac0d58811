"""The assignments exchange file: round trips, id columns, clear failures."""

import os

import pytest

from capstan.sources.assignments_csv import (AssignmentsFileError, read_assignments_any_id,
                                             read_assignments_csv, write_assignments_csv)

# Awkward caption texts, made up for the test.
CAPTIONS = ['a, b', 'say "hi"', 'back\\slash', 'two\nlines', '  outer spaces  ', 'it’s',
            'NA', 'é', '', None]


def test_round_trip_keeps_text_and_nulls_empty(spark, scratch):
    rows = spark.createDataFrame([(i, c, i % 3) for i, c in enumerate(CAPTIONS)],
                                 "image_id bigint, caption string, cluster_id int")
    path = os.path.join(scratch, "a")
    write_assignments_csv(rows.repartition(3), path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.startswith('"image_id","caption","cluster_id"\n')
    assert '"say ""hi"""' in text
    back = {r.image_id: r for r in read_assignments_csv(spark, path).collect()}
    expected = [None if c == "" else c for c in CAPTIONS]
    assert [back[i].caption for i in range(len(CAPTIONS))] == expected
    assert all(back[i].cluster_id == i % 3 for i in range(len(CAPTIONS)))


def test_columns_are_taken_by_header_name(spark, scratch):
    rows = spark.createDataFrame([(1, "x", 7)], "image_id bigint, caption string, cluster_id int")
    path = os.path.join(scratch, "b")
    write_assignments_csv(rows, path, columns=("cluster_id", "caption", "image_id"))
    assert [tuple(r) for r in read_assignments_csv(spark, path).collect()] == [(1, "x", 7)]


def test_id_column_choice(spark, scratch):
    base = spark.createDataFrame([(5, "c", 1)], "image_id bigint, caption string, cluster_id int")
    cases = {"imgid": (base.selectExpr("image_id + 1 as imgid", "image_id", "caption",
                                       "cluster_id"), "6"),
             "image_id": (base, "5"),
             "none": (base.select("caption", "cluster_id"), "N/A")}
    for name, (frame, ref) in cases.items():
        path = os.path.join(scratch, name)
        write_assignments_csv(frame, path, columns=tuple(frame.columns))
        assert read_assignments_any_id(spark, path).first().image_ref == ref
    no_caption = base.select("image_id", "cluster_id")
    path = os.path.join(scratch, "no_caption")
    write_assignments_csv(no_caption, path, columns=("image_id", "cluster_id"))
    assert read_assignments_any_id(spark, path).first().caption == "N/A"


def test_missing_file_is_a_clear_error(spark, scratch):
    with pytest.raises(AssignmentsFileError, match="missing or unreadable"):
        read_assignments_csv(spark, os.path.join(scratch, "nope"))


def test_file_without_assignment_columns_is_a_clear_error(spark, scratch):
    path = os.path.join(scratch, "other.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("a,b\n1,2\n")
    with pytest.raises(AssignmentsFileError, match="cluster_id"):
        read_assignments_csv(spark, path)
