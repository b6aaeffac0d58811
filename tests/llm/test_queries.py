"""Training-data jobs over a folder of tables: columns and plain values."""

import zlib

import pytest

from capstan.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_shards_carry_sizes_and_checksums(spark, tables, texts):
    found = queries.document_shards(spark, tables)
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {(r.doc_id, r.size, r.text_crc32) for r in found.collect()} == {
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}


def test_mixture_counts_words(spark, tables, texts):
    found = queries.source_mixture(spark, tables)
    assert found.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    rows = found.collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(t.encode().split())
                                                for i, t in texts.items()}
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) <= len(rows)


def test_languages_are_right_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = {r.doc_id: r.lang for r in docs.collect() if r.lang}
    rows = queries.document_languages(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in known]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.95 * len(held) > 0
