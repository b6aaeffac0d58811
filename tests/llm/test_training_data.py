"""Training-data operators against brute force, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from capstan.llm import (exact_dedup, language_id, mixing, nearest, packing, sharding, simhash,
                         substring_dedup, token_counts, url_filter)
from capstan.llm.components import connected_components
from capstan.llm.text import word_blocks

SCHEMA = "doc_id long, text string, lang string, source string, keys string, hash long"
SYLLABLES = {"en": "the and ing tion er at", "de": "sch und keit ver zu ung"}


def made_up_text(rng, words, language="en"):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, shared passages, null, empty and long texts."""
    rng = random.Random(7)
    shared = made_up_text(rng, 40)
    found = [made_up_text(rng, rng.randint(1, 120), rng.choice(["en", "de"])) for _ in range(60)]
    found += [found[0], found[0].replace(" ", "\t\n "), found[1] + " ", found[2] + " end"]
    found += [f"{found[i]} {shared} {found[i + 1]}" for i in range(5, 12)]
    found += [None, "", " \n ", "???", "12 34", "a", "A b <|endoftext|>\n\n <s> ▁x  y",
              "\U0001F600 é 中文", made_up_text(rng, 30_000)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, "de" if t and "sch" in t else "en", None if i % 9 == 0 else f"s{i % 3}", "x", 1)
         for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def words_of(text):
    return (text or "").encode().split()


def test_word_blocks_hold_every_window_once():
    text = "one two\tthree  four\nfive six"
    for size in range(1, 12):
        blocks = list(word_blocks(text, 2, size))
        windows = [w for b in blocks for w in zip(b, b[1:], b[2:])]
        words = text.encode().split()
        assert windows == list(zip(words, words[1:], words[2:]))


def test_copies_keep_the_smallest_id(docs, texts, nothing):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, row in by_id(exact_dedup.find_copies(docs)).items():
        group = [j for j, t in plain.items() if t == plain[i]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), i == min(group))
        assert row.text_sha256 == hashlib.sha256(plain[i].encode()).hexdigest()
    assert exact_dedup.find_copies(nothing).count() == 0


def test_one_row_of_a_repeated_row_stays(docs, texts):
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    plain = {re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts.values()}
    assert kept.count() == len(plain)


def test_one_of_many_equal_rows_without_an_id_stays(spark):
    rows = spark.createDataFrame([(None, "same"), (None, "same"), (3, "same"), (3, "same"),
                                  (None, "other"), (None, "other")], "doc_id long, text string")
    found = exact_dedup.find_copies(rows).filter("kept")
    assert sorted((row.keep_id or 0, row.group_size) for row in found.collect()) == [(0, 2), (3, 4)]


def test_full_buckets_split(spark):
    hashes = spark.range(4000).select(F.xxhash64("id").alias("text_hash"))
    slots = exact_dedup.directory(hashes, bits=8, capacity=100)
    sizes = (hashes.withColumn("slot", exact_dedup.hash_range("text_hash", 8))
             .join(slots, "slot").groupBy("bucket").count().collect())
    assert sum(s["count"] for s in sizes) == 4000 and max(s["count"] for s in sizes) <= 100


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    prints = {i: simhash.fingerprint(t, 3, 42) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.fingerprint == f"{prints[i]:016x}" for i, r in found.items())
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_copies_leave_other_texts_with_their_id(spark):
    rng = random.Random(11)
    one, two, three, four = (made_up_text(rng, 60) for _ in range(4))
    rows = [(1, one), (5, one + " "), (5, two), (None, one + "  "), (None, three),
            (None, four), (None, four + " ")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((row.doc_id or 0, row.text.strip()) for row in kept.collect())
    assert found == sorted([(1, one), (5, two), (0, three), (0, four)])


def test_fingerprints_one_and_two_bits_apart_are_linked(spark):
    base = 0x8F3C5A0177E4D29B
    near = [base, base ^ 1, base ^ (1 << 63) ^ 1, base ^ 0b111000]
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    links = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed],
                                                              "fingerprint long"))
    linked = {x for row in links.collect() for x in row}
    assert linked == set(signed[:3])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    roots = connected_components(links).collect()
    assert len(roots) == 199 and {r.root for r in roots} == {0}


@pytest.mark.parametrize("held", [None, 500])
def test_repeated_passages_match_all_windows(docs, texts, nothing, monkeypatch, held):
    if held:  # many batches and buckets
        monkeypatch.setattr(substring_dedup, "BATCH_WINDOWS", held)
        monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", held)
    first = {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    removed_any = False
    for i, row in by_id(substring_dedup.remove_repeats(docs)).items():
        words = words_of(texts[i])
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 12):
            gone[k:k + 13] |= first[tuple(words[k:k + 13])] < i
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        removed_any |= gone.any()
        assert (row.n_words, row.n_removed) == (len(words), gone.sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert (row.kept_text or "") == kept.decode()
    assert removed_any
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_token_counts_are_the_models_own(docs, texts, nothing):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, row in by_id(token_counts.count_tokens(docs, path, 100)).items():
        tokens = len(model.encode(texts[i] or ""))
        assert (row.n_tokens, row.over_limit) == (tokens, tokens > 100)
        assert row.n_bytes == len((texts[i] or "").encode())
    assert token_counts.count_tokens(nothing, path, 100).count() == 0


def test_long_texts_are_counted_in_pieces():
    text = " a  bc d   " + "e" * 9 + " f "
    for size in range(1, 12):
        found = list(token_counts.pieces(text, size))
        assert "".join(found) == text
        assert all(piece[0] == " " for piece in found)
    assert len(list(token_counts.pieces(text, 1))) == 6


def test_packed_pieces_rebuild_every_document(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, length=64).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in pieces)
    used = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert sorted(used.values())[1:] == [64] * (len(used) - 1)
    again = packing.pack(docs.repartition(7), path, length=64).collect()
    assert sorted(again, key=str) == sorted(rows, key=str)
    assert packing.pack(nothing, path).count() == 0


def test_token_ids_are_the_tokenizers_own(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_CHARACTERS", 20)
    ids = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0)
    assert ids.fast is not None
    rng = random.Random(12)
    parts = ["a", "Z", "é", "ß", "中", "\U0001F600", "0", "٣", "½", " ", "  ", "\n", "\t", "\x0b",
             "\x1c", "\x85", "\xa0", "\u2028", "\u3000", "\u200b", "'s", "'ll", "'", "’", ".", "--",
             " the", "ing", "\u0301", "\0", "_", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(4000)]
    for text in [*texts, "x" * 50_000, " " * 5000, "ab" * 9 + " "]:
        plain = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == [*plain, 0], repr(text[:99])


def test_sequences_follow_the_target_mixture(spark):
    queued = spark.range(3000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
        (F.col("id") % 50 + 1).alias("doc_tokens"), F.xxhash64("id").alias("draw"))
    placed = packing.schedule(queued, 1000, {"a": 1.0, "b": 1.0}).join(queued, "row_id").toPandas()
    early = placed[placed.start_at < 20_000]
    share = early[early.source == "a"].doc_tokens.sum() / early.doc_tokens.sum()
    assert abs(share - 0.5) < 0.02


def test_shards_are_gapless_and_grow_in_place(docs, nothing):
    rows = sharding.assign_shards(docs.select("doc_id"), "doc_id", 5).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    shards = sharding.jump_hash(np.arange(100_000) * 7919, 40)
    assert np.bincount(shards, minlength=40).min() > 2200
    assert sharding.assign_shards(nothing.select("doc_id"), "doc_id", 5).count() == 0


def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "b", "c", None]), rng.randint(0, 90)) for i in range(400)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sizes, "size", "source", ["doc_id"], [3.0, 1.0, 2.0], 1.5)
    again = mixing.mix_sources(sizes.repartition(7), "size", "source", ["doc_id"],
                               [3.0, 1.0, 2.0], 1.5)
    assert sorted(mixed.collect(), key=str) == sorted(again.collect(), key=str)
    frame = mixed.toPandas()
    assert (frame.taken <= 2 * frame["size"]).all()
    sources = frame.fillna("~").groupby("source").agg(
        {"target": "first", "taken": "sum", "source_size": "first"})
    assert (abs(sources.target - sources.taken) <= 1).all()
    assert (sources.target <= 2 * sources.source_size + 1e-6).all()
    assert sources.target.sum() == pytest.approx(1.5 * frame["size"].sum())


def test_mixed_documents_hold_the_words_taken(docs, nothing):
    mixed = mixing.mixed_documents(docs, [3.0, 1.0, 2.0], 1.5)
    assert mixed.columns == docs.columns
    total = sum(len(words_of(r.text)) for r in docs.collect())
    taken = sum(len(words_of(r.text)) for r in mixed.collect())
    assert abs(taken - 1.5 * total) <= 4
    assert mixing.mixed_documents(nothing, [1.0], 1.5).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, 30, language), language)
            for i in range(200) for language in [rng.choice(["en", "de"])]]
    rows += [(900, None, "en"), (901, "12 !", "de"), (902, "中文", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, F.col("doc_id") % 4 != 2))
    assert all(found[i].lang_pred == language and not found[i].rejected
               for i, _, language in rows[:200])
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert found[902].lang_pred in ("en", "de") and 0 <= found[902].score <= 1
    assert language_id.identify_languages(nothing, F.lit(True)).count() == 0


def test_rejected_texts_leave_other_texts_with_their_id(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, 30), "en") for i in range(100)]
    clean = [(None, made_up_text(rng, 30), None), (7, made_up_text(rng, 30), None)]
    unclear = [(None, None, None), (None, "12 !", None), (7, "???", None)]
    docs = spark.createDataFrame(rows + clean + unclear, "doc_id long, text string, lang string")
    kept = language_id.keep_identified(docs, F.col("lang").isNotNull())
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows + clean))


def test_short_labelled_texts_do_not_admit_unknown_languages(spark):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, 30), "en") for i in range(400)]
    # Made-up names of two letters that no other text has.
    rows += [(i, chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i), "en") for i in range(1000, 1040)]
    rows += [(2000, "".join(rng.choice("bcdfjklmopquvwxyz ") for _ in range(600)), None)]
    rows += [(i, made_up_text(rng, 30), None) for i in range(3000, 3100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, F.col("lang").isNotNull()))
    assert [i for i, row in found.items() if row.rejected] == [2000]


def test_model_probabilities_add_up_to_one():
    keys = language_id.sequence_keys(language_id.letter_codes("the then there thing " * 9))
    found, counts = np.unique(keys, return_counts=True)
    models = language_id.LanguageModels.fit(np.array(["en"] * len(found)), found, counts)
    letters = models.keys[0]
    after = (keys[10] << np.uint64(16)) | letters
    total = np.exp2(-models.bits(after)).sum() + 0.0
    assert 0.9 < total <= 1.0 + 1e-6


def test_nearest_vectors_match_brute_force(spark, nothing):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"),
             (903, [1.0], "x"), (920, [None] + [1.0] * 15, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5).toPandas()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for query, rows in found.groupby("query_id"):
        scores = exact[query].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:5]
        hits += len(set(best) & set(rows.vec_id))
        assert np.allclose(rows.score, scores[rows.vec_id])
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 150
    empty = nothing.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert nearest.nearest_neighbours(empty, F.lit(True), 5).count() == 0


def test_equal_vectors_are_searched_in_parts(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(4000, 8))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>")
    matrix = nearest.matrix

    def small_groups_only(column, length):
        if isinstance(column, pa.ChunkedArray) and len(column) > 400:
            raise MemoryError(f"{len(column)} vectors meet in one group")
        return matrix(column, length)

    monkeypatch.setattr(nearest, "CELL_ROWS", 256)
    monkeypatch.setattr(nearest, "matrix", small_groups_only)
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 400 == 0, 5).toPandas()
    exact, hits = vectors @ vectors.T, 0
    for query, rows in found.groupby("query_id"):
        scores = exact[query].copy()
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(4000), -np.round(scores, 9)))[:5]) & set(rows.vec_id))
    assert found.query_id.nunique() == 10 and hits >= 45


def test_every_query_has_all_its_neighbours(spark, monkeypatch):
    # The sample is far smaller than the table, and most vectors look alike.
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(nearest, "CELL_ROWS", 1000)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 50)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(6000, 24))
    vectors[:2000] = vectors[0] + rng.normal(size=(2000, 24)) * 1e-3
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 30 == 0, 20).toPandas()
    assert (found.groupby("query_id")["rank"].agg(list).map(tuple) == tuple(range(1, 21))).all()
    assert found.query_id.nunique() == 200 and not (found.query_id == found.vec_id).any()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows.vec_id))
    assert hits >= 0.95 * 4000
    few = nearest.nearest_neighbours(df.filter("vec_id < 5"), F.lit(True), 20)
    assert few.count() == 20 and not few.isEmpty()


def test_addresses_follow_the_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "bad.com/": "block"}
    urls = ["HTTP://A.Example.org/es/1?x", "http://example.org/en/2#y", "http://xorg/", None, "none",
            "http://org", "https://x.bad.com/q/1", "http://new.bad.com:80/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(8)] == [
        "example.org/es/", "org/", None, None, None, None, "bad.com/", None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.org", "/es/1", "block")
    assert (found[3].host, found[3].path) == ("", "") and found[3].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_templates_with_blocked_labels_reject_their_other_pages(spark):
    rules = {"shop.net/cart/1": "block", "shop.net/read/1": "allow"}
    urls = [f"http://shop.net/{part}/{n}" for part in ("cart", "read") for n in range(10, 60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).filter("rule is null").collect()
    assert {(r.template, r.verdict) for r in found} == {("cart/*", "block"), ("read/*", "allow")}


def test_deep_directories_are_judged_apart(spark):
    deep = "/".join("abcdefg")
    urls = [f"http://x.com/{deep}/{part}/{n}" for part in ("good", "bad", "rest")
            for n in range(30)]
    rules = {f"x.com/{deep}/good/1": "allow", f"x.com/{deep}/bad/1": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.path: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert found[f"/{deep}/good/25"].verdict == "allow"
    assert found[f"/{deep}/bad/25"].verdict == "block"


def test_very_deep_and_empty_paths_have_a_verdict(spark):
    urls = ["http://x.com" + "/a" * 3000, "http://x.com" + "/a" * 3000, "http://x.com",
            "http://x.com/", None, "", "x.com/a", "://", "http:///a//b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, {"x.com/": "allow"}).collect()
    assert len(found) == len(urls) and all(row.verdict for row in found)


def test_small_directories_are_judged_apart(spark):
    rules = {"com/fr/": "allow", "com/de/": "block"}
    urls = [f"http://big.com/{part}/{n}" for part, pages in (("fr", 100), ("de", 30), ("it", 30))
            for n in range(pages)] + [f"http://big.com/{n}" for n in range(1000, 1840)]
    # Sixty equally large directories, of which every other one has only blocked labels.
    rules |= {f"wide.com/d{i}/1": "block" if i % 2 else "allow" for i in range(60)}
    urls += [f"http://wide.com/d{i}/{n}" for i in range(60) for n in range(10, 30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).filter("rule is null").collect()
    assert {r.verdict for r in found if r.path.startswith("/it/")} == {"allow"}
    wide = {(int(r.path.split("/")[1][1:]) % 2, r.verdict) for r in found if r.host == "wide.com"}
    assert wide == {(0, "allow"), (1, "block")}
