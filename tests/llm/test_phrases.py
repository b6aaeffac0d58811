"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from capstan.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def counted(rows):
    counts = defaultdict(Counter)
    for text, language in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").replace("B", "b")):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[language or "und"].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def expected(rows, least, inside, top):
    for language, counts in counted(rows).items():
        total, found = sum(n for phrase, n in counts.items() if len(phrase) == 1), []
        for phrase, a in counts.items():
            if len(phrase) == 1 or a < least or any(
                    phrase in (p[:2], p[1:]) and n >= least and 100 * n >= inside * a
                    for p, n in counts.items() if len(p) > 2):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k,
                 counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield language, rank, phrase.decode(), -a, left, right, total, -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "b", "B", "é", "of", "the", "x\x1fy", "c.", "d\n", "e,", "f\t", "中"]
    found = [(" ".join(rng.choices(words, rng.sample(range(1, 13), 12), k=rng.randint(0, 60))),
              rng.choice(["en", "en", "de", None])) for _ in range(120)]
    return found + [(None, "en"), ("", None), (" \n. ", "fr"), ("of the " * 3000, "de")]


@pytest.mark.parametrize("batch, part", [(1_500_000, 2_000_000), (500, 700)])
def test_phrases_match_plain_counting(spark, rows, monkeypatch, batch, part):
    monkeypatch.setattr(phrases, "BATCH_WORDS", batch)
    monkeypatch.setattr(phrases, "PART_WORDS", part)
    monkeypatch.setattr(phrases, "BLOCK_CHARACTERS", 50 if batch < 1000 else 1 << 20)
    docs = spark.createDataFrame([(1, text, language, 5, "x") for text, language in rows], SCHEMA)
    found = phrases.collocations(docs.repartition(4), least=4, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 4, 50, 40))


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_000_001, 4_000_000_000_003, 5_000_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(
        phrases.cut_score("l", "r", 1).alias("cut")).first()
    assert row.cut.score == 1_000_000 * a * a // (left * right)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
