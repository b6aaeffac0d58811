"""Spelling variants against all pairs of words."""

import random

from capstan.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(counts, times):
    form, near = {}, {}
    for word, n in counts.items():
        found = [other for other in counts if one_apart(word, other)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(found)
        form[word] = best if best and counts[best] >= times * n else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choices("aabé", k=rng.randint(1, 5))): rng.choice([2, 3, 30, 300, 4000])
              for _ in range(250)}
    counts |= {"aaa": 5, "aaaa": 50, "aaaaa": 500, "aaaaaa": 5000}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.group_variants(words.repartition(5), 10).collect()
    assert {tuple(row) for row in found} == by_all_pairs(counts, 10)
    assert len(found) == len(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_CHARACTERS", 7)
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Straße STRAßE, stra-ße\nÉtude étude", None, "", "a" * 100, "x1abcdef2 abcdef_", "été"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {row.word: row.n for row in spelling.count_words(docs, 5).collect()}
    assert found == {"straße": 2, "Étude": 1, "étude": 1, "a" * 100: 1, "abcdef": 2}
