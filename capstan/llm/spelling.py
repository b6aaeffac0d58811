"""Group spelling variants: words that differ by one letter, and the frequent form of each.

The words form two tries, one of their beginnings and one of their endings, read backwards. A
word with one position left out, or opened between two letters, is a pair of nodes: what stands
before the position and what stands after it. Two words are one letter apart exactly if they
share such a pair. A pair is shared by at most one word per letter of the alphabet and one more,
so no group of words grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.storage import stored

LETTERS = "a-zA-ZÀ-ÿ"
# Characters of a text that are read at once, and distinct words that a task counts before it
# sends them on.
BLOCK_CHARACTERS = 1 << 20
HELD_WORDS = 300_000


def letter_runs(text: str, shortest: int) -> Iterator[list[str]]:
    """Runs of letters, A-Z in lower case, in lists of bounded size."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")
    gap = re.compile(f"[^{LETTERS}]|$")
    at = 0
    while at < len(text):
        end = gap.search(text, min(at + BLOCK_CHARACTERS, len(text))).end()
        lowered = text[at:end].encode("utf-8", "surrogatepass").lower()
        yield run.findall(lowered.decode("utf-8", "surrogatepass"))
        at = end


def count_words(docs: DataFrame, shortest: int, text_col: str = "text") -> DataFrame:
    """``word, n`` of all runs of ``shortest`` or more letters in whole texts; null has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                names=["word", "n"])

        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for runs in letter_runs(text.as_py(), shortest):
                    held.update(runs)
                    if len(held) >= HELD_WORDS:
                        yield table()
                        held.clear()
        yield table()

    texts = docs.select(text_col).filter(F.col(text_col).isNotNull())
    return (texts.mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def node_pairs(words: DataFrame) -> DataFrame:
    """``place, before, after, skips, first``: each word's pairs of trie nodes.

    ``words`` has ``place, word``. A node's number is the hash of its path, so all tasks number
    nodes alike. ``skips`` marks a left-out letter; it is ``first`` unless the letter before is
    the same, where leaving out either gives one word.
    """
    length = F.char_length("word")

    def pair(at, skipped):
        return F.struct(
            F.xxhash64(F.substring("word", F.lit(1), at)).alias("before"),
            F.xxhash64(F.substring("word", at + skipped + 1, length)).alias("after"),
            F.lit(skipped == 1).alias("skips"),
            ((at == 0) | (F.substring("word", at, F.lit(1))
                          != F.substring("word", at + 1, F.lit(1)))).alias("first"))

    pairs = F.concat(F.transform(F.sequence(F.lit(0), length - 1), lambda at: pair(at, 1)),
                     F.transform(F.sequence(F.lit(0), length), lambda at: pair(at, 0)))
    return words.select("place", F.explode(pairs).alias("p")).select("place", "p.*")


def near_words(words: DataFrame) -> DataFrame:
    """``place, n_near, best``: how many words are one letter apart, and the smallest place
    among them and the word itself. Words without any are left out."""
    shared = Window.partitionBy("before", "after")
    skippers, openers = F.count_if("skips"), F.count_if(~F.col("skips"))
    met = node_pairs(words).select(
        "place", "skips", "first", skippers.over(shared).alias("skippers"),
        openers.over(shared).alias("openers"),
        F.count_if(F.col("skips") & F.col("first")).over(shared).alias("firsts"),
        F.min("place").over(shared).alias("best")).filter("skippers + openers > 1")
    near = (F.when(~F.col("skips"), F.col("firsts"))
            .otherwise(F.col("skippers") - 1 + F.when(F.col("first"), F.col("openers")).otherwise(0)))
    return met.groupBy("place").agg(F.sum(near).alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``place, root``: where following ``place, form`` ends.

    Each pass doubles the steps taken. A form is ten times as frequent as its word or more, so
    a few passes are enough.
    """
    roots = stored(forms.select("place", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(onward, "root", "left").select(
            "place", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if followed.filter("moved").isEmpty():
            return roots
        roots = followed.select("place", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per row of ``words``: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct ``word`` and ``n``. Words are near if exactly one letter is inserted,
    deleted or replaced. ``form`` is the near word with the largest ``n`` (then the first in
    code-point order) if that is at least ``times`` the word's own, a number above 1; else it is
    null. ``root`` is where following the forms ends, the word itself if it has none.
    """
    # A word's place: the more frequent come first, then the first in code-point order.
    placed = stored(words.orderBy(F.desc("n"), "word").withColumn(
        "place", F.monotonically_increasing_id()), "spelling-words")
    near = stored(near_words(placed), "spelling-near")
    better = placed.select(F.col("place").alias("best"), F.col("word").alias("form"),
                           F.col("n").alias("form_n"))
    matched = stored(
        placed.join(near, "place", "left").join(better, "best", "left")
        .withColumn("has_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))),
        "spelling-forms")
    roots = last_forms(matched.filter("has_form").select("place", F.col("best").alias("form")))
    named = roots.join(placed.select(F.col("place").alias("root"), F.col("word").alias("root_word")),
                       "root").select("place", "root_word")
    return matched.join(named, "place", "left").select(
        "word", F.when(F.col("has_form"), F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"))
