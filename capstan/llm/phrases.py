"""Mine collocations: phrases whose words occur together far more often than alone.

All phrase counts come from a tree of the corpus's word sequences, cut off below the longest
phrase: the path to a node is a phrase, and the sum over the leaves under it is its count. The
tree is built in parts that fit into memory (Mansour et al., "ERA: Efficient Serial and Parallel
Suffix Tree Construction for Very Long Strings"). A part holds the sequences that begin with one
group of words. Words too common for any part are told apart by the words after them, and their
counts are added up over the parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.storage import stored

# Characters that no phrase crosses, and the mark that stands for them among the words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"."
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
# Characters of a text that are split at once, and words that a batch holds, about. Word numbers
# within a batch stay below the cube root of 2 ** 63.
BLOCK_CHARACTERS = 1 << 20
BATCH_WORDS = 1_500_000
# Word sequences that one part of the tree is planned for, and bytes of text per word.
PART_WORDS = 2_000_000
WORD_BYTES = 6
# Random documents that show which words are too common for one part.
SAMPLE_DOCUMENTS = 20_000
# Groups in which each language's phrases are ranked before the best of them meet.
RANK_GROUPS = 64
UNKNOWN = "und"


class Numbers(dict):
    """Numbers words as they appear; the break mark is 0."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def marked_words(text: str) -> Iterator[list[bytes]]:
    """Words with A-Z in lower case and ``BREAK`` between pieces, in lists of bounded size."""
    rest = b""
    for at in range(0, len(text), BLOCK_CHARACTERS):
        block = rest + text[at:at + BLOCK_CHARACTERS].encode("utf-8", "surrogatepass")
        block = block.lower().translate(TO_BREAK).replace(BREAK, b" . ")
        words = block.split()
        cut = at + BLOCK_CHARACTERS < len(text) and words and not block[-1:].isspace()
        rest = words.pop() if cut else b""
        yield words


def sequences(words: np.ndarray, last: int) -> np.ndarray:
    """The three words from each of the first ``last`` positions that holds a word.

    From a break on, all are 0.
    """
    padded = np.concatenate([words, [0, 0]])
    first, second, third = (padded[i:i + last] for i in range(3))
    kept = first > 0
    return np.stack([first[kept], second[kept], np.where(second > 0, third, 0)[kept]])


class Batch:
    """The word sequences of several texts, counted before they are sent to their parts."""

    def __init__(self, parts: int, common: dict[str, set[bytes]]):
        self.parts, self.common = parts, common
        self.clear()

    def clear(self) -> None:
        self.numbers, self.words = Numbers(), 0
        self.found: dict[str, list[np.ndarray]] = {}

    def add(self, language: str, text: str) -> Iterator[tuple]:
        """Take up a text; yields rows to send whenever the batch is full."""
        before: list[bytes] = []
        for words in marked_words(text):
            numbers = self.numbers.of(before + words)
            last = max(len(numbers) - 2, 0)
            self.found.setdefault(language, []).append(sequences(numbers, last))
            self.words += last
            before = (before + words)[last:]
            if self.words >= BATCH_WORDS:
                yield from self.rows()
        numbers = self.numbers.of(before)
        self.found.setdefault(language, []).append(sequences(numbers, len(numbers)))

    def rows(self) -> Iterator[tuple]:
        """``language, part``, words and sequences of all that was added; then starts afresh."""
        names, count = np.array(list(self.numbers), object), len(self.numbers)
        hashes = np.fromiter(map(crc32, names), np.int64, count)
        for language, found in self.found.items():
            first, second, third = np.concatenate(found, axis=1)
            keys, times = np.unique((first * count + second) * count + third, return_counts=True)
            pairs, third = np.divmod(keys, count)
            first, second = np.divmod(pairs, count)
            common = np.zeros(count, bool)
            common[[self.numbers[word] for word in self.common.get(language, ())
                    if word in self.numbers]] = True
            part = hashes[first] + np.where(
                common[first], 31 * hashes[second] + 1009 * hashes[third], 0)
            part %= self.parts
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            for number, rows in zip(numbers.tolist(), np.split(order, starts[1:])):
                used, places = np.unique(np.concatenate([first[rows], second[rows], third[rows]]),
                                         return_inverse=True)
                sent = np.concatenate([places.ravel(), times[rows]]).astype("<u4")
                yield language, number, b" ".join(names[used]), sent.tobytes()
        self.clear()


def common_words(rows: DataFrame, parts: int) -> dict[str, set[bytes]]:
    """Words that begin more than a quarter of what a part is planned for, by language.

    A random sample shows them. They only decide where sequences are counted, never a count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter[tuple[str, bytes]] = Counter()
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in marked_words(text.as_py()):
                    held.update((language, word) for word in words if word != BREAK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language for language, _ in held], pa.string()),
                 pa.array([word for _, word in held], pa.binary()),
                 pa.array(list(held.values()), pa.int64())], names=["lang", "word", "n"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(rows.count(), 1))
    counts = (rows.sample(share, seed=42).mapInArrow(count, "lang string, word binary, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n").alias("total"))
    found: dict[str, set[bytes]] = {}
    for row in (counts.crossJoin(F.broadcast(total))  # a single row
                .filter(F.col("n") * 4 * parts > F.col("total")).collect()):
        found.setdefault(row.lang, set()).add(bytes(row.word))
    return found


def count_phrases(docs: DataFrame, least: int, text_col: str = "text",
                  language_col: str = "lang") -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to three words that occur ``least`` times.

    The phrase of no words counts all words of the language.
    """
    rows = docs.select(F.coalesce(F.col(language_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                       F.col(text_col).alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil((size + 1) / WORD_BYTES / PART_WORDS)
    common = common_words(rows, parts) if parts > 1 else {}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(sent: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for language, part, words, found in sent:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]), pa.array([part]), pa.array([words], pa.binary()),
                     pa.array([found], pa.binary())], names=["lang", "part", "words", "found"])

        batch = Batch(parts, common)
        for texts in batches:
            for language, text in zip(texts.column(0), texts.column(1)):
                yield from table(batch.add(language.as_py(), text.as_py()))
        yield from table(batch.rows())

    def grow(part: pa.Table) -> pa.Table:
        """The tree under one group of first words, read out level by level."""
        language, numbers, found = part["lang"][0].as_py(), Numbers(), []
        for words, sent in zip(part["words"], part["found"]):
            places = np.frombuffer(sent.as_py(), "<u4").reshape(4, -1)
            ids = numbers.of(words.as_py().split(b" "))
            found.append(np.concatenate([ids[places[:3]], places[3:].astype(np.int64)]))
        *levels, times = np.concatenate(found, axis=1)
        names, count = list(numbers), len(numbers)
        scattered = np.zeros(count, bool)
        scattered[[numbers[word] for word in common.get(language, ()) if word in numbers]] = True
        phrases, totals = [b""], [int(times.sum())]
        node = np.zeros(len(times), np.int64)
        paths: list[np.ndarray] = []       # of each level's nodes: the node above and the word
        for depth, word in enumerate(levels, 1):
            keys, node = np.unique(node * count + word, return_inverse=True)
            paths.append(keys)
            total = np.bincount(node, times).astype(np.int64)
            path = [keys]
            for above in paths[-2::-1]:
                path.append(above[path[-1] // count])
            path = [keys % count for keys in path[::-1]]
            # What a common word begins is whole only with the words that told it apart.
            wanted = (path[-1] > 0) & ((total >= least) | (scattered[path[0]] & (depth < 3)))
            phrases += [b" ".join([names[i] for i in row])
                        for row in zip(*[column[wanted].tolist() for column in path])]
            totals += total[wanted].tolist()
        return pa.table({"lang": pa.array([language] * len(phrases), pa.string()),
                         "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "n": pa.array(totals, pa.int64())})

    sent = rows.mapInArrow(send, "lang string, part long, words binary, found binary")
    return (sent.groupBy("lang", "part").applyInArrow(grow, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("phrase") == "")))


def cut_score(l: str, r: str, cut: int):
    """The score of a phrase cut after ``cut`` words, as a struct that sorts by it."""
    a, l_, r_ = (f"cast({name} as decimal(15, 0))" for name in ("a", l, r))
    return F.struct(F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({l_} * {r_})")
                    .alias("score"), F.lit(cut).alias("cut"), F.col(l).alias("l"),
                    F.col(r).alias("r"))


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000,
                 text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two or three words: ``lang, rank, phrase, a, l, r, n,
    score``.

    A-Z count as lower case, and no phrase crosses punctuation or a line end. ``a`` is how often
    the phrase occurs, ``least`` times or more, ``n`` the language's number of words. The score
    is ``1000000 * a * a / (l * r)``, rounded down, where ``l`` and ``r`` count the two parts of
    the phrase at its weakest cut. A phrase is left out if a longer one that holds it occurs at
    least ``inside`` percent as often. Ties go to the more frequent phrase, then to the first in
    byte order. Null texts have no words; a null language is ``und``.
    """
    counts = stored(count_phrases(docs, least, text_col, language_col), "phrase-counts")
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    counts = counts.withColumn("words", words)
    single = counts.filter("words = 1").select("lang", "phrase", "n")
    head, tail = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)

    def known(table: DataFrame, key: str, **columns: str) -> DataFrame:
        return table.select("lang", F.col("phrase").alias(key),
                            *[F.col(old).alias(new) for new, old in columns.items()])

    pairs = stored(
        counts.filter("words = 2").select("lang", "phrase", F.col("n").alias("a"),
                                          head.alias("head"), tail.alias("tail"))
        .join(known(single, "head", of_head="n"), ["lang", "head"])
        .join(known(single, "tail", of_tail="n"), ["lang", "tail"])
        .select("lang", "phrase", "a", "of_head", "of_tail"), "phrase-pairs")
    triples = (
        counts.filter("words = 3").select(
            "lang", "phrase", F.col("n").alias("a"),
            F.substring_index("phrase", " ", 2).alias("first_two"),
            F.substring_index("phrase", " ", -2).alias("last_two"))
        .join(known(pairs, "first_two", of_first_two="a", of_first="of_head"),
              ["lang", "first_two"])
        .join(known(pairs, "last_two", of_last_two="a", of_last="of_tail"), ["lang", "last_two"]))
    covered = triples.select("lang", "a", F.explode(F.array(
        F.struct(F.col("first_two").alias("phrase"), F.col("of_first_two").alias("of")),
        F.struct(F.col("last_two").alias("phrase"), F.col("of_last_two").alias("of")))).alias("p"))
    covered = covered.filter(F.col("a") * 100 >= F.col("p.of") * inside).select(
        "lang", "p.phrase").distinct()

    scored = pairs.join(covered, ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "a", cut_score("of_head", "of_tail", 1).alias("cut")).unionByName(
            triples.select("lang", "phrase", "a", F.least(
                cut_score("of_first", "of_last_two", 1),
                cut_score("of_first_two", "of_last", 2)).alias("cut")))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score",
                           F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)).alias("group"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "group"], ["lang"]):
        ranked = Window.partitionBy(*keys).orderBy(*best)
        scored = scored.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", "n")
    return scored.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
