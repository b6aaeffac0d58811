"""Identify languages with interpolated Kneser-Ney character models.

Each language has a model of four-letter sequences, learned from labelled documents. The
sequences are kept as sorted arrays of 64-bit keys (four 16-bit letters), shared by all
languages, so that one search per letter scores every language. A text gets the language
under which its letters cost the fewest bits on average. Texts that cost far more than the
language's own documents ever did are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
# Labelled documents that a language learns from, about, and the share that calibrates.
SAMPLE_DOCUMENTS = 1_500
CALIBRATION_SHARE = 0.2
# Times the highest cost per letter among the calibration documents that is accepted.
REJECT_ABOVE = 1.25
# Bits by which a text of one letter may cost more; the square root of the letters divides
# it, so that a name or a code in a short text doesn't reject it.
SHORT_TEXT_BITS = 12.0
# Letters at which the confidence in a language stops growing.
EVIDENCE_LETTERS = 50
# Letters that are scored at once.
BLOCK = 1 << 19
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Each 16-bit character's code: itself if a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(1 << 16)], np.uint16)


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters of a text, each run of other characters as one 0."""
    units = np.frombuffer(text.lower().encode("utf-16-le", "surrogatepass"), "<u2")
    codes = letter_table()[units]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def sequence_keys(codes: np.ndarray) -> np.ndarray:
    """For each letter, the key of the four letters that end with it; 0 before the first."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), codes.astype(np.uint64)])
    keys = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        keys = (keys << np.uint64(16)) | padded[i:i + len(codes)]
    return keys


def low(keys: np.ndarray, letters: int) -> np.ndarray:
    """The last letters of each key."""
    return keys & np.uint64((1 << (16 * letters)) - 1)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key in the sorted keys, -1 if it isn't there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class LanguageModels:
    """Log probabilities of all languages: sorted keys and one column per language."""

    languages: list[str]
    keys: list[np.ndarray]        # by length of the sequence, from 1
    costs: list[np.ndarray]       # bits of the sequence's last letter
    unseen: list[np.ndarray]      # bits to fall back, by context of 0, 1, ... letters
    floor: float                  # bits of a letter that no document had
    highest: np.ndarray | None = None

    @classmethod
    def fit(cls, language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """Interpolated Kneser-Ney from the counts of whole sequences by language."""
        languages, column = np.unique(language.astype(str), return_inverse=True)
        tables, width = {}, len(languages)
        seen_keys, seen_column, seen = keys, column, counts.astype(np.float64)
        for letters in range(ORDER, 0, -1):
            table_keys, row = np.unique(seen_keys, return_inverse=True)
            table = np.zeros((len(table_keys), width))
            np.add.at(table, (row, seen_column), seen)
            tables[letters] = table_keys, table
            # A shorter sequence counts once for each letter that came before it.
            row, seen_column = np.nonzero(table)
            seen_keys, seen = low(table_keys[row], letters - 1), np.ones(len(row))
        alphabet = len(tables[1][0]) + 1
        lower, lower_keys = np.full((1, width), 1 / alphabet), np.zeros(1, np.uint64)
        all_keys, costs, unseen = [], [], []
        for letters in range(1, ORDER + 1):
            table_keys, table = tables[letters]
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            contexts, row = np.unique(table_keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), width))
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            back = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            suffix = find(lower_keys, low(table_keys, letters - 1))
            share = (np.maximum(table - discount, 0) / np.maximum(total[row], 1)
                     + back[row] * lower[suffix])
            all_keys.append(table_keys)
            costs.append(-np.log2(share).astype(np.float32))
            # Contexts are looked up by their own sorted keys.
            unseen.append((contexts, -np.log2(back).astype(np.float32)))
            lower, lower_keys = share, table_keys
        return cls([str(x) for x in languages], all_keys, costs, unseen, float(np.log2(alphabet)))

    def bits(self, keys: np.ndarray, letters: int = ORDER) -> np.ndarray:
        """Bits of each key's last letter after the letters before it, by language."""
        if not letters:
            return np.full((len(keys), len(self.languages)), self.floor, np.float32)
        at = find(self.keys[letters - 1], keys)
        found = self.costs[letters - 1][at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            contexts, back = self.unseen[letters - 1]
            context = find(contexts, keys[missing] >> np.uint64(16))
            found[missing] = (np.where(context[:, None] < 0, 0, back[context])
                              + self.bits(low(keys[missing], letters - 1), letters - 1))
        return found

    def score(self, text: str | None) -> tuple[str, float, float, int]:
        """Language, confidence from 0 to 1, bits per letter, and letters."""
        codes = letter_codes(text or "")
        if not codes.any():
            if any(map(str.isalpha, text or "")):  # letters outside the 16-bit range only
                return self.languages[0], 0.0, np.inf, 0
            return UNKNOWN, 0.0, np.inf, 0
        total = np.zeros(len(self.languages))
        keys = sequence_keys(codes)
        for start in range(0, len(keys), BLOCK):
            total += self.bits(keys[start:start + BLOCK]).sum(axis=0, dtype=np.float64)
        mean = total / len(codes)
        best = int(mean.argmin())
        odds = np.exp2(-(mean - mean[best]) * min(len(codes), EVIDENCE_LETTERS))
        return self.languages[best], float(1 / odds.sum()), float(mean[best]), len(codes)


def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences of each language's texts, counted per batch."""
    for batch in batches:
        languages = np.asarray(batch.column(0).to_pylist(), object)
        for language in dict.fromkeys(languages):
            keys = [sequence_keys(letter_codes(batch.column(1)[int(i)].as_py()))
                    for i in np.flatnonzero(languages == language)]
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)),
                 pa.array(counts)], names=["language", "key", "n"])


def scored(rows: DataFrame, models: LanguageModels) -> DataFrame:
    """Every row with ``language, score, bits, letters`` in place of its last column, the text."""
    shipped = rows.sparkSession.sparkContext.broadcast(models)  # bounded by the sample
    kept = dict(rows.dtypes[:-1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shipped.value.score(text.as_py()) for text in batch.columns[-1]]
            language, confidence, bits, letters = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(language, pa.string()),
                 pa.array(confidence, pa.float64()), pa.array(bits, pa.float64()),
                 pa.array(letters, pa.int64())],
                names=[*kept, "language", "score", "bits", "letters"])

    return rows.mapInArrow(score, ", ".join(f"{name} {kind}" for name, kind in kept.items())
                           + ", language string, score double, bits double, letters long")


def short_text_bits() -> Column:
    """Bits per letter by which a text of ``letters`` letters may cost more."""
    return SHORT_TEXT_BITS / F.sqrt(F.greatest("letters", F.lit(1)))


def highest_costs(held: DataFrame) -> dict[str, float]:
    """Each language's highest bits per letter among its calibration documents.

    ``held`` has ``id`` (the label), ``language, bits, letters``. Short texts count without
    the room they get, so that a single one doesn't lift the limit for long texts. The cost
    of all the language's letters together is the least that counts.
    """
    overall = F.sum(F.col("bits") * F.col("letters")) / F.sum("letters")
    return {row.id: row.bits for row in held.filter("id = language and letters > 0").groupBy("id")
            .agg(F.greatest(F.max(F.col("bits") - short_text_bits()), overall).alias("bits"))
            .collect()}


def fit_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang",
                  id_col: str = "doc_id", seed: int = 42) -> LanguageModels | None:
    """Learn from about ``SAMPLE_DOCUMENTS`` random documents of each language, whole.

    Rows without text or language teach nothing; without any other row there is no model.
    """
    rows = docs.select(F.col(language_col).cast("string").alias("language"),
                       F.col(text_col).alias("text"), F.col(id_col).alias("id")).filter(
                           F.col("language").isNotNull() & F.col("text").isNotNull())
    sizes = {row.language: row["count"] for row in rows.groupBy("language").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000_007)) / 1_000_000_007
    share = F.coalesce(*[F.when(F.col("language") == name, F.lit(min(1.0, SAMPLE_DOCUMENTS / size)))
                         for name, size in sizes.items()])
    sample = rows.withColumn("draw", draw / share).filter("draw < 1")
    learned = sample.filter(F.col("draw") >= CALIBRATION_SHARE)
    counts = (learned.select("language", "text")
              .mapInArrow(count_sequences, "language string, key long, n long")
              .groupBy("language", "key").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    models = LanguageModels.fit(counts["language"].to_numpy(),
                                counts["key"].to_numpy(np.int64).view(np.uint64),
                                counts["n"].to_numpy())
    held = scored(sample.filter(F.col("draw") < CALIBRATION_SHARE).select(
        F.col("language").alias("id"), "text"), models)
    highest = highest_costs(held)
    models.highest = np.array([highest.get(name, np.inf) for name in models.languages])
    return models


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id",
                       text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """One row per row: ``id_col, lang_pred, score, bits, rejected, text_hash``.

    Only rows where ``training`` holds teach the models, by their text and language.
    ``lang_pred`` is one of the learned languages, or ``und`` if the text is null or has no
    letter, or if nothing could be learned. ``score`` is the confidence from 0 to 1, ``bits``
    the cost per letter (null for ``und``). ``rejected`` marks ``und`` and texts that cost
    over ``REJECT_ABOVE`` times what any calibration document of the language did, with more
    room for short texts. ``text_hash`` tells apart the texts that share an id.
    """
    text_hash = F.xxhash64(text_col).alias("text_hash")
    models = fit_languages(docs.filter(training), text_col, language_col, id_col)
    if models is None:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits"), F.lit(True).alias("rejected"),
                           text_hash)
    rows = scored(docs.select(F.col(id_col).alias("id"), text_hash, F.col(text_col).alias("text")),
                  models)
    limit = F.coalesce(*[F.when(F.col("language") == name, F.lit(float(bits) * REJECT_ABOVE))
                         for name, bits in zip(models.languages, models.highest)], F.lit(0.0))
    return rows.select(F.col("id").alias(id_col), F.col("language").alias("lang_pred"), "score",
                       F.when(F.col("bits") < float("inf"), F.col("bits")).alias("bits"),
                       (F.col("bits") > limit + short_text_bits()).alias("rejected"), "text_hash")


def keep_identified(docs: DataFrame, training: Column, id_col: str = "doc_id",
                    text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language is rejected; ids can be null or repeated."""
    rejected = identify_languages(docs, training, id_col, text_col, language_col).filter(
        "rejected").select(F.col(id_col).alias("rejected_id"), "text_hash")
    return docs.join(rejected, docs[id_col].eqNullSafe(rejected["rejected_id"])
                     & (F.xxhash64(docs[text_col]) == rejected["text_hash"]), "left_anti")
