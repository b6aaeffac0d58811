"""Mix sources to target weights, by the word.

Every source gets a budget of words. Its documents stand in a random but repeatable
order, and the source is read in that order, again from the start where the budget asks
for more than the source has, until exactly the budget is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.running_totals import hash_range
from capstan.llm.text import WORD, word_count

# Parts of a source that are summed in separate tasks, as bits of the random key.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_epochs: float) -> DataFrame:
    """Words to take from each source: ``source_key, source_size, target``.

    ``sizes`` has one row per source (``source_key, source_size``). Sources in the order
    of their keys weigh ``weights``, repeated as needed. Together they take ``share`` of
    all words; no source is taken more than ``most_epochs`` times, and what that limit
    leaves over is shared among the others by weight.
    """
    by_key, everything = Window.orderBy("source_key"), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_key) - 1) % len(weights) + 1)
    limited = (sizes.withColumn("_weight", weight)
               .withColumn("_limit", F.col("source_size") * float(most_epochs))
               .withColumn("_total", F.sum("source_size").over(everything) * float(share)))
    # Sources reach their limit in the order of limit / weight. The level at which the
    # others stand is right at the first source that it leaves below its limit.
    ratio = F.col("_limit") / F.col("_weight")
    by_ratio = Window.orderBy(ratio, "source_key")
    before, onward = (by_ratio.rowsBetween(Window.unboundedPreceding, -1),
                      by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ((F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    levels = limited.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"),
                  F.struct(ratio, "source_key", "_level"))
    return (levels.withColumn("_level", F.min(fits).over(everything)["_level"])
            .select("source_key", "source_size",
                    F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"),
                                                        F.col("_limit"))).alias("target")))


def mix_sources(rows: DataFrame, size: str, source: str, keys: list[str],
                weights: list[float], share: float, most_epochs: float = 2.0,
                seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words to take of each row).

    ``taken`` counts repeats: 1.5 times a row's size means once whole and once its first
    half. Within a source only the last row of the last pass can be taken in part, so the
    words taken add up to the target, rounded. A null source is a source of its own,
    after all others. The random order depends on ``seed`` and the ``keys`` columns only;
    equal rows are interchangeable. ``rows`` is read twice, so store it if ``size`` is
    costly.
    """
    source_key = F.struct(F.col(source).isNull().alias("none"),
                          F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"))
    ordered = (rows.withColumn("source_key", source_key)
               .withColumn("_random", F.xxhash64(F.lit(seed), *keys))
               .withColumn("_range", hash_range("_random", RANGE_BITS)))
    ranges = ordered.groupBy("source_key", "_range").agg(F.sum(size).alias("_words"))
    earlier = Window.partitionBy("source_key").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    targets = source_targets(
        ranges.groupBy("source_key").agg(F.sum("_words").alias("source_size")),
        weights, share, most_epochs)
    plan = (ranges.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
            .drop("_words").join(targets, "source_key"))
    inside = Window.partitionBy("source_key", "_range").orderBy("_random", *keys).rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("_before")
    return (ordered.join(plan, ["source_key", "_range"])
            .withColumn("_before", F.col("_before") + F.coalesce(F.sum(size).over(inside),
                                                                 F.lit(0)))
            .withColumn("taken", (F.col(size) * passes
                                  + F.least(F.col(size), F.greatest(left, F.lit(0)))).cast("long"))
            .drop("source_key", "_random", "_range", "_before"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, most_epochs: float = 2.0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 42) -> DataFrame:
    """``docs`` as the mixture takes them: a row for each time that a row is taken.

    Sizes are counts of words. Whole copies keep their text as it is; a part is the first
    words taken, joined by single spaces. Rows without words are kept once.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"),
                       F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    mixed = mix_sources(rows, "size", "source", ["id", "size"], weights, share, most_epochs, seed)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1)
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole.cast("int")),
                      F.array_repeat(rest, F.when(rest > 0, 1).otherwise(0)))
    taken = mixed.select("document", F.explode(copies).alias("words"))
    text = F.col("document")[text_col]
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})")), 1,
                                 F.greatest("words", F.lit(1))), " ")
    return taken.select(*[
        F.when(F.col("words") > 0, first).otherwise(text).alias(name) if name == text_col
        else F.col("document")[name].alias(name) for name in docs.columns])
