"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component: ``node, root``.

    ``links`` has the columns ``a`` and ``b``. Each pass hangs every node's larger
    neighbours, then its smaller ones, under the smallest node it knows (Kiveris et al.,
    "Connected Components in MapReduce and Beyond"). A pass keeps at most as many links as
    there were; the number of passes grows with the logarithm of the component size. Every
    pass is written to shared storage. The result ends when a pass changes nothing.
    """
    def smallest(neighbours: DataFrame) -> DataFrame:
        return neighbours.groupBy("a").agg(F.min("b").alias("m"))

    def summary(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "component-links")
    before = summary(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        known = smallest(both).withColumn("m", F.least("a", "m"))
        larger = (both.join(known, "a").filter("b > a").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
                  .distinct())
        lowest = smallest(larger)
        smaller = (larger.join(lowest, "a").filter("b > m")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")))
        stars = stored(smaller.union(lowest.select("a", "m")).distinct(), "component-links")
        after = summary(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
