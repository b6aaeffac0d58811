"""Approximate nearest neighbours by inner product, from low-dimensional projections.

Vectors gain one coordinate that gives all the same length; the nearest by inner product
is then the nearest by Euclidean distance. Projections on Gaussian directions keep
distances in a known way: the squared ratio of projected to true distance follows a
chi-square distribution. A kd-tree over the projections cuts the vectors into cells, and these
into leaves. A query verifies the leaves around its own projection, nearest first, and stops
where the chi-square test says that a vector projected that far is, with the wanted confidence,
no nearer than those found. The search starts from the best vectors of a sample, so that every
query has its neighbours even where the test stops it early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.storage import stored

# Projected dimensions; the closed form of the chi-square test needs an even number.
DIRECTIONS = 8
# Rows and values of the sample that fits the tree and bounds each query's distance.
SAMPLE_ROWS = 20_000
SAMPLE_VALUES = 8_000_000
# Vectors and queries that meet in one task.
CELL_ROWS = 8_192
QUERY_ROWS = 4_096
# Vectors that are verified between two tests, at most.
LEAF_ROWS = 256


def chi_square_quantile(confidence: float, degrees: int) -> float:
    """The value below which a chi-square variable falls with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        below = 1 - exp(-half) * sum(half ** i / factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < confidence else (low, (low + high) / 2)
    return high


def usable(vector: Column, length: int | None = None) -> Column:
    """Neither null nor zero, of the common length, with finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    right = vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(right & (F.size(vector) == length) if length else right, F.lit(False))


@dataclass
class Index:
    """Projection directions, the tree's cells and the sample, small enough to ship."""

    longest: float
    directions: np.ndarray   # (vector length + 1, DIRECTIONS)
    splits: list[tuple[int, np.ndarray]]   # per level: dimension, one threshold per node
    sample_ids: np.ndarray
    sample: np.ndarray

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        squares = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        extra = np.zeros(len(vectors)) if query else np.sqrt(squares)
        return np.round(vectors @ self.directions[:-1] + extra[:, None] * self.directions[-1], 6)

    def cells(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        for dimension, thresholds in self.splits:
            node = 2 * node + (projected[:, dimension] > thresholds[node])
        return node

    def cell_distances(self, projected: np.ndarray) -> np.ndarray:
        """Squared distance from each projected query to each cell's region."""
        low = np.full((1, DIRECTIONS), -np.inf)
        high = np.full((1, DIRECTIONS), np.inf)
        for dimension, thresholds in self.splits:
            low, high = low.repeat(2, axis=0), high.repeat(2, axis=0)
            high[0::2, dimension] = np.minimum(high[0::2, dimension], thresholds)
            low[1::2, dimension] = np.maximum(low[1::2, dimension], thresholds)
        total = np.zeros((len(projected), len(low)))
        for dimension in range(DIRECTIONS):
            at = projected[:, dimension, None]
            total += np.maximum(np.maximum(low[:, dimension] - at, at - high[:, dimension]), 0) ** 2
        return total


def fit_index(vectors: DataFrame, rows: int, length: int, longest: float, seed: int) -> Index:
    """Fit the tree to a random sample of at most about ``SAMPLE_ROWS`` vectors.

    ``vectors`` has ``vec_id`` and ``vector``. The tree has one cell per ``CELL_ROWS``
    vectors, as far as the sample can tell cells apart.
    """
    wanted = min(SAMPLE_ROWS, max(1, SAMPLE_VALUES // length))
    part = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1_000_000_007)) / 1_000_000_007
    sample = vectors.filter(part < wanted / max(rows, 1)).toPandas().sort_values("vec_id")
    values = np.array(sample["vector"].tolist(), np.float64).reshape(-1, length)
    directions = np.random.default_rng(seed).standard_normal((length + 1, DIRECTIONS))
    index = Index(longest, directions, [], sample["vec_id"].to_numpy(), values)
    projected, node = index.project(values), np.zeros(len(values), np.int64)
    while (1 << len(index.splits)) * CELL_ROWS < rows and len(values) >> len(index.splits) >= 64:
        spread = [sum(np.ptp(projected[node == n, d]) if (node == n).any() else 0
                      for n in range(1 << len(index.splits))) for d in range(DIRECTIONS)]
        dimension = int(np.argmax(spread))
        thresholds = np.array([np.median(projected[node == n, dimension]) if (node == n).any()
                               else 0.0 for n in range(1 << len(index.splits))])
        index.splits.append((dimension, thresholds))
        node = index.cells(projected)
    return index


def matrix(column: pa.Array, length: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


@dataclass
class Block:
    """The vectors of one cell, or a part of it, in the order of its leaves."""

    ids: np.ndarray
    values: np.ndarray
    ends: np.ndarray       # of the leaves
    low: np.ndarray        # least and greatest projection in each leaf
    high: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, values: np.ndarray, projected: np.ndarray) -> Block:
        """Split the vectors at medians until leaves are small."""
        leaves, waiting = [], [np.argsort(ids)]
        while waiting:
            rows = waiting.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            widest = int(np.ptp(projected[rows], axis=0).argmax())
            order = np.argsort(projected[rows, widest], kind="stable")
            waiting += np.array_split(rows[order], 2)
        order = np.concatenate(leaves)
        return cls(ids[order], values[order], np.cumsum([len(rows) for rows in leaves]),
                   np.array([projected[rows].min(axis=0) for rows in leaves]),
                   np.array([projected[rows].max(axis=0) for rows in leaves]))

    def search(self, query: int, vector: np.ndarray, at: np.ndarray, worst: float, k: int,
               reach: Callable[[float], float]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that may beat ``worst``.

        ``at`` is the query's projection; ``reach`` is the farthest projection that the test
        lets pass for a given worst score.
        """
        gaps = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(axis=1)
        found, scores = [np.zeros(0, np.int64)], np.zeros(0)
        for leaf in np.argsort(gaps, kind="stable"):
            if gaps[leaf] > reach(worst):
                break
            start = self.ends[leaf - 1] if leaf else 0
            near = self.values[start:self.ends[leaf]] @ vector
            better = np.flatnonzero((near >= worst - 1e-9)
                                    & (self.ids[start:self.ends[leaf]] != query))
            if len(better):
                found.append(start + better)
                scores = np.concatenate([scores, near[better]])
                if len(scores) >= k:
                    worst = max(worst, np.partition(scores, -k)[-k])
        rows = np.concatenate(found)[scores >= worst - 1e-9]
        # Equal vectors get equal scores here, wherever they stand.
        scores = (self.values[rows] * vector).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def packed(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each value of ``keys``: the values of each column as 64-bit binaries."""
    def pack(group: pa.Table) -> pa.Table:
        found = {key: group[key][:1] for key in keys}
        for name in columns:
            column = group[name].combine_chunks()
            values = column.flatten() if pa.types.is_list(column.type) else column
            found[name] = pa.array([np.asarray(values).tobytes()], pa.binary())
        return pa.table(found)

    schema = ", ".join([f"{key} long" for key in keys] + [f"{name} binary" for name in columns])
    return rows.select(*keys, *columns).groupBy(*keys).applyInArrow(pack, schema)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", confidence: float = 0.99,
                       seed: int = 42) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``. Queries are the rows where
    ``is_query`` holds; a query's own id is no candidate. Ties go to the smaller id.
    ``confidence`` is the chance that a true neighbour's projection passes the test.
    Vectors that are null, zero, not finite or not of the most frequent length take no
    part. ``score`` is computed in double precision from the vectors as they are.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    shapes = (rows.groupBy(F.size("vector").alias("length"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"),
                   F.max(square).alias("square"))
              .orderBy(F.desc("rows"), "length").first())
    if shapes is None or not shapes.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = shapes.length
    rows = rows.filter(F.size("vector") == length)
    index = fit_index(rows.select("vec_id", "vector"), shapes.rows, length,
                      float(np.sqrt(shapes.square)), seed)
    limit = chi_square_quantile(confidence, DIRECTIONS)
    query_parts = ceil(shapes.queries / QUERY_ROWS)
    shipped = spark.sparkContext.broadcast(index)  # bounded by the sample's size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shipped.value.cells(shipped.value.project(matrix(batch.column(0), length)))
            found, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)],
                                             names=["cell", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shipped.value.cells(shipped.value.project(matrix(batch.column(1), length)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)],
                                             names=["vec_id", "vector", "cell"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                ids, values = np.asarray(batch.column(0)), matrix(batch.column(1), length)
                scores = values @ index.sample.T
                scores[ids[:, None] == index.sample_ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                worst = np.take_along_axis(scores, best, axis=1)[:, -1]
                if best.shape[1] < k:
                    worst = np.full(len(ids), -np.inf)
                reach = (values ** 2).sum(axis=1) + index.longest ** 2 - 2 * worst
                near = index.cell_distances(index.project(values, True)) <= limit * reach[:, None]
                known = [row[np.isfinite(found[row])] for row, found in zip(best, scores)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(worst),
                     pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int64())),
                     pa.array([index.sample_ids[row] for row in known], pa.list_(pa.int64())),
                     pa.array([(index.sample[row] * vector).sum(axis=1)
                               for row, vector in zip(known, values)], pa.list_(pa.float64()))],
                    names=["vec_id", "vector", "worst", "cells", "known", "known_scores"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for batch in batches:
            for row in zip(*[batch.column(name) for name in (
                    "ids", "vectors", "vec_id", "vector", "worst")]):
                ids, values, queries, wanted, worst = (
                    np.frombuffer(cell.as_buffer(), kind) for cell, kind in zip(
                        row, (np.int64, np.float64, np.int64, np.float64, np.float64)))
                values, wanted = values.reshape(-1, length), wanted.reshape(-1, length)
                block = Block.grow(ids, values, index.project(values))
                for query, vector, at, least in zip(queries, wanted, index.project(wanted, True),
                                                    worst):
                    base = vector @ vector + index.longest ** 2
                    found, scores = block.search(
                        query, vector, at, least, k,
                        lambda score, base=base: limit * (base - 2 * score) + 1e-5)
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), query)), pa.array(found),
                             pa.array(scores)], names=["query_id", "vec_id", "score"])

    # Equal vectors share a cell however many they are, so each cell has its own number of parts.
    sizes = (rows.select("vector").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())  # one row per cell
    cell_parts = [1] * (1 << len(index.splits))
    for size in sizes:
        cell_parts[size.cell] = ceil(size.n / CELL_ROWS)
    parts = F.get(F.lit(cell_parts), F.col("cell").cast("int")).cast("long")

    # Vectors are packed once, whatever the number of queries, and queries in groups of bounded
    # size that stream past them.
    data = packed(rows.select("vec_id", "vector")
                  .mapInArrow(place, "vec_id long, vector array<double>, cell long")
                  .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)),
                  ["cell", "part"], ["vec_id", "vector"]).select(
                      "cell", "part", F.col("vec_id").alias("ids"), F.col("vector").alias("vectors"))
    routed = stored(rows.filter("is_query").select("vec_id", "vector").mapInArrow(
        route, "vec_id long, vector array<double>, worst double, cells array<long>, "
               "known array<long>, known_scores array<double>"), "nearest-queries")
    queries = packed(
        routed.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)))
        .withColumn("cell", F.explode("cells"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))),
        ["cell", "part", "query_part"], ["vec_id", "vector", "worst"])
    found = data.join(queries, ["cell", "part"]).mapInArrow(search, schema).union(
        routed.select(F.col("vec_id").alias("query_id"),
                      F.explode(F.arrays_zip("known", "known_scores")).alias("at"))
        .select("query_id", "at.known", "at.known_scores"))
    # The search can find vectors of the sample again.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
