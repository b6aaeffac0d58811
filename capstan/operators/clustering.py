"""Euclidean k-means over caption vectors.

Vectors arrive as ``caption_id, embedding array<float>``. A usable vector is one row
per caption_id, non-null and of the table's common length. Centroid sets are small
(k x d values) and travel to the tasks with the plan. Assignment runs inside Arrow
batches with numpy (distances in float64, exact ties to the lowest index), adding
``cluster_id`` and ``distance`` to each row and passing every other column through
untouched, so no join or shuffle is needed. Each task sums its own vectors per
cluster before Spark adds the sums up, so a dominant cluster never concentrates rows in
one task; only k means per start reach the driver. All starts advance together, one
pass over the data per iteration.
"""

from __future__ import annotations

import json
from collections.abc import Hashable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators._util import parallelism


class EmptyInput(ValueError):
    """No usable vector to cluster."""


class NotConverged(RuntimeError):
    """k-means still moved vectors between clusters after its last allowed pass."""


def vector_length(col: str):
    """Number of values in a vector column; null for a null vector."""
    return F.when(F.col(col).isNotNull(), F.size(col))


def vector_shape(vectors: DataFrame) -> DataFrame:
    """One row: stored rows, distinct ids, null vectors and vector lengths.

    common_length is the most frequent length over distinct caption_ids, ties to
    the larger length.
    """
    per_id = (vectors.select("caption_id", vector_length("embedding").alias("n"))
              .groupBy("caption_id")
              .agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")))
    lengths = per_id.select("copies", "n", F.col("n").isNull().alias("missing"))
    by_length = (lengths.filter(~F.col("missing")).groupBy("n")
                 .agg(F.count(F.lit(1)).alias("ids")))
    common = by_length.agg(F.max_by("n", F.struct("ids", "n")).alias("common_length"))
    totals = lengths.agg(
        F.sum("copies").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if("missing").alias("null_vectors"),
        F.min(F.when(~F.col("missing"), F.col("n"))).cast("int").alias("min_length"),
        F.max(F.when(~F.col("missing"), F.col("n"))).cast("int").alias("max_length"))
    return totals.crossJoin(common).select(
        "stored_rows", "distinct_ids", "null_vectors", "min_length", "max_length",
        F.col("common_length").cast("int"))


def common_length(vectors: DataFrame) -> int | None:
    """The common vector length (a single number read back to the driver)."""
    row = vector_shape(vectors).select("common_length").first()
    return None if row is None else row[0]


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """One row per caption_id with a non-null vector of the common length."""
    if length is None:
        length = common_length(vectors)
    if length is None:
        return vectors.limit(0)
    # Copies of a caption_id are identical, so filtering first is exact and keeps
    # unusable vectors out of the de-duplication shuffle, and de-duplicating the whole
    # row keeps one per id with a hash aggregation.
    return (vectors.filter(F.col("embedding").isNotNull()
                           & (F.size("embedding") == F.lit(length)))
            .select("caption_id", "embedding").distinct())


def lowest_id_centroids(usable: DataFrame, k: int = 50) -> list[list[float]]:
    """The vectors of the k lowest caption_ids, in caption_id order (k rows only)."""
    rows = usable.orderBy("caption_id").limit(k).select("embedding").collect()
    return [[float(v) for v in r[0]] for r in rows]


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list<float> Arrow column of equal-length vectors as an (n, d) float64 array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    n = len(vectors)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else flat.reshape(0, 0)


# Values held at once while near ties are scored exactly (64 MB).
EXACT_BLOCK_VALUES = 8_000_000
# Rows that are compared with all centroids at once, few enough for a processor's cache.
SCORED_ROWS = 1024


def nearest_centroids(matrix: np.ndarray, centroids: np.ndarray):
    """(index, squared distance) of the closest centroid per row; ties to the lowest.

    Candidates come from the fast expanded form |x|^2 + |c|^2 - 2 x.c (one matrix
    product). Rows whose best candidate is clear by more than the rounding slack keep
    it; rows with several candidates inside the slack are re-scored exactly against
    every centroid. Distances are always computed exactly as sum((x - c)^2).
    """
    n = matrix.shape[0]
    if n == 0:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float64)
    c2 = np.einsum("kd,kd->k", centroids, centroids)
    slack = 1e-9 * (np.einsum("nd,nd->n", matrix, matrix) + c2.max()) + 1e-12
    best, lead = np.empty(n, np.int64), np.empty(n)
    for low in range(0, n, SCORED_ROWS):
        # |x|^2 is the same for all centroids, so it is left out of the comparison.
        approx = matrix[low:low + SCORED_ROWS] @ (-2.0 * centroids.T)
        approx += c2
        rows, first = np.arange(len(approx)), approx.argmin(axis=1)
        least = approx[rows, first]
        approx[rows, first] = np.inf
        best[low:low + SCORED_ROWS] = first
        lead[low:low + SCORED_ROWS] = approx.min(axis=1) - least
    unclear = np.nonzero(lead <= slack)[0]
    block = max(1, EXACT_BLOCK_VALUES // max(centroids.size, 1))
    for low in range(0, len(unclear), block):
        rows = unclear[low:low + block]
        diff = matrix[rows][:, None, :] - centroids[None, :, :]
        best[rows] = np.argmin(np.einsum("mkd,mkd->mk", diff, diff), axis=1)
    diff = matrix - centroids[best]
    return best.astype(np.int32), np.einsum("nd,nd->n", diff, diff)


def assign(usable: DataFrame, centroids: list[list[float]],
           vector_col: str = "embedding") -> DataFrame:
    """Each row with its nearest centroid (``cluster_id``, ties to the lowest id) and the
    squared distance (``distance``); every other column passes through unchanged."""
    matrix_c = np.asarray(centroids, dtype=np.float64)
    schema = T.StructType(usable.schema.fields + [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("distance", T.DoubleType())])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, dist = nearest_centroids(
                _as_matrix(batch.column(vector_col)), matrix_c)
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(best, pa.int32()), pa.array(dist)],
                names=list(batch.schema.names) + ["cluster_id", "distance"])

    return usable.mapInArrow(kernel, schema)


def cluster_means(assigned: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Per cluster: members, float64 mean vector and summed distance (``cost``)."""
    stats = Summarizer.metrics("mean", "count")
    return (assigned
            .withColumn("_v", array_to_vector(vector_col))
            .groupBy("cluster_id")
            .agg(stats.summary(F.col("_v")).alias("_s"),
                 F.sum("distance").alias("cost"))
            .select(F.col("cluster_id").cast("int"),
                    F.col("_s.count").cast("bigint").alias("members"),
                    vector_to_array(F.col("_s.mean"), "float64").alias("centroid"),
                    "cost"))


def assignment_cost(assigned: DataFrame) -> DataFrame:
    """One row: assigned vectors, clusters used and total squared distance."""
    return assigned.agg(F.count(F.lit(1)).alias("vectors"),
                        F.countDistinct("cluster_id").cast("int").alias("clusters_used"),
                        F.sum("distance").cast("double").alias("total_cost"))


def sizes_with_empty(assigned: DataFrame, spark: SparkSession, k: int) -> DataFrame:
    """Rows and share per centroid 0..k-1, empty centroids included."""
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("rows"))
    total = assigned.agg(F.count(F.lit(1)).alias("_total"))
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))
    return (ids.join(counts, "cluster_id", "left").crossJoin(F.broadcast(total))
            .select("cluster_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    (F.coalesce("rows", F.lit(0)) / F.col("_total")).alias("share")))


def nearest_examples(assigned: DataFrame, n: int = 5) -> DataFrame:
    """Per cluster, the n rows closest to the centroid, ranked from 1 (ties by id)."""
    order = Window.partitionBy("cluster_id").orderBy("distance", "caption_id")
    return (assigned.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


@dataclass
class KMeansFit:
    """A fitted clustering: centroids by id, the kept start's cost, all start costs."""

    centroids: list[list[float]]
    cost: float
    start_costs: list[float]
    k: int


def _mixed(ids: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of integer ids."""
    x = ids.astype(np.int64).view(np.uint64) + np.uint64(salt % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _blocks(vectors: DataFrame | RDD) -> RDD:
    """The vectors as pairs of an id array and a matrix, which a pass takes as they are.

    Rows are packed batch by batch; vectors that are in blocks already are returned unchanged.
    """
    if isinstance(vectors, RDD):
        return vectors

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("caption_id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]),
                     pa.array([_as_matrix(batch.column("embedding")).tobytes()])],
                    names=["ids", "vectors"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row.ids, np.int64)
        return ids, np.frombuffer(row.vectors, np.float64).reshape(len(ids), -1)

    packed = vectors.select("caption_id", "embedding").mapInArrow(
        pack, "ids binary, vectors binary")
    return packed.rdd.map(unpack)


@dataclass
class Step:
    """One Lloyd step of a start: the new means of the clusters that have members, their
    sizes, the cost under the old centroids, and what identifies the assignment."""

    means: np.ndarray
    sizes: np.ndarray
    used: np.ndarray
    cost: float
    assignment: tuple


# Partial results that are brought together in one go; more are added up in tasks first.
DIRECT_PARTS = 64


def _combined(parts: RDD, add):
    """All partial results, one per task, put together by ``add``."""
    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= DIRECT_PARTS else 2)


def _step(vectors: DataFrame | RDD, centroid_sets: dict[Hashable, np.ndarray]
          ) -> dict[Hashable, Step]:
    """One Lloyd step for every start, summed by Spark; k rows per start come back.

    Each task adds up, per start and nearest centroid, its members' count, cost and vectors
    and the XOR of their hashed ids, which tells whether the members are the same.
    """
    sets = {s: np.asarray(c, dtype=np.float64) for s, c in centroid_sets.items()}

    def partial(blocks: Iterator) -> Iterator[dict[int, tuple]]:
        totals = {s: (np.zeros(len(c), np.int64), np.zeros(len(c)),
                      np.zeros(len(c), np.uint64), np.zeros_like(c)) for s, c in sets.items()}
        for ids, matrix in blocks:
            hashes = _mixed(ids)
            for start, cents in sets.items():
                best, dist = nearest_centroids(matrix, cents)
                k = cents.shape[0]
                counts, costs, members, sums = totals[start]
                counts += np.bincount(best, minlength=k)
                costs += np.bincount(best, weights=dist, minlength=k)
                np.bitwise_xor.at(members, best, hashes)
                onehot = np.zeros((k, matrix.shape[0]))
                onehot[best, np.arange(matrix.shape[0])] = 1.0
                sums += onehot @ matrix
        yield totals

    def added(one: dict[int, tuple], other: dict[int, tuple]) -> dict[int, tuple]:
        return {s: (one[s][0] + other[s][0], one[s][1] + other[s][1],
                    one[s][2] ^ other[s][2], one[s][3] + other[s][3]) for s in one}

    found = {}
    for start, totals in _combined(_blocks(vectors).mapPartitions(partial), added).items():
        used = np.nonzero(totals[0])[0]
        members, costs, hashes, sums = (part[used] for part in totals)
        if len(used):
            found[start] = Step(sums / members[:, None], members.astype(np.float64), used,
                                float(costs.sum()), tuple(zip(members.tolist(), hashes.tolist())))
    return found


def _plus_plus(candidates: np.ndarray, weights: np.ndarray, k: int,
               rng: np.random.Generator) -> np.ndarray:
    """Greedy k-means++ seeding on weighted candidates: a few next centres are drawn with
    probability proportional to weight times squared distance from the chosen ones, and
    the one that lowers the total cost most is kept."""
    chosen = [int(rng.choice(len(candidates), p=weights / weights.sum()))]
    nearest = ((candidates - candidates[chosen[0]]) ** 2).sum(axis=1)
    trials = 2 + int(np.log(k))
    while len(chosen) < k:
        chances = nearest * weights
        if chances.sum() <= 0:
            break
        picks = rng.choice(len(candidates), size=trials, p=chances / chances.sum())
        left = [np.minimum(nearest, ((candidates - candidates[pick]) ** 2).sum(axis=1))
                for pick in picks]
        best = int(np.argmin([weights @ distances for distances in left]))
        chosen.append(int(picks[best]))
        nearest = left[best]
    return candidates[chosen]


def _drawn(vectors: DataFrame | RDD, chosen: dict[int, np.ndarray | None], n: int, salt: int
           ) -> dict[int, np.ndarray]:
    """n vectors per start, drawn over all vectors without replacement.

    The chance of a vector is proportional to its squared distance from the start's
    chosen ones (equal for all where there are none yet). Every vector gets the key
    ``-log(u) / weight`` with u from its hashed id, and the n smallest keys win: each
    task returns its own n smallest, so one pass over the data is enough.
    """
    def smallest(one: dict[int, tuple], other: dict[int, tuple]) -> dict[int, tuple]:
        kept = one | other
        for start in one.keys() & other.keys():
            keys, ids, rows = map(np.concatenate, zip(one[start], other[start]))
            first = np.lexsort((ids, keys))[:n]
            kept[start] = keys[first], ids[first], rows[first]
        return kept

    def draw(blocks: Iterator) -> Iterator[dict[int, tuple]]:
        kept: dict[int, tuple] = {}
        for ids, matrix in blocks:
            for start, centres in chosen.items():
                weight = (np.ones(len(ids)) if centres is None
                          else nearest_centroids(matrix, centres)[1])
                u = (_mixed(ids, _draw_salt(salt, start)) >> np.uint64(11)) + np.uint64(1)
                some = np.nonzero(weight > 0)[0]
                keys = -np.log(u[some] / 2.0 ** 53) / weight[some]
                first = np.lexsort((ids[some], keys))[:n]
                kept = smallest(kept, {start: (keys[first], ids[some][first],
                                               matrix[some[first]])})
        yield kept

    found = _combined(_blocks(vectors).mapPartitions(draw), smallest)
    return {start: rows for start, (_, _, rows) in sorted(found.items()) if len(rows)}


def _draw_salt(salt: int, start: int) -> int:
    return int(_mixed(np.array([salt * 1_000_003 + start]))[0])


def seeded_starts(features: DataFrame | RDD, k: int, starts: int, seed: int, rounds: int = 4
                  ) -> dict[int, np.ndarray]:
    """min(k, distinct vectors) initial centres per start, seeded from all vectors.

    As in k-means||, each round draws k vectors far from those drawn before, in one
    pass for all starts; the draws are weighted by how many vectors are nearest to them
    and k-means++ picks the centres among them. The driver holds about ``rounds * k``
    vectors per start, whatever the size of the data.
    """
    drawn: dict[int, np.ndarray] = _drawn(features, dict.fromkeys(range(starts)), 1, seed)
    growing = dict(drawn)
    done = 0
    while growing:
        done += 1
        new = _drawn(features, growing, k, seed + 7919 * done)
        for start, vectors in new.items():
            drawn[start] = np.unique(np.concatenate([drawn[start], vectors]), axis=0)
        growing = {s: drawn[s] for s in new if done < rounds or len(drawn[s]) < k}
    return {start: _plus_plus(drawn[start][step.used], step.sizes, k,
                              np.random.default_rng([seed, start]))
            for start, step in _step(features, drawn).items()}


def _mean_variance(vectors: RDD, near: np.ndarray) -> float:
    """Mean over dimensions of the per-dimension variance; ``near`` is any of the vectors."""
    mean = _step(vectors, {0: near[None]})[0].means
    around = _step(vectors, {0: mean})[0]
    return around.cost / max(around.sizes[0] - 1, 1) / len(near)


# Earlier passes from which the next centroids are extrapolated.
MEMORY = 5
# Passes after which a start of a fit is slow enough for that. Most settle before.
PLAIN_PASSES = 150
# How far guesses go on in the direction of the means' last move, as multiples of that move.
REACHES = (1.0, 3.0, 9.0)


class Walk:
    """One start on its way to a fixed point of Lloyd's step.

    A pass can try several sets of centroids: the plain next means, and guesses of where they
    are heading. These are as many steps along the last move as the caller has room for and,
    after ``plain`` passes, the mix of earlier passes whose moves cancel out best (Anderson
    acceleration). The set with the lowest cost goes on, so a wrong guess costs no pass, but
    each adds the work of one.
    """

    def __init__(self, centres: np.ndarray, k: int | None = None, plain: int = 0):
        self.tries = [centres]
        self.k = k or len(centres)
        self.plain = plain
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []   # centroids and their next means
        self.assignment: tuple | None = None
        self.cost = self.moved = np.inf
        self.settled = False

    def take(self, steps: list[Step], guesses: int = 0) -> None:
        """Go on from the outcomes of ``tries``, the plain next means first."""
        best = min(range(len(steps)), key=lambda i: steps[i].cost)
        # The means of an assignment that lead to the same assignment don't move again.
        self.settled = steps[0].assignment == self.assignment
        if self.settled:
            best = 0
        step, centres = steps[best], self.tries[best]
        self.plain -= 1
        self.assignment, self.cost, self.means = step.assignment, step.cost, step.means
        if step.means.shape != centres.shape:
            self.moved, self.seen, self.tries = np.inf, [], [step.means]
            return
        self.moved = float(((step.means - centres) ** 2).sum())
        self.seen = [*self.seen[-MEMORY:], (centres.ravel(), step.means.ravel())]
        self.tries = [step.means]
        if len(self.seen) > 1:
            move = step.means - self.seen[-2][1].reshape(centres.shape)
            self.tries += [step.means + reach * move for reach in REACHES[:guesses]]
        if len(self.seen) > 1 and self.plain < 0:
            moves = np.array([after - before for before, after in self.seen])
            weights = np.linalg.lstsq(np.diff(moves, axis=0).T, moves[-1], rcond=None)[0]
            means = np.array([after for _, after in self.seen])
            guess = means[-1] - weights @ np.diff(means, axis=0)
            if np.isfinite(guess).all():
                self.tries.append(guess.reshape(centres.shape))


def _advance(features: DataFrame | RDD, walks: dict[int, Walk], k: int, salt: int,
             guesses: int = 0) -> None:
    """One pass over the data for all walks, none of which has more than ``k`` clusters;
    clusters without members get new centres. The next pass tries ``guesses`` for each walk."""
    sets = {(start, i): centres for start, walk in walks.items()
            for i, centres in enumerate(walk.tries)}
    steps = _step(features, sets)
    for start, walk in walks.items():
        walk.take([steps[start, i] for i in range(len(walk.tries))], guesses)
    short = {start: walk.means for start, walk in walks.items()
             if len(walk.means) < walk.k}
    if short:
        for start, far in _drawn(features, short, k, salt).items():
            means = walks[start].means
            walks[start].tries = [np.concatenate([means, far[:walks[start].k - len(means)]])]
            walks[start].settled, walks[start].moved = False, np.inf


def kmeans_fit(usable: DataFrame, k: int = 50, starts: int = 10, seed: int = 42,
               max_iter: int = 300, tol: float = 1e-4) -> KMeansFit:
    """Best of ``starts`` Lloyd runs from starts seeded over all vectors.

    k is cut to the number of distinct vectors. All starts advance together, one
    pass over the persisted vectors per iteration, until the total squared move of
    a start's centroids is at most ``tol`` times the mean feature variance. The start
    with the lowest cost then goes on alone until no vector changes its cluster (or, with
    exact ties, until an earlier assignment returns), so every vector is nearest to its
    own cluster's mean and the kept cost is the lowest of all starts. A cluster that loses
    all members starts anew at a vector far from the others. Empty input is an error, and so
    is a fit that has not settled after ``max_iter`` passes.
    """
    return kmeans_fits(usable, [k], starts, seed, max_iter, tol)[0]


def kmeans_fits(usable: DataFrame, counts: list[int], starts: int = 10, seed: int = 42,
                max_iter: int = 300, tol: float = 1e-4) -> list[KMeansFit]:
    """``kmeans_fit`` for several cluster counts, which share every pass over the vectors."""
    spark = usable.sparkSession
    # A pass is short, so it has one task per slot. The vectors are stored in as many partitions,
    # since only a task that reads one stored partition runs in the process that holds it.
    features = _blocks(usable.select("caption_id", "embedding")
                       .repartition(parallelism(spark), "caption_id")
                       .coalesce(spark.sparkContext.defaultParallelism)
                       .sortWithinPartitions("caption_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not features.count():
            raise EmptyInput("no usable vectors to cluster")
        fits: list[dict[int, Walk]] = []   # per count; a start has its own number in all of them
        for place, k in enumerate(counts):
            centres = seeded_starts(features, k, starts, seed)
            most = max(map(len, centres.values()))
            fits.append({place * starts + start: Walk(first, most, PLAIN_PASSES)
                         for start, first in centres.items()})
        walks = {start: walk for fit in fits for start, walk in fit.items()}
        largest = max(walk.k for walk in walks.values())
        threshold = tol * _mean_variance(features, walks[0].tries[0][0])

        def room(active: dict[int, Walk]) -> int:
            """Guesses for each start that is still moving, at no more work than the first pass."""
            return len(walks) // len(active) - 1

        for number in range(max_iter):
            active = {start: walk for start, walk in walks.items()
                      if walk.moved > threshold and not walk.settled}
            if not active:
                break
            _advance(features, active, largest, seed + number, room(active))
        kept = [min(sorted(fit), key=lambda start: walks[start].cost) for fit in fits]
        earlier: dict[int, set] = {start: set() for start in kept}
        for number in range(max_iter):
            active = {start: walks[start] for start in kept if not (
                walks[start].settled or (len(walks[start].means) == walks[start].k
                                         and walks[start].assignment in earlier[start]))}
            if not active:
                break
            for start, walk in active.items():
                earlier[start].add(walk.assignment)
            _advance(features, active, largest, seed - 1 - number, room(active))
        else:
            raise NotConverged(f"vectors still change clusters after {max_iter} passes")
        return [KMeansFit(walks[best].means.tolist(), walks[best].cost,
                          [fit[start].cost for start in sorted(fit)], walks[best].k)
                for best, fit in zip(kept, fits)]
    finally:
        features.unpersist()


def fitted_clusters(usable: DataFrame, fit: KMeansFit) -> DataFrame:
    """One row per fitted cluster: members, centroid (its members' mean) and cost."""
    return cluster_means(assign(usable, fit.centroids))


def assign_texts(texts: DataFrame, earlier: DataFrame, encode) -> DataFrame:
    """Each text's nearest cluster of an earlier run, whose centres are its texts' means.

    ``texts`` and ``earlier`` have a non-null caption, the latter with its cluster_id, and
    ``encode`` turns a caption into a vector. Adds cluster_id (exact ties to the lowest) and
    the squared distance.
    """
    vector = array_to_vector(encode(F.col("caption")))
    centres = (earlier.select("cluster_id", vector.alias("_v")).groupBy("cluster_id")
               .agg(Summarizer.mean(F.col("_v")).alias("centre")).orderBy("cluster_id").collect())
    if not centres:
        raise EmptyInput("the earlier run has no captions")
    ids = F.array(*[F.lit(row["cluster_id"]) for row in centres])
    found = assign(texts.withColumn("embedding", encode(F.col("caption"))),
                   [row["centre"].toArray().tolist() for row in centres])
    return found.withColumn("cluster_id", ids[F.col("cluster_id")]).drop("embedding")


def compare_counts(usable: DataFrame, counts: list[int], starts: int = 10, seed: int = 42
                   ) -> DataFrame:
    """Quality of k-means fits with different cluster counts, one row per count.

    separation is the mean of 1 - a / b over all vectors, a and b being the distances to the
    nearest and second-nearest centroid: near 1 for clear clusters, near 0 for arbitrary ones.
    """
    def runner_up(centroids):
        @F.pandas_udf("double")
        def separation(vectors: pd.Series) -> pd.Series:
            matrix = np.array(vectors.tolist(), dtype=np.float64)
            squared = np.sort([((matrix - c) ** 2).sum(axis=1) for c in centroids], axis=0)
            a, b = np.sqrt(squared[0]), np.sqrt(squared[1])
            return pd.Series(np.where(b > 0, 1 - a / np.where(b > 0, b, 1), 0.0))
        return separation

    rows = []
    for k, fit in zip(counts, kmeans_fits(usable, counts, starts, seed)):
        centroids = np.array(fit.centroids)
        separation = (runner_up(centroids)(F.col("embedding")) if len(centroids) > 1
                      else F.lit(None).cast("double"))
        sizes = (assign(usable.withColumn("separation", separation), fit.centroids)
                 .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("distance").alias("cost"),
                                            F.sum("separation").alias("separation")))
        rows.append(sizes.agg(
            F.lit(k).alias("k"), F.lit(len(centroids)).alias("clusters"),
            F.from_json(F.lit(json.dumps(fit.centroids)), "array<array<double>>")
            .alias("centroids"),
            F.sum("cost").alias("total_cost"), F.min("n").alias("smallest"),
            F.max("n").alias("largest"),
            (F.sum("separation") / F.sum("n")).alias("separation")))
    return reduce(DataFrame.unionByName, rows)
