"""k-means: fixed points, best-of-starts, odd inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from capstan.operators import clustering as km
from capstan.operators.inference import LetterShareEncoder, embedding_udf
from capstan.plans import from_tables


def _vectors(spark, points):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(points)],
                                 "caption_id bigint, embedding array<float>")


def test_blobs_are_recovered_and_every_vector_is_nearest_its_mean(spark):
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [10, 0], [0, 10]], dtype=float)
    points = np.vstack([c + rng.normal(0, 0.3, (30, 2)) for c in centres])
    usable = _vectors(spark, points)
    fit = km.kmeans_fit(usable, k=3, starts=4, seed=1)
    assert fit.cost == min(fit.start_costs)
    found = sorted(tuple(np.round(c)) for c in fit.centroids)
    assert found == sorted(tuple(c) for c in centres)
    clusters = km.fitted_clusters(usable, fit).collect()
    assert sum(r.members for r in clusters) == 90
    means = np.array([r.centroid for r in sorted(clusters, key=lambda r: r.cluster_id)])
    d = ((points[:, None, :] - means[None]) ** 2).sum(2)
    own = km.assign(usable, means.tolist()).orderBy("caption_id").collect()
    assert all(d[i, r.cluster_id] <= d[i].min() + 1e-9 for i, r in enumerate(own))


def test_duplicates_cut_k_and_one_row_gives_one_cluster(spark):
    four = _vectors(spark, [[1, 1], [1, 1], [5, 5], [5, 5]])
    fit = km.kmeans_fit(four, k=3, starts=2)
    assert fit.k == 2 and len(fit.centroids) == 2
    one = km.kmeans_fit(_vectors(spark, [[2, 3]]), k=50, starts=3)
    assert one.centroids == [[2.0, 3.0]] and one.cost == 0.0


def test_empty_input_is_an_error(spark):
    with pytest.raises(km.EmptyInput):
        km.kmeans_fit(_vectors(spark, [[1.0]]).limit(0), k=2)


def test_assignment_ties_go_to_the_lowest_centroid(spark):
    usable = _vectors(spark, [[0, 0], [1, 0]])
    out = km.assign(usable, [[0.5, 0], [0.5, 0], [0, 0]]).orderBy("caption_id").collect()
    assert [r.cluster_id for r in out] == [2, 0]
    assert out[0].distance == 0.0 and out[1].distance == 0.25


def test_usable_vectors_drop_nulls_wrong_lengths_and_copies(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, []), (5, [0.0, 0.0])],
        "caption_id bigint, embedding array<float>")
    shape = km.vector_shape(rows).first()
    assert (shape.stored_rows, shape.distinct_ids, shape.null_vectors) == (6, 5, 1)
    assert (shape.min_length, shape.max_length, shape.common_length) == (0, 2, 2)
    assert sorted(r.caption_id for r in km.usable_vectors(rows).collect()) == [1, 5]
    assert km.usable_vectors(rows).filter(F.col("caption_id") == 5).count() == 1


def test_small_distant_clusters_are_found_by_seeding_from_all_vectors(spark):
    rng = np.random.default_rng(3)
    far = np.array([[150, 0, 0, 0], [0, 150, 0, 0], [0, 0, 150, 0], [0, 0, 0, 150]], float)
    points = np.vstack([rng.normal(0, 1, (20_000, 4)),
                        np.repeat(far, 3, axis=0) + rng.normal(0, 0.1, (12, 4))])
    frame = spark.createDataFrame(
        [(i, p) for i, p in enumerate(points.tolist())],
        "caption_id bigint, embedding array<double>")
    fit = km.kmeans_fit(frame, k=5, starts=10, seed=42)
    assert fit.cost < 90_000  # all four found; one missed costs 33,000 more
    sizes = sorted(r.members for r in km.fitted_clusters(frame, fit).collect())
    assert sizes == [3, 3, 3, 3, 20_000]


def test_many_clusters_and_few_passes(spark):
    points = np.random.default_rng(4).normal(0, 1, (600, 3))
    frame = _vectors(spark, points)
    fit = km.kmeans_fit(frame, k=150, starts=2)
    assert fit.k == 150
    with pytest.raises(km.NotConverged):
        km.kmeans_fit(frame, k=20, starts=1, max_iter=1)


def test_comparing_cluster_counts_and_assigning_new_texts(spark):
    frame = _vectors(spark, [[0, 0], [0, 2], [10, 0], [10, 2]])
    one, two = km.compare_counts(frame, [1, 2], starts=2).orderBy("k").collect()
    assert (one.clusters, one.total_cost, one.separation) == (1, 104.0, None)
    assert (two.total_cost, two.smallest, two.largest) == (4.0, 2, 2)
    assert abs(two.separation - (1 - 1 / 101 ** 0.5)) < 1e-12
    earlier = spark.createDataFrame([(7, "aaa"), (3, "bbb"), (9, "bbb")],
                                    "cluster_id int, caption string")
    new = spark.createDataFrame([("aab",), ("B",)], "caption string")
    found = km.assign_texts(new, earlier, embedding_udf(LetterShareEncoder, double=True))
    assert {r.caption: r.cluster_id for r in found.collect()} == {"aab": 7, "B": 3}


def test_clusters_that_lose_all_members_start_anew(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 4)) * 10
    matrix = np.concatenate([c + rng.normal(size=(20, 4)) * 0.01 for c in centres])
    usable = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)],
                                   "caption_id long, embedding array<double>").cache()
    # Two of the first centroids are so far away that no vector is near them.
    first = np.concatenate([matrix[:10 * 20:20], [[1e3] * 4, [2e3] * 4]])
    walks = {0: km.Walk(first)}
    for number in range(60):
        km._advance(usable, walks, 12, number)
        if walks[0].settled:
            break
    assert len(walks[0].means) == 12
    distance = ((matrix[:, None] - walks[0].means[None]) ** 2).sum(axis=2)
    own = distance.argmin(axis=1)
    assert np.allclose(walks[0].means, [matrix[own == c].mean(axis=0) for c in range(12)])
    assert np.isclose(walks[0].cost, distance.min(axis=1).sum())


def test_guesses_never_raise_the_cost(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(600, 3))
    usable = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)],
                                   "caption_id long, embedding array<double>").cache()
    walks, costs = {0: km.Walk(matrix[:15])}, []
    while not walks[0].settled:
        km._advance(usable, walks, 15, 1)
        costs.append(walks[0].cost)
    assert all(later <= earlier + 1e-9 for earlier, later in zip(costs, costs[1:]))


def test_a_pass_over_packed_vectors_sums_the_same_in_few_or_many_parts(spark):
    matrix = np.random.default_rng(6).normal(size=(500, 3))
    usable = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)],
                                   "caption_id long, embedding array<double>")
    own = ((matrix[:, None] - matrix[None, :7]) ** 2).sum(axis=2).argmin(axis=1)
    for parts in (3, km.DIRECT_PARTS + 6):
        blocks = km._blocks(usable.repartition(parts))
        assert sum(len(ids) for ids, _ in blocks.collect()) == 500
        step = km._step(blocks, {0: matrix[:7]})[0]
        assert step.sizes.tolist() == np.bincount(own).tolist()
        assert np.allclose(step.means, [matrix[own == c].mean(axis=0) for c in range(7)])


def test_cluster_counts_share_passes_of_one_task_per_slot(spark, monkeypatch):
    frame = _vectors(spark, np.random.default_rng(7).normal(size=(400, 3)))
    tasks, combined = [], km._combined
    monkeypatch.setattr(km, "parallelism", lambda _: 5 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(km, "_combined", lambda parts, add: (
        tasks.append(parts.getNumPartitions()), combined(parts, add))[1])
    alone = []
    for k in (5, 9):
        tasks.clear()
        fit = km.kmeans_fit(frame, k, starts=2)
        alone.append((fit.k, len(tasks)))
    tasks.clear()
    both = km.kmeans_fits(frame, [5, 9], starts=2)
    assert [fit.k for fit in both] == [5, 9] == [k for k, _ in alone]
    assert len(tasks) < sum(passes for _, passes in alone)
    assert max(tasks) <= spark.sparkContext.defaultParallelism
    for fit in both:
        found = km.fitted_clusters(frame, fit).orderBy("cluster_id").collect()
        assert np.allclose([row.centroid for row in found], fit.centroids)


def test_the_kept_clusters_of_a_vector_sample_are_their_vectors_means(spark, scratch):
    points = np.random.default_rng(8).normal(size=(300, 3)).astype(np.float32)
    _vectors(spark, points).write.parquet(f"{scratch}/caption_vectors.parquet")
    rows = from_tables.cluster_vectors_sample(spark, scratch, n=200, k=6, starts=2).collect()
    ids = np.array([row.caption_id for row in rows])
    own = np.array([row.cluster_id for row in rows])
    assert len(set(ids)) == 200 and set(own) == set(range(6))
    means = np.array([points[ids[own == c]].astype(float).mean(axis=0) for c in range(6)])
    distance = ((points[ids][:, None] - means) ** 2).sum(axis=2)
    assert np.allclose(distance.min(axis=1), [row.distance for row in rows])
    assert np.allclose(distance[np.arange(200), own], distance.min(axis=1))


def test_slow_starts_settle_in_fewer_passes_with_guesses(spark, monkeypatch):
    points = np.random.default_rng(9).uniform(size=(3000, 2))
    usable, passes, step = _vectors(spark, points).cache(), [], km._step
    monkeypatch.setattr(km, "_step", lambda *args: (passes.append(1), step(*args))[1])
    fit = km.kmeans_fit(usable, k=12, starts=4)
    guided = len(passes)
    monkeypatch.setattr(km, "REACHES", ())
    km.kmeans_fit(usable, k=12, starts=4)
    assert guided < 0.8 * (len(passes) - guided)
    distance = ((points[:, None] - np.array(fit.centroids)) ** 2).sum(axis=2)
    own = distance.argmin(axis=1)
    assert np.allclose(fit.centroids, [points[own == c].mean(axis=0) for c in range(12)])
    assert np.isclose(fit.cost, distance.min(axis=1).sum())
    assert fit.cost <= min(fit.start_costs) + 1e-9


def test_a_task_of_a_pass_reads_one_stored_partition(spark, monkeypatch):
    stored, combined = spark.sparkContext._jsc.getPersistentRDDs, km._combined
    earlier, partitions = set(stored()), []
    monkeypatch.setattr(km, "parallelism", lambda _: 5 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(km, "_combined", lambda parts, add: (
        partitions.extend((rdd.getNumPartitions(), parts.getNumPartitions())
                          for number, rdd in dict(stored()).items() if number not in earlier),
        combined(parts, add))[1])
    km.kmeans_fit(_vectors(spark, np.random.default_rng(10).normal(size=(200, 3))), 4, starts=2)
    assert partitions and all(kept == tasks for kept, tasks in partitions)
