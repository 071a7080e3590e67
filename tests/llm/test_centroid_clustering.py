"""Integer k-means against the same rounds in plain Python."""

import hashlib
import math
import random

from scalehouse.llm.centroid_clustering import cluster


def _plain(rows, clusters, rounds):
    kept = [(i, [math.floor(10 * x) for x in v]) for i, v in rows if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"s:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        placed = place()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, placed) if at == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    placed = place()
    inertia = [sum(d for d, at in placed if at == k) for k in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), centroids[k]) for (i, _), (d, k) in zip(kept, placed))


def test_clusters_equal_plain_rounds(spark):
    pick = random.Random(1)
    rows = [(i, [pick.gauss(4 * (i % 5), 1) for _ in range(3)]) for i in range(300)]
    # a third of the rows are one vector; odd rows follow
    rows += [(1_000 + i, [-0.05, 2.0, 2.0]) for i in range(150)]
    rows += [(2_000, None), (2_001, []), (2_002, [1.0, None, 1.0]), (2_003, [math.nan] * 3), (2_004, [math.inf, 0.0, 0.0]), (2_005, [1.0] * 4), (7, rows[7][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    as_stored = [(r.vec_id, r.embedding) for r in table.collect()]
    for clusters, rounds in ((4, 3), (6, 40)):
        found = cluster(table, clusters, rounds, "s", 3, 10)
        assert sorted(map(tuple, found.collect())) == _plain(as_stored, clusters, rounds)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.distance) for r in cluster(table, 8, 2, "s", 3, 10).collect()) == [(1, 0), (2, 0)]
    assert cluster(table.limit(0), 8, 2, "s", 3, 10).collect() == []
