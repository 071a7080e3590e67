"""k-means clustering of vectors in exact integer arithmetic, with built-in Spark expressions only.

Components become integers, so sums don't depend on the order of rows and every run gives the same clusters. Each round is
one pass over the vectors: ``zip_with`` and ``aggregate`` give the squared distances to the centroids, which stand in the plan
as literal arrays, ``array_min`` picks the nearest, and plain sums per cluster and component, combined in each task before
anything is shuffled, move the centroids. Only the centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.storage import saved


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and the integers floor(scale * x), for vectors of this length whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & finite)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest(vector: str, centroids: Sequence[Sequence[int]]) -> Column:
    """The nearest centroid as a struct (distance, cluster): squared distance, and the smaller number among ties."""
    return F.array_min(F.array(*(
        F.struct(
            F.aggregate(F.zip_with(vector, _literal(c), lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda s, x: s + x).alias("distance"),
            F.lit(k).alias("cluster"),
        )
        for k, c in enumerate(centroids)
    )))


def _literal(numbers: Sequence[int]) -> Column:
    return F.expr(f"array({','.join(f'{x}L' for x in numbers)})")


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: str = "3", dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. ``distance`` is the squared distance to
    the centroid in scaled integers; the inertias sum it over the cluster and over all vectors. Null vectors and those of another
    length or with null or non-finite components are left out. Repeated rows count as often as they occur; a null vec_id is
    clustered too but starts no centroid unless too few others exist. With fewer vectors than ``clusters`` there are as many
    centroids as vectors; without any the result is empty. Distances must fit 64 bits: components beyond about
    ``2**28 / scale`` fail the job.
    """
    rows = whole_vectors(vectors, dimensions, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r["vector"] for r in rows.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()]
    if not centroids:
        centroids = [[0] * dimensions]
    sums = [F.expr(f"sum(vector[{i}])").alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        placed = rows.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
        moved = list(centroids)
        for cluster_sums in placed.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():  # a row per centroid
            moved[cluster_sums["cluster"]] = [cluster_sums[f"s{i}"] // cluster_sums["n"] for i in range(dimensions)]
        if moved == centroids:  # every further round would repeat this one
            break
        centroids = moved
    placed = saved(rows.select("vec_id", nearest("vector", centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    own = F.get(_literal([inertia.get(k, 0) for k in range(len(centroids))]), F.col("cluster"))
    centroid = F.get(F.array(*map(_literal, centroids)), F.col("cluster"))
    return placed.select("*", own.alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), centroid.alias("centroid"))
