"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots), in order. Only vectors that share at least two of them are
compared: inverted lists hold, per label and pair of pivots, the vectors that have both among their nearest, and vectors that
meet in a list are compared by cosine in double precision. Pivots lie apart, so that near copies have the same ones nearest, and their
number grows with the table, so that lists stay short.

Equal vectors are merged first and counted, so a vector that occurs very often is compared once. Long lists
are cut into blocks and short ones bundled, and each call compares two blocks or one bundle. Tasks return link counts and, per vector, one
linked representative, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.components import components
from scalehouse.llm.storage import saved

#: Of simulated random pairs at cosine 0.98, at least 98 % share two of their six nearest pivots, with 32 to 20,000 pivots and 16 to 384 dimensions.
NEAREST = 6
BLOCK = 2048
MOST_PIVOTS = 16_384
#: Vectors looked at for each pivot, as those close to a chosen pivot are passed over.
CANDIDATES = 4


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, least: float) -> np.ndarray:
    """Reference vectors: at most about twice the square root of the row count, 32 to ``MOST_PIVOTS``, by vector hash.

    Any two are more than twice the angle of cosine ``least`` apart, so a group of near copies holds one at most. With
    few pivots the lists are longer, but no link is lost.
    """
    count = int(min(MOST_PIVOTS, max(32, 2 * vectors.count() ** 0.5)))
    rows = vectors.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(CANDIDATES * count).collect()
    if not rows:
        return np.zeros((0, 0))
    candidates = _unit(np.array([r["embedding"] for r in rows], np.float64))
    chosen: list[int] = []
    closest = np.full(len(candidates), -1.0)
    for k, candidate in enumerate(candidates):
        if closest[k] < 2 * least**2 - 1 and len(chosen) < count:
            chosen.append(k)
            closest = np.maximum(closest, candidates @ candidate)
    return candidates[chosen]


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add to each vector all pairs of its ``NEAREST`` pivots, each pair as one number."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(k, BLOCK)
                first, second = np.triu_indices(min(NEAREST, len(shared.value)), 1)
                near = np.empty((batch.num_rows, max(1, len(first))), np.int64)
                # vectors of another length than the pivots get lists of their own
                sizes = batch["embedding"].value_lengths().to_numpy()
                near[:] = -sizes[:, None]
                fits = np.flatnonzero(sizes == shared.value.shape[1])
                if len(fits) and not len(first):  # a single pivot: all vectors meet
                    near[fits] = 0
                elif len(fits):
                    x = np.stack(batch["embedding"].take(pa.array(fits)).to_numpy(zero_copy_only=False)).astype(np.float64)
                    own = np.argsort(-(x @ shared.value.T), axis=1, kind="stable")[:, :NEAREST]
                    near[fits] = np.minimum(own[:, first], own[:, second]) * len(shared.value) + np.maximum(own[:, first], own[:, second])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.int64()))], names=[*batch.schema.names, "pivots"])

    schema = ", ".join(f"`{n}` {t}" for n, t in vectors.dtypes)
    return vectors.mapInArrow(run, f"{schema}, pivots array<long>")


def _compare(least: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the blocks i and j of every list in a bundle; a pair counts in the first list that both are in."""
        _, i, j = key
        ids, copies, block = rows.id.to_numpy(), rows.copies.to_numpy(), rows.block.to_numpy()
        embeddings, pivots = rows.embedding.to_numpy(), rows.pivots.to_numpy()
        found = [(ids[:0], copies[:0], ids[:0])]
        for (_, pivot), members in rows.groupby(["label", "pivot"], sort=False).indices.items():
            left, right = members[block[members] == i], members[block[members] == j]
            if not len(left) or not len(right):
                continue
            a = _unit(np.stack(embeddings[left]).astype(np.float64))
            b = a if i == j else _unit(np.stack(embeddings[right]).astype(np.float64))
            linked = a @ b.T >= least
            if i == j:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            at, to = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked, left, right = linked[np.ix_(at, to)], left[at], right[to]
            near = [np.stack(pivots[side]) for side in (left, right)]
            earlier = np.intersect1d(*near)
            earlier = earlier[earlier < pivot]
            has = [np.stack([(n == p).any(axis=1) for p in earlier], axis=1).astype(np.float32) if len(earlier) else np.zeros((len(n), 0), np.float32) for n in near]
            linked &= has[0] @ has[1].T == 0
            low_a, low_b = _smallest(linked, ids[left], ids[right])
            found.append((ids[left], linked @ copies[right], low_a))
            if i != j:
                found.append((ids[right], copies[left] @ linked, low_b))
        id_, links, other = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({"id": id_, "links": links, "other": other})[links > 0]

    return run


def _smallest(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the smallest id of its component: few edges that keep it connected."""
    low_a, low_b = ids_a.copy(), ids_b.copy()
    new_a, new_b = np.ones(len(ids_a), bool), np.ones(len(ids_b), bool)
    for start in range(len(ids_a)):
        if not new_a[start]:
            continue
        new_a[start] = False
        rows, columns, step = [np.array([start])], [], np.array([start])
        while len(step):
            across = np.flatnonzero(linked[step].any(axis=0) & new_b)
            new_b[across] = False
            columns.append(across)
            step = np.flatnonzero(linked[:, across].any(axis=1) & new_a)
            new_a[step] = False
            rows.append(step)
        a, b = np.concatenate(rows), np.concatenate(columns)
        low_a[a] = low_b[b] = min(ids_a[a].min(), ids_b[b].min(initial=ids_a[start]))
    return low_a, low_b


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has vec_id (unique), embedding and label. Returns one row per vector: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id reachable) and kept (vec_id = component_id). Vectors without a label,
    null or zero vectors and those with null or non-finite components link with nothing.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.expr("exists(embedding, x -> x != 0)"), F.lit(False))
    # equal vectors meet by hash, which is cheaper to shuffle than the vector; the vector itself still decides
    marked = rows.withColumn("usable", usable).withColumn("hash", F.xxhash64("embedding"))
    distinct = saved(
        marked.where("usable").groupBy("label", "hash", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    described = saved(describe(distinct.select("id", "copies", "label", "embedding"), choose_pivots(distinct, least)), "pivots")
    lists = described.select("id", "label", F.explode(F.array_distinct("pivots")).alias("pivot"))
    # most lists hold one vector; the vectors themselves only go where they meet another
    sizes = lists.groupBy("label", "pivot").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    sizes = saved(sizes, "pivot-lists")
    # short lists are compared in bundles, as a task's call for each would take longer than the comparison
    short = sizes.where("blocks = 1").agg(F.sum("n")).first()[0] or 0
    own = F.xxhash64("label", "pivot")
    bundle = F.when(F.col("blocks") > 1, own).otherwise(F.pmod(own, F.lit(short // BLOCK + 1)))
    blocks = lists.join(sizes.select("label", "pivot", "blocks", bundle.alias("bundle")), ["label", "pivot"])
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meetings = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = meetings.withColumn("i", F.least("block", "with")).withColumn("j", F.greatest("block", "with"))
    found = saved(
        meetings.join(described.select("id", "copies", "embedding", "pivots"), "id")
        .select("bundle", "label", "pivot", "i", "j", "block", "id", "copies", "embedding", "pivots")
        .groupBy("bundle", "i", "j").applyInPandas(_compare(least), "id long, links long, other long"), "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    owners = distinct.join(links, "id", "left").join(joined, "id", "left").select(
        "label", "hash", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = marked.where("usable").join(owners, ["label", "hash", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.expr("vec_id = component_id"))
