"""Near-duplicate detection with b-bit MinHash.

Each text's set of word shingles gets ``HASHES`` minima. Groups of ``ROWS`` minima form band keys that
bring candidates together; the low ``BITS`` bits of every minimum are packed into four longs, and the
share of equal bits, corrected for chance collisions, estimates the similarity of a candidate pair.
Pairs whose estimate is not clearly too low are confirmed on the full shingle sets.

Large groups of near copies never expand into all pairs. Texts with equal sets are merged first. Within a
band bucket every text is compared with one head, and with another in each of a few turns; afterwards only texts that
are still outside the bucket's largest component are compared with the rest, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.components import components
from scalehouse.llm.storage import saved
from scalehouse.llm.words import hash_words, inside, shingles, split_words, text_slices

HASHES = 112
ROWS = 4
BITS = 2
#: Candidates are dropped only when the estimate lies this many standard errors below the threshold.
MARGIN = 5.0
#: Turns in which each bucket's members are compared with one head before the remaining ones are compared with all.
HEADS = 2
#: Minima in the longer signatures that tell near misses from links in crowded buckets.
FINE_HASHES = 2048

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, FINE_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = ["s0", "s1", "s2", "s3"]


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct ``n``-word shingle hashes of each text, letters A-Z lower-cased.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    runs, whole = shingles(hashes, n), inside(offsets, n)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= n:
            sets.append(np.unique(runs[start:end - n + 1][whole[start:end - n + 1]]))
        elif end > start:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes(), n)], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minima(shingle_set: np.ndarray, count: int = HASHES) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    low = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingle_set), 1024):
        low = np.minimum(low, (_MULTIPLIERS[:count, None] * shingle_set[k:k + 1024]).min(axis=1))
    return low


def pack_low_bits(low: np.ndarray, longs: int) -> np.ndarray:
    """The ``BITS`` retained bits of each row's minima, packed into ``longs`` 64-bit numbers."""
    bits = ((low[:, :, None] >> np.arange(40, 40 + BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    packed = np.zeros((len(low), 64 * longs), np.uint8)
    packed[:, :low.shape[1] * BITS] = bits.reshape(len(low), -1)
    return np.packbits(packed, axis=1).view(np.int64)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, set fingerprint, packed b-bit signature and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], n)
            low = np.array([minima(s) for s in sets])
            longs = pack_low_bits(low, len(_SIGNATURE))
            bands = np.zeros((len(sets), HASHES // ROWS), np.uint64) + np.arange(HASHES // ROWS, dtype=np.uint64)
            for k in range(ROWS):
                bands = (bands ^ (bands >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + low[:, k::ROWS]
            bands ^= bands >> np.uint64(32)
            flat = pa.array(bands.view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    *(pa.array(longs[:, k]) for k in range(4)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]), flat),
                ],
                names=["doc_id", "n_shingles", "set_key", *_SIGNATURE, "bands"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, s0 long, s1 long, s2 long, s3 long, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fine_signatures(docs: DataFrame, n: int) -> DataFrame:
    """Longer signatures (id, fine) for the texts of crowded buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            longs = pack_low_bits(np.array([minima(s, FINE_HASHES) for s in shingle_sets(batch["text"], n)]), FINE_HASHES * BITS // 64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(longs), pa.list_(pa.int64()))], names=["id", "fine"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, fine array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures: the share of equal minima, corrected for chance collisions."""
    differing = F.lit(0)
    for s in _SIGNATURE:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    chance = 2.0**-BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def _floor(percent: int, hashes: int) -> float:
    """The lowest estimate that a pair at the threshold gets, within the margin."""
    j, chance = percent / 100, 2.0**-BITS
    equal = j + (1 - j) * chance
    return j - MARGIN * (equal * (1 - equal) / hashes) ** 0.5 / (1 - chance)


def _likely_fine(a: str, b: str, percent: int) -> Column:
    """The same test on the longer signatures."""
    chance, either = 2.0**-BITS, f"zip_with({a}, {b}, (x, y) -> bit_count(((x ^ y) | shiftrightunsigned(x ^ y, 1)) & 6148914691236517205))"
    differing = F.expr(f"aggregate({either}, 0, (s, k) -> s + k)")
    return (1 - differing / FINE_HASHES - chance) / (1 - chance) >= _floor(percent, FINE_HASHES)


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether a pair can reach the threshold: by set sizes, and by estimate within the margin."""
    floor = _floor(percent, HASHES)
    sizes = 100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= percent * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return sizes & (estimated_similarity(a, b) >= floor)


def confirm(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    text = docs.select("doc_id", "text")
    both = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(text_slices(iter([whole]), "text_a"), "text_b"):
                left = batch["text_a"].dictionary_encode()
                heads = shingle_sets(left.dictionary, n)
                keep = []
                for k, other in zip(left.indices.to_pylist(), shingle_sets(batch["text_b"], n)):
                    shared = len(np.intersect1d(heads[k], other, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(heads[k]) + len(other) - shared) > 0)
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _with_heads(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each bucket's head with the members outside its component; every turn orders the heads anew.

    The order is the same in all buckets, so texts that share many buckets mostly meet one head in all of them.
    """
    order = F.struct(F.xxhash64("id", F.lit(turn)), "id", "component")
    heads = members.groupBy("key").agg(F.min(order).alias("head")).select("key", F.col("head.id").alias("a"), F.col("head.component").alias("of"))
    return members.join(heads, "key").where("component != of").select("a", F.col("id").alias("b"))


def _with_outsiders(members: DataFrame, traits: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """All pairs of a bucket that could still join two components: each has a member outside the bucket's largest."""
    crowds = members.groupBy("key", "component").agg(F.count("*").alias("size"))
    split = crowds.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    crowded = saved(members.join(split.where("parts > 1"), "key").select("key", "id", "component", "main"), "open-buckets")
    texts = docs.select("doc_id", "text").join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    rows = crowded.join(traits, "id").join(saved(fine_signatures(texts, n), "fine-signatures"), "id")
    outside = rows.where("component != main").select("key", F.col("id").alias("a"), F.col("component").alias("ca"), F.col("t").alias("ta"), F.col("fine").alias("fa"), F.col("bands").alias("ba"))
    others = rows.select(F.col("key").alias("k"), F.col("id").alias("b"), F.col("component").alias("cb"), "main", F.col("t").alias("tb"), F.col("fine").alias("fb"), F.col("bands").alias("bb"))
    once = (F.col("cb") == F.col("main")) | (F.col("a") < F.col("b"))
    # a pair that shares several buckets counts in the first
    first = F.expr("element_at(filter(zip_with(ba, bb, (x, y) -> if(x = y, x, null)), x -> x is not null), 1) = key")
    possible = (F.col("ca") != F.col("cb")) & once & _likely("ta", "tb", percent) & first & _likely_fine("fa", "fb", percent)
    return outside.join(others, (F.col("key") == F.col("k")) & possible).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate texts.

    ``docs`` has a unique doc_id and a text. Returns one row per document: doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links) and kept (doc_id = component_id). Null and
    empty texts have no shingles and stay on their own. ``n`` is the shingle length in words and
    ``percent`` the least similarity for a link.
    """
    marks = saved(signatures(docs, n), "signatures")
    sets = marks.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ["n_shingles", *_SIGNATURE, "bands"])
    )
    sets = saved(sets, "shingle-sets")
    traits = sets.select("id", F.struct("n_shingles", *_SIGNATURE).alias("t"))
    buckets = sets.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(buckets.join(shared, "key").select("key", "id"), "buckets")

    links, settled, joined = None, None, None
    for turn in range(HEADS + 1):
        now = members if joined is None else members.join(joined, "id", "left")
        now = now.withColumn("component", F.col("id") if joined is None else F.coalesce("component", "id"))
        pairs = _with_heads(now, turn) if turn < HEADS else _with_outsiders(now, traits.join(sets.select("id", "bands"), "id"), docs, n, percent)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if settled is not None:
            pairs = pairs.join(settled, ["a", "b"], "left_anti")
        if turn < HEADS:  # the last turn's pairs have passed this test already
            pairs = pairs.join(traits.toDF("a", "ta"), "a").join(traits.toDF("b", "tb"), "b").where(_likely("ta", "tb", percent))
        likely = saved(pairs.select("a", "b"), "candidates")
        new = saved(confirm(likely, docs, n, percent), "links")
        settled = likely if settled is None else settled.unionByName(likely)
        if turn and new.isEmpty():
            continue
        links = new if links is None else links.unionByName(new)
        joined = components(links)

    owners = sets.select("set_key", F.col("id")).join(joined, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    alone = marks.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = marks.where("n_shingles > 0").join(owners, "set_key").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(alone).withColumn("kept", F.expr("doc_id = component_id"))
