"""Ranked lexical search with Block-Max MaxScore over a stored, compressed inverted index.

``build_index`` cuts the documents into shards of bounded size. A shard lists, for each of its terms, the documents that hold it,
in compressed blocks with their greatest term count and shortest document. ``search`` ranks every shard on its own and then
merges the shards' best documents. Within a shard a query reads its lists by falling score bound. Once the bounds of all lists not
yet read add up to less than the k-th best score, no document found only in these can rank: they are no longer read
as a whole, but looked up for the documents that can still win, and a block is only decompressed if its own bound allows that.

Scores are integers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scalehouse.llm.storage import saved
from scalehouse.llm.words import split_words, text_slices

#: Text in a shard, if it has more than one document.
SHARD_BYTES = 32 << 20
#: Documents in a block of a term's list.
BLOCK = 128
#: Terms of the queries that are sent to all tasks at once.
QUERY_TERMS = 200_000

#: Bytes of a text in lower case, with a space for every ASCII character other than letters and digits.
_FOLDED = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(128)).lower() + bytes(range(128, 256))], np.uint8)

# A row without a term describes the shard's documents: their ids and lengths are in ``data``.
INDEX = "shard long, term string, docs long, occurrences long, first long, last long, most long, shortest long, data binary"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in one array, and the offsets of each text's terms (nulls have none)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    used = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    folded = pa.py_buffer(_FOLDED[used])
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends - ends[0]), folded]))


def compress(gaps: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary value per block, which begins at each of ``starts``: all its gaps, then all its counts, in 1, 2 or 4 bytes each."""
    sizes = np.diff(np.append(starts, len(gaps)))
    most = np.maximum(np.maximum.reduceat(gaps, starts), np.maximum.reduceat(counts, starts))
    widths = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
    ends = np.cumsum(2 * sizes * widths)
    data = np.zeros(ends[-1], np.uint8)
    place = np.arange(len(gaps)) - np.repeat(starts, sizes)
    width, size, begin = (np.repeat(x, sizes) for x in (widths, sizes, ends - 2 * sizes * widths))
    for w in (1, 2, 4):
        own = np.flatnonzero(width == w)
        for values, skipped in ((gaps, 0), (counts, size[own])):
            at = begin[own] + (place[own] + skipped) * w
            data[at[:, None] + np.arange(w)] = values[own].astype(f"<u{w}").view(np.uint8).reshape(-1, w)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def decompress(data: bytes, docs: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a block's documents in the shard, and how often each holds the term."""
    values = np.frombuffer(data, f"<u{len(data) // (2 * docs)}").astype(np.int64)
    return first + np.cumsum(values[:docs]), values[docs:]


def _shard(shard: int, ids: list[pa.Array], texts: list[tuple[pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard."""
    names = [f.split()[0] for f in INDEX.split(", ")]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in texts]).astype(np.int64)
    ids_bytes = np.concatenate([i.to_numpy(zero_copy_only=False) for i in ids]).astype("<i8").tobytes()
    about = [[shard], [None], [int((lengths > 0).sum())], [int(lengths.sum())], [0], [0], [0], [0], [ids_bytes + lengths.tobytes()]]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 6, pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(about, types)], names=names)
    if not lengths.any():
        return
    coded = pa.chunked_array([words for words, _ in texts], pa.string()).combine_chunks().dictionary_encode()
    # one number per term and document; equal ones are occurrences of the term in the document
    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(lengths) + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
    terms, docs = np.divmod(pairs, len(lengths))
    begins = np.flatnonzero(np.diff(terms, prepend=-1))
    within = np.arange(len(terms)) - np.repeat(begins, np.diff(np.append(begins, len(terms))))
    starts = np.flatnonzero(within % BLOCK == 0)
    ends = np.append(starts[1:], len(terms))
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = 0
    columns = [
        np.full(len(starts), shard), None, ends - starts, np.add.reduceat(counts, starts), docs[starts], docs[ends - 1],
        np.maximum.reduceat(counts, starts), np.minimum.reduceat(lengths[docs], starts),
    ]
    columns = [coded.dictionary.take(pa.array(terms[starts])) if c is None else pa.array(c, pa.int64()) for c in columns]
    table = pa.RecordBatch.from_arrays([*columns, compress(gaps, counts, starts)], names=names)
    for start in range(0, len(starts), 100_000):
        yield table.slice(start, 100_000)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored inverted index of all rows of ``docs`` (doc_id, text), for ``search``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Null texts and texts without
    terms are kept as documents that match nothing. Rows without doc_id can't be named in a result and are left out; rows with an
    equal doc_id are separate documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = TaskContext.get().partitionId() << 32, 0
        ids: list[pa.Array] = []
        texts: list[tuple[pa.Array, np.ndarray]] = []
        for batch in text_slices(batches):
            ids.append(batch["doc_id"])
            texts.append(split_terms(batch["text"]))
            size += batch.nbytes
            if size >= SHARD_BYTES:
                yield from _shard(shard, ids, texts)
                shard, size, ids, texts = shard + 1, 0, [], []
        if ids:
            yield from _shard(shard, ids, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(rows.where("doc_id is not null").mapInArrow(run, INDEX), "index")


@dataclass(frozen=True)
class Queries:
    """Queries as term numbers, the number and weight of each term, and what the scores need to know of all documents."""

    items: list[tuple[int | None, list[int]]]
    terms: dict[str, int]
    weights: list[int]
    docs: int
    occurrences: int


class _List:
    """A term's blocks in one shard, with the greatest score that the list and each block can add."""

    def __init__(self, weight: int, rows: dict[str, np.ndarray], norms: _Norms) -> None:
        self.weight, self.rows, self.norms = weight, rows, norms
        self.bounds = weight * impact(rows["most"], norms.of(rows["shortest"]))
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and what the term adds to their scores."""
        if k not in self.read:
            docs, counts = decompress(self.rows["data"][k], int(self.rows["docs"][k]), int(self.rows["first"][k]))
            self.read[k] = docs, self.weight * impact(counts, self.norms.all[docs])
        return self.read[k]


class _Norms:
    """How much a document's length lowers its scores."""

    def __init__(self, lengths: np.ndarray, queries: Queries) -> None:
        self.queries = queries
        self.all = self.of(lengths)

    def of(self, lengths: np.ndarray) -> np.ndarray:
        distinct, places = np.unique(lengths, return_inverse=True)
        # in Python's integers, as the product can exceed 64 bits
        return np.array([50 + 50 * n * self.queries.docs // self.queries.occurrences for n in distinct.tolist()], np.int64)[places]


def impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds to a score, before its weight. Grows with the count, falls with the norm."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


def best_documents(lists: list[_List], size: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` best of a shard's documents, equal scores by ascending id; none with score 0."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0).tolist()
    scores, needed, i = np.zeros(size, np.int64), 1, 0
    while i < len(lists) and rest[i] >= needed:
        for b in range(len(lists[i].bounds)):
            docs, added = lists[i].block(b)
            scores[docs] += added
        if size > k:
            needed = max(needed, int(np.partition(scores, size - k)[size - k]))
        i += 1
    able = np.flatnonzero(scores + rest[i] >= needed)
    for x, after in zip(lists[i:], rest[i + 1:]):
        block = np.minimum(np.searchsorted(x.rows["last"], able), len(x.bounds) - 1)
        held = (x.rows["first"][block] <= able) & (able <= x.rows["last"][block])
        alive = scores[able] + np.where(held, x.bounds[block], 0) + after >= needed
        for b in np.unique(block[alive & held]).tolist():
            docs, added = x.block(b)
            scores[docs] += added
        able = able[alive]
        if len(able) > k:
            needed = max(needed, int(np.partition(scores[able], len(able) - k)[len(able) - k]))
    able = able[scores[able] >= needed]
    able = able[np.lexsort((ids[able], -scores[able]))][:k]
    return ids[able], scores[able]


def search_shard(shard: pa.Table, queries: Queries, k: int) -> pa.Table:
    """The best documents of one shard for each query: query (its number), doc_id and score."""
    about = shard.filter(pc.is_null(shard["term"]))["data"][0].as_py()
    ids, lengths = np.frombuffer(about, np.int64).reshape(2, -1)
    norms = _Norms(lengths, queries)
    blocks = shard.filter(pc.is_valid(shard["term"])).sort_by([("term", "ascending"), ("first", "ascending")])
    columns = {name: blocks[name].to_numpy() for name in ("docs", "first", "last", "most", "shortest")} | {"data": np.array(blocks["data"].to_pylist(), object)}
    numbers = np.array([queries.terms[t] for t in blocks["term"].to_pylist()], np.int64)
    begins = np.flatnonzero(np.diff(numbers, prepend=-1))
    lists = {
        int(numbers[a]): _List(queries.weights[numbers[a]], {name: c[a:b] for name, c in columns.items()}, norms)
        for a, b in zip(begins, np.append(begins[1:], len(numbers)))
    }
    found = []
    for number, (_, terms) in enumerate(queries.items):
        docs, scores = best_documents([lists[t] for t in terms if t in lists], len(ids), ids, k)
        found.append((np.full(len(docs), number), docs, scores))
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *c]) for name, c in zip(("query", "doc_id", "score"), zip(*found))})


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    """The queries (item_id, terms) in blocks of bounded size."""
    block, size = [], 0
    for item_id, terms in items.toLocalIterator():
        if block and size + len(terms) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((item_id, terms))
        size += len(terms)
    yield block


def _terms(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_terms(batch["text"])
            owners = batch["item_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(offsets))))
            yield pa.RecordBatch.from_arrays([owners, words], names=["item_id", "term"])

    pairs = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "item_id long, term string")
    return pairs.distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))


def _ranked(rows: DataFrame, queries: Queries, k: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def run(shard: pa.Table) -> pa.Table:
        return search_shard(shard, shared.value, k)

    return rows.groupBy("shard").applyInArrow(run, "query long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of an index from ``build_index`` for each item (item_id, text): item_id, rank, doc_id, score.

    Rare terms weigh more, repeats count less and less, and long documents need more of them. Only documents with a score above 0
    are returned; equal scores rank by ascending doc_id. Texts of an equal item_id, also of a null one, make one query. Items without
    terms, or with none that a document holds, have no rows.
    """
    spark = index.sparkSession
    size = index.where("term is null").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences")).first()
    found = []
    for block in _blocks(_terms(items)):
        terms = sorted({t for _, own in block for t in own})
        wanted = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.string())}))
        lists = index.join(wanted, "term", "left_semi").select(index.columns)
        held = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum("docs").alias("n")).collect()}  # at most QUERY_TERMS, or one query's
        weights = [math.floor(1000 * math.log((2 * (size["docs"] or 0) + 2) / (2 * held.get(t, 0) + 1))) for t in terms]
        numbers = {t: n for n, t in enumerate(terms)}
        queries = Queries([(item, [numbers[t] for t in own]) for item, own in block], numbers, weights, size["docs"] or 0, size["occurrences"] or 1)
        ranked = _ranked(index.where("term is null").unionByName(lists), queries, k)
        ids = spark.createDataFrame(pa.table({"query": pa.array(range(len(block)), pa.int64()), "item_id": pa.array([i for i, _ in block], pa.int64())}))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(top.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
