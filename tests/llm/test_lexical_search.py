"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from scalehouse.llm import lexical_search
from scalehouse.llm.lexical_search import build_index, compress, decompress, search


def _terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def _plain(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for doc, counts in held:
            score = 0
            for t in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                norm = 50 + 50 * sum(counts.values()) * n_docs // total
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
            if score:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def _made(size):
    """Documents whose words have very uneven frequencies, with copies and one that repeats a word."""
    pick = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randrange(0, 60)))) for i in range(size)]
    docs += [(size + i, docs[7][1]) for i in range(30)] + [(-1, "w3 " * 70_000), (-2, None), (-3, "?!"), (None, "w1 w2"), (-4, "Éa ÉA éa W5_w6"), (5, "w9")]
    items = [(i, " ".join(pick.choices(words, weights, k=20))) for i in range(25)]
    return docs, items + [(30, None), (31, "..."), (32, "unseen"), (None, "w8 w9"), (3, "w250"), (33, "ÉA w5"), (34, "w0")]


def test_search_equals_scoring_all_documents(spark):
    docs, items = _made(3_000)
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    index = build_index(table)
    for k in (1, 10):
        assert Counter(map(tuple, search(index, queries, k).collect())) == Counter(_plain(docs, items, k))
    assert search(index, queries.limit(0), 5).collect() == []
    assert search(build_index(table.limit(0)), queries, 5).collect() == []


def test_blocks_that_cannot_win_stay_compressed(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 16)
    read = []
    monkeypatch.setattr(lexical_search, "decompress", lambda *block: read.append(block) or decompress(*block))
    texts = [("common " * (1 + i % 3) + ("rare rare " if i % 500 == 0 else "") + f"own{i}") for i in range(4_000)]
    shard = lexical_search._shard(0, [pa.array(range(4_000))], [lexical_search.split_terms(pa.array(texts))])
    rows = pa.Table.from_batches(list(shard))
    rows = rows.filter(pa.compute.or_kleene(pa.compute.is_null(rows["term"]), pa.compute.is_in(rows["term"], pa.array(["common", "rare"]))))
    queries = lexical_search.Queries([(1, [0, 1])], {"common": 0, "rare": 1}, [1, 6000], 4_000, 12_000)
    found = lexical_search.search_shard(rows, queries, 5)
    assert set(found["doc_id"].to_pylist()) <= set(range(0, 4_000, 500)) and len(found) == 5
    assert len(read) < 20 < 4_000 // 16


def test_blocks_keep_their_numbers():
    gaps = np.array([0, 3, 255, 0, 70_000, 0, 300, 1])
    counts = np.array([1, 2, 3, 1, 1, 256, 5, 65_535])
    blocks = compress(gaps, counts, np.array([0, 3, 5])).to_pylist()
    assert [len(b) for b in blocks] == [6, 16, 12]
    for block, first, (a, b) in zip(blocks, (10, 0, 7), ((0, 3), (3, 5), (5, 8))):
        docs, found = decompress(block, b - a, first)
        assert docs.tolist() == (first + np.cumsum(gaps[a:b])).tolist() and found.tolist() == counts[a:b].tolist()
