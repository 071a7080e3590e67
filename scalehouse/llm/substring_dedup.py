"""Removal of passages that already stand in an earlier document.

A passage is a window of ``WINDOW`` consecutive words. Suffix automata of reference passages give, for
every position of a streamed text, the length of the longest match; spans that reach the window length
are removed.

An automaton of all earlier documents would grow with the corpus, so the reference is divided into
shards that can be matched on their own. In every window the ``GRAM``-word shingle with the smallest
hash is its anchor. Equal windows have equal anchors, so the stretches of text around one anchor form
one shard. Stretches that repeat exactly are settled by a grouped minimum of doc_id; only anchors with
different surroundings need their text and an automaton. A shard with more than ``SHARD`` distinct
stretches, as a passage copied into very many documents has at its edges, is divided further, down to
single windows, which a grouped minimum settles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.automaton import SuffixAutomaton
from scalehouse.llm.storage import saved
from scalehouse.llm.words import hash_words, inside, mix, shingles, split_words, text_slices

WINDOW = 50
GRAM = 16
SHARD = 500

_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15


def anchors(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: text, first word, word count, anchor hash, stretch hash."""
    whole = np.flatnonzero(inside(offsets, WINDOW))
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    grams = shingles(hashes, GRAM)
    low = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)  # ties go to the first
    width, span = 1, WINDOW - GRAM + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])[whole]
    anchor = whole + ((low.astype(np.int64) - whole) & int(_PLACE))
    text = np.searchsorted(offsets, whole, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    first = whole[new]
    words = np.append(new[1:], len(whole)) - new + WINDOW - 1
    # a prefix sum of hash * base^position gives the hash of any stretch, after shifting it to position 0
    power = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    back = np.cumprod(np.full(len(hashes), pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power)])
    stretch = mix((total[first + words] - total[first]) * back[first], words.astype(np.uint64))
    return text[new], first - offsets[text[new]], words, grams[anchor[new]], stretch


def stretches(docs: DataFrame) -> DataFrame:
    """All stretches of the corpus as (anchor, stretch, doc_id, start, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            text, start, count, anchor, stretch = anchors(hash_words(words), offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), batch["doc_id"].take(pa.array(text)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["anchor", "stretch", "doc_id", "start", "words"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, stretch long, doc_id long, start int, words int")


def _texts_of(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The word hashes of the stretches at ``places`` (anchor, stretch, doc_id, start, words, large)."""
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "stretch", "start", "words", "large")).alias("at"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            hashes = hash_words(words).view(np.int64)
            rows = [
                (p["anchor"], p["stretch"], doc, p["large"], hashes[begin + p["start"]:begin + p["start"] + p["words"]])
                for doc, begin, at in zip(batch["doc_id"].to_pylist(), offsets, batch["at"].to_pylist()) for p in at
            ]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["anchor", "stretch", "doc_id", "large", "codes"])

    joined = docs.select("doc_id", "text").join(by_doc, "doc_id")
    return joined.mapInArrow(run, "anchor long, stretch long, doc_id long, large boolean, codes array<long>")


def _stream_shards(texts: DataFrame) -> DataFrame:
    """Match each shard's stretches, in order of doc_id, against an automaton of the earlier ones.

    Returns the spans (stretch, start, words) known from a smaller doc_id.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            codes = batch["codes"]
            flat, ends = codes.flatten().to_numpy().tolist(), (codes.offsets.to_numpy() - codes.offsets[0].as_py()).tolist()
            for k, row in enumerate(zip(batch["anchor"].to_pylist(), batch["doc_id"].to_pylist(), batch["stretch"].to_pylist())):
                yield *row, flat[ends[k]:ends[k + 1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for _, shard in groupby(rows(batches), lambda r: r[0]):
            known = SuffixAutomaton()
            for _, document in groupby(shard, lambda r: r[1]):
                fresh = []
                for _, _, stretch, codes in document:
                    ends = [k for k, n in enumerate(known.matches(codes)) if n >= WINDOW]
                    if len(ends) < len(codes) - WINDOW + 1:
                        fresh.append(codes)
                    for _, run_of in groupby(enumerate(ends), lambda e: e[1] - e[0]):
                        span = [end for _, end in run_of]
                        found.append((stretch, span[0] - WINDOW + 1, span[-1] - span[0] + WINDOW))
                for codes in fresh:
                    known.add(codes)
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["stretch", "start", "words"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["stretch", "start", "words"])

    placed = texts.select("anchor", "doc_id", "stretch", "codes").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "stretch")
    return placed.mapInArrow(run, "stretch long, start long, words long")


def _settle_windows(texts: DataFrame) -> DataFrame:
    """The spans of very large shards, window by window: each belongs to the smallest doc_id that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"]
            offsets = codes.offsets.to_numpy().astype(np.int64) - codes.offsets[0].as_py()
            at = np.flatnonzero(inside(offsets, WINDOW))
            row = np.searchsorted(offsets, at, "right") - 1
            window = shingles(codes.flatten().to_numpy().view(np.uint64), WINDOW)[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), batch["doc_id"].take(pa.array(row)), batch["stretch"].take(pa.array(row)), pa.array(at - offsets[row])],
                names=["window", "doc_id", "stretch", "start"],
            )

    windows = texts.select("doc_id", "stretch", "codes").mapInArrow(run, "window long, doc_id long, stretch long, start long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("owner"))
    return windows.join(first, "window").where("doc_id > owner").select("stretch", "start", F.lit(WINDOW).cast("long").alias("words"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word spans (doc_id, start, words) covered by windows that also start in a smaller doc_id. Spans may overlap."""
    places = saved(stretches(docs), "stretches")
    owners = places.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "start", "words")).alias("o"))
    owners = saved(owners.select("anchor", "stretch", "o.*"), "stretch-owners")
    shards = owners.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    open_places = owners.join(shards, "anchor").withColumn("large", F.col("size") > SHARD).drop("size")
    texts = saved(_texts_of(open_places, docs), "stretch-texts")
    partial = _stream_shards(texts.where("not large")).unionByName(_settle_windows(texts.where("large")))

    owner = owners.select("stretch", F.col("doc_id").alias("owner"))
    held = places.join(owner, "stretch")
    later = held.where("doc_id > owner").select("doc_id", "start", "words")
    own = held.where("doc_id = owner").select("doc_id", "stretch", F.col("start").alias("base"))
    inner = own.join(partial, "stretch").select("doc_id", (F.col("base") + F.col("start")).cast("int").alias("start"), F.col("words").cast("int").alias("words"))
    return later.unionByName(inner)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    ``docs`` has a unique doc_id and a text (null: no words). Returns doc_id, n_words, n_removed and kept_text, the
    remaining words joined by one space. Texts shorter than the window stay whole.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            change = np.zeros(len(words) + 1, np.int64)
            spans = batch["spans"]
            cuts = spans.flatten()
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            start = offsets[row] + cuts.field("start").to_numpy()
            np.add.at(change, start, 1)
            np.add.at(change, start + cuts.field("words").to_numpy(), -1)
            keep = np.cumsum(change[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
            kept = words.filter(pa.array(keep)).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(ends)),
                 pa.array([" ".join(kept[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
