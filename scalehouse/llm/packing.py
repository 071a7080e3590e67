"""Packing tokenised documents into training sequences by bin completion.

Only the number of pieces of each length matters for packing, and there are at most ``capacity`` lengths. So the
plan is made on this histogram: for the largest remaining length, fillings of the rest of the sequence are
enumerated branch-and-bound, starting from the best-fit filling and pruned by the waste that a branch
can still reach. A filling is used many times at once. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scalehouse.llm.storage import saved
from scalehouse.llm.words import split_words, text_slices

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words whose tokens a worker remembers.
REMEMBERED = 2_000_000
#: Branches tried for one filling before the fullest one is computed from the sums that can be reached.
BRANCHES = 2_000


#: How a vocabulary must prepare texts for ``PlainWords``.
LOWER_CASED_AND_CUT = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}


class PlainWords:
    """Token ids of words of printable ASCII characters and western European letters, straight from the vocabulary's merges.

    The tokenizer would normalise and cut them with far more work, as it also keeps track of positions in the text. For these
    characters normalising is lower-casing.
    """

    PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, tokenizer: Tokenizer) -> None:
        rules = json.loads(tokenizer.to_str())
        self.usable = all(rules[k] == v for k, v in LOWER_CASED_AND_CUT.items())
        self.merge = tokenizer.model.tokenize
        # the merges are over characters that stand for bytes
        letters = [chr(x) for x in (*range(0xDF, 0xF7), *range(0xF8, 0x100))]
        self.letters = {ord(x): tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in letters} if self.usable else {}

    def ids(self, word: str) -> list[int] | None:
        """None if the word holds other characters, or the vocabulary prepares its texts otherwise."""
        if not self.usable or not self.PLAIN.fullmatch(word):
            return None
        parts = self.PARTS.findall(word.lower())
        return [t.id for part in parts for t in self.merge(part if part.isascii() else part.translate(self.letters))]


class WordTokens:
    """Token ids of white-space separated words, each tokenised once per worker while remembered.

    The vocabulary's pre-tokenizer never joins across white space, so a text's ids are its words' ids in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        specials = self.tokenizer.get_added_tokens_decoder()
        self.mark = max(specials)
        self.mark_text = specials[self.mark].content
        self.special = re.compile("|".join(re.escape(t.content) for t in specials.values()))
        self.plain = PlainWords(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _tokenise(self, words: list[str]) -> list[list[int]]:
        found = [None if self.special.search(w) else self.plain.ids(w) for w in words]
        others = [k for k, ids in enumerate(found) if ids is None]
        # one call for many words: a special token between them marks where each ends
        for k in range(0, len(others), 2_000):
            part = [words[i] for i in others[k:k + 2_000]]
            if any(map(self.special.search, part)):
                each = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            else:
                ids = self.tokenizer.encode_batch_fast([self.mark_text.join(part)], add_special_tokens=False)[0].ids
                ends = [i for i, token in enumerate(ids) if token == self.mark]
                each = [ids[a:b] for a, b in zip([0, *(e + 1 for e in ends)], [*ends, len(ids)])]
            for i, ids in zip(others[k:k + 2_000], each, strict=True):
                found[i] = ids
        return found

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many belong to each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        order = np.argsort(keys)  # in order they are found much faster
        keys = keys[order]
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            if len(self.keys) + len(new) > REMEMBERED and len(self.keys):
                self._forget()
                return self.lookup(words)
            ids = self._tokenise([distinct[k] for k in order[new].tolist()])
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            starts = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.starts = np.insert(self.starts, at[new], starts)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, keys)
        place = np.zeros(len(distinct), np.int64)
        place[order] = at
        place = place[coded.indices.to_numpy()] if len(distinct) else place
        starts, sizes = self.starts[place], self.sizes[place]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())], sizes


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` into pieces.

    Returns doc_id, piece, start, length and ids_crc32 (of the piece's little-endian 32-bit ids).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokens(tokenizer_file)
        for batch in text_slices(batches):
            words, offsets = split_words(batch["text"])
            ids, sizes = known.lookup(words)
            ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
            rows = []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece long, start long, length long, ids_crc32 long")


def fullest(room: int, counts: np.ndarray) -> list[int]:
    """A filling of ``room`` with the least waste, from all sums that pieces can reach."""
    steps, sums, full = [], 1, (1 << room + 1) - 1
    for n in np.flatnonzero(counts[:room + 1]).tolist():
        left, copies = min(int(counts[n]), room // n), 1
        while left:  # 1, 2, 4, ... copies together give every number of copies
            copies = min(copies, left)
            steps.append((n, copies, sums))
            sums |= sums << n * copies & full
            left, copies = left - copies, copies * 2
    rest, filling = sums.bit_length() - 1, []
    for n, copies, before in reversed(steps):
        if not before >> rest & 1:
            filling += [n] * copies
            rest -= n * copies
    return sorted(filling, reverse=True)


def complete(room: int, counts: np.ndarray) -> list[int]:
    """The filling of ``room`` with the least waste, as lengths in descending order, at most ``counts`` of each.

    The first solution is the best-fit one: always the largest length that fits. Others replace it only
    with less waste, so among equals the one with the largest pieces stays (it dominates the rest).
    """
    best: list[int] = []
    least, tried = room, 0
    lengths = np.flatnonzero(counts)
    # what all pieces up to a length can fill together
    reach = np.cumsum(lengths * counts[lengths])

    def search(left: int, below: int, filled: list[int]) -> None:
        nonlocal best, least, tried
        if left < least:
            best, least = filled, left
        k = min(below, int(np.searchsorted(lengths, left, "right"))) - 1
        while k >= 0 and left - reach[k] < least and least > 0:
            n = int(lengths[k])
            for copies in range(min(left // n, int(counts[n])), 0, -1):
                if not least or tried >= BRANCHES:
                    return
                tried += 1
                search(left - copies * n, k, filled + [n] * copies)
            k -= 1

    if not len(lengths) or reach[-1] <= room:  # everything left fits
        return [int(n) for n in lengths[::-1] for _ in range(counts[n])]
    search(room, len(lengths), [])
    return fullest(room, counts) if least and tried >= BRANCHES else best


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces. ``counts[n]`` is the number of pieces of length n; the last index is the capacity.

    Returns rows (length, first, copies, sequence, offset): the pieces of this length numbered from ``first`` go, ``copies``
    to a sequence, side by side from ``offset``, into the sequences from ``sequence`` on.
    """
    left, given = counts.copy(), np.zeros_like(counts)
    capacity, sequence, rows = len(counts) - 1, 0, []
    while left.any():
        top = int(np.flatnonzero(left)[-1])
        left[top] -= 1
        filling = [top, *complete(capacity - top, left)]
        left[top] += 1
        lengths, copies = np.unique(filling, return_counts=True)
        # half of what the scarcest length allows, so that lengths run out together and late fillings keep a choice
        times = int((left[lengths] // copies).min())
        times = times if len(lengths) == 1 and copies[0] * top == capacity else -(-times // 2)
        offset = 0
        for n, c in zip(lengths[::-1].tolist(), copies[::-1].tolist()):
            rows.append((n, given[n], c, sequence, offset))
            given[n] += c * times
            left[n] -= c * times
            offset += c * n
        sequence += times
    return np.array(rows, np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0. Frequent lengths are numbered in parts, offset by the parts before."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = split.withColumn("rank", F.row_number().over(within) - 1)
    return ranked.join(offsets, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all rows of ``docs`` (unique doc_id, text) into sequences of at most ``capacity`` tokens.

    Null and empty texts consist of ``end_id`` alone. Returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset. Sequences are filled from offset 0 without gaps.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row per length: at most ``capacity``
        counts[row["length"]] = row["count"]
    places = plan(counts)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        keys = known[:, 0] << 48 | known[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            place = known[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            nth = rank - place[:, 1]
            columns = [pa.array(place[:, 3] + nth // place[:, 2]), pa.array(place[:, 4] + nth % place[:, 2] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = _numbered(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", F.col("rank").cast("long").alias("rank"))
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(run, schema)
