"""Word and shingle hashing over Arrow text columns, shared by the text operators.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``. Everything
works on whole texts in slices of bounded size, so a batch of long documents does not
multiply the worker's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xBF58476D1CE4E5B9)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and the offsets of each text's words (nulls have none)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    # the split leaves an empty string before leading and after trailing white space
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return flat.filter(pa.array(real)), ends[bounds]


def hash_words(words: pa.Array, value: Callable[[str], str] | None = None) -> np.ndarray:
    """A 64-bit hash per word, computed once per distinct word. ``value`` maps a word to what is hashed."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if value is not None:
        distinct = map(value, distinct)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two hashes in order."""
    x = a * _A + b
    x ^= x >> np.uint64(29)
    x *= _B
    x ^= x >> np.uint64(32)
    return x


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; equal runs have equal hashes.

    Runs of a power of two are built by doubling, and two overlapping ones cover any other length.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    width, runs = 1, hashes
    while width * 2 <= n:
        runs = mix(runs[:-width], runs[width:])
        width *= 2
    if width == n:
        return runs
    rest = n - width
    return mix(runs[:-rest], runs[rest:])


def inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which runs of ``n`` words, over the words of all texts together, lie within one text."""
    total = int(offsets[-1])
    if total < n:
        return np.zeros(0, bool)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(total - n + 1) + n <= ends[: total - n + 1]
