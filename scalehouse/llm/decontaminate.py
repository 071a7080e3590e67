"""Finding benchmark questions in documents, also with changed numbers, names or units.

Texts become templates: numbers, units and names are replaced with typed placeholders, other words are
lower-cased and stripped of punctuation. Windows of ``WINDOW`` template words are joined by hash with the
windows of the benchmark. For each document and item the placeholders' values are then compared: a
re-parameterised question replaces most values by the same new value throughout, a chance match does not. Where most
are replaced in several ways, only the windows without such values count.

Texts without such a window, being shorter or full of placeholders, have windows of their exact words instead, as long as
the text if it is short. A short text with ``LITERAL`` words besides its placeholders is also matched as a template.

The corpus side is thinned before the join by a bit table of the benchmark's window hashes. Its size is fixed, whatever
the benchmark holds, and it only skips windows that cannot match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.words import hash_words, inside, shingles, split_words, text_slices

WINDOW = 8
#: Fewest words of a window that are not placeholders.
LITERAL = 5
FILTER_BITS = 24

#: Units of measure and currency that stand for the placeholder <unit>.
UNITS = frozenset("mm cm m km g kg mg t l ml s min h hz khz mhz w kw v a j kj cal kcal mph kmh in ft yd mi oz lb % $ € £ usd eur gbp".split())

_NUMBER = re.compile(r"[+-]?[$€£]?\d+(?:[.,:/]\d+)*(?:st|nd|rd|th|%)?$")
_EDGES = re.compile(r"^[^\w$€£%+-]+|[^\w$€£%]+$")
_PLAIN, _NAME, _UNIT, _VALUE = 0, 1, 2, 3


def _canonical(word: str) -> tuple[str, int]:
    """The template form of a word as it stands, and its kind. Whether a capital marks a name depends on its place."""
    core = _EDGES.sub("", word)
    if _NUMBER.match(core):
        return "<number>", _VALUE
    if core.lower() in UNITS:
        return core.lower(), _UNIT
    name = len(core) > 1 and core[0].isupper() and core[1:].islower()
    return core.lower(), _NAME if name else _PLAIN


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hashes, value hashes and placeholder marks of all words, and each text's offsets.

    A capitalised word is a name unless it starts a text or sentence; a unit is one only after a number.
    """
    words, offsets = split_words(texts)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), offsets
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    forms = [_canonical(w) for w in distinct]
    at = coded.indices.to_numpy()
    value = hash_words(pa.array([_EDGES.sub("", w).lower() for w in distinct], pa.string()))[at]
    form = hash_words(pa.array([f for f, _ in forms], pa.string()))[at]
    kind = np.array([k for _, k in forms], np.int8)[at]
    ends = np.array([w.rstrip("\"')»”").endswith((".", "!", "?", ":")) for w in distinct])[at]
    opens = np.concatenate([[True], ends[:-1]])
    opens[offsets[:-1][offsets[:-1] < len(opens)]] = True
    after_number = np.concatenate([[False], kind[:-1] == _VALUE])
    name, unit = (kind == _NAME) & ~opens, (kind == _UNIT) & after_number
    marks = hash_words(pa.array(["<name>", "<unit>"]))
    form = np.where(name, marks[0], np.where(unit, marks[1], form))
    return form, value, name | unit | (kind == _VALUE), offsets


def _windows(words: tuple[np.ndarray, ...], shape: int, table: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Windows of one kind as (text, position, hash) and their values; with ``table``, only those that it holds.

    ``shape`` is the number of words of a window, negative if its exact words count.
    """
    form, value, slot, offsets = words
    size = abs(shape)
    at = np.flatnonzero(inside(offsets, size))
    # inverted, so that exact words never meet a template
    hashes = shingles(form, size)[at] if shape > 0 else ~shingles(value, size)[at]
    if table is not None:
        spot = hashes >> np.uint64(64 - FILTER_BITS)
        hit = np.flatnonzero((table[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1)
        at, hashes = at[hit], hashes[hit]
    if shape > 0:
        slots = np.concatenate([[0], np.cumsum(slot)])
        rich = slots[at + size] - slots[at] <= size - LITERAL
        at, hashes = at[rich], hashes[rich]
    text = np.searchsorted(offsets, at, "right") - 1
    values = np.zeros((len(at), WINDOW), np.uint64)
    if len(at) and shape > 0:
        places = at[:, None] + np.arange(size)
        values[:, :size] = np.where(slot[places], value[places], np.uint64(0))
    return text, at - offsets[text], hashes, values


def _item_windows(words: tuple[np.ndarray, ...]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """The windows that stand for benchmark texts, by kind: every text with a word has some."""
    found = _windows(words, WINDOW)
    yield WINDOW, found
    sizes = np.minimum(np.diff(words[3]), WINDOW)
    sizes[found[0]] = 0
    for size in np.unique(sizes[sizes > 0]).tolist():
        for shape in (-size, size) if size < WINDOW else (-size,):
            found = _windows(words, shape)
            own = sizes[found[0]] == size
            yield shape, tuple(part[own] for part in found)


def windows(rows: DataFrame, key: str, table: np.ndarray | None = None, shapes: list[int] | None = None) -> DataFrame:
    """The windows of ``rows`` (key, text) as (key, position, window, slots, shape): those of the kinds ``shapes``, else
    those that stand for benchmark texts."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = templates(batch["text"])
            found = _item_windows(words) if shapes is None else ((shape, _windows(words, shape, shared.value)) for shape in shapes)
            for shape, (text, position, hashes, values) in found:
                slots = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * WINDOW), pa.array(values.view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(text)), pa.array(position), pa.array(hashes.view(np.int64)), slots, pa.array(np.full(len(text), shape, np.int32))],
                    names=[key, "position", "window", "slots", "shape"],
                )

    return rows.select(key, "text").mapInArrow(run, f"{key} long, position long, window long, slots array<long>, shape int")


def _bit_table(items: DataFrame) -> np.ndarray:
    """The set of window hashes by their leading bits: 2 MB at most, gathered as distinct bytes."""
    spot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    rows = items.groupBy(F.shiftright(spot, 3).alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 7 as int))")).alias("bits"))
    found = rows.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return table


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; nulls and texts without words match
    nothing. An item of one word is held by every document with that word. Returns a row per document and item with at least ``least_share`` of the item's windows in aligned places,
    counted as the module describes: doc_id, item_id, matched_windows, item_windows and reparameterised (some value differs).
    """
    items = windows(benchmark.where(F.col("item_id").isNotNull()), "item_id").distinct()
    sizes = items.groupBy("item_id").agg(F.countDistinct("position").alias("item_windows"))
    shapes = [r["shape"] for r in items.select("shape").distinct().collect()]
    hits = windows(docs, "doc_id", _bit_table(items), shapes).drop("shape").toDF("doc_id", "at", "window", "found")
    matched = hits.join(items, "window").withColumn("shift", F.col("at") - F.col("position"))
    pairs = F.expr("filter(arrays_zip(slots, found), x -> x.slots != 0 or x.found != 0)")
    aligned = matched.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("position", pairs.alias("pairs"))).alias("windows"))
    aligned = aligned.withColumn("values", F.expr("array_distinct(flatten(windows.pairs))")).withColumn("old", F.expr("array_distinct(values.slots)"))
    # values with several replacements in this alignment: the same number may stand in two roles, or the match is by chance
    torn = F.expr("if(size(old) = size(values), array(), filter(old, o -> size(filter(values, x -> x.slots = o)) > 1))")
    kept = F.expr("if(2 * size(torn) <= size(old), windows, filter(windows, w -> not arrays_overlap(w.pairs.slots, torn)))")
    aligned = aligned.withColumn("torn", torn).withColumn("matched_windows", F.size(F.array_distinct(kept.getField("position"))))
    changed = F.expr("exists(values, x -> x.slots != x.found)")
    return (
        aligned.where("matched_windows > 0").groupBy("doc_id", "item_id")
        .agg(F.sum("matched_windows").alias("matched"), F.max(changed).alias("reparameterised"))
        .join(sizes, "item_id").where(F.col("matched") >= least_share * F.col("item_windows"))
        .select("doc_id", "item_id", F.least("matched", "item_windows").alias("matched_windows"), "item_windows", "reparameterised")
    )
