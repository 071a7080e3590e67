"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton is built from a sample of labelled text. A text is then
parsed greedily into phrases, each the longest match found in that language's sample. Text in
the sample's own language needs few, long phrases; the number of phrases, scaled by the log of the
sample's length, estimates the cross entropy. The language with the lowest entropy wins.

Texts are parsed whole. They are laid out as segments of equal length and all segments of a batch
take each automaton step together, so the work is array lookups rather than a loop per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from scalehouse.llm.automaton import SuffixAutomaton
from scalehouse.llm.words import text_slices

UNKNOWN = "und"
SEGMENT = 256
#: Sharpness of the score: how fast it nears 1 as the gap to the second-best language grows.
SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """One transition table per language over a shared alphabet; state 0 is the root and also means 'no match'."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray


def transitions(codes: list[int], alphabet: int) -> np.ndarray:
    """The automaton of all substrings of ``codes`` as a dense table [state, code] of next states; 0 if none."""
    automaton = SuffixAutomaton()
    automaton.add(codes)
    table = np.zeros((len(automaton.step), alphabet), np.int32)
    for state, row in enumerate(automaton.step):
        table[state, list(row)] = list(row.values())
    return table


def _encode(text: str, symbols: np.ndarray) -> np.ndarray:
    """Symbol codes of a text: known letters keep their code, every run of other characters becomes one 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = symbols[np.minimum(points, len(symbols) - 1)]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def train(labelled: DataFrame, sample_rows: int = 80, sample_chars: int = 24_000) -> LanguageModel:
    """Fit on ``labelled`` (lang, text) rows.

    The sample is bounded: per language at most ``sample_rows`` texts, chosen by a hash of the text,
    and ``sample_chars`` characters, an equal share from any part of each. Rows without a language or text are ignored.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = max(1, sample_chars // sample_rows)
    # from a place that the hash picks, as texts often begin with menus or notices in another language
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 4 * share, F.lit(0)) + 1) + 1
    key = F.struct(F.xxhash64("text").alias("h"), F.substr("text", place.cast("int"), F.lit(4 * share)).alias("text"))
    # the smallest hashes are kept in each task before anything is shuffled
    picked = (
        rows.select("lang", key.alias("k")).distinct()
        .groupBy("lang", F.pmod(F.col("k.h"), F.lit(sample_rows)).alias("slot")).agg(F.min("k").alias("k"))
        .select("lang", "k.text").orderBy("lang", "slot").collect()
    )
    texts: dict[str, list[str]] = {}
    for row in picked:
        texts.setdefault(row["lang"], []).append(row["text"].lower())
    letters = sorted({c for parts in texts.values() for t in parts for c in t if c.isalpha() and ord(c) < 0xFFFF})
    symbols = np.zeros(0x10000, np.uint16)
    symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    tables, bits = [], []
    for language in sorted(texts):
        parts = [_encode(t, symbols) for t in texts[language]]
        each = max(share, sample_chars // len(parts))
        codes = np.concatenate([np.append(p[:each], 0) for p in parts])[:sample_chars]
        tables.append(transitions(codes.tolist(), len(letters) + 1))
        bits.append(np.log2(len(codes) + 1))
    return LanguageModel(sorted(texts), symbols, tables, np.asarray(bits))


def phrase_counts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases needed per text and language, and each text's length in symbols."""
    coded = [_encode(t, model.symbols) for t in texts]
    lengths = np.array([len(c) for c in coded])
    segments = -(-lengths // SEGMENT)
    starts = np.concatenate([[0], np.cumsum(segments)])
    # a column per segment; the symbol past a segment's end has no transition and is not counted
    grid = np.full((starts[-1], SEGMENT), 0, np.int32)
    size = np.full(starts[-1], SEGMENT)
    for c, first, n, k in zip(coded, starts, lengths, segments):
        if n:
            grid[first:first + k].reshape(-1)[:n] = c
            size[first + k - 1] = n - (k - 1) * SEGMENT
    order = np.argsort(-size, kind="stable")
    grid = np.ascontiguousarray(grid[order].T)
    active = np.searchsorted(-size[order], -np.arange(SEGMENT), "left")
    counts = np.zeros((len(texts), len(model.languages)))
    owner = np.repeat(np.arange(len(texts)), segments)[order]
    for k, table in enumerate(model.tables):
        flat, width = table.reshape(-1), table.shape[1]
        state = np.zeros(len(order), np.int32)
        phrases = np.ones(len(order), np.int32)
        for column, n in zip(grid, active):
            if not n:
                break
            symbol = column[:n]
            to = flat[state[:n] * width + symbol]
            lost = np.flatnonzero(to == 0)
            phrases[lost] += 1
            to[lost] = flat[symbol[lost]]
            state[:n] = to
        counts[:, k] = np.bincount(owner, phrases, len(texts))
    return counts, lengths


def identify(docs: DataFrame, model: LanguageModel, keep: str = "doc_id") -> DataFrame:
    """Predict the language of every row's whole ``text``.

    Returns the column ``keep`` with lang_pred and score (0 to 1). Null texts and texts without any letter get
    ``und`` and score 0. Only the text is read; equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            live = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
            if live and known.languages:
                counts, lengths = phrase_counts([texts[i] for i in live], known)
                entropy = counts * known.bits / np.maximum(lengths, 1)[:, None]
                best = entropy.argmin(axis=1)
                odds = np.exp(-SHARPNESS * (entropy - entropy.min(axis=1, keepdims=True)))
                for i, b, s in zip(live, best, 1 / odds.sum(axis=1)):
                    names[i], scores[i] = known.languages[b], s
            yield pa.RecordBatch.from_arrays([batch[keep], pa.array(names, pa.string()), pa.array(scores)], names=[keep, "lang_pred", "score"])

    rows = docs.select(keep, "text")
    return rows.mapInArrow(run, StructType([rows.schema[keep], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
