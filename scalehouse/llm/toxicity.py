"""Toxicity scoring with a linear classifier over character n-grams.

A text is the set of its hashed character n-grams. Each feature is scaled by its naive Bayes
log-count ratio (how much more often it occurs in toxic than in other labelled texts), and a
logistic regression is trained on the scaled features. Scoring sums one weight per distinct
n-gram of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scalehouse.llm.words import text_slices

GRAM = 5
BITS = 20
#: Standard errors by which a feature's ratio must stand out. Lower ones let in features that tell languages apart, not toxicity.
CERTAIN = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def grams(text: str | None) -> np.ndarray:
    """The distinct hashed character n-grams of a whole text, letters lower-cased."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    if len(points) < GRAM:
        return np.zeros(0, np.uint32)
    hashed = np.zeros(len(points) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        hashed *= np.uint32(0x01000193)
        hashed ^= points[k:len(points) - GRAM + 1 + k]
    hashed *= np.uint32(0x9E3779B1)
    hashed >>= np.uint32(32 - BITS)
    hashed.sort()
    return hashed[np.concatenate([[True], hashed[1:] != hashed[:-1]])]


def fit(sets: list[np.ndarray], toxic: np.ndarray, rounds: int = 150, l2: float = 5.0, smooth: float = 1.0) -> ToxicityModel:
    """Train on texts' ``grams`` and 0/1 labels. With one class only, every text scores that class's share.

    The rarer class weighs more, by the root of how much rarer it is, so that toxic texts of rare languages count.
    """
    size = 1 << BITS
    toxic = np.asarray(toxic, np.float64)
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(size, np.float32), bias)
    weight = np.where(toxic == 1, np.sqrt((1 - toxic).sum() / toxic.sum()), 1.0)
    lengths = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    of = np.repeat(np.arange(len(sets)), lengths)
    in_toxic = np.bincount(flat, toxic[of], size)
    in_other = np.bincount(flat, 1 - toxic[of], size)
    ratio = np.log((in_toxic + smooth) / (toxic.sum() + 2 * smooth)) - np.log((in_other + smooth) / ((1 - toxic).sum() + 2 * smooth))
    # keep the features whose ratio stands out from chance by CERTAIN standard errors
    ratio[np.abs(ratio) < CERTAIN * np.sqrt(1 / (in_toxic + smooth) + 1 / (in_other + smooth))] = 0
    used = np.flatnonzero(ratio)
    code = np.full(size, -1, np.int32)
    code[used] = np.arange(len(used))
    live = code[flat] >= 0
    column, row, scale = code[flat[live]], of[live], ratio[used]
    theta, step = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    theta[-1] = bias
    moment = np.zeros_like(theta)
    for k in range(1, rounds + 1):
        score = np.bincount(row, (theta[:-1] * scale)[column], len(sets)) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        error *= weight
        slope = np.append(np.bincount(column, error[row], len(used)) * scale + l2 * theta[:-1], error.sum())
        moment = 0.9 * moment + 0.1 * slope
        step = 0.99 * step + 0.01 * slope**2
        theta -= 0.02 * (moment / (1 - 0.9**k)) / (np.sqrt(step / (1 - 0.99**k)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[used] = theta[:-1] * scale
    return ToxicityModel(weights, float(theta[-1]))


def probability(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Probability from 0 to 1 that each text is toxic; null and empty texts get the score of no evidence."""
    score = np.array([model.weights[grams(t)].sum(dtype=np.float64) for t in texts]) + model.bias
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 2_000) -> ToxicityModel:
    """Fit on whole texts of ``docs`` (doc_id, text) marked in ``labels`` (doc_id, toxic 0/1).

    At most ``sample_rows`` labels of each class are used, by a hash of doc_id. They are picked before their texts
    are read, so only this bounded list is broadcast and no text is shuffled. Tasks return the texts' n-grams, of which there are
    at most ``2**BITS`` however long a text is.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    other, toxic = (marks.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for c in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = pa.array([grams(t).astype(np.int32) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([sets, batch["toxic"]], names=["grams", "toxic"])

    picked = docs.select("doc_id", "text").join(F.broadcast(other.unionByName(toxic)), "doc_id").select("text", "toxic")
    table = picked.mapInArrow(run, "grams array<int>, toxic int").toArrow()
    return fit([s.values.to_numpy() for s in table["grams"]], table["toxic"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every row's whole ``text``: doc_id and score (0 to 1, higher is likelier toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = probability(batch["text"].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
