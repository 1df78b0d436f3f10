"""A text-quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: unlabelled web text holds good and bad documents.
The share of good ones (the class prior) is estimated first.  The classifier then
minimises the non-negative unbiased risk: the risk on trusted texts as positives,
plus the risk on unlabelled texts as negatives less the part that the good ones
among them cause, which cannot fall below zero.

Texts are described by how kinds of signs follow each other and by how words
repeat.  Both are shares, so long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.llm.spans import TextSlice, map_texts, text_slices, words

#: About how many trusted and how many unlabelled texts the classifier is fitted on.
SAMPLE_ROWS = 20_000

_KINDS = np.full(256, 6, np.uint8)  # 6: other signs
_KINDS[128:] = 0  # letters outside ASCII count as lower case
_KINDS[ord("a") : ord("z") + 1] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[[9, 11, 12, 32]] = 3
_KINDS[[10, 13]] = 4
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 5
_KINDS[ord("!")] = 7
FEATURES = 64 + 4


def features(part: TextSlice) -> np.ndarray:
    """One row of features for each text of a slice; zeros for an empty text."""
    rows, sizes = len(part.offsets) - 1, np.diff(part.offsets)
    kinds = _KINDS[part.data].astype(np.int64)
    owner = np.repeat(np.arange(rows), sizes)
    same = owner[1:] == owner[:-1]
    steps = (owner[:-1] * 64 + kinds[:-1] * 8 + kinds[1:])[same]
    out = np.zeros((rows, FEATURES))
    # Square roots keep rare steps visible beside the usual ones.
    out[:, :64] = np.sqrt(np.bincount(steps, minlength=rows * 64).reshape(rows, 64) / np.maximum(sizes, 1)[:, None])
    hashes, firsts = words(part)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
        if b > a:
            own = hashes[a:b]
            distinct = len(np.unique(own))
            repeated = np.count_nonzero(own[1:] == own[:-1]) / (b - a)
            out[i, 64:] = repeated, np.log1p(distinct) / np.log1p(b - a), np.log1p(sizes[i] / (b - a)), np.log1p(b - a) / 10
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Classifier(NamedTuple):
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack((np.clip((rows - self.mean) / self.scale, -8, 8), np.ones(len(rows))))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(rows) @ self.weights)


def _minimise(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600, rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights of least risk; without a prior, those that tell the two samples apart."""
    weights, mean, square = np.zeros(positive.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = positive @ weights, unlabelled @ weights
        as_positive = -positive.T @ _sigmoid(-p) / len(p)
        as_negative = unlabelled.T @ _sigmoid(u) / len(u)
        if prior is None:
            slope = as_positive + as_negative
        else:
            # Risk of unlabelled texts as negatives without the share of the good ones.
            excess = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
            negative = as_negative - prior * (positive.T @ _sigmoid(p)) / len(p)
            slope = prior * as_positive + negative if excess >= 0 else -negative
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled scores.

    Above a high score nearly all texts are good, so there the share of unlabelled
    texts over that of positives is the prior.  The cut with the lowest ratio
    after an allowance for chance is taken.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    above_u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    chance = np.sqrt(np.log(20) / 2 / len(positive)) + np.sqrt(np.log(20) / 2 / len(unlabelled))
    best = np.argmin((above_u + chance) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(features(part).ravel().astype(np.float32)), FEATURES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("trusted").slice(part.first, part.last - part.first), rows], ["trusted", "features"])


def fit(docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier | None:
    """Learn from ``docs`` (``doc_id``, ``text``), of which ``trusted`` (``doc_id``) are good.

    About ``sample_rows`` trusted and as many unlabelled texts are used, chosen by
    a hash of their ids.  Returns None if there are no trusted or no other texts.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    good = trusted.select("doc_id").distinct()
    some_good = good.filter(place < sample_rows / max(good.count(), 1)).withColumn("trusted", F.lit(True))
    texts = docs.select("doc_id", "text")
    # The unlabelled sample is one of all texts, as the prior asks for.
    some = texts.filter(place >= 1 - sample_rows / max(docs.count(), 1)).select("text", F.lit(False).alias("trusted"))
    sample = texts.join(F.broadcast(some_good), "doc_id").select("text", "trusted").unionByName(some)
    table = map_texts(sample, _features_of, "trusted boolean, features array<float>").toArrow()
    if not len(table):
        return None
    rows = np.concatenate([chunk.flatten().to_numpy() for chunk in table["features"].chunks]).reshape(-1, FEATURES)
    is_good = table["trusted"].to_numpy()
    del table
    # The order of rows differs between runs; the model must not.
    order = np.lexsort((*rows.T[::8], is_good))
    rows, is_good = rows[order], is_good[order]
    if is_good.all() or not is_good.any():
        return None
    model = Classifier(rows.mean(axis=0, dtype=np.float64), rows.std(axis=0, dtype=np.float64) + 1e-3, np.zeros(FEATURES + 1))
    positive, unlabelled = model.inputs(rows[is_good]), model.inputs(rows[~is_good])
    del rows
    # Every other text tells the samples apart, the rest measure the prior.
    apart = _minimise(positive[::2], unlabelled[::2], None)
    held = [half[1::2] if len(half) > 1 else half for half in (positive, unlabelled)]
    prior = class_prior(*(half @ apart for half in held))
    return model._replace(weights=_minimise(positive, unlabelled, prior))


def score(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The probability that each text is good: ``doc_id`` and ``score`` for every row.

    NULL texts count as empty.  Without a model every text scores 1, so that
    nothing is rejected for want of examples.
    """
    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                own = batch.column("doc_id").slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([own, pa.array(model.scores(features(part)))], ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), rate, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: Classifier | None, threshold: float = 0.3) -> DataFrame:
    """``docs`` whose text scores at least ``threshold``, with all columns."""
    if model is None:
        return docs

    def rate(texts: pd.Series) -> pd.Series:
        parts = text_slices(pa.array(texts, pa.string()))
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(features(part)) for part in parts)]))

    return docs.filter(F.pandas_udf(rate, "double")("text") >= threshold)
