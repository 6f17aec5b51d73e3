"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Confirmed examples are positives; all other text is unlabelled, not clean. The
classifier minimises the non-negative positive-unlabelled risk (Kiryo et al.,
2017), which subtracts the expected share of positives from the unlabelled
loss and keeps what is left from falling below zero.

A text is the set of its words and word beginnings, hashed. Null and empty
texts have no features and get the score of the intercept. Without a single
confirmed example every score is that of the prior. Every row is scored by
itself, so repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import fold, sample_by_key, table
from tickcast.llm.text import FOLDED_CODE, Rolling, Text, mix, pieces, words

BUCKET_BITS = 20
BEGINNINGS = (4, 5, 6)
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Model(NamedTuple):
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(text: Text, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of a piece; `wanted` marks the buckets that matter."""
    found, rolling = words(text, NOT_ALPHANUMERIC), Rolling(text.data, FOLDED_CODE)
    pairs = []
    for length in (0, *BEGINNINGS):
        long = slice(None) if not length else np.flatnonzero(found.end - found.start >= length)
        start = found.start[long]
        end = start + length if length else found.end
        bucket = (mix(rolling.of(start, end) + np.uint64(length)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        row = found.row[long]
        if wanted is not None:
            keep = wanted[bucket]
            bucket, row = bucket[keep], row[keep]
        pairs.append((row << BUCKET_BITS) | bucket)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for text in pieces(batch["text"]):
            row, bucket = _features(text)
            sets += [x.tobytes() for x in np.split(bucket.astype(np.int32), np.searchsorted(row, np.arange(1, text.end - text.first)))]
        yield pa.RecordBatch.from_arrays([batch["positive"], pa.array(sets, pa.binary())], ["positive", "buckets"])


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Linear classifier with the lowest non-negative positive-unlabelled logistic risk."""
    both = np.vstack([positive, unlabelled]).astype(np.float32)
    both = np.hstack([both, np.ones((len(both), 1), np.float32)])
    n, m = len(positive), len(unlabelled)
    theta, first, second = (np.zeros(both.shape[1]) for _ in range(3))
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = (both @ theta.astype(np.float32)).astype(float)
        chance = 1 / (1 + np.exp(-z))
        unlabelled_rest = np.logaddexp(0, z[n:]).mean() - prior * np.logaddexp(0, z[:n]).mean()
        slope_rest = np.concatenate([-prior * chance[:n] / n, chance[n:] / m])
        if unlabelled_rest >= 0:
            slope = slope_rest
            slope[:n] += prior * (chance[:n] - 1) / n
        else:
            slope = -slope_rest
        gradient = slope.astype(np.float32) @ both + 1e-4 * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(documents: DataFrame, labels: DataFrame, positives: int = 2_000, unlabelled: int = 6_000, features: int = 1_024) -> Model:
    """Fit on at most about `positives` confirmed and `unlabelled` other texts.

    `labels` holds doc_id and toxic (0/1); its share of ones is the class
    prior. `features` buckets with the largest surplus among the positives
    are used. The sample's bound keeps what reaches the driver small.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(toxic / max(rows, 1), 1e-3), 0.9)
    none = Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not toxic:
        return none
    chosen = sample_by_key(known.where("toxic = 1"), "doc_id", positives, toxic).select("doc_id")
    texts = documents.select("doc_id", "text")
    confirmed = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.lit(True).alias("positive"), "text")
    others = sample_by_key(texts, "doc_id", unlabelled, texts.count()).select(F.lit(False).alias("positive"), "text")
    sample = confirmed.unionByName(others).mapInArrow(_feature_sets, "positive boolean, buckets binary").toArrow()
    positive = sample["positive"].to_numpy()
    sets = [np.frombuffer(x, np.int32) for x in sample["buckets"].to_pylist()]
    if positive.all() or not positive.any():
        return none
    counts = [np.bincount(np.concatenate([x for x, p in zip(sets, positive) if p == side]), minlength=1 << BUCKET_BITS) for side in (True, False)]
    share = counts[0] / positive.sum()
    rest = (counts[1] + 0.5) / (len(positive) - positive.sum() + 1)
    surplus = np.where(counts[0] >= 3, (share - rest) * np.sqrt(positive.sum() / rest), 0)
    buckets = np.sort(np.argsort(-surplus, kind="stable")[:features])
    buckets = buckets[surplus[buckets] > 5]  # standard errors
    matrix = np.array([np.isin(buckets, x) for x in sets], np.float32)
    weights, intercept = fit_risk(matrix[positive], matrix[~positive], prior)
    return Model(buckets, weights, intercept)


def _scores(column: pa.Array, model: Model, wanted: np.ndarray, weight: np.ndarray) -> np.ndarray:
    parts = [np.zeros(0)]
    for text in pieces(column):
        row, bucket = _features(text, wanted)
        parts.append(np.bincount(row, weight[bucket], minlength=text.end - text.first) + model.intercept)
    return 1 / (1 + np.exp(-np.concatenate(parts)))


def _weights(model: Model) -> tuple[np.ndarray, np.ndarray]:
    wanted, weight = np.zeros(1 << BUCKET_BITS, bool), np.zeros(1 << BUCKET_BITS)
    wanted[model.buckets], weight[model.buckets] = True, model.weights
    return wanted, weight


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _weights(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], model, *lookup))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def keep_clean(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below `threshold`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _weights(model)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model, *lookup) < threshold))

    return documents.mapInArrow(run, documents.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside fold 0, which is held out to measure the classifier."""
    return labels.where(fold("doc_id") != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, by a model that never saw the held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = train(documents, training_labels(table(spark, data_dir, "labels")))
    return score(documents, model).select(
        "doc_id",
        (fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
