"""Quality rules: plain counts with fixed limits, then a classifier's verdict.

The classifier is a logistic regression on hashed words and character
n-grams, as shares of a text's words and n-grams. It learns from rows labelled
good or bad and is calibrated (Platt, 1999) on labelled rows it didn't learn
from. A text stays if it passes the fixed limits and is more likely good than
bad.

Null, empty and blank texts have no words and fail the limits. Without labels
of both kinds the limits alone decide. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.store import fold, sample_by_key, table
from tickcast.llm.text import FOLDED_CODE, Rolling, Text, pieces, sequence_hashes, words

GRAMS = (1, 2, 4)
BUCKET_BITS = 10
BUCKETS = (len(GRAMS) + 1) << BUCKET_BITS
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT, LEAST_CHANCE = 20, 30, 0.5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Model(NamedTuple):
    """Weights of the buckets; chance = logistic(slope * score + offset)."""

    weights: np.ndarray
    slope: float
    offset: float


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[ends])


def counts(text: Text) -> np.ndarray:
    """The columns `COUNTS` for each text of a piece."""
    texts, size = text.end - text.first, len(text.data)
    found, rolling = words(text), Rolling(text.data)
    symbols = _per_text(_SYMBOL[text.data], text.offsets)
    inside = np.zeros(size + 1, np.int64)
    inside[found.start] += 1
    np.add.at(inside, found.end, -1)
    characters = _per_text((np.cumsum(inside[:-1]) > 0) & ((text.data & 0xC0) != 0x80), text.offsets)

    starts = np.unique(np.concatenate((text.offsets[:-1], np.flatnonzero(text.data == 10) + 1)))
    starts = starts[starts < size]
    line_ends = np.append(starts, size)[1:]
    row = np.searchsorted(text.offsets, starts, "right") - 1
    line_ends = line_ends - (text.data[line_ends - 1] == 10)
    worded = np.searchsorted(found.start, line_ends) > np.searchsorted(found.start, starts)
    starts, line_ends, row = starts[worded], line_ends[worded], row[worded]
    lines = np.zeros(len(starts), [("row", np.int64), ("line", np.uint64)])
    lines["row"], lines["line"] = row, rolling.of(starts, line_ends)
    repeated_lines = np.bincount(row, minlength=texts) - np.bincount(np.unique(lines)["row"], minlength=texts)

    runs = sequence_hashes(rolling.of(found.start, found.end), WINDOW)
    first = np.flatnonzero(found.row[: len(runs)] == found.row[WINDOW - 1 :][: len(runs)])
    order = first[np.lexsort((runs[first], found.row[first]))]
    same = (runs[order[1:]] == runs[order[:-1]]) & (found.row[order[1:]] == found.row[order[:-1]])
    twice = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    covered = np.zeros(len(found.row) + 1, np.int64)
    covered[twice] += 1
    np.add.at(covered, twice + WINDOW, -1)
    repeated = np.bincount(found.row[np.cumsum(covered[:-1]) > 0], minlength=texts)
    return np.stack([found.count, characters, symbols, repeated_lines, repeated], axis=1).astype(np.int64)


def _features(text: Text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of all words, then of all character n-grams of each length."""
    rolling, found = Rolling(text.data, FOLDED_CODE), words(text)
    shift = np.uint64(64 - BUCKET_BITS)
    yield found.row, (rolling.of(found.start, found.end) >> shift).astype(np.int64)
    rows = np.repeat(np.arange(text.end - text.first), np.diff(text.offsets))
    for i, length in enumerate(GRAMS, 1):
        start = np.flatnonzero(rows[: max(0, len(rows) - length + 1)] == rows[length - 1 :])
        yield rows[start], (rolling.of(start, start + length) >> shift).astype(np.int64) + (i << BUCKET_BITS)


def _matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in pieces(batch["text"]):
            texts = text.end - text.first
            shares = np.zeros((texts, BUCKETS), np.float32)
            for row, bucket in _features(text):
                own = np.bincount(row * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
                shares += own / np.maximum(own.sum(axis=1, keepdims=True), 1)
            yield pa.RecordBatch.from_arrays([batch["good"][text.first : text.end], pa.array([x.tobytes() for x in shares], pa.binary())], ["good", "shares"])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights, the intercept last; both classes count alike."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y, 0.5 / max(y.sum(), 1), 0.5 / max((~y).sum(), 1))
    theta, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta.astype(x.dtype), -30, 30)))
        gradient = ((chance - y) * share).astype(x.dtype) @ x + penalty * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta


def train(documents: DataFrame, labels: DataFrame, rows: int = 3_000) -> Model | None:
    """Fit on about `rows` labelled texts at most, as many good as bad ones; `labels` holds doc_id and quality (0/1)."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    totals = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    if len(totals) < 2:
        return None
    chosen = [sample_by_key(known.where(F.col("good") == good), "doc_id", rows // 2, n) for good, n in totals.items()]
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = texts.select("good", "text").mapInArrow(_matrix, "good boolean, shares binary").toArrow()
    good = sample["good"].to_numpy().astype(bool)
    if good.all() or not good.any():
        return None
    x = np.frombuffer(b"".join(sample["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    spread = x.std(axis=0) + 1e-4
    held = np.arange(len(x)) % 4 == 0
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.ones(len(x), bool)
        weights = fit_logistic(x / spread, good, 0.01)[:-1] / spread
    else:
        weights = fit_logistic(x[~held] / spread, good[~held], 0.01)[:-1] / spread
    score = x[held] @ weights
    centre, scale = score.mean(), score.std() + 1e-9
    slope, offset = fit_logistic(((score - centre) / scale)[:, None], good[held], 1e-3)
    prior = np.log(totals[True] / totals[False])  # the sample holds both classes alike
    return Model(weights, slope / scale, offset - slope * centre / scale + prior)


def _judge(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in pieces(batch["text"]):
                own, texts = counts(text), text.end - text.first
                chance = np.ones(texts)
                if model:
                    score = np.zeros(texts)
                    for row, bucket in _features(text):
                        score += np.bincount(row, model.weights[bucket], minlength=texts) / np.maximum(np.bincount(row, minlength=texts), 1)
                    chance = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -30, 30)))
                failed = (own[:, 0] < LEAST_WORDS) | (100 * own[:, 4] > MOST_REPEATED_PERCENT * own[:, 0])
                columns = [*own.T, failed, ~failed & (chance >= LEAST_CHANCE), chance]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][text.first : text.end], *[pa.array(np.ascontiguousarray(c)) for c in columns]], ["doc_id", *COUNTS, "base_failed", "kept", "good_chance"])

    return run


def judge(documents: DataFrame, model: Model | None) -> DataFrame:
    """Counts, base_failed, kept and good_chance of every text."""
    columns = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_judge(model), f"{columns}, base_failed boolean, kept boolean, good_chance double")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document; labels of fold 0 are left out to measure the classifier."""
    documents = table(spark, data_dir, "documents")
    return judge(documents, train(documents, table(spark, data_dir, "labels").where(fold("doc_id") != 0)))
