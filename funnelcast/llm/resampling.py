"""Choose documents that resemble a target text, by importance resampling.

Words and word pairs are hashed into a fixed number of features.  Two
generative models count them: one over target documents, one over everything.
A document's weight is the ratio of its likelihoods under the two, and a
sample without replacement in proportion to the weights is the top k of the
log weights plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.words import Words, row_of, sequence_hashes, slices, window_starts

FEATURES = 1 << 15
PRIOR = 1000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Feature and row of every word and word pair, and the number of rows."""
    words = Words(texts, lower=True)
    single, row = words.hashes(), row_of(words.bounds)
    inside = window_starts(words.bounds, 2)
    both = np.concatenate([single, sequence_hashes(single, 2)[inside]])
    return (both % np.uint64(FEATURES)).astype(np.int64), np.concatenate([row, row[: len(inside)][inside]]), len(words.bounds) - 1


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each feature occurs in all the texts; each task sends one row per feature at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in slices(batches, text):
            total += np.bincount(_features(batch.column(0))[0], minlength=FEATURES)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], names=["feature", "n"])

    out = np.zeros(FEATURES)
    for r in docs.select(docs[text]).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        out[r["feature"]] = r["n"]
    return out


def log_ratio(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log ratio of the two models for each feature.

    The target's counts are smoothed by ``PRIOR`` draws from everything, so
    features that a small target can't tell anything about have a ratio near one.
    """
    overall = (everything + 1) / (everything.sum() + FEATURES)
    return np.log((target + PRIOR * overall) / (target.sum() + PRIOR)) - np.log(overall)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def nth_largest(values: DataFrame, column: str, n: int, bins: int = 1024) -> float:
    """The exact ``n``-th largest value, found by counting in ever narrower bins.

    Each pass sends one row per bin to the driver.  ``n`` must lie between 1
    and the number of rows; the column holds no null.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        rows = values.where(F.col(column).between(low, high)).groupBy(step.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for r in sorted(rows.collect(), key=lambda r: -r["low"]):
            if n <= r["n"]:
                low, high = r["low"], r["high"]
                break
            n -= r["n"]
    return high


def weigh(docs: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """Add ``log_weight`` to each row: the mean log ratio over its words and word pairs.

    The mean makes long and short documents comparable.  Null texts and texts
    without words get 0, as nothing is known about them.  The model of
    everything counts all rows of ``docs``.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio(feature_counts(target, text), feature_counts(docs, text)))
    kept = [c for c in docs.columns if c != "log_weight"]
    carried = [c for c in kept if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            feature, row, n = _features(batch.column(len(carried)))
            mean = np.bincount(row, ratio.value[feature], n) / np.maximum(np.bincount(row, minlength=n), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(mean, pa.float64())], names=[*carried, "log_weight"])

    rows = docs.select(*[docs[c] for c in carried], docs[text])
    return rows.mapInArrow(run, ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried), "log_weight double"]))


def resample(weighted: DataFrame, keep: float, sharpness: float = 1.0, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``priority`` and ``kept``: a sample of the share ``keep`` of all rows, drawn in proportion to their weights.

    ``sharpness`` multiplies log weights: at 0 every row is as likely, and the
    larger it is, the less chance decides.  Rows whose priorities tie with the
    last one kept are kept too.  ``weighted`` is read several times; store it first.
    """
    ranked = weighted.withColumn("priority", F.col("log_weight") * sharpness + gumbel(F.col(key), seed))
    k = round(ranked.count() * keep)
    if not k:
        return ranked.withColumn("kept", F.lit(False))
    return ranked.withColumn("kept", F.col("priority") >= nth_largest(ranked, "priority", k))
