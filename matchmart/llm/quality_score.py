"""Calibrated quality classifier on document statistics.

Random Fourier features turn the Gaussian kernel over a few text statistics
into plain dot products, so the ridge fit only needs sums over the labelled
rows: every task adds up the normal equations of its rows, Spark sums those,
and the driver solves one small system whatever the number of rows.  Isotonic
regression then turns the raw scores into probabilities, again from sums per
score bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 200
# Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 3.0
RIDGE = 1e-3
SEED = 7
# Tasks that sum normal equations; each sends one (FEATURES + 1)-square matrix.
FIT_TASKS = 16
# Raw scores are pooled in buckets of this width for the calibration.
BUCKET = 0.005
# Standard deviations beyond which a statistic counts no further.
CLIP = 6.0


def statistics(stats: Column) -> Column:
    """The numbers a text is judged by, from the struct of ``text_stats``."""
    words = F.greatest(stats.n_words, F.lit(1))
    chars = F.greatest(stats.word_chars, F.lit(1))
    lines = F.greatest(stats.n_lines, F.lit(1))
    return F.array(
        F.log1p(stats.n_words),
        stats.word_chars / words,
        stats.n_symbols / words,
        stats.n_marks / words,
        stats.n_repeat_words / words,
        stats.n_distinct / words,
        stats.n_dup_lines / lines,
        F.log1p(stats.n_words / lines),
        stats.n_upper / chars,
        stats.n_digits / chars,
    )


@dataclass(frozen=True)
class Model:
    """A fitted classifier; ``score`` needs nothing else."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, one row each, and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / WIDTH, (len(self.mean), FEATURES))
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.scale, -CLIP, CLIP)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(rows), self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest rising sequence to ``values``: neighbours out of order pool."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([block[0] for block in blocks], [block[2] for block in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def fit(labelled: DataFrame, statistics: str, label: str) -> Model | None:
    """Fit on the rows' array column ``statistics`` and 0/1 column ``label``.

    Rows with a NULL in either are skipped; None if no row is left.
    """
    rows = labelled.select(F.col(statistics).alias("x"), F.col(label).cast("double").alias("y")).dropna()
    size = len(rows.first().x) if rows.head(1) else 0
    if not size:
        return None
    moments = rows.agg(
        *[F.avg(F.col("x")[i]).alias(f"mean{i}") for i in range(size)],
        *[F.stddev_pop(F.col("x")[i]).alias(f"scale{i}") for i in range(size)],
    ).first()
    mean = np.array(moments[:size], float)
    scale = np.maximum(np.array(moments[size:], float), 1e-6)
    start = Model(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                waves = start.features(_matrix(batch["x"]))
                total += waves.T @ np.column_stack([waves, batch["y"].to_numpy()])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "value"])

    equations = (
        rows.repartition(FIT_TASKS)
        .mapInArrow(sums, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .orderBy("place")
    )
    total = np.array([row.value for row in equations.collect()]).reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * total[-1, -2] * np.eye(FEATURES + 1)
    fitted = Model(mean, scale, np.linalg.solve(total[:, :-1] + ridge, total[:, -1]), start.raw, start.probability)

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(fitted.raw_scores(_matrix(x)))

    pooled = (
        rows.select("y", F.round(raw("x") / BUCKET).alias("bucket"))
        .groupBy("bucket")
        .agg(F.avg("y").alias("y"), F.count("*").alias("n"))
        .orderBy("bucket")
        .collect()
    )
    rising = isotonic(np.array([row.y for row in pooled]), np.array([row.n for row in pooled], float))
    return Model(mean, scale, fitted.weights, np.array([row.bucket * BUCKET for row in pooled]), rising)


def score(statistics: Column, model: Model | None) -> Column:
    """Probability of label 1, from 0 to 1; without a model 0.5 throughout."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def column(x: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_matrix(x)) if len(x) else [], pa.float64())

    return column(statistics)
