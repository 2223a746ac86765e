"""Whitening of embeddings by their exact covariance.

Entries become whole numbers, and every distinct vector counts once.  The
covariance of two dimensions follows from variances alone, by polarisation:

    2 cov(a, b) = var(a + b) - var(a) - var(b)

So tasks only add up squares, one total per dimension and per pair of
dimensions, of values centred on the rounded mean.  Whole numbers add up
exactly in any order; the rounding of the mean is taken out at the end, also
exactly.  Only these totals reach the driver, and their number depends on the
dimensions, not on the rows.

Odd rows: ``grid`` gives NULL for a vector that is NULL or holds NULL or
non-finite entries, and such rows are left out of the fit and stay NULL.  A
vector shorter than the longest one counts as if zeros followed.  A direction
in which the vectors do not differ cannot be scaled: its value is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from matchmart.llm.tables import stored

# Steps per unit of an embedding's entry.
STEPS = 256
# Squares of values below this size, summed over a batch, stay exact in 64 bits.
SMALL = 1 << 22
ROWS = 1 << 14


@F.arrow_udf(BinaryType())
def grid(vector: pa.Array) -> pa.Array:
    """A vector's entries as whole steps, packed into bytes that are equal for equal vectors.

    The first byte is a digit, the width of a packed number.
    """
    there = vector.drop_null()
    entries = there.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    finite = np.isfinite(entries)
    # A step beyond 64 bits takes the nearest number that fits.
    steps = np.clip(np.floor(np.where(finite, entries, 0) * STEPS), -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    lengths = there.value_lengths().to_numpy(zero_copy_only=False)
    packed = []
    for stop, length in zip(np.cumsum(lengths), lengths):
        row = steps[stop - length : stop]
        reach = max(int(row.max()), -1 - int(row.min())) if length else 0
        width = 2 if reach < 1 << 15 else 4 if reach < 1 << 31 else 8
        packed.append(b"%d" % width + row.astype(f"<i{width}").tobytes() if finite[stop - length : stop].all() else None)
    rows = iter(packed)
    return pa.array([next(rows) if valid else None for valid in vector.is_valid().to_pylist()], pa.binary())


def _matrices(packed: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The vectors as rows of whole numbers, some rows at a time."""
    for start in range(0, len(packed), ROWS):
        rows = packed[start : start + ROWS].to_pylist()
        out = np.zeros((len(rows), size), np.int64)
        for row, data in zip(out, rows):
            steps = np.frombuffer(data, f"<i{chr(data[0])}", offset=1)
            row[: len(steps)] = steps
        yield out


def _exact(totals: np.ndarray) -> pa.RecordBatch:
    """Totals that are not zero, by place."""
    used = np.flatnonzero(totals)
    numbers = pa.array([Decimal(int(totals[i])) for i in used], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(used), numbers], names=["place", "total"])


def _add_up(fit: DataFrame, size: int, places: int, part) -> list[int]:
    """``part(matrix)`` summed over all vectors without rounding."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(places, object)
        for batch in batches:
            for matrix in _matrices(batch.column(0), size):
                totals += part(matrix).astype(object)
        yield _exact(totals)

    totals = [0] * places
    for row in fit.mapInArrow(task, "place bigint, total decimal(38,0)").groupBy("place").agg(F.sum("total")).collect():
        totals[row[0]] = int(row[1])
    return totals


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: sums and rounded means per dimension, and per component
    its share of the variance and its axis, scaled so that values have variance 1."""

    n: int
    sums: list[int]
    means: np.ndarray
    explained: np.ndarray
    axes: np.ndarray


def _squares(matrix: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Summed squares of each centred dimension, then of each sum of two."""
    centred = matrix - means
    if len(matrix) and max(centred.max(), -centred.min()) >= SMALL:
        centred = matrix.astype(object) - means.astype(object)
    sums = [(centred**2).sum(0)]
    for i in range(centred.shape[1] - 1):
        sums.append(((centred[:, i, None] + centred[:, i + 1 :]) ** 2).sum(0))
    return np.concatenate(sums)


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame]:
    """The whitening by the distinct vectors of one ``grid`` column, and those vectors."""
    distinct = stored(vectors.toDF("steps").where("steps is not null").distinct(), "distinct-vectors")
    width = F.substring("steps", 1, 1).cast("string").cast("int")
    n, size = distinct.agg(F.count("*"), F.max((F.length("steps") - 1) / width).cast("int")).first()
    size = size or 0
    if not size:
        return Whitening(n, [], np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0))), distinct
    sums = _add_up(distinct, size, size, lambda matrix: matrix.astype(object).sum(0))
    means = np.array([(2 * total + n) // (2 * n) for total in sums], np.int64)
    rest = [total - n * int(mean) for total, mean in zip(sums, means)]
    squares = _add_up(distinct, size, size * (size + 1) // 2, lambda matrix: _squares(matrix, means))
    # Exact n**2 times the variance of each dimension and of each sum of two.
    own = [n * square - r * r for square, r in zip(squares, rest)]
    covariance = np.diag([value / (n * n) for value in own])
    place = size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n * n)
            place += 1
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    spread = np.trace(covariance)
    # Rounding leaves directions without any spread slightly off zero.
    flat = values <= spread * size * np.finfo(float).eps
    scaled = axes / np.sqrt(np.where(flat, np.nan, values))
    explained = np.where(flat, 0.0, values) / (spread or 1.0)
    return Whitening(n, sums, means, explained, scaled), distinct


def whiten(steps: Column, model: Whitening) -> Column:
    """A ``grid`` column's ``whitened`` values, largest component first.

    ``squares`` and ``products``, of the centred vector with itself and with the
    rounding of the mean, are exact and make up ``deviation``.
    """
    size = len(model.sums)
    rest = np.array([total - model.n * int(mean) for total, mean in zip(model.sums, model.means)], np.int64)

    @F.arrow_udf("struct<whitened: array<double>, squares: decimal(38,0), products: decimal(38,0)>")
    def column(packed: pa.Array) -> pa.Array:
        there = packed.is_valid().to_numpy(zero_copy_only=False)
        whitened, squares, products = ([None] * len(packed) for _ in range(3))
        at = iter(np.flatnonzero(there))
        for matrix in _matrices(packed.drop_null(), size):
            centred = matrix - model.means
            values = (centred - rest / max(model.n, 1)) @ model.axes
            if size and max(centred.max(), -centred.min()) >= SMALL:
                centred = matrix.astype(object) - model.means.astype(object)
            for place, value, square, product in zip(at, values, (centred**2).sum(1), (centred.astype(object) * rest).sum(1)):
                whitened[place] = [None if np.isnan(v) else v for v in value]
                squares[place], products[place] = Decimal(int(square)), Decimal(int(product))
        exact = pa.decimal128(38, 0)
        return pa.StructArray.from_arrays(
            [pa.array(whitened, pa.list_(pa.float64())), pa.array(squares, exact), pa.array(products, exact)],
            names=["whitened", "squares", "products"],
        )

    return column(steps)


def deviation(found: Column, model: Whitening) -> Column:
    """Squared distance of a vector from the mean times ``n`` squared, exactly, from what ``whiten`` found.

    NULL where 64 bits do not hold it.
    """
    rest = sum((total - model.n * int(mean)) ** 2 for total, mean in zip(model.sums, model.means))
    n, rest = (F.lit(Decimal(number)).cast("decimal(38,0)") for number in (model.n, rest))
    return (n * (n * found.squares - 2 * found.products) + rest).try_cast("long")


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most.

    NULL if no direction has any spread.
    """
    found = distinct.select(whiten(F.col("steps"), model).whitened.alias("values"))
    used = np.flatnonzero(model.explained)
    errors = [
        F.abs(F.covar_pop(F.get("values", F.lit(int(i))), F.get("values", F.lit(int(j)))) - float(i == j))
        for i in used
        for j in used
        if i <= j
    ]
    return max(found.agg(*errors).first()) if errors else None
