"""Whitened embeddings, from exact sums of products.

Each entry of a vector becomes a whole number. Workers shift the numbers of a batch so that
none is negative, and pack every binary digit of a dimension, over all rows, into machine
words. The bits that two such planes have in common, counted and weighed by the planes'
powers of two, add up to the exact sum of the dimensions' products. The covariance is centred
in whole numbers as well; only its eigenvectors are floating-point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry becomes the whole number at or below so many times its value.
SCALE = 64
#: Whole numbers keep within this bound, so that sums of products fit 38 digits for 10^13 rows.
BOUND = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """Moments of the whole numbers, and their principal components by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float | None]
    identity_error: float | None


def is_usable(vector: Column, size: int) -> Column:
    """Whether the vector has ``size`` entries, none of them null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~bad, F.lit(False))


def vector_size(rows: DataFrame, vector: str) -> int:
    """Size of most vectors (of equally many: the larger), or 0 if all are null or empty."""
    sizes = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """One row of whole numbers per vector."""
    entries = np.stack(vectors.to_list()).astype(np.float64)
    return np.clip(np.floor(scale * entries), -BOUND, BOUND).astype(np.int64)


def products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, as Python integers."""
    least = numbers.min(axis=0)
    shifted = (numbers - least).astype(np.uint64)
    n, size = shifted.shape
    bits = max(int(shifted.max()).bit_length(), 1)
    padded = np.zeros((-n % 64 + n, size), np.uint64)
    padded[:n] = shifted
    planes = np.stack([np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, axis=0).T.copy().view(np.uint64)
                       for b in range(bits)])
    weights = np.array([1 << b for b in range(bits)], object if 2 * bits + n.bit_length() > 62 else np.int64)
    sums = []
    for column in range(size):
        common = [np.bitwise_count(planes & planes[b, column]).sum(axis=2, dtype=np.int64) for b in range(bits)]
        sums.append(weights @ np.tensordot(weights, np.array(common).astype(weights.dtype), 1))
    # Undo the shift: (y + l)(z + m) = yz + ym + lz + lm, summed over the rows.
    exact, least = np.array(sums).astype(object), least.astype(object)
    totals = numbers.sum(axis=0, dtype=object) - n * least
    return exact + np.outer(totals, least) + np.outer(least, totals) + n * np.outer(least, least)


def _moments(rows: DataFrame, vector: str, size: int, scale: int) -> np.ndarray:
    """Sums of products over all rows. A last column of ones gives the sums and the number of rows."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                numbers = whole_numbers(batch[vector], scale)
                part = products(np.column_stack([numbers, np.ones(len(numbers), np.int64)]))
                total = part if total is None else total + part
        if total is not None:
            a, b = np.triu_indices(size + 1)
            yield pd.DataFrame({"a": a, "b": b, "total": [Decimal(x) for x in total[a, b]]})

    parts = rows.select(vector).mapInPandas(add_up, "a int, b int, total decimal(38,0)")
    moments = np.zeros((size + 1, size + 1), object)
    # The driver gets one number for every two dimensions, whatever the number of rows.
    for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        moments[row.a, row.b] = moments[row.b, row.a] = int(row.total)
    return moments


def fit(rows: DataFrame, vector: str, size: int, scale: int = SCALE, most: int = 32) -> Whitening:
    """The ``most`` leading components of the vectors, which must all be usable.

    Components without variance have no whitened values.
    """
    moments = _moments(rows, vector, size, scale)
    n, sums = moments[size, size], moments[:size, size]
    if not n or not size:
        return Whitening(0, np.zeros(size), np.zeros((0, size)), np.zeros(0), [], None)
    covariance = ((n * moments[:size, :size] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:most], vectors.T[::-1][:most]
    total = np.trace(covariance)
    variances = np.where(variances > size * np.finfo(float).eps * variances[0], variances, 0.0)
    used = variances > 0
    scaled = vectors[used] / np.sqrt(variances[used])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max() if used.any() else None
    return Whitening(n, sums, vectors, variances, [float(v / total) if total else None for v in variances],
                     None if error is None else float(error))


def whitened(vector: Column, fitted: Whitening, scale: int = SCALE) -> Column:
    """Struct of a usable vector's ``deviation`` and its ``whitened`` values, one per component.

    The deviation is the exact sum of ``(n x - S)^2`` over the dimensions, for a whole number x,
    n rows and their sum S; null if it exceeds 64 bits.
    """
    n, mean = fitted.rows, np.array([float(s / fitted.rows) if fitted.rows else 0.0 for s in fitted.sums])
    low_sums = np.array([int(s) % (1 << 64) for s in fitted.sums], np.uint64).view(np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        axes = fitted.components.T / np.sqrt(fitted.variances)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        numbers = whole_numbers(vectors, scale)
        centred = numbers - mean
        values = centred @ np.where(np.isfinite(axes), axes, 0.0)
        # Whole-number arithmetic is exact up to multiples of 2^64, which the estimate rules out.
        distance = numbers * np.int64(n) - low_sums
        deviation = (distance * distance).sum(axis=1)
        fits = ((centred * n) ** 2).sum(axis=1) < 1.5 * 2.0 ** 63
        values = values.astype(object) if not np.isfinite(axes).all() else values
        values[:, ~np.isfinite(axes).all(axis=0)] = None
        return pd.DataFrame({"deviation": pd.Series(deviation, dtype="Int64").where(fits & (deviation >= 0)),
                             "whitened": list(values)})

    return project(vector)
