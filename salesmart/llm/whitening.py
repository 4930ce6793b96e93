"""Whitening of embeddings by their main components, found by contour integration.

An entry c of an embedding counts as the integer ``floor(64 c) + 1000000``.
Mean and covariance are taken over the distinct integer vectors, so copies
weigh nothing. Spark adds up the covariance, which is as small as a vector is
wide; its eigenvectors come from the FEAST method:

1. The inertia of the shifted covariance counts the eigenvalues above a bound,
   which cuts the upper end of the spectrum into short intervals.
2. A contour around each interval is integrated by Gauss quadrature: complex
   shifted solves project a random basis onto the interval's eigenvectors.
3. Rayleigh-Ritz takes the eigenpairs out of the projected basis, and steps 2
   and 3 repeat until the residuals vanish. The inertia counts prove that none is missing.

Dropped are null vectors, those with null or non-finite entries or entries
beyond ``LARGEST``, and those of another width than most. Rows with null or
repeated ids are whitened like any other. Components without any variance are
left out, so a table with one distinct vector gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialise

SCALE, SHIFT = 64, 1_000_000
LARGEST = 2.0**40
COMPONENTS = 16
NODES = 16
# Eigenvalues that one contour should hold, at most, where they can be told apart.
WITHIN = 8
ROUNDS = 40
# Rounds after which a basis that hasn't separated the interval from its neighbours is widened.
PATIENCE = 6


def integer_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the integer vector, of the usable rows."""
    c = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(c, lambda v: v.isNotNull() & (F.abs(v) <= LARGEST))  # false for NaN and infinity too
    x = F.transform(c, lambda v: F.floor(v * SCALE) + SHIFT)
    found = rows.select("vec_id", F.when(usable & (F.size(vector) > 0), x).alias("x")).filter("x IS NOT NULL")
    widths = found.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return found.filter(F.size("x") == widths["width"]) if widths else found


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def moments(vectors: DataFrame, center: Column, width: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``center`` (array of double, ``width`` entries) with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                y = _matrix(batch["y"], float)
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "line"])

    parts = vectors.select(center.alias("y")).mapInArrow(run, "row int, line array<double>")
    sums = parts.groupBy("row").agg(*(F.sum(F.col("line")[k]).alias(f"c{k}") for k in range(width)))
    return np.array([r[1:] for r in sorted(sums.collect())])  # width * width numbers


def count_above(matrix: np.ndarray, bound: float) -> int:
    """Eigenvalues of a symmetric matrix above ``bound``: the positive pivots of its shifted factorisation."""
    left = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * np.abs(matrix).max(initial=1e-300)
    above = 0
    while len(left):
        # The largest pivot, one entry or a block of two, keeps the factorisation stable.
        at = np.abs(np.diag(left)).argmax()
        far = np.unravel_index(np.abs(np.triu(left, 1)).argmax(), left.shape)
        block = [at] if abs(left[at, at]) >= 0.64 * abs(left[far]) else [int(k) for k in far]
        rest = [k for k in range(len(left)) if k not in block]
        pivot = left[np.ix_(block, block)]
        if np.abs(pivot).max() <= tiny:  # all that is left is zero: eigenvalues at the bound
            break
        if len(block) == 1:
            above += int(pivot[0, 0] > 0)
        else:  # a block with a large entry off its diagonal has one eigenvalue on each side
            above += 1
        side = left[np.ix_(rest, block)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(pivot, side.T)
    return above


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """``low, high, count`` from the top of the spectrum down, until ``wanted`` eigenvalues are held.

    The matrix has no negative eigenvalues. Only eigenvalues too close to part share an interval with over ``WITHIN``.
    """
    high = np.abs(matrix).sum(axis=0).max() * 1.01  # above every eigenvalue
    finest = high * 1e-9
    found, above = [], 0
    while above < wanted:
        low, empty = -finest, high
        count = count_above(matrix, low)
        while count - above > WITHIN and empty - low > finest:
            middle = (low + empty) / 2
            held = count_above(matrix, middle)
            if held > above:
                low, count = middle, held
            else:
                empty = middle
        found.append((low, high, count - above))
        high, above = low, count
    return found


def contour_pairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between ``low`` and ``high``.

    The contour damps eigenvectors by their distance. Where more of them lie close around the
    interval than the basis has room for, it doubles, until it holds them all.
    """
    size = len(matrix)
    width = min(size, count + max(4, count // 2))
    draw = np.random.default_rng(count)
    basis = draw.standard_normal((size, width))
    center, radius = (low + high) / 2, (high - low) / 2
    at, weight = np.polynomial.legendre.leggauss(NODES)
    points = np.exp(0.5j * np.pi * (1 - at))  # on the upper half of the circle; the lower half is its conjugate
    scale = np.abs(matrix).max()
    values, vectors = np.zeros(0), np.zeros((size, 0))
    best = np.inf
    for done in range(ROUNDS):
        if done and done % PATIENCE == 0 and basis.shape[1] < size:
            basis = np.hstack([basis, draw.standard_normal((size, min(basis.shape[1], size - basis.shape[1])))])
        projected = np.zeros_like(basis)
        for point, w in zip(points, weight, strict=True):
            solved = np.linalg.solve((center + radius * point) * np.eye(size) - matrix, basis)
            projected += 0.5 * w * radius * (point * solved).real
        span, _ = np.linalg.qr(projected)
        ritz, turn = np.linalg.eigh(span.T @ matrix @ span)
        basis = span @ turn
        inside = (ritz > low) & (ritz <= high)
        residual = np.abs(matrix @ basis[:, inside] - basis[:, inside] * ritz[inside]).max(initial=0)
        if inside.sum() == count:
            if residual < best:
                values, vectors = ritz[inside], basis[:, inside]
            if residual <= 1e-15 * scale or residual >= best / 2 and best < 1e-11 * scale:
                break
            best = min(best, residual)
    if len(values) != count:
        raise ArithmeticError(f"found {len(values)} of {count} eigenvalues between {low} and {high}")
    return values, vectors


def main_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; those of no variance are left out."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    found = [contour_pairs(matrix / scale, *part) for part in intervals(matrix / scale, min(wanted, len(matrix)))]
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([p for _, p in found], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > len(matrix) * 1e-14]
    return values[order] * scale, vectors[:, order]


WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double"


def whiten(rows: DataFrame, vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """A row per usable row and component, largest first.

    ``n``: distinct vectors; ``deviation``: exact squared distance from the mean, times ``n`` squared
    (null where it exceeds a long); ``whitened``: the score in standard deviations; ``explained``: the
    component's share of all variance; ``identity_error``: how far the scores' covariance over the
    distinct vectors is from the identity, at most.
    """
    spark = rows.sparkSession
    found = integer_vectors(rows, vector)
    distinct = materialise(found.select("x").distinct(), "distinct-vectors")
    first = distinct.first()
    width = len(first["x"]) if first else 0
    # Sums and the number of vectors: one row.
    n, *sums = distinct.agg(F.count("x"), *(F.sum(F.col("x")[k]) for k in range(width))).first()
    total = np.array(sums, np.int64)
    # n * x - S is exact, so the mean is taken off before anything is rounded.
    apart = F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: (x * n - s).cast("double") / n)
    values, vectors = np.zeros(0), np.zeros((width, 0))
    if n > 1:
        covariance = moments(distinct, apart, width) / n
        values, vectors = main_components((covariance + covariance.T) / 2, wanted)
        explained = values / np.trace(covariance)
    if not len(values):
        return spark.createDataFrame([], f"vec_id bigint, {WHITENED}, identity_error double")
    project = vectors / np.sqrt(values)

    def scores(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = x * n - total
        return far, (far / n) @ project

    def whitened_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(scores(_matrix(batch["x"], np.int64))[1].tolist(), pa.list_(pa.float64()))], ["w"])

    of_fit = distinct.mapInArrow(whitened_only, "w array<double>")
    error = float(np.abs(moments(of_fit, F.col("w"), len(values)) / n - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            far, white = scores(_matrix(batch["x"], np.int64))
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.where(fits, (far**2).sum(axis=1), 0), pa.int64(), mask=~fits)
            each = np.repeat(np.arange(len(far)), k)
            columns = [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(far)), pa.int32()), pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(far)))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", *(c.split()[0] for c in WHITENED.split(", "))])

    out = found.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, f"vec_id bigint, {WHITENED}")
    return out.withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """All usable ``embeddings`` on their 16 main components."""
    return whiten(spark.read.parquet(f"{table_dir}/embeddings.parquet"))
