"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X.  Each step multiplies X by the newest
right vectors, which gives left vectors with one entry a row, and then multiplies these by
the transpose of X.  Both sides are orthogonalised against all earlier vectors.  In the two
bases X is a small banded matrix, whose singular values and vectors give the components and
their deviations.

The left vectors have as many entries as there are rows, so they are not kept: each is X
times a short vector, and a pass over the stored rows makes them anew.  A lost executor
costs no more than its share of the current pass.  A step takes as many vectors at once as
components are wanted, since a single one would find equal deviations only once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.tables import StoredTables
from eventrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 4
# Entries are whole numbers of 1/256, so that counts and sums over them are exact.
STEPS_PER_UNIT = 256
# Scaled entries stay below this in size; sums over a partition then fit 64 bits.
LARGEST = 1 << 31
# Variances below this share of the largest are rounding errors of a constant direction.
LEAST_VARIANCE = 1e-14
# A part of this share of the largest deviation outside the right vectors is a rounding error.
ROUNDING = 1e-13
# A component is settled once this share of the largest deviation is left outside the bases.
SETTLED = 1e-14


@dataclass
class Whitening:
    """``components`` has a unit vector per column, of falling ``variances``, over ``n`` distinct vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def whole_steps(column: str) -> Column:
    """The vector in whole steps of 1/256, rounded down; null if an entry is null, not finite or beyond 2^23."""
    scaled = F.transform(F.col(column), lambda c: F.floor(F.lit(float(STEPS_PER_UNIT)) * c.cast("double")))
    sound = F.forall(F.col(column), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST / STEPS_PER_UNIT))
    return F.when(sound & (F.size(column) > 0), scaled)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _sum_over_rows(rows: DataFrame, product: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``product`` over all blocks of rows, added up by Spark; its size doesn't depend on the rows."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + product(matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    parts = rows.select("steps").mapInArrow(part, f"cell long, value {'long' if kind != 'double' else kind}")
    summed = parts.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("cell")
    return [row["value"] for row in summed.collect()]


def _orthonormal(block: np.ndarray, basis: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis of what ``block`` has outside ``basis``, and the block in terms of it."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, right = np.linalg.svd(block, full_matrices=False)
    kept = sizes > least
    left = left[:, kept]
    left -= basis @ (basis.T @ left)
    return left / np.linalg.norm(left, axis=0), sizes[kept, None] * right[kept]


def bidiagonalise(rows: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of the centred ``rows`` and their right vectors.

    In the terms of the recurrence, X V = U B.  ``lefts`` holds the short vectors C with
    U = X C, and ``back`` the products of the transpose of X with U.
    """
    size = len(mean)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(wanted, size))))[0]
    rights, lefts, back, band = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((0, 0))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    while block.shape[1]:
        width = block.shape[1]
        above = back.T @ block  # U'X times the new right vectors
        short = np.hstack([block - lefts @ above, lefts])

        def products(x: np.ndarray, short: np.ndarray = short, width: int = width) -> np.ndarray:
            centred = x - mean
            images = centred @ short  # the new left vectors, then the earlier ones
            new = images[:, :width]
            return np.concatenate([(images.T @ new).ravel(), (centred.T @ new).ravel()])

        gram, turned = np.split(np.array(_sum_over_rows(rows, products)), [short.shape[1] * width])
        gram, turned = gram.reshape(-1, width), turned.reshape(size, width)
        # What rounding left of the earlier left vectors in the new ones is taken out once more.
        rest = gram[width:]
        squares, turn = np.linalg.eigh(gram[:width] - rest.T @ rest)
        largest = max(np.sqrt(max(squares[-1], 0.0)), values[0] if len(values) else 0.0)
        kept = squares > LEAST_VARIANCE * largest**2
        root, turn = np.sqrt(squares[kept]), turn[:, kept]
        lefts = np.hstack([lefts, (short[:, :width] - lefts @ rest) @ turn / root])
        back = np.hstack([back, (turned - back @ rest) @ turn / root])
        band = np.vstack([np.hstack([band, above + rest]), np.hstack([np.zeros((len(root), band.shape[1])), root[:, None] * turn.T])])
        rights = np.hstack([rights, block])

        if len(band):
            inner, values, outer = np.linalg.svd(band, full_matrices=False)
            vectors = rights @ outer.T
        if not len(root):
            break
        newest = back[:, -len(root):]
        block, step = _orthonormal(newest, rights, ROUNDING * largest)
        left_over = np.linalg.norm(step @ inner[-len(root):, :wanted], axis=0)
        if len(values) >= wanted and (left_over <= SETTLED * values[0]).all():
            break
    return values[:wanted], vectors[:, :wanted]


def fit_whitening(vectors: DataFrame, tables: StoredTables, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The distinct vectors (``steps``) and the whitening they give, or None without a direction to whiten.

    Every distinct vector counts once, however often it is repeated.  Vectors that are
    null or empty, or hold a null, a non-finite entry or one of 2^23 or more, don't count,
    nor do those of another length than most.  Components without variance are left out.
    """
    steps = vectors.select(whole_steps(column).cast("array<int>").alias("steps")).where("steps IS NOT NULL")
    stored = tables.store(steps.distinct(), "distinct_vectors")
    most = stored.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return stored, None
    rows, n = stored.where(F.size("steps") == most["size"]), most["count"]
    sums = [int(total) for total in _sum_over_rows(rows, lambda x: x.sum(axis=0, dtype=np.int64), "decimal(38,0)")]
    mean = np.array([total / n for total in sums])
    squares = _sum_over_rows(rows, lambda x: np.square(x - mean).sum(axis=0))
    deviations, found = bidiagonalise(rows, mean, components)
    kept = deviations**2 > LEAST_VARIANCE * max(deviations, default=0.0) ** 2
    found = found[:, kept] * np.sign(found[np.abs(found[:, kept]).argmax(axis=0), np.arange(kept.sum())]) if kept.any() else found[:, kept]
    fitted = Whitening(n, sums, found, deviations[kept] ** 2 / n, sum(squares) / n)
    return rows, fitted if kept.any() else None


def whitened(steps: np.ndarray, fitted: Whitening) -> np.ndarray:
    """The vectors' places along the components, in standard deviations."""
    mean = np.array([total / fitted.n for total in fitted.sums])
    return (steps - mean) @ fitted.components / np.sqrt(fitted.variances)


def squared_deviations(steps: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Squared distances from the mean, times the squared number of vectors, exact; null beyond 64 bits."""
    largest = fitted.n * int(np.abs(steps.astype(np.int64)).max(initial=0)) + max(map(abs, fitted.sums))
    fits = largest**2 * steps.shape[1] < 1 << 63
    away = steps.astype(np.int64 if fits else object) * fitted.n - np.array(fitted.sums, np.int64 if fits else object)
    return [int(total) if total < 1 << 63 else None for total in (away * away).sum(axis=1)]


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """The rows of sound vectors with the new columns ``whitened`` and ``deviation``, which replace any of these names."""
    kind = "struct<whitened: array<double>, deviation: bigint>"

    @F.arrow_udf(kind)
    def place(steps: pa.Array) -> pa.Array:
        x = matrix(steps) if len(steps) else np.zeros((0, len(fitted.sums)), np.int32)
        flat = whitened(x, fitted)
        places = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())
        return pa.StructArray.from_arrays([places, pa.array(squared_deviations(x, fitted), pa.int64())], ["whitened", "deviation"])

    steps = whole_steps(column).cast("array<int>")
    sound = vectors.where(F.size(steps) == len(fitted.sums))
    placed = sound.select(F.struct("*").alias("row"), place(steps).alias("place"))
    others = [F.col("row")[name].alias(name) for name in vectors.columns if name not in ("whitened", "deviation")]
    return placed.select(*others, "place.whitened", "place.deviation")


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""

    def squares(x: np.ndarray) -> np.ndarray:
        places = whitened(x, fitted)
        return np.concatenate([places.sum(axis=0), (places.T @ places).ravel()])

    size = len(fitted.variances)
    mean, products = np.split(np.array(_sum_over_rows(rows, squares)) / fitted.n, [size])
    return float(np.abs(products.reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sound row of ``embeddings`` along each component; no rows where all vectors are the same."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    rows, fitted = fit_whitening(vectors, StoredTables(spark, "whitening"))
    if fitted is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained])
    placed = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(rows, fitted)).alias("identity_error"),
    )
