"""Whitening of embeddings: their leading components, each with mean 0 and variance 1.

A component ``x`` of a vector counts as the whole number floor(256 * x).  Mean
and covariance are taken over the distinct vectors, so repeated ones do not pull
the components towards themselves.  Each task sums up its vectors; the sums of all
tasks meet in some groups first, and the driver adds up one matrix of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stage_table
from .spectrum import leading
from .tables import new_name, read_embeddings

#: Larger numbers count as this one, so that sums of them stay exact.
LARGEST = 1 << 31
#: Groups in which the sums of tasks meet first.
MEETINGS = 64
#: Components whose variance is below this share of the first one's have none.
LEAST_SHARE = 1e-12

Batches = Iterator[pa.RecordBatch]


@dataclass
class Whitening:
    """Sums over ``n`` distinct vectors, and their leading components."""

    n: int
    sums: np.ndarray
    #: Variances, falling, and unit vectors (one a row) of the components.
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    #: Largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float

    def whiten(self, numbers: np.ndarray) -> np.ndarray:
        """The whitened components of vectors (one a row)."""
        return (numbers - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, numbers: np.ndarray) -> np.ma.MaskedArray:
        """Sum over the dimensions of ``(n * x - sum)**2``, exact; masked where it exceeds 64 bits."""
        about = ((self.n * numbers.astype(float) - self.sums) ** 2).sum(axis=1)
        large = about > 9e18
        exact = np.where(large[:, None], 0, numbers) * self.n - np.where(large[:, None], 0, self.sums)
        return np.ma.MaskedArray((exact**2).sum(axis=1), large)


def _sound(vector: str) -> F.Column:
    numbers = F.col(vector).cast("array<double>")
    return F.col(vector).isNotNull() & ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _numbers(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The whole numbers of vectors, one a row; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    flat = np.clip(np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    inside = np.arange(width) < lengths[:, None]
    out[inside] = flat
    return out


def _pack(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = np.unique(_numbers(batch.column("vector"), width), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["numbers"])

    return run


def _unpack(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("numbers").to_pylist()), np.int64).reshape(-1, width)


def _task_sums(width: int, of: Callable[[np.ndarray], np.ndarray], dtype) -> Callable[[Batches], Batches]:
    """One row for each task: the number of its vectors and the sum of ``of`` over them."""

    def run(batches: Batches) -> Batches:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = of(_unpack(batch, width))
                n, total = n + batch.num_rows, part if total is None else total + part
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.astype(dtype).tobytes()])], ["n", "total"])

    return run


def _add_up(dtype) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), dtype) for x in rows["total"])
        return pa.table({"n": [sum(rows["n"].to_pylist())], "total": [total.tobytes()]})

    return run


def _total(points: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], dtype) -> tuple[int, np.ndarray]:
    """The number of points and the sum of ``of`` over all of them."""
    schema = "n long, total binary"
    met = (
        points.mapInArrow(_task_sums(width, of, dtype), schema)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(MEETINGS)).alias("meeting"))
        .applyInArrow(_add_up(dtype), schema)
        .toArrow()
    )
    total = sum((np.frombuffer(x.as_buffer(), dtype) for x in met["total"]), np.zeros(0, dtype) if not len(met) else 0)
    return sum(met["n"].to_pylist()), total


def fit(vectors: DataFrame, k: int = 4, vector_column: str = "embedding") -> Whitening | None:
    """Find up to ``k`` leading components of the distinct vectors; None when there is no vector.

    Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors count as if they ended in zeros.  Directions without
    variance are no components, so there may be fewer than ``k``, or none.
    """
    sound = vectors.where(_sound(vector_column)).select(F.col(vector_column).alias("vector"))
    width = sound.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    points = stage_table(vectors.sparkSession, sound.mapInArrow(_pack(width), "numbers binary").distinct(), "points") if width else None
    if not width:
        return Whitening(1, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    n, sums = _total(points, width, lambda x: x.sum(axis=0), np.int64)
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _total(points, width, products, np.float64)[1].reshape(width, width) / n
    covariance = (covariance + covariance.T) / 2
    values, components = leading(covariance, k)
    real = values > LEAST_SHARE * max(values[0], 0)
    values, components = values[real], components[real]
    scaled = components / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, values, components, float(np.trace(covariance)), float(error))


def _whitened(model, names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        fitted = model.value
        for batch in batches:
            numbers = _numbers(batch.column(names[0]), len(fitted.sums))
            white = fitted.whiten(numbers)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            deviations = fitted.deviations(numbers)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())), pa.array(deviations.data, pa.int64(), mask=np.ma.getmaskarray(deviations))], names
            )

    return run


def whiten(vectors: DataFrame, model: Whitening | None, vector_column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number for each component) and ``deviation`` (squared distance from the mean, times ``n**2``).

    New columns get a free name, in that order.  Rows whose vector is null or
    holds a null or non-finite component are left out.  ``deviation`` is exact, and
    null where it exceeds 64 bits.
    """
    names = [new_name(vectors, x) for x in ("whitened", "deviation")]
    first = [vector_column, *(c for c in vectors.columns if c != vector_column)]
    kept = vectors.where(_sound(vector_column)).select(first)
    schema = kept.withColumns({names[0]: F.array(F.lit(0.0)), names[1]: F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).select(*vectors.columns, *names)
    return kept.mapInArrow(_whitened(vectors.sparkSession.sparkContext.broadcast(model), schema.names), schema).select(*vectors.columns, *names)


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding, a row for each, with how far the fit can be trusted."""
    vectors = read_embeddings(spark, folder).select("vec_id", "embedding")
    model = fit(vectors)
    shares = [] if model is None else [float(v / model.total_variance) for v in model.variances]
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n if model else None).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
            F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
        )
    )
