"""Exact search for the vectors with the largest inner products, by bounds on what is left of them.

Vectors lie in blocks, dimension after dimension.  A search adds up a few
dimensions of a whole block at a time.  What the remaining dimensions can still
add is at most the product of the lengths of both remainders; vectors that
cannot reach a query's best scores any more leave the block before the next
dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_embeddings

#: Vectors of a block, queries of a block, and dimensions added in one step.
VECTORS, QUERIES, DIMENSIONS = 8192, 512, 16
#: Largest sum that 64-bit floating point numbers hold exactly.
EXACT = 2.0**53

Batches = Iterator[pa.RecordBatch]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``k`` best vectors of a block, by score and then id: (place of the query, ids, scores).

    Both arrays hold whole numbers and have one row for each dimension.  A
    vector with a query's own id is not among its results.
    """
    if not (np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * len(queries) < EXACT):
        queries, vectors = queries.astype(object), vectors.astype(object)  # whole numbers of any size
    cuts = range(0, len(vectors), DIMENSIONS)
    rest = lambda x: np.array([np.sqrt((x[c + DIMENSIONS :].astype(float) ** 2).sum(axis=0)) for c in cuts])
    left_queries, left_vectors = rest(queries), rest(vectors)
    for i, own in enumerate(query_ids):
        alive = np.flatnonzero(ids != own)
        score = np.zeros(len(alive), vectors.dtype)
        for step, c in enumerate(cuts):
            score = score + queries[c : c + DIMENSIONS, i] @ vectors[c : c + DIMENSIONS, alive]
            if len(alive) > k and step < len(cuts) - 1:
                slack = left_queries[step, i] * left_vectors[step, alive] * (1 + 1e-9) + 1
                known = score.astype(float)
                least = np.partition(known - slack, len(alive) - k)[len(alive) - k]
                stay = known + slack >= least
                alive, score = alive[stay], score[stay]
        order = np.lexsort((ids[alive], -score))[:k]
        yield i, ids[alive[order]], score[order]


def _pack(size: int) -> Callable[[Batches], Batches]:
    """Blocks of up to ``size`` vectors of the same width, dimension by dimension, without repeated rows."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for start in range(0, len(rows), size):
                    part = batch.take(pa.array(rows[start : start + size]))
                    ids = part.column("id").to_numpy()
                    numbers = np.floor(256 * part.column("vector").flatten().to_numpy()).reshape(len(ids), width)
                    if len(np.unique(ids)) < len(ids):
                        once = np.unique(np.column_stack([ids.astype(np.float64), numbers]), axis=0, return_index=True)[1]
                        ids, numbers = ids[once], numbers[once]
                    if np.abs(numbers).max(initial=0) < 1 << 15:
                        numbers = numbers.astype(np.int16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(width)], pa.int32()), pa.array([ids.tobytes()]), pa.array([numbers.T.tobytes()])], ["width", "ids", "numbers"]
                    )

    return run


def _unpack(ids: bytes, numbers: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    short = len(numbers) == 2 * width * len(names)
    return names, np.frombuffer(numbers, np.int16 if short else np.float64).reshape(width, len(names)).astype(np.float64)


def _search(k: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids, vectors = _unpack(row["ids"], row["numbers"], row["width"])
                query_ids, queries = _unpack(row["query_ids"], row["query_numbers"], row["width"])
                found = [(np.full(len(x), query_ids[i]), x, s) for i, x, s in best_of_block(queries, query_ids, vectors, ids, k)]
                if found:
                    query, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(near), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` (long) and ``vector``.  A component ``x`` counts as
    floor(256 * x), so scores are whole numbers; ties go to the smaller id.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  A query is compared with vectors of its own
    width and never with rows of its own id.  Repeated rows count once.
    Scores must fit into 64 bits.

    Vector blocks are dealt over as many slots as the session has shuffle
    partitions, and every slot gets all query blocks.  Of each meeting of two
    blocks only the best results go on.
    """

    def sound(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd)

    packed = "width int, ids binary, numbers binary"
    blocks = sound(vectors).mapInArrow(_pack(VECTORS), packed)
    asked = sound(queries).mapInArrow(_pack(QUERIES), packed).withColumnsRenamed({"ids": "query_ids", "numbers": "query_numbers"})
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = blocks.withColumn("slot", F.pmod(F.hash("ids"), F.lit(slots))).join(
        asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))), ["width", "slot"]
    )
    found = met.mapInArrow(_search(k), "query_id long, id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose ``vec_id`` is divisible by 50, among all."""
    vectors = read_embeddings(spark, folder).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
