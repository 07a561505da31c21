"""Readers of the corpus tables, and the tuning all operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

#: A word: characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text that one vectorized step works on; larger single texts go alone.
STEP_BYTES = 1 << 21


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pages"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "embeddings"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def new_name(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that ``df`` has no column of yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``size`` bytes of text each.

    Every row is passed on whole; the cut only bounds the working memory of
    numpy code, whose temporary arrays are several times the text.
    """
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
