"""Running maxima along an order, split into buckets so no group lands on one task.

Several jobs need, for every row, the largest value among the rows before it
in some order within a group: a log partition's clock (largest timestamp of
earlier offsets), a directory's previous arrival, the last successful post of
an endpoint.  A plain window partitioned by the group puts a whole group on
one task, and one directory or log partition can hold a large share of the
data.

Here the order is cut into buckets that grow with the order (offset ranges,
minutes).  The running maximum is taken inside each ``(group, bucket)`` and
combined with the maximum of all earlier buckets of the group, read from a
summary with one row per bucket.  The summary is small next to the data (one
row per group and bucket, combined on the map side before its shuffle) and
Spark broadcasts it when it is small enough; otherwise the join reuses the
partitioning of the bucketed window.  The input is read by both the window
and the summary, so callers stage an expensive input as a table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    bucket: Column,
    out: str,
    inclusive: bool = False,
    frame: str = "range",
    parts: int | None = None,
) -> DataFrame:
    """Add ``out``: max of ``value`` over earlier rows of the same ``by`` group.

    ``order`` sorts rows within a group; ``bucket`` must not decrease along
    it.  With ``frame="range"`` there must be one numeric order column and
    rows with an equal order value count as the same instant: they are all
    excluded (``inclusive=False``) or all included (``inclusive=True``).  With
    ``frame="rows"`` the order must be unique within a group.

    ``parts`` fixes over how many tasks the buckets are spread.  By default
    Spark merges small tasks, so that each sorts more rows in a larger input.
    """
    by = list(by)
    value_col = F.col(value) if isinstance(value, str) else value
    end = 0 if inclusive else -1
    spec = Window.partitionBy(*by, "_rm_bucket").orderBy(*order)
    if frame == "range":
        spec = spec.rangeBetween(Window.unboundedPreceding, end)
    else:
        spec = spec.rowsBetween(Window.unboundedPreceding, end)
    earlier = Window.partitionBy(*by).orderBy("_rm_bucket").rowsBetween(Window.unboundedPreceding, -1)

    with_bucket = df.withColumn("_rm_bucket", bucket).withColumn("_rm_value", value_col)
    summary = (
        with_bucket.groupBy(*by, "_rm_bucket")
        .agg(F.max("_rm_value").alias("_rm_bucket_max"))
        .withColumn("_rm_before", F.max("_rm_bucket_max").over(earlier))
        .select(*by, "_rm_bucket", "_rm_before")
    )
    spread = with_bucket.repartition(parts, *by, "_rm_bucket") if parts else with_bucket
    return (
        spread.withColumn("_rm_within", F.max("_rm_value").over(spec))
        .join(summary, [*by, "_rm_bucket"], "left")
        .withColumn(out, F.greatest("_rm_within", "_rm_before"))
        .drop("_rm_bucket", "_rm_value", "_rm_within", "_rm_before")
    )


def previous_value(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the group.

    ``order`` must be unique within a group and ``bucket`` must not decrease
    along it.  Inside a bucket this is ``lag``; the first row of a bucket
    takes the last value of the nearest earlier non-empty bucket, read from a
    summary with one row per bucket.
    """
    by = list(by)
    with_bucket = df.withColumn("_pv_bucket", bucket)
    inside = Window.partitionBy(*by, "_pv_bucket").orderBy(order)
    earlier = Window.partitionBy(*by).orderBy("_pv_bucket")
    summary = (
        with_bucket.groupBy(*by, "_pv_bucket")
        .agg(F.max_by(value, order).alias("_pv_last"))
        .withColumn("_pv_before", F.lag("_pv_last").over(earlier))
        .select(*by, "_pv_bucket", "_pv_before")
    )
    return (
        with_bucket.withColumn("_pv_rank", F.row_number().over(inside))
        .withColumn("_pv_within", F.lag(value).over(inside))
        .join(summary, [*by, "_pv_bucket"], "left")
        .withColumn(out, F.when(F.col("_pv_rank") == 1, F.col("_pv_before")).otherwise(F.col("_pv_within")))
        .drop("_pv_bucket", "_pv_rank", "_pv_within", "_pv_before")
    )
