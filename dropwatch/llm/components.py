"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stage_table


def _hook_up(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("low", "high"))
    lowest = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (
        both.join(lowest, F.col("high") == F.col("node"))
        .where("low > high")
        .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
        .distinct()
    )


def _hook_down(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    tied = links.join(lowest, F.col("high") == F.col("node")).select("low", "least")
    return (
        tied.where("low > least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(lowest.select(F.col("node").alias("high"), F.col("least").alias("low")))
        .distinct()
    )


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, the ends of undirected links; links of a
    node with itself and repeated links do no harm.  Returns ``node`` and
    ``component`` for all nodes but the smallest of each component.  The links
    are rewired towards the smallest nodes until nothing changes, which takes a
    number of steps that grows with the logarithm of the longest chain.  Every
    step is written to the checkpoint folder, so a lost executor repeats one
    step at most.
    """
    a, b = links.columns
    links = stage_table(
        spark,
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    mark = F.struct(F.count("*"), F.sum(F.hash("high", "low").cast("long")), F.sum(F.xxhash64("high", "low") % 1000003))
    before = links.agg(mark).first()
    while True:
        links = stage_table(spark, _hook_down(_hook_up(links)), "links")
        after = links.agg(mark).first()
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
