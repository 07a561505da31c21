"""Remove lines that many sites share, such as notices and licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import stage_table
from .tables import WORD_PATTERN, new_name, read_documents

#: Sites from which on a line is boilerplate.
SITES = 5
#: Size of the sketches (2**10 registers, an error of about 3 %) and the band around ``SITES`` that is counted exactly.
REGISTERS, BAND = 10, 0.25


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text", sites: int = SITES) -> DataFrame:
    """Hashes (``line``) of the lines that stand on at least ``sites`` different sites, with ``n_sites``.

    They must stand in as many different texts, too: copies of a whole text
    count as one, so documents that were copied to many sites do not lose their
    lines.  Lines without a word and documents without a site do not count.
    Sites and texts are counted with HyperLogLog sketches, which merge while
    they are aggregated; lines with an estimate near the limit are counted
    exactly.
    """
    hashes = F.transform(_lines(F.col(text_column)), _hash)
    worded = F.filter(_lines(F.col(text_column)), lambda x: x.rlike(WORD_PATTERN))
    places = (
        docs.where(F.col(site_column).isNotNull() & F.col(text_column).isNotNull())
        .select(F.col(site_column).alias("site"), F.xxhash64(hashes).alias("copy"), F.explode(F.array_distinct(F.transform(worded, _hash))).alias("line"))
        .distinct()
    )
    spark = docs.sparkSession
    places = stage_table(spark, places, "line_places")
    often = places.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= sites).select("line")
    # Written before they are aggregated: a join that ends a stage may split a very common line over tasks,
    # and the aggregation of a table starts where its rows are.
    chosen = lambda lines: stage_table(spark, places.join(lines, "line"), "chosen_places").groupBy("line")
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(REGISTERS)))
    sketched = stage_table(
        spark,
        chosen(often)
        .agg(estimate("site").alias("n_sites"), estimate("copy").alias("n_texts"))
        .where(F.least("n_sites", "n_texts") >= sites * (1 - BAND)),
        "line_sites",
    )
    near = F.least("n_sites", "n_texts") <= sites * (1 + BAND)
    exact = chosen(sketched.where(near).select("line")).agg(F.count_distinct("site").alias("n_sites"), F.count_distinct("copy").alias("n_texts"))
    return sketched.where(~near).select("line", "n_sites").union(exact.where(F.least("n_sites", "n_texts") >= sites).select("line", "n_sites"))


def remove_shared_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text", sites: int = SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from their texts, and ``lines_removed`` (under a free name) added.

    All other lines stay as they are, in order.  Every row stays: a text of
    boilerplate only becomes empty, a null text stays null.
    """
    spark = docs.sparkSession
    shared = stage_table(spark, shared_lines(docs, site_column, text_column, sites).select("line"), "shared_lines")
    key, removed, found_key, found_lines = (new_name(docs, x) for x in ("text_key", "lines_removed", "found_key", "found_lines"))
    keyed = docs.withColumn(key, F.xxhash64(text_column))
    found = (
        keyed.where(F.col(text_column).isNotNull())
        .select(F.col(key).alias(found_key), F.explode(F.array_distinct(F.transform(_lines(F.col(text_column)), _hash))).alias("line"))
        .join(shared, "line")
        .groupBy(found_key)
        .agg(F.collect_set("line").alias(found_lines))
    )
    lines = _lines(F.col(text_column))
    rest = F.filter(lines, lambda x: ~F.array_contains(found_lines, _hash(x)))
    joined = keyed.join(found, keyed[key] == found[found_key], "left").drop(found_key, key)
    return joined.withColumns(
        {
            removed: F.when(F.col(found_lines).isNull(), 0).otherwise(F.size(lines) - F.size(rest)).cast("long"),
            text_column: F.when(F.col(found_lines).isNull(), F.col(text_column)).otherwise(F.array_join(rest, "\n")),
        }
    ).select(*docs.columns, removed)


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sources share, and how many lines went."""
    return remove_shared_lines(read_documents(spark, folder).select("doc_id", "source", "text")).select("doc_id", "lines_removed", "text")
