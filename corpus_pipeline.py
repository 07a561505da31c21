"""Prepare a corpus for training: from raw documents to token ids, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.llm.boilerplate import remove_shared_lines
from dropwatch.llm.language import keep_identified
from dropwatch.llm.mixing import take_mixed
from dropwatch.llm.near_duplicates import drop_similar
from dropwatch.llm.tables import read_documents
from dropwatch.llm.tokens import default_vocabulary, encode
from dropwatch.workspace import stage_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources share out of all texts."""
    return remove_shared_lines(docs).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their shares."""
    return take_mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn texts into token ids; the other columns stay."""
    return encode(docs, default_vocabulary()).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage reads the table that the one before wrote."""
    docs = read_documents(spark, folder)
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = stage_table(spark, docs, "pipeline")
    return docs
