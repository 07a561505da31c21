"""Quality rules of single documents, judged together with the record of their host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stage_table
from .tables import read_documents, steps
from .words import ByteHashes, find_words, mix, text_bytes, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five measures of each text; see :func:`measured`."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    hashes = ByteHashes(data)
    n = len(bounds) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))

    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.sort(np.concatenate([bounds[:-1], breaks + 1])), np.sort(np.concatenate([breaks, bounds[1:]]))
    with_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    owner = np.searchsorted(bounds, line_starts, side="right") - 1
    lines = np.unique(mix(hashes.of(line_starts, line_ends) + owner.astype(np.uint64)), return_index=True)[1]

    of_word = np.repeat(np.arange(n), np.diff(words.first))
    windows = window_hashes(hashes.of(words.starts, words.ends), 3)
    inside = np.flatnonzero(of_word[: len(windows)] == of_word[len(of_word) - len(windows) :])
    _, which, times = np.unique(mix(windows[inside] + of_word[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    repeated = np.zeros(len(of_word), bool)
    for k in range(3):
        repeated[again + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_word & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(is_symbol[data]),
        "n_dup_lines": np.bincount(owner, minlength=n) - np.bincount(owner[lines], minlength=n),
        "n_repeat_words": np.bincount(of_word[repeated], minlength=n),
    }


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        found = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("host"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["id", "host", *MEASURES]
        )


def measured(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text") -> DataFrame:
    """``id``, ``host`` and five measures of each document's text.

    ``n_words``: words, bounded by ASCII white space; ``word_chars``: their
    characters; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words in
    three-word windows that occur at least twice.  All are 0 for a null text.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("id", "host"))
    return docs.mapInArrow(_measures, f"{kinds}, " + ", ".join(f"{m} long" for m in MEASURES))


def rule_failures() -> dict[str, Column]:
    """The rules whose failures are counted for each host."""
    return {
        "short": F.expr("n_words < 50"),
        "repetitive": F.expr("100 * n_repeat_words > 50 * n_words"),
        "symbols": F.expr("10 * n_symbols > word_chars"),
        "repeated_lines": F.expr("n_dup_lines >= 3 AND 10 * n_dup_lines > n_words"),
    }


def host_verdicts(measures: DataFrame, most: float = 0.5) -> DataFrame:
    """Hosts with the shrunken failure rate of each rule and whether any rate exceeds ``most``.

    The rates of all hosts give a beta distribution (by their mean and
    variance); a host's rate is then its posterior mean, so a host with few
    documents stays near the usual rate.  Documents without a host are left out.
    """
    rules = rule_failures()
    spark = measures.sparkSession
    hosts = stage_table(
        spark, measures.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("docs"), *(F.count_if(c).alias(r) for r, c in rules.items())), "hosts"
    )
    stats = hosts.agg(*(f(F.col(r) / F.col("docs")).alias(f"{f.__name__}_{r}") for r in rules for f in (F.avg, F.var_pop))).first()
    for r in rules:
        mean, variance = stats[f"avg_{r}"] or 0.0, stats[f"var_pop_{r}"] or 0.0
        # Without any spread the prior would weigh infinitely much; it counts for 1000 documents at most.
        weight = min(1000.0, max(2.0, mean * (1 - mean) / variance - 1 if variance > 0 else 1000.0))
        hosts = hosts.withColumn(r, (F.col(r) + mean * weight) / (F.col("docs") + weight))
    return hosts.withColumn("host_failed", F.greatest(*rules) > most)


def judged(measures: DataFrame) -> DataFrame:
    """Add ``base_failed`` (a short or repetitive text) and ``kept`` (neither that nor of a failing host)."""
    measures = stage_table(measures.sparkSession, measures, "measures")
    rules = rule_failures()
    verdicts = host_verdicts(measures).select("host", "host_failed")
    return (
        measures.join(verdicts, "host", "left")
        .withColumn("base_failed", rules["short"] | rules["repetitive"])
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    return judged(measured(read_documents(spark, folder))).select(F.col("id").alias("doc_id"), *MEASURES, "base_failed", "kept")
