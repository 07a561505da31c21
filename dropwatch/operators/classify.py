"""Classification of directory keys by a rule table of any size.

Rules are ``(priority, pattern, code)`` rows; a rule matches a key when its
non-null pattern occurs in the key as a literal, case-sensitive substring,
white space included, and the matching rule with the smallest priority wins.

Substring matching is turned into an equi-join: every key is cut into its
substrings of the lengths that occur among the patterns, and those are joined
with the patterns.  The join runs on distinct keys (far fewer than records),
needs no cross product of keys and rules, and works for rule tables of any
size; Spark broadcasts the rule side when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import NO_MATCH


def pattern_lengths(rules: DataFrame) -> list[int]:
    """Distinct lengths of the non-null patterns (at most the longest pattern's length)."""
    rows = (
        rules.where(F.col("pattern").isNotNull())
        .select(F.length("pattern").alias("n"))
        .distinct()
        .collect()
    )
    return sorted(r["n"] for r in rows)


def key_substrings(keys: DataFrame, lengths: list[int]) -> DataFrame:
    """``key_text, fragment``: distinct substrings of each key of the given lengths."""
    key = F.col("key_text")
    n = F.length(key)
    per_length = [
        F.when(
            n >= F.lit(length),
            F.transform(F.sequence(F.lit(1), n - F.lit(length) + 1), lambda p: F.substring(key, p, length)),
        ).otherwise(F.array().cast("array<string>"))
        for length in lengths
    ]
    if not per_length:
        return keys.select("key_text", F.lit(None).cast("string").alias("fragment")).where(F.lit(False))
    fragments = F.array_distinct(F.flatten(F.array(*per_length)))
    return keys.select("key_text", F.explode(fragments).alias("fragment"))


def rule_matches(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``key_text, priority, pattern, code``: every (key, rule) pair that matches."""
    fragments = key_substrings(keys, pattern_lengths(rules))
    usable = rules.where(F.col("pattern").isNotNull()).select("priority", "pattern", "code")
    return fragments.join(usable, fragments["fragment"] == usable["pattern"]).select(
        "key_text", "priority", "pattern", "code"
    )


def classify_keys(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``key_text, code, rule_priority``: the winning rule per key, ``'none'`` if none."""
    winners = (
        rule_matches(keys, rules)
        .groupBy("key_text")
        .agg(F.min(F.struct("priority", "code")).alias("_w"))
    )
    return keys.join(winners, "key_text", "left").select(
        "key_text",
        F.coalesce(F.col("_w.code"), F.lit(NO_MATCH)).alias("code"),
        F.col("_w.priority").alias("rule_priority"),
    )
