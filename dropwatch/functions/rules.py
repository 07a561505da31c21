"""Classification of directory keys by path rules.

A rule is a literal, case-sensitive substring of a directory.  The first
rule, in rule order, whose pattern occurs anywhere in the key gives the key's
event type; path boundaries do not matter, and a key that matches no rule is
labelled ``'none'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The built-in rules, in order: (pattern, event type).
BUILTIN_RULES: tuple[tuple[str, str], ...] = (
    ("uo1/bea1", "FIRST"),
    ("uo1/bea2", "SECOND"),
)

# Label of a key that no rule matches.
NO_MATCH = "none"


def classify(key: Column, rules: Sequence[tuple[str, str]] = BUILTIN_RULES) -> Column:
    """Event type of ``key``: the code of the first rule whose pattern it contains.

    The rules become literals of one ``CASE`` expression, so the lookup costs
    a few substring searches per row and no join.
    """
    expr = None
    for pattern, code in rules:
        cond = key.contains(F.lit(pattern))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(NO_MATCH)
    return expr.otherwise(F.lit(NO_MATCH))


def near_match(key: Column, rules: Sequence[tuple[str, str]] = BUILTIN_RULES) -> Column:
    """True when some rule's pattern occurs in ``key`` ignoring case."""
    lowered = F.lower(key)
    cond = F.lit(False)
    for pattern, _ in rules:
        cond = cond | lowered.contains(F.lit(pattern.lower()))
    return cond
