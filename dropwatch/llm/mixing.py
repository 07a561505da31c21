"""Mix sources to target weights: decide how often each document is taken."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stage_table
from .tables import new_name, read_documents, word_count

#: Most often that a document may be taken.
MOST = 3
#: Weights of the sources in order, repeated as needed.
WEIGHTS = (1, 2, 3)
#: Documents that one task rounds together, and groups whose leftovers meet in one group of the next level.
GROUP, FAN = 2048, 512


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: float = MOST) -> dict[str | None, float]:
    """Share the size of all sources among them by weight, none above ``most`` times its own.

    Sources take the weights in the order of their names' code points, the
    unnamed one last.  What a source cannot take is shared again by the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while len(targets) < len(names):
        share = left / sum(w for s, w in weight.items() if s not in targets)
        full = {s: float(most * sizes[s]) for s in names if s not in targets and share * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in names if s not in targets}
        targets |= full
        left -= sum(full.values())
    return targets


def pivotal(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round chances between 0 and 1 to whole numbers, but for one at most, keeping the sum of chance times size.

    Two open chances meet at a time.  One gives to the other until one of them
    is whole; which way is drawn so that both keep their expectation.
    """
    out = chances.tolist()
    sizes = sizes.tolist()
    held = None
    for i, draw in enumerate(random.random(len(out)).tolist()):
        if not 0 < out[i] < 1:
            continue
        if held is None:
            held = i
            continue
        up = min((1 - out[held]) * sizes[held], out[i] * sizes[i])
        down = min(out[held] * sizes[held], (1 - out[i]) * sizes[i])
        if draw * (up + down) < down:
            grows, shrinks, moved = held, i, up
        else:
            grows, shrinks, moved = i, held, down
        out[grows] += moved / sizes[grows]
        out[shrinks] -= moved / sizes[shrinks]
        for j in (grows, shrinks):
            if abs(out[j] - round(out[j])) < 1e-9:
                out[j] = float(round(out[j]))
        held = next((j for j in (held, i) if 0 < out[j] < 1), None)
    return np.array(out)


def _round(names: dict[str, str], last: bool) -> Callable[[pa.Table], pa.Table]:
    """Round the chances of one group; the last level closes what is left by a draw."""

    def run(group: pa.Table) -> pa.Table:
        # Large documents first: what stays open in the end is then a small one.
        group = group.sort_by([(names["size"], "descending"), (names["order"], "ascending")])
        random = np.random.default_rng(abs(group[names["order"]][0].as_py()))
        chances, sizes = (group[names[c]].to_numpy() for c in ("chance", "size"))
        chances = pivotal(chances, sizes, random)
        if last:
            chances = np.where((0 < chances) & (chances < 1), random.random() < chances, chances).astype(np.float64)
        return group.set_column(group.schema.get_field_index(names["chance"]), names["chance"], pa.array(chances))

    return run


def mix(docs: DataFrame, size_column: str, source_column: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (under free names) to ``docs``.

    ``copies`` says how often a document is taken: the whole part of its
    source's target over size, and once more or not for the rest.  That rest is
    rounded in groups of bounded size, whose single open documents meet again
    level by level, so the words taken from a source differ from its target by
    less than one document.  Documents of size 0 are taken once.  The result
    depends on the rows only, not on their order or partitions.  Sources, whose
    sizes pass through the driver, are expected to be few.
    """
    spark = docs.sparkSession
    sizes = {r[0]: r[1] for r in docs.groupBy(source_column).agg(F.sum(size_column)).collect()}
    targets = source_targets(sizes)
    source_size, target, copies = (new_name(docs, n) for n in ("source_size", "target", "copies"))
    name = new_name(docs, "mix_source")
    names = {n: new_name(docs, f"mix_{n}") for n in ("chance", "order", "group", "size")}
    schema = f"name {docs.schema[source_column].dataType.simpleString()}, words long, goal double"
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], schema).select(
        F.col("name").alias(name), F.col("words").alias(source_size), F.col("goal").alias(target)
    )
    ratio = F.when(F.col(source_size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0)
    rows = (
        docs.join(F.broadcast(table), docs[source_column].eqNullSafe(F.col(name)), "left")
        .drop(name)
        .withColumn(copies, F.when(F.col(size_column) > 0, F.floor(ratio)).otherwise(1).cast("int"))
        .withColumn(names["chance"], F.when(F.col(size_column) > 0, ratio - F.floor(ratio)).otherwise(0.0))
        .withColumn(names["order"], F.xxhash64(*docs.columns))
        .withColumn(names["size"], F.col(size_column).cast("double"))
    )
    largest = max((r[1] for r in docs.groupBy(source_column).count().collect()), default=0)
    groups = max(1, -(-largest // GROUP))
    rows = rows.withColumn(names["group"], F.pmod(F.xxhash64(names["order"]), F.lit(groups)))
    closed = []
    while True:
        done = stage_table(spark, rows.groupBy(source_column, names["group"]).applyInArrow(_round(names, groups == 1), rows.schema), "mix")
        is_open = (F.col(names["chance"]) > 0) & (F.col(names["chance"]) < 1)
        closed.append(done.where(~is_open))
        if groups == 1:
            break
        groups = -(-groups // FAN)
        rows = done.where(is_open).withColumn(names["group"], F.pmod(F.col(names["group"]), F.lit(groups)))
    out = closed[0]
    for more in closed[1:]:
        out = out.union(more)
    return out.withColumn(copies, F.col(copies) + F.col(names["chance"]).cast("int")).drop(*names.values())


def take_mixed(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its own columns."""
    size = new_name(docs, "n_words")
    mixed = mix(docs.withColumn(size, word_count(F.col("text"))), size)
    copies = mixed.columns[-1]
    return mixed.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(stage_table(spark, docs, "sizes"), "size").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
