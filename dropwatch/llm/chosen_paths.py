"""Near-duplicate documents by chosen paths: a join of similar sets that branches by minwise tokens.

A tree sends each set down a path: at each level a hash function of the level
chooses the set's token of least value, and sets that chose the same tokens so far
share a node.  Two sets of Jaccard similarity ``s`` stay together at a level with
probability ``s``, unrelated ones hardly ever.  A node is branched further as long
as it has many sets; small nodes are compared exhaustively.  Independent trees are
repeated so that a similar pair is missed by all of them with a small probability.

Nodes that stay large to the end mostly hold near copies of one text.  They are dealt
into parts that share a few sets of the node, which ties most of the parts together.

What the trees leave apart is compared where sets agree in a part of the hashes, which
no similar pair can avoid, so no link is lost to chance or to the dealing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import stage_table, staged
from .components import connected_components
from .joining import joining_links
from .near_duplicates import similar_texts
from .tables import read_documents, steps
from .words import mix, shingles

#: Trees, and levels of each; a pair at the least similarity of 0.8 that separates from all others at
#: level 2, 3, 4, 5 is missed by all trees with a probability of 0.00004, 0.0008, 0.005, 0.02.
TREES, LEVELS = 10, 5
#: Level at which nodes are formed first, and most sets of a node that is compared as a whole.
FIRST, SMALL = 2, 64
#: Sets of one part of a large last node, and sets of the node that all its parts share.
PART, SHARED = 512, 3
#: Trees whose nodes are compared first; those of the others only as far as they are not connected by then.
EARLY = 2

Batches = Iterator[pa.RecordBatch]


def chosen_tokens(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each level of each tree (a row) the token that each set chose, as its hash; ``values`` has all sets in a row."""
    random = np.random.default_rng(11)
    salts = random.integers(1, 1 << 63, (TREES * LEVELS, 2), dtype=np.uint64) | np.uint64(1)
    return np.array([np.minimum.reduceat((values ^ a) * b, starts) for a, b in salts]) if len(starts) else np.zeros((TREES * LEVELS, 0), np.uint64)


def _signed(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in steps(batches):
            sets = shingles(batch.column("text"), size)
            n = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(n)
            values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            starts = np.concatenate([[0], np.cumsum(n[full])])[:-1].astype(np.int64)
            chosen = chosen_tokens(values, starts)
            trails = np.zeros((len(sets), TREES, LEVELS - FIRST + 1), np.uint64)
            for tree in range(TREES):
                path = np.full(len(full), tree + 1, np.uint64)
                for level in range(LEVELS):
                    path = mix(path * np.uint64(0x9E3779B97F4A7C15) + chosen[tree * LEVELS + level])
                    if level >= FIRST - 1:
                        trails[full, tree, level - FIRST + 1] = path
            names, marks = np.zeros(len(sets), np.uint64), np.zeros((len(sets), TREES * LEVELS), np.uint8)
            if len(full):
                names[full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts)
                marks[full] = (mix(chosen) & np.uint64(255)).astype(np.uint8).T
            ends = np.arange(len(sets) + 1, dtype=np.int32) * trails[0].size if sets else np.zeros(1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text_key"),
                    pa.array(n),
                    pa.array(names.view(np.int64)),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(trails.ravel().view(np.int64))),
                ],
                ["text_key", "n_shingles", "class", "marks", "trails"],
            )

    return run


def _nodes(batches: Batches) -> Iterator[pa.Table]:
    """The rows of each node and part; rows come sorted by them."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = [rows[c].to_numpy() for c in ("node", "part")]
        cuts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        for start, end in zip([0, *cuts[:-1]], cuts, strict=False):
            yield rows.slice(start, end - start)
        held = rows.slice(cuts[-1]) if len(cuts) else rows
    if held is not None and len(held):
        yield held


def _with_likely_partner(percent: int) -> Callable[[Batches], Batches]:
    """Rows whose chosen tokens agree with those of another set of the node as often as similar sets' do, or a little less."""
    share, n = percent / 100, TREES * LEVELS
    least = share * n - 4.5 * np.sqrt(n * share * (1 - share))

    def run(batches: Batches) -> Batches:
        for rows in _nodes(batches):
            if len(rows) > 1:
                marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, n)
                likely = np.array([((marks == m).sum(axis=1) >= least).sum() > 1 for m in marks])
                yield from rows.select(["class", "tree", "node", "part"]).filter(pa.array(likely)).to_batches()

    return run


def _links(percent: int) -> Callable[[Batches], Batches]:
    """Links of each node that connect sets which were not connected before."""

    def run(batches: Batches) -> Batches:
        for rows in _nodes(batches):
            names = rows["class"].to_numpy()
            found = np.array(list(joining_links([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]], percent, rows["component"].to_numpy())), np.int64).reshape(-1, 2)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(names[found[:, 0]]), pa.array(names[found[:, 1]])], ["a", "b"])

    return run


def _sets(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in steps(batches):
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array([s.tobytes() for s in shingles(batch.column("text"), size)], pa.binary())], ["class", "shingles"])

    return run


def _small_nodes(classes: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``class, tree, node, part``: which sets are compared with each other."""
    levels = LEVELS - FIRST + 1
    trails = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.slice("trails", tree * levels + 1, levels))
    rows, found = classes.select("class", F.posexplode(trails).alias("tree", "trail")), []
    for level in range(levels):
        rows = rows.withColumn("node", F.col("trail")[level])
        rows = keep(rows.join(rows.groupBy("node").count().where("count > 1"), "node"), "nodes")
        found.append(rows.where(F.col("count") <= SMALL).select("class", "tree", "node", F.lit(0).alias("part")))
        rows = rows.where(F.col("count") > SMALL).select("class", "tree", "trail", "count", "node")
        if rows.isEmpty():
            break
        if level < levels - 1:
            rows = rows.select("class", "tree", "trail")
        else:
            parts = F.ceil(F.col("count") / PART).cast("int")
            shared = F.array_distinct(F.array(*(F.min(F.struct(F.hash("class", F.lit(i)), "class"))["class"] for i in range(SHARED))))
            ties = (
                rows.groupBy("tree", "node", "count")
                .agg(shared.alias("shared"))
                .select("tree", "node", F.explode("shared").alias("class"), parts.alias("parts"))
                .select("class", "tree", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
            )
            found.append(rows.select("class", "tree", "node", F.pmod(F.hash("class", "node"), parts).alias("part")).union(ties).distinct())
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.union(more)
    return nodes


def _tree_links(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the classes of equal sets that meet in the trees, enough to connect what the nodes connect."""
    spark = docs.sparkSession
    with ExitStack() as tables:
        keep = lambda df, name: tables.enter_context(staged(spark, df, name))
        signed = docs.select("text_key", "text").mapInArrow(_signed(size), "text_key long, n_shingles long, class long, marks binary, trails array<long>")
        classes = keep(signed.where("n_shingles > 0").drop("n_shingles").dropDuplicates(["class"]), "classes")

        by_node = lambda rows: rows.repartition("node", "part").sortWithinPartitions("node", "part")
        met = by_node(_small_nodes(classes, keep).join(classes.select("class", "marks"), "class"))
        likely = keep(met.mapInArrow(_with_likely_partner(percent), "class long, tree int, node long, part int"), "likely")
        wanted = likely.select("class").distinct().join(classes.select("class", "text_key"), "class")
        sets = keep(docs.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["text_key"]).mapInArrow(_sets(size), "class long, shingles binary"), "sets")

        compared = lambda rows: stage_table(spark, by_node(rows.join(sets, "class")).mapInArrow(_links(percent), "a long, b long"), "links")
        links = compared(likely.where(F.col("tree") < EARLY).withColumn("component", F.col("class")))
        joined = connected_components(spark, links).withColumnsRenamed({"node": "class"})
        later = keep(likely.where(F.col("tree") >= EARLY).join(joined, "class", "left").withColumn("component", F.coalesce("component", "class")), "later")
        apart = later.groupBy("node", "part").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
        return links.union(compared(later.join(apart.select("node", "part"), ["node", "part"])))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 2, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``percent``/100.

    Returns a row for each row of ``docs``: ``id``, ``n_shingles`` and
    ``least_id``, the smallest id that the document is linked with directly or
    through others, its own included.  The trees find most links; those they miss
    are found among the sets that are not connected by then.  Every link is
    confirmed on the whole sets.  A text of fewer words has its whole sequence as
    its one shingle.  A null, empty or blank text has none and is linked with
    nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    links = _tree_links(docs, size, percent)
    found = stage_table(spark, similar_texts(docs, "id", "text", size, percent, known=links), "groups")
    least = found.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return found.join(least, "component", "left").select("id", "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least")).alias("least_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` of its group of near copies; that one is kept."""
    return near_copies(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("least_id").alias("component_id"), F.coalesce(F.col("id") == F.col("least_id"), F.lit(False)).alias("kept")
    )
