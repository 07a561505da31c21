"""Join of documents whose word-shingle sets are similar, by bounded count vectors.

1. Documents with the same set of shingles form one class; from here on a class
   counts once, however many copies it has.
2. Two sets of Jaccard similarity ``t`` share an element among the first
   ``n - ceil(t * n) + 1`` of each, in any order that is the same for all sets.
   Rare shingles come first, so few classes meet at a shingle.
3. At each shingle every class is paired with one of them.  Pairs whose count
   vectors allow enough overlap are verified on the exact sets.
4. Where a shingle's classes are not all connected by then, an R-tree over their
   count vectors finds those with a partner that may be similar.  Their exact sets
   meet once more at the shingle, in one task, which reports only the links that
   connect something.  So no connection is lost, and a large group of near copies
   costs a number of rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import stage_table
from .components import connected_components
from .count_tree import LEAF, CountTree, fold, may_link, overlap_bounds
from .joining import joining_links
from .set_parts import part_names
from .tables import new_name, read_documents, steps
from .words import mix, shingles

#: Least number of hash groups of a count vector, and elements of a group on average in larger sets, at most.
GROUPS, ELEMENTS = 128, 4
#: Shingles in a task's counting buffer, and how often one must occur in it to be reported as frequent.
BUFFER, REPEATS = 4_000_000, 8
#: The most frequent shingles that are sorted behind all others (8 bytes each on every executor).
FREQUENT = 250_000
#: Classes of one shingle that a task compares at once; larger blocks are cut into pairs of parts.
PART = 2048
#: Smallest open shingles of a class that tell whether two classes have met at an earlier one.
EARLIEST = 16

Batches = Iterator[pa.RecordBatch]


def _frequent_in_task(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        def report(held: list[np.ndarray]) -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= REPEATS
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        held, n = [], 0
        for batch in steps(batches):
            sets = shingles(batch.column("text"), size)
            held += sets
            n += sum(map(len, sets))
            if n >= BUFFER:
                yield report(held)
                held, n = [], 0
        if n:
            yield report(held)

    return run


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles over all documents, most frequent last.

    Each task counts all its shingles and reports those that repeat.  The order
    only decides how many classes meet at a shingle, never which links are
    found.
    """
    top = (
        docs.select("text")
        .mapInArrow(_frequent_in_task(size), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(FREQUENT)
        .toPandas()
    )
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]


def count_vector(shingles: np.ndarray) -> bytes:
    """How many of a set's hashes fall into each group, a byte each; larger sets have more groups.

    Distinct hashes spread evenly, so no group of about ``ELEMENTS`` comes near 255.
    """
    groups = max(GROUPS, 1 << (len(shingles) // ELEMENTS).bit_length())
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes()


def _signatures(size: int, percent: int, frequent) -> Callable[[Batches], Batches]:
    """Sets with what they meet at: their rarest shingles by ``frequent``, or without it the names of their parts."""

    def run(batches: Batches) -> Batches:
        common = np.zeros(0, np.uint64) if frequent is None else frequent.value
        order = np.argsort(common)
        common = common[order]
        for batch in steps(batches):
            sets = shingles(batch.column("text"), size)
            values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            rank = np.zeros(len(values), np.int64)
            if len(common) and len(values):
                at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                rank = np.where(common[at] == values, order[at] + 1, 0)
            tokens = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
            names = mix(values ^ np.uint64(0x5851F42D4C957F2D))
            first, classes, counts, prefixes = 0, [], [], []
            parts = part_names(sets, percent) if frequent is None else None
            for i, s in enumerate(sets):
                last = first + len(s)
                classes.append(int(names[first:last].sum().view(np.int64)) if len(s) else 0)
                counts.append(count_vector(s))
                if parts is None:
                    keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    by_rank = np.argsort(rank[first:last], kind="stable")[:keep]
                    prefixes.append(tokens[first:last][by_rank])
                else:
                    prefixes.append(parts[i])
                first = last
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int32 if parts is None else np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(counts, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                ["id", "text_key", "n_shingles", "class", "counts", "prefix"],
            )

    return run


def _bounded(percent: int) -> Callable[[Batches], Batches]:
    """Drop pairs whose count vectors rule out the similarity."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            bound = overlap_bounds(*(batch.column(c).to_pylist() for c in ("counts_a", "counts_b")))
            keep = may_link(bound, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _sets(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in steps(batches):
            sets = [s.tobytes() for s in shingles(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())], ["class", "shingles"])

    return run


def _verified(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared * (100 + percent) >= percent * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _first_meeting(token: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether no shingle below ``token`` is in both rows of ``a`` and ``b``, the smallest open shingles of two classes each."""
    if len(a) <= 64:
        return ~((a[:, :, None] == b[:, None, :]) & (a[:, :, None] < token)).any(axis=(1, 2))
    found = np.zeros(len(a), bool)
    for column in range(a.shape[1]):
        value = a[:, column, None]
        found |= ((value == b) & (value < token)).any(axis=1)
    return ~found


#: What names a block: a shingle, and two parts of its classes where it has many.
BLOCK = ["token", "part_a", "part_b"]


def _blocks(batches: Batches) -> Iterator[pa.Table]:
    """The rows of each block; rows come sorted by block."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        keys = [rows[c].to_numpy() for c in BLOCK]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts, strict=False):
            yield rows.slice(start, end - start)
        held = rows.slice(cuts[-1]) if len(cuts) else rows
    if held is not None and len(held):
        yield held


def _with_likely_partner(percent: int) -> Callable[[Batches], Batches]:
    """The rows of each block that may be similar to another one which they are not connected with yet.

    Classes that meet in many blocks count in the first of them, and again only where their smallest shingles
    do not show that they have met before.
    """

    def found(block: pa.Table) -> np.ndarray:
        component = block["component"].to_numpy()
        likely = np.zeros(len(block), bool)
        if (component == component[0]).all():
            return likely
        vectors, sizes = block["counts"].to_pylist(), block["n_shingles"].to_numpy()
        earliest = pa.compute.list_flatten(block["earliest"]).to_numpy().reshape(-1, EARLIEST)
        token = block["token"][0].as_py()
        side = block["side"].to_numpy()
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1)
        if len(block) <= LEAF and not len(right):
            pairs = [np.triu_indices(len(block), 1)]
        else:
            counts = np.concatenate([fold(np.frombuffer(v, np.uint8)[None], GROUPS) for v in vectors])
            tree = CountTree(counts[left], sizes[left])
            pairs = tree.join(CountTree(counts[right], sizes[right]), percent) if len(right) else tree.join(tree, percent)
        for i, j in pairs:
            i, j = left[i], (right if len(right) else left)[j]
            new = component[i] != component[j]
            i, j = i[new], j[new]
            new = _first_meeting(token, earliest[i], earliest[j])
            i, j = i[new], j[new]
            if not len(i):
                continue
            near = may_link(overlap_bounds([vectors[x] for x in i], [vectors[x] for x in j]), sizes[i], sizes[j], percent)
            likely[i[near]] = likely[j[near]] = True
        return likely

    def run(batches: Batches) -> Batches:
        for block in _blocks(batches):
            yield from block.select([*BLOCK, "class", "component"]).filter(pa.array(found(block))).to_batches()

    return run


def _joined(percent: int) -> Callable[[Batches], Batches]:
    """Links of each block that connect classes which were not connected before."""

    def run(batches: Batches) -> Batches:
        for block in _blocks(batches):
            names = block["class"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"]]
            pairs = np.array(list(joining_links(sets, percent, block["component"].to_numpy())), np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(names[pairs[:, 0]]), pa.array(names[pairs[:, 1]])], ["a", "b"])

    return run


def _whole_sets(docs: DataFrame, classes: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``class, shingles``: the exact sets of the classes in ``wanted``, staged."""
    texts = wanted.distinct().join(classes.select("class", "text_key"), "class")
    found = docs.select("text_key", "text").join(texts, "text_key").dropDuplicates(["text_key"])
    return stage_table(docs.sparkSession, found.select("class", "text").mapInArrow(_sets(size), "class long, shingles binary"), "sets")


def _exact_links(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` that are similar: count vectors first, then the sets of what is left."""
    spark = docs.sparkSession
    side = lambda x: classes.select(F.col("class").alias(x), F.col("counts").alias(f"counts_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    likely = stage_table(spark, pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_bounded(percent), "a long, b long"), "pairs")
    sets = _whole_sets(docs, classes, likely.select(F.col("a").alias("class")).union(likely.select("b")), size)
    side = lambda x: sets.select(F.col("class").alias(x), F.col("shingles").alias(f"set_{x}"))
    return likely.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verified(percent), "a long, b long")


def similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80, known: DataFrame | None = None
) -> DataFrame:
    """Group documents that are linked by similar shingle sets, directly or through others.

    Two documents are linked when the Jaccard similarity of their sets of
    distinct ``size``-word shingles (A-Z as lower case) is at least
    ``percent``/100.  Returns one row per row of ``docs``: ``id``, ``text_key``
    (a hash of the text), ``n_shingles`` and ``component``, the same number for
    all documents of a group.  A text of fewer than ``size`` words has its word
    sequence as its one shingle.  Null, empty and blank texts have no shingle
    and a null ``component``: they belong to no group.  Rows with equal ids are
    separate documents.

    ``known`` has links found before, as two columns of classes (the hashes that
    name sets).  Only what they leave unconnected is compared, and sets meet at equal
    parts instead of rare shingles, which few sets do that are not similar.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, size)) if known is None else None
    token_type, last_token = ("int", (1 << 31) - 1) if known is None else ("long", (1 << 63) - 1)
    id_type = docs.schema["id"].dataType.simpleString()
    signed = stage_table(
        spark,
        docs.mapInArrow(
            _signatures(size, percent, frequent),
            f"id {id_type}, text_key long, n_shingles long, class long, counts binary, prefix array<{token_type}>",
        ),
        "signatures",
    )
    classes = stage_table(spark, signed.where("n_shingles > 0").drop("id").dropDuplicates(["class"]), "classes")

    at_token = Window.partitionBy("token")
    if known is None:
        met = (
            classes.select("class", F.explode("prefix").alias("token"))
            .select("class", "token", F.min("class").over(at_token).alias("first"), F.count("*").over(at_token).alias("met"))
            .where("class != first")
        )
    else:
        known = connected_components(spark, known)
        met = (
            classes.join(known.withColumnRenamed("node", "class"), "class", "left")
            .select("class", F.coalesce("component", "class").alias("group"), F.explode("prefix").alias("token"))
            .select(
                "class", "group", "token",
                F.min(F.struct("class", "group")).over(at_token).alias("least"), F.count("*").over(at_token).alias("met"),
                (F.min("group").over(at_token) != F.max("group").over(at_token)).alias("many"),
            )
            .where("many AND class != least.class")
            .select("class", "token", F.col("least.class").alias("first"), "met", (F.col("group") != F.col("least.group")).alias("apart"))
        )
    met = stage_table(spark, met, "met")
    pairs = (met if known is None else met.where("apart")).select(F.col("first").alias("a"), F.col("class").alias("b")).distinct()
    links = stage_table(spark, _exact_links(docs, classes, pairs, size, percent), "links")
    if known is not None:
        links = links.union(known)
    joined = connected_components(spark, links)

    # Blocks of three classes and more, as far as they are not connected yet; the first class has met all others.
    open_rows = stage_table(
        spark,
        met.where("met > 2")
        .join(joined.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
        .withColumn("many", F.min("component").over(at_token) != F.max("component").over(at_token))
        .where("many")
        .select("token", "class", "component", "met"),
        "open",
    )
    none = F.array_repeat(F.lit(last_token).cast(token_type), EARLIEST)
    earliest = open_rows.groupBy("class").agg(F.slice(F.concat(F.array_sort(F.collect_set("token")), none), 1, EARLIEST).alias("earliest"))
    open_blocks = (
        open_rows
        .withColumn("parts", F.ceil(F.col("met") / PART).cast("int"))
        .withColumn("part", F.pmod(F.hash("class"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "token", "class", "component",
            F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"),
            (F.col("part") > F.col("other")).cast("int").alias("side"),
        )
    )
    in_blocks = lambda rows: rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    likely = in_blocks(open_blocks.join(classes.select("class", "n_shingles", "counts").join(earliest, "class"), "class"))
    likely = stage_table(spark, likely.mapInArrow(_with_likely_partner(percent), f"token {token_type}, part_a int, part_b int, class long, component long"), "likely")
    sets = _whole_sets(docs, classes, likely.select("class"), size)
    more = stage_table(spark, in_blocks(likely.join(sets, "class")).mapInArrow(_joined(percent), "a long, b long").distinct(), "links")
    if not more.isEmpty():
        joined = connected_components(spark, links.union(more))
    return (
        signed.select("id", "text_key", "n_shingles", "class")
        .join(joined.withColumnRenamed("node", "class"), "class", "left")
        .select("id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).alias("component"))
    )


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest ``doc_id``, then text hash.

    Documents without words are in no group and all stay.  Rows that agree in
    ``doc_id`` and text are copies, of which one stays.  All columns are kept.
    """
    key = new_name(docs, "text_key")
    found = stage_table(docs.sparkSession, similar_texts(docs, size=size, percent=percent), "groups")
    stay = found.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("least")).select("least.id", "least.text_key")
    wordless = found.where("component IS NULL").select("id", "text_key").distinct()
    stay = stay.select(F.col("id").alias("_stay_id"), F.col("text_key").alias("_stay_key")).union(wordless)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    return (
        keyed.join(stay, (keyed[key] == stay["_stay_key"]) & keyed["doc_id"].eqNullSafe(stay["_stay_id"]), "left_semi")
        .dropDuplicates([key, "doc_id"])
        .drop(key)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the smallest ``doc_id`` it is linked with.

    A document without words is linked with nothing and has its own id.
    """
    found = stage_table(spark, similar_texts(read_documents(spark, folder)), "groups")
    least = found.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    return found.join(least, "component", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id")
    )
