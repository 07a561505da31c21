"""Score documents with a bigram model of the other documents, by stupid backoff.

The score of a word after another is the count of the pair over the count of
the first; for pairs that no other document has it is ``BACKOFF`` times the
word's share of all words.  A document's own words are taken out of the counts
it is scored by.  Otherwise gibberish would look certain: each of its words is
always followed by the same one, as both occur nowhere else.

Every word and pair of the corpus is in the model, as a 64-bit hash.  Documents
travel in runs.  A run sends each of its different n-grams once, with its count,
to the part of the count table that the hash belongs to, and gets the count over
all runs back.  No table of the whole corpus is ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_documents, steps
from .words import ByteHashes, find_words, lower_ascii, mix, text_bytes, window_hashes

#: Factor of the backoff. A word that no other document has counts as this part of one occurrence.
BACKOFF = 0.4
#: Parts of the count table at least, as a power of two.
PART_BITS = 10
#: Words of a run of documents, about.
RUN = 1_000_000

Batches = Iterator[pa.RecordBatch]

#: What tasks hand on: n-grams of a run in one part of the table with their counts, or the run's documents
#: (ids, numbers of words, hashes of the different words, and which of them stands at each place).
ROWS = "run long, part int, grams binary, counts binary, ids array<{}>, sizes binary, words binary, places binary"


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in few bytes, by compressing their first bytes together, then their second, and so on."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).reshape(n)


def _pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


@dataclass
class Grams:
    """The n-grams of a run of documents.

    ``hashes`` are the different ones in order, with their ``counts``.  The
    first is the empty one, which occurs once for each word.  ``words`` and
    ``pairs`` tell which of them each word, and each pair, is; ``owner`` is the
    document of each word, and ``before`` the place of each pair's first word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    owner: np.ndarray
    before: np.ndarray


def find_grams(words: np.ndarray, sizes: np.ndarray) -> Grams:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    before = np.flatnonzero(owner[1:] == owner[:-1])
    grams, which, counts = np.unique(np.concatenate([words, window_hashes(words, 2)[before]]), return_inverse=True, return_counts=True)
    which += 1
    return Grams(np.concatenate([np.zeros(1, np.uint64), grams]), np.concatenate([[len(words)], counts]), which[: len(words)], which[len(words) :], owner, before)


def score_run(grams: Grams, totals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The summed scores of each document's words, from the counts of the run's n-grams over the whole corpus."""

    def elsewhere(which: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, same, own = np.unique(owner * len(totals) + which, return_inverse=True, return_counts=True)
        return totals[which] - own[same]

    words, pairs = elsewhere(grams.words, grams.owner), elsewhere(grams.pairs, grams.owner[grams.before])
    scores = np.log(np.maximum(words, BACKOFF) / np.maximum(totals[0] - sizes, 1)[grams.owner])
    after = grams.before + 1
    scores[after] = np.where(pairs > 0, np.log(np.maximum(pairs, 1) / np.maximum(words[grams.before], 1)), np.log(BACKOFF) + scores[after])
    return np.bincount(grams.owner, scores, len(sizes))


def _rows(schema: pa.Schema, n: int, **values) -> pa.RecordBatch:
    """``n`` rows with the given values, and nulls in the other columns."""
    return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in schema], schema=schema)


def _schema(id_type: pa.DataType) -> pa.Schema:
    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary())
    return pa.schema(zip(("run", "part", "grams", "counts", "ids", "sizes", "words", "places"), kinds, strict=True))


def _deal(bits: int) -> Callable[[Batches], Batches]:
    """Cut documents into runs and send the n-grams of each to their parts of the table."""

    def rows(run: int, held: list[tuple]) -> Batches:
        ids, words, sizes = pa.concat_arrays([x[0] for x in held]), np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held])
        schema = _schema(ids.type)
        different, places = np.unique(words, return_inverse=True)
        documents = _rows(schema, 1, run=[run], part=mix(np.array([run], np.uint64)) >> np.uint64(64 - bits), sizes=[pack(sizes)], words=[_pack_sorted(different)], places=[pack(places)])
        yield documents.set_column(schema.get_field_index("ids"), schema.field("ids"), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids))
        grams = find_grams(words, sizes)
        cuts = np.searchsorted(grams.hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        parts = np.flatnonzero(np.diff(cuts))
        inside = [slice(cuts[p], cuts[p + 1]) for p in parts]
        yield _rows(schema, len(parts), run=np.full(len(parts), run), part=parts, grams=[_pack_sorted(grams.hashes[x]) for x in inside], counts=[pack(grams.counts[x]) for x in inside])

    def deal(batches: Batches) -> Batches:
        run, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in steps(batches):
            data, bounds = text_bytes(batch.column("text"))
            data = lower_ascii(data)
            words = find_words(data, bounds)
            held.append((batch.column("id"), ByteHashes(data).of(words.starts, words.ends), np.diff(words.first)))
            n += len(words.starts)
            if n >= RUN:
                yield from rows(run, held)
                run, held, n = run + 1, [], 0
        if held:
            yield from rows(run, held)

    return deal


def _count(batches: Batches) -> Batches:
    """Answer each run's n-grams with their counts over all runs. Rows come sorted by part."""

    def answer(held: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        grams = [_unpack_sorted(x["grams"]) for x in held]
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, np.concatenate([unpack(x["counts"]) for x in held]))[which]
        ends = np.cumsum([len(x) for x in grams])
        return _rows(schema, len(held), run=[x["run"] for x in held], part=[x["part"] for x in held], counts=[pack(x) for x in np.split(totals, ends[:-1])])

    held, schema = [], None
    for batch in batches:
        schema = batch.schema
        documents = batch.column("grams").is_null()
        yield batch.filter(documents)
        for row in batch.filter(pa.compute.invert(documents)).select(["run", "part", "grams", "counts"]).to_pylist():
            if held and row["part"] != held[0]["part"]:
                yield answer(held, schema)
                held = []
            held.append(row)
    if held:
        yield answer(held, schema)


def _score(batches: Batches) -> Batches:
    """Score the documents of each run. Rows come sorted by run, its documents first and then its counts by part."""

    def result(ids: pa.Array, documents: dict, counts: list[bytes]) -> pa.RecordBatch:
        sizes = unpack(documents["sizes"]).astype(np.int64)
        grams = find_grams(_unpack_sorted(documents["words"])[unpack(documents["places"]).astype(np.int64)], sizes)
        sums = score_run(grams, np.concatenate([unpack(x) for x in counts]).astype(np.int64), sizes)
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)], ["id", "n_words", "score"])

    held: tuple | None = None
    for batch in batches:
        rows = batch.select(["counts", "sizes", "words", "places"]).to_pylist()
        for i, row in enumerate(rows):
            if row["sizes"] is None:
                held[2].append(row["counts"])
                continue
            if held:
                yield result(*held)
            held = batch.column("ids")[i].values, row, []
    if held:
        yield result(*held)


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``score`` of each row: the mean logarithm of its words' backoff scores.

    A-Z count as lower case.  Each row is scored by the counts of all other
    rows of ``docs``.  Texts without words have no score.  Rows with equal ids
    are scored each on its own.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ROWS.format(docs.schema["id"].dataType.simpleString())
    dealt = docs.mapInArrow(_deal(max(PART_BITS, partitions.bit_length())), rows)
    counted = dealt.repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(_count, rows)
    by_run = counted.drop("grams").repartition(partitions, "run").sortWithinPartitions("run", F.col("ids").isNull(), "part")
    return by_run.mapInArrow(_score, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, score double")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the bigram model of all other documents."""
    return score_documents(read_documents(spark, folder)).withColumnRenamed("id", "doc_id")
