"""Alignment of two tokenizers: where tokens of both end together, texts are cut into groups.

Both tokenizers cut the same bytes, so a token has a place: the byte it ends at.
For each text the ends of either side lead to the tokens that end there; the ends
that both sides have cut the two id lists into groups, each the smallest run that
covers the same bytes.  The last tokens of a group end together and are linked.

Two linked tokens share their last bytes, so one is the end of the other, and the
number of different links is bounded by the vocabularies (the lengths of all
their entries), whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import stage_table
from .tables import new_name, read_documents, steps
from .tokens import WORDS, Vocabulary, default_vocabulary

#: Bytes of text in one step; its lists of tokens take some hundred times as much memory.
STEP = 1 << 18
#: Tokens of one side that are worked on at once afterwards.
TOKENS = 1 << 20
#: Columns of an alignment that is stored for the steps after it.
PACKED_NAMES = ["id", "ids_a", "last_a", "ids_b", "last_b"]
#: Links that a task counts before it reports them.
COUNTED = 2_000_000

Batches = Iterator[pa.RecordBatch]


class ByteTokens:
    """A byte-level vocabulary that treats special tokens in a text as plain text."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each id."""
        found = [b""] * (max(self._ranks.values(), default=-1) + 1)
        for piece, i in self._ranks.items():
            found[i] = piece
        return found

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("alignment", pat_str=WORDS, mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)

    def __getstate__(self):
        return {"_ranks": self._ranks}


class SentencePieces:
    """A ``sentencepiece`` model; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each id: ``<0xHH>`` is one byte, the mark U+2581 a space."""
        processor = self._processor
        text = lambda i: processor.id_to_piece(i)
        return [bytes([int(text(i)[3:5], 16)]) if processor.is_byte(i) else text(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def __getstate__(self):
        return {"_model": self._model}


def cut_together(ids_a: list[int], ids_b: list[int], lengths_a: list[int], lengths_b: list[int]) -> tuple[list[int], list[int]]:
    """Where the groups of two id lists end, as numbers of tokens of either side."""
    at_a = dict(zip(accumulate(map(lengths_a.__getitem__, ids_a)), range(1, len(ids_a) + 1), strict=True))
    at_b = dict(zip(accumulate(map(lengths_b.__getitem__, ids_b)), range(1, len(ids_b) + 1), strict=True))
    common = list(filter(at_b.__contains__, at_a))  # ends were added in rising order
    return list(map(at_a.__getitem__, common)), list(map(at_b.__getitem__, common))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))


def _packed(ids: list[np.ndarray], cuts: list[np.ndarray], entries: int) -> tuple[pa.Array, pa.Array]:
    """Ids in as few bytes as the vocabulary allows, and a bit for each that says whether it is the last of its group."""
    kind, last = _kind(entries), []
    for row, ends in zip(ids, cuts, strict=True):
        bits = np.zeros(len(row), bool)
        bits[ends - 1] = True
        last.append(np.packbits(bits).tobytes())
    return pa.array([row.astype(kind).tobytes() for row in ids], pa.binary()), pa.array(last, pa.binary())


def _kind(entries: int) -> type:
    return np.uint16 if entries <= 1 << 16 else np.uint32


def _align(tokenizers, names: list[str], packed: bool) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        a, b = tokenizers.value
        pieces_b = b.pieces
        lengths_a, lengths_b = list(map(len, a.pieces)), list(map(len, pieces_b))
        for batch in steps(batches, names[0], STEP):
            columns = [], [], [], []
            for text in batch.column(names[0]).to_pylist():
                row = [], [], [], []
                if text:
                    ids = b.encode(text)
                    # The byte-level side keeps every text as it is.
                    if b"".join(map(pieces_b.__getitem__, ids)) == b" " + text.encode():
                        row = (ids_a := a.encode(text), ids, *cut_together(ids_a, ids, lengths_a, lengths_b))
                for column, x in zip(columns, row, strict=True):
                    column.append(np.array(x, np.int32))
            ids_a, ids_b, cuts_a, cuts_b = columns
            if packed:
                found = (*_packed(ids_a, cuts_a, len(lengths_a)), *_packed(ids_b, cuts_b, len(lengths_b)))
                yield pa.RecordBatch.from_arrays([batch.column(names[1]), *found], PACKED_NAMES)
            else:
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(_lists, columns)], names)

    return run


def align(docs: DataFrame, a: ByteTokens, b: SentencePieces, text_column: str = "text") -> DataFrame:
    """Add the ids of both tokenizers, ``ids_a`` and ``ids_b``, and where their groups end, ``cuts_a`` and ``cuts_b``.

    Group ``i`` has the ids from ``cuts[i - 1]`` (0 for the first) to ``cuts[i]`` of
    either list.  New columns get free names, in that order.  Both sides encode the
    text with a space before it.  A null or empty text, or one that a tokenizer
    does not keep byte by byte, has four empty lists.
    """
    names = [new_name(docs, x) for x in ("ids_a", "ids_b", "cuts_a", "cuts_b")]
    first = [text_column, *(c for c in docs.columns if c != text_column)]
    schema = docs.select(first).withColumns({x: F.array(F.lit(0)) for x in names}).schema
    for field in schema:
        field.nullable = True
    shared = docs.sparkSession.sparkContext.broadcast((a, b))
    return docs.select(first).mapInArrow(_align(shared, schema.names, packed=False), schema).select(*docs.columns, *names)


@dataclass
class Alignments:
    """Some texts' alignments with all their tokens in a row: where each text and each group begins and ends there."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    #: First token of each text and side, and one entry more.
    texts_a: np.ndarray
    texts_b: np.ndarray
    #: First group of each text, and one entry more; the end of each group on either side.
    groups: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @classmethod
    def read(cls, batches: Batches, entries: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, Alignments]]:
        """Unpack stored alignments in runs of rows of about ``TOKENS`` tokens; ``entries`` are the sizes of the vocabularies."""
        for batch in batches:
            for part in steps([batch], "ids_a", TOKENS * np.dtype(_kind(entries[0])).itemsize):
                sides = [_unpacked(part.column(f"ids_{x}"), part.column(f"last_{x}"), n) for x, n in zip("ab", entries, strict=True)]
                (ids_a, texts_a, ends_a), (ids_b, texts_b, ends_b) = sides
                yield part, cls(ids_a, ids_b, texts_a, texts_b, np.searchsorted(ends_a, texts_a, "right"), ends_a, ends_b)

    def links(self) -> np.ndarray:
        """The link at the end of each group: its id of A times 2**32 plus its id of B."""
        return self.ids_a[self.ends_a - 1] << 32 | self.ids_b[self.ends_b - 1]

    def digests(self, spelled: list[bytes]) -> list[str]:
        """SHA-256 of each text's groups as text: ids joined by commas, the sides by a bar, the groups by semicolons.

        ``spelled`` has each id three times in turn, with each of these marks behind it.
        """
        order = np.zeros(len(self.ids_a) + len(self.ids_b), np.int64)
        before_a, before_b = (np.concatenate([[0], x[:-1]]) if len(x) else x for x in (self.ends_a, self.ends_b))
        for ids, ends, begins, others, mark in ((self.ids_a, self.ends_a, before_a, before_b, 1), (self.ids_b, self.ends_b, before_b, self.ends_a, 2)):
            code = 3 * ids
            code[ends - 1] += mark
            order[np.arange(len(ids)) + np.repeat(others, ends - begins)] = code
        bounds = (self.texts_a + self.texts_b).tolist()
        found = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            text = b"".join(map(spelled.__getitem__, order[start:end].tolist()))
            found.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
        return found


def _unpacked(ids: pa.BinaryArray, last: pa.BinaryArray, entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, the first of each text (one entry more), and where each group ends."""
    kind = _kind(entries)
    flat = np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int64)
    texts = np.cumsum([0, *(pa.compute.binary_length(ids).to_numpy() // np.dtype(kind).itemsize)])
    bits = np.unpackbits(np.frombuffer(b"".join(last.to_pylist()), np.uint8))
    first_bits = np.cumsum([0, *(8 * pa.compute.binary_length(last).to_numpy())])[:-1]
    ends = bits[np.arange(len(flat)) + np.repeat(first_bits - texts[:-1], np.diff(texts))]
    return flat, texts, np.flatnonzero(ends) + 1


def _count(entries: tuple[int, int]) -> Callable[[Batches], Batches]:
    def report(held: list[np.ndarray]) -> pa.RecordBatch:
        links, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])

    def run(batches: Batches) -> Batches:
        held = []
        for _, aligned in Alignments.read(batches, entries):
            held.append(aligned.links())
            if sum(map(len, held)) > COUNTED:
                yield report(held)
                held = []
        if held:
            yield report(held)

    return run


def link_counts(aligned: DataFrame, entries: tuple[int, int]) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link`` (id of A times 2**32 plus id of B), ``n``, and ``best``.

    ``best`` says that no other link of the same B id is more frequent.
    """
    counts = aligned.drop("id").mapInArrow(_count(entries), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1)))
    return counts.select("link", "n", (F.col("n") == most).alias("best"))


def _summed(counts, entries: tuple[int, int]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        known, n, best = counts.value
        spelled = [f"{i}{mark}".encode() for i in range(max(entries)) for mark in ",|;"]
        for batch, aligned in Alignments.read(batches, entries):
            at = np.searchsorted(known, aligned.links())
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[aligned.groups])
            groups = np.diff(aligned.groups)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, (np.diff(aligned.texts_a), np.diff(aligned.texts_b), groups, groups, total(best), total(n), aligned.digests(spelled)))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return run


def alignment_digests(docs: DataFrame, a: ByteTokens, b: SentencePieces) -> DataFrame:
    """For each document the sizes of its alignment, how usual its links are in the corpus, and a digest of its groups."""
    spark, entries = docs.sparkSession, (len(a.pieces), len(b.pieces))
    rows = docs.select("text", F.col("doc_id").alias("id"))
    id_type = rows.schema["id"].dataType.simpleString()
    tokenizers = spark.sparkContext.broadcast((a, b))
    packed = rows.mapInArrow(_align(tokenizers, rows.columns, packed=True), f"id {id_type}, ids_a binary, last_a binary, ids_b binary, last_b binary")
    aligned = stage_table(spark, packed, "aligned")
    counts = link_counts(aligned, entries).orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast(tuple(counts[c].to_numpy() for c in ("link", "n", "best")))
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.mapInArrow(_summed(shared, entries), schema)


def default_pieces() -> SentencePieces:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return SentencePieces(f.read())


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of all documents between the two vocabularies in the folder that ``TOKENIZER_DIR`` names."""
    return alignment_digests(read_documents(spark, folder), ByteTokens(default_vocabulary()), default_pieces())
