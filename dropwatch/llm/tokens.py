"""Byte-pair encoding and decoding of documents with a public tokenizer's vocabulary.

Words that are frequent in the corpus are encoded once and compiled into a
lexicon that every task maps into memory; other words are merged exactly.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import lexicon
from .tables import new_name, read_documents, steps

#: The split of byte-level BPE into words, as its vocabularies were trained with.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most words that the lexicon holds, and how often a task must see a word to report it.
LEXICON_WORDS, REPEATS = 200_000, 4
#: Words whose ids a task keeps at hand.
AT_HAND = 300_000

Batches = Iterator[pa.RecordBatch]


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """What a ``tokenizers`` file of a byte-level BPE model says.

    Only files whose ids follow the order of merges are accepted, since merging
    by smallest id is then the same as merging by rule.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = _byte_letters()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"]["".join(m)] for m in merges]
        if made != sorted(made):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        """The bytes of each id."""
        return {i: piece for piece, i in self.ranks.items()} | {i: text.encode() for text, i in self.special.items()}

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, word: str) -> list[int]:
        """The ids of one word, by merging its bytes."""
        return self._merger.encode_ordinary(word)

    def words(self, text: str) -> list[str]:
        """Cut a text into words; special tokens stand alone."""
        if not any(s in text for s in self.special):
            return regex.findall(WORDS, text)
        longest = sorted(self.special, key=len, reverse=True)
        parts = regex.split(f"({'|'.join(map(regex.escape, longest))})", text)
        return [w for part in parts for w in ([part] if part in self.special else regex.findall(WORDS, part))]


def _count_words(batches: Batches) -> Batches:
    counts: Counter = Counter()

    def report() -> pa.RecordBatch:
        often = [(f" {w}", n) for w, n in counts.items() if n >= REPEATS and w.isalpha()]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"])

    for batch in steps(batches):
        for text in batch.column("text").to_pylist():
            counts.update((text or "").split(" "))
        if len(counts) > AT_HAND:
            yield report()
            counts.clear()
    yield report()


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> DataFrame:
    """``word``: those of letters after a space that occur most often in all documents, with that space.

    Each task reports those that repeat; long ones are left out.  The choice
    only decides which words are looked up instead of merged.
    """
    return (
        docs.select("text")
        .mapInArrow(_count_words, "word string, n long")
        .where("length(word) <= 40")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word")
        .limit(most)
        .select("word")
    )


def _compile(vocabulary) -> Callable[[Batches], Batches]:
    """Build the lexicon of all words that the task gets, as the content of its file."""

    def run(batches: Batches) -> Batches:
        rules = vocabulary.value
        words = sorted(w.encode() for batch in batches for w in batch.column("word").to_pylist() if w not in rules.special)
        yield pa.RecordBatch.from_arrays([pa.array([lexicon.pack(lexicon.build((w, rules.merge(w.decode())) for w in words))])], ["lexicon"])

    return run


def _encode(vocabulary, file: str, names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        rules, words = vocabulary.value, lexicon.Lexicon(SparkFiles.get(file))
        known = {text: np.int32(i).tobytes() for text, i in rules.special.items()}
        for batch in steps(batches, names[0]):
            cut = [rules.words(text or "") for text in batch.column(names[0]).to_pylist()]
            if len(known) > AT_HAND:
                known = {text: np.int32(i).tobytes() for text, i in rules.special.items()}
            new = list(set().union(*cut).difference(known))
            for word, ids in zip(new, words.look_up([w.encode() for w in new]), strict=True):
                known[word] = np.array(rules.merge(word) if ids is None else ids, np.int32).tobytes()
            encoded = [b"".join(map(known.__getitem__, text)) for text in cut]
            offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names)

    return run


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        return Vocabulary(f.read())


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` (under a free name) to ``docs``: the ids of each whole text.

    Special tokens written in a text get their own ids and none are added.  A
    null or empty text has no ids.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    # One task compiles the words, whose number is bounded; the driver only passes the file on.
    frequent = frequent_words(docs.select(F.col(text_column).alias("text"))).coalesce(1)
    compiled = frequent.mapInArrow(_compile(shared), "lexicon binary").first()
    with tempfile.NamedTemporaryFile(prefix="lexicon-", delete=False) as f:
        f.write(compiled["lexicon"] if compiled else lexicon.pack(lexicon.build([])))
    context.addFile(f.name)  # Spark copies it to every executor, now and when one joins later
    first = [text_column, *(c for c in docs.columns if c != text_column)]
    name = new_name(docs, "token_ids")
    schema = docs.select(first).withColumn(name, F.array(F.lit(0))).schema
    for field in schema:
        field.nullable = True
    return docs.select(first).mapInArrow(_encode(shared, os.path.basename(f.name), schema.names), schema).select(*docs.columns, name)


def _decode(vocabulary, names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        pieces = vocabulary.value.pieces
        for batch in batches:
            ids = batch.column(names[0])
            texts = [None if x is None else b"".join(map(pieces.__getitem__, x)).decode("utf-8", "replace") for x in (v.values.to_numpy().tolist() if v.is_valid else None for v in ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return run


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` (under a free name): the text of each row's ids, special tokens included; null for null."""
    first = [ids_column, *(c for c in encoded.columns if c != ids_column)]
    name = new_name(encoded, "decoded_text")
    schema = encoded.select(first).withColumn(name, F.lit("").cast("string")).schema
    for field in schema:
        field.nullable = True
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select(first).mapInArrow(_decode(shared, schema.names), schema).select(*encoded.columns, name)


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, number of tokens, and SHA-256 digests of the comma-joined ids and of the text decoded from them."""
    return decode(encode(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> Vocabulary:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return token_digests(read_documents(spark, folder), default_vocabulary())
