"""Language identification by averaged embeddings of hashed byte n-grams.

A text is the mean of the embeddings of its n-grams, followed by a linear
softmax over the languages.  Both are trained by stochastic gradient descent on
a bounded sample of labelled documents.  As the model is linear from the
embedding on, a trained model is one table of scores by n-gram and language,
and a text's scores are means over that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import new_name, read_documents, steps
from .words import text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 15
LENGTHS = (3, 4)
WIDTH = 16
#: Labelled documents of each language that the model is fitted on, about.
SAMPLE = 1000
Batches = Iterator[pa.RecordBatch]


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each n-gram at each byte of the texts (``BUCKETS`` where none fits), and where each text begins.

    Upper case counts as lower case; ASCII characters other than letters as spaces.
    """
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    plain = np.arange(256, dtype=np.uint32)
    plain[:97] = plain[123:128] = 32
    codes = plain[data]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    out = np.full((len(LENGTHS), len(data)), BUCKETS, np.int32)
    for row, n in zip(out, LENGTHS, strict=True):
        if len(codes) >= n:
            value = np.full(len(codes) - n + 1, n, np.uint32)
            for k in range(n):
                value = value * np.uint32(0x01000193) ^ codes[k : k + len(value)]
            value = (value * np.uint32(0x9E3779B1)) >> np.uint32(17)
            row[: len(value)] = np.where(left[: len(value)] >= n, value, BUCKETS)
    return out, bounds


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray  # score by bucket and language; the last row, of no n-gram, is 0
    bias: np.ndarray
    #: Calibrated probability under which a prediction is rejected.
    least: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The calibrated probability of each language for each text."""
        buckets, bounds = ngram_buckets(texts)
        n = np.zeros(len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            for row in buckets:
                n[filled] += np.add.reduceat(row != BUCKETS, bounds[filled], dtype=np.int64)
                for k in range(len(self.languages)):
                    total[filled, k] += np.add.reduceat(self.table[:, k][row], bounds[filled], dtype=np.float64)
        logits = total / np.maximum(n, 1)[:, None] + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


@dataclass
class Sample:
    """Labelled texts as flat arrays: the n-gram buckets of all texts in a row, and the share each has in its text."""

    labels: list[str]
    buckets: np.ndarray
    shares: np.ndarray
    #: First bucket of each text, and one entry more.
    bounds: np.ndarray

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        place = slice(self.bounds[i], self.bounds[i + 1])
        return self.buckets[place], self.shares[place]


def train(sample: Sample, epochs: int = 12, rate: float = 4.0) -> Model:
    """Fit embeddings and softmax, then the temperature and the rejection limit on a fifth set aside."""
    languages = sorted(set(sample.labels))
    answers = np.array([languages.index(x) for x in sample.labels])
    random = np.random.default_rng(7)
    order = random.permutation(len(answers))
    aside, fitted = np.split(order, [len(order) // 5])
    embeddings = random.normal(0, 1, (BUCKETS + 1, WIDTH)) / np.sqrt(WIDTH)
    embeddings[BUCKETS] = 0
    weights, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fitted):
            buckets, shares = sample[i]
            mean = shares @ embeddings[buckets]
            logits = mean @ weights + bias
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[answers[i]] -= 1
            pull = weights @ slope
            weights -= step * np.outer(mean, slope)
            bias -= 0.01 * step * slope
            embeddings[buckets] -= step * shares[:, None] * pull
    table = embeddings @ weights
    table[BUCKETS] = 0
    aside = aside if len(aside) else order
    logits = np.array([shares @ table[buckets] for buckets, shares in map(sample.__getitem__, aside)]) + bias

    def chances(heat: float) -> np.ndarray:
        odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / heat)
        return odds / odds.sum(axis=1, keepdims=True)

    def loss(heat: float) -> float:
        return -np.log(np.maximum(chances(heat)[np.arange(len(aside)), answers[aside]], 1e-12)).mean()

    heat = min(np.geomspace(0.25, 8, 41), key=loss)
    best = chances(heat)
    right = best.argmax(axis=1) == answers[aside]
    # No text of this set that the model gets right would be rejected, and none that is likelier than not.
    least = min(0.5, float(best.max(axis=1)[right].min())) if right.any() else 0.0
    return Model(languages, (table / heat).astype(np.float32), bias / heat, least)


def _features(batches: Batches) -> Batches:
    for batch in steps(batches):
        buckets, bounds = ngram_buckets(batch.column("text"))
        found, shares = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            real, n = np.unique(buckets[:, a:b], return_counts=True)
            real, n = real[real != BUCKETS], n[real != BUCKETS]
            found.append(real)
            shares.append((n / max(1, n.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Train on about ``sample`` documents of each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample is chosen by a hash of the document's id.  What reaches the
    driver of a text is its n-gram counts, which have a fixed largest size.
    None when there is nothing to learn from.
    """
    labelled = labelled.select("doc_id", "lang", "text").where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    shares = {r["lang"]: min(1.0, sample / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    picked = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    # Sorted, so that the same documents give the same model however they are stored.
    rows = (
        labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < picked * (1 << 20))
        .select("lang", "text")
        .orderBy("lang", F.xxhash64("text"))
        .mapInArrow(_features, "lang string, buckets array<int>, shares array<float>")
        .toArrow()
    )
    flat = lambda name: np.concatenate([np.zeros(0, np.int32 if name == "buckets" else np.float32), *(x.flatten().to_numpy() for x in rows[name].chunks)])
    bounds = np.cumsum([0, *(n for x in rows["buckets"].chunks for n in x.value_lengths().to_numpy())])
    found = Sample(rows["lang"].to_pylist(), flat("buckets"), flat("shares"), bounds)
    del rows
    return train(found) if found.labels else None


def _predict(model, keep: list[str], names: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        fitted = model.value
        languages = pa.array(fitted.languages)
        for batch in steps(batches, keep[0]):
            chances = fitted.scores(batch.column(keep[0]))
            yield pa.RecordBatch.from_arrays([*batch.columns, languages.take(pa.array(chances.argmax(axis=1))), pa.array(chances.max(axis=1))], names)

    return run


def identify(docs: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to ``docs``; new columns get a free name in that order.

    A text that is null or has no letter is ``und`` with score 0 and is
    rejected, as is one whose best language is less likely than the model's
    limit.  Without a model every text is ``und``.
    """
    names = [new_name(docs, x) for x in ("lang_pred", "lang_score", "lang_rejected")]
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns(dict(zip(names, (F.lit(UNKNOWN), F.lit(0.0), F.lit(True)), strict=True)))
    first = [text_column, *(c for c in docs.columns if c != text_column)]
    kept = docs.select(first)
    schema = kept.withColumns({names[0]: F.lit("").cast("string"), names[1]: F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    found = kept.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model), first, schema.names), schema)
    return found.withColumns(
        {
            names[0]: F.when(letters, F.col(names[0])).otherwise(UNKNOWN),
            names[1]: F.when(letters, F.col(names[1])).otherwise(0.0),
            names[2]: ~letters | (F.col(names[1]) < model.least),
        }
    ).select(*docs.columns, *names)


def in_test_fold() -> F.Column:
    """Whether a document is set aside from training: a quarter of the ids, by their CRC."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents of ``docs`` and drop those whose language is rejected.

    When there is nothing to learn from, all documents with letters stay.
    """
    model = fit(docs)
    if model is None:
        return docs.where(r"text RLIKE '\\p{L}'")
    found = identify(docs, model)
    return found.where(~F.col(found.columns[-1])).select(docs.columns)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language by a model that never saw the test fold."""
    docs = read_documents(spark, folder)
    model = fit(docs.where(~in_test_fold() & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", in_test_fold().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )
