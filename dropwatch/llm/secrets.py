"""Find secrets in texts: known forms by pattern, unknown ones by tests of randomness.

A long run of key characters is read in the encoding it seems to have.  Three
tests ask whether its symbols could be random: their counts (chi-squared), the
runs above and below the middle of the alphabet, and the correlation of
neighbours.  Ordinary names pass such tests by chance when they are short, so
each run also gets an upper bound on the chance that ordinary text looks like
it.  In mixed case that is the chance to change between lower case, upper case,
digits and marks as often; hexadecimal and base32 runs change less, so there
the symbols count, too.  The bound falls with length.  Over all runs of the corpus those bounds are held to
a false-discovery rate.

Everything is Spark SQL on columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import stage_table
from .tables import read_documents

#: Pattern and least length by kind; for assignments the length is that of the value, group 1.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Runs of key characters that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: False discoveries among the reported runs, the share of neighbours of different kinds in ordinary
#: text, and the limit of the three summed squared test values (by simulation, about one random run in a thousand exceeds it).
RATE, ORDINARY_CHANGES, LIMIT = 0.01, 0.2, 25.0

ALPHABETS = {
    16: "0123456789abcdef",
    32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Share of neighbours of different kinds in ordinary text of one case, and how often it has the letters A to Z, in per cent.
ONE_CASE_CHANGES = 0.03
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
#: By alphabet, how likely each symbol is in ordinary text among those of its kind.
ORDINARY = {16: (1 / 10,) * 10 + (1 / 6,) * 6, 32: tuple(x / sum(LETTERS) for x in LETTERS) + (1 / 6,) * 6}
NO_SPANS = "cast(array() as array<struct<start:int,end:int,word:string,value:string>>)"


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Each match of ``pattern``, leftmost first: start and end in characters (ends exclusive), text, and the text of ``group``.

    The places follow from the lengths of the matches and of what lies between
    them.  They are added up in runs of about the root of their number, as adding to
    one long array copies it each time.
    """
    words, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    matches = F.filter(F.arrays_zip(words.alias("word"), values.alias("value"), F.split(text, pattern, -1).alias("gap")), lambda x: x["word"].isNotNull())
    length = lambda x: F.length(x["gap"]) + F.length(x["word"])

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        span = F.struct(start.alias("start"), (done["at"] + length(x)).alias("end"), x["word"].alias("word"), x["value"].alias("value"))
        return F.struct((done["at"] + length(x)).alias("at"), F.array_append(done["found"], span).alias("found"))

    def place(all_matches: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_matches))).cast("int")
        runs = F.transform(F.sequence(F.lit(1), F.size(all_matches), size), lambda i: F.slice(all_matches, i, size))
        return _bind(runs, place_runs)

    def place_runs(runs: Column) -> Column:
        lengths = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, x: n + length(x)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
        empty = F.expr(NO_SPANS)
        placed = F.zip_with(runs, F.slice(starts, 1, F.size(runs)), lambda run, at: F.aggregate(run, F.struct(at.alias("at"), empty.alias("found")), add, lambda done: done["found"]))
        return F.flatten(placed)

    return F.when(text.rlike(pattern), _bind(matches, place)).otherwise(F.expr(NO_SPANS))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _read(x: Column) -> Column:
    """A run with the size of its inferred alphabet and the number of each symbol."""
    m = F.when(x["word"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(x["word"].rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    symbols = F.when(m == 16, F.lower(x["word"])).otherwise(F.translate(x["word"], "-_", "+/"))
    alphabet = F.when(m == 16, ALPHABETS[16]).when(m == 32, ALPHABETS[32]).otherwise(ALPHABETS[64])
    values = F.transform(F.split(symbols, ""), lambda c: F.instr(alphabet, c) - 1)
    return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["word"].alias("word"), m.alias("m"), F.length(x["word"]).alias("n"), values.alias("v"))


def _tally(x: Column) -> Column:
    """The sums that the tests need of a run."""
    v, middle = x["v"], (x["m"] - 1) / 2
    high = lambda i: v[i] > middle
    inner = F.sequence(F.lit(1), x["n"] - 1)
    likely = {m: F.array(*(F.lit(math.log(p * m)) for p in shares)) for m, shares in ORDINARY.items()}
    squares = F.aggregate(F.sequence(F.lit(0), x["m"] - 1), F.lit(0.0), lambda s, k: s + F.pow(F.size(F.filter(v, lambda c: c == k)), F.lit(2)))
    return F.struct(
        *(x[c].alias(c) for c in ("start", "end", "word", "m", "n")),
        squares.alias("squares"),
        F.when(x["m"] < 64, F.aggregate(v, F.lit(0.0), lambda s, c: s + F.get(F.when(x["m"] == 16, likely[16]).otherwise(likely[32]), c))).alias("ordinary"),
        F.size(F.filter(v, lambda c: c > middle)).alias("high"),
        (1 + F.size(F.filter(inner, lambda i: high(i) != high(i - 1)))).alias("runs"),
        F.aggregate(inner, F.lit(0.0), lambda s, i: s + (v[i] - middle) * (v[i - 1] - middle)).alias("products"),
    )


def _judge(x: Column) -> Column:
    """``strange``: the summed squares of three values, each about standard normal for random symbols.

    ``chance``: a bound on the probability that ordinary text of this length
    looks so random.  In mixed case it is Chernoff's, for the changes of kind.
    In one case it is Markov's: how much likelier the run is as ordinary text
    than as random symbols, rounded up to a power of e.
    """
    m, n = x["m"], x["n"]
    counts = (m / n * x["squares"] - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n)
    mean = 1 + 2 * x["high"] * (n - x["high"]) / n
    runs = F.when(mean <= 2, 1000.0).otherwise((x["runs"] - mean) / F.sqrt((mean - 1) * (mean - 2) / (n - 1)))
    serial = x["products"] / ((m * m - 1) / 12) / F.sqrt(n - 1)
    changes = F.regexp_count(x["word"], F.lit("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[+/_-])[^+/_-]")) / (n - 1)
    usual = F.lit(ORDINARY_CHANGES)
    distance = changes * F.log(F.greatest(changes, usual) / usual) + (1 - changes) * F.log(F.greatest(1 - changes, F.lit(1e-9)) / (1 - usual))
    changed = F.round(changes * (n - 1))
    odds = x["ordinary"] + changed * math.log(ONE_CASE_CHANGES) + (n - 1 - changed) * math.log(1 - ONE_CASE_CHANGES)
    return F.struct(
        x["start"].alias("start"),
        x["end"].alias("end"),
        (F.pow(F.greatest(counts, F.lit(0.0)), F.lit(2)) + F.pow(runs, F.lit(2)) + F.pow(serial, F.lit(2))).alias("strange"),
        F.when(m < 64, F.exp(F.least(F.ceil(odds).cast("double"), F.lit(0.0)))).when(changes <= usual, 1.0).otherwise(F.exp(-(n - 1) * distance)).alias("chance"),
    )


def _least_chance(found: DataFrame) -> float:
    """The largest bound that still counts as a discovery at ``RATE`` (Benjamini and Hochberg); -1 if none does.

    The bounds depend only on a run's length and changes, or are rounded, so there are few different ones.
    """
    levels = found.select(F.explode("random.chance").alias("chance")).groupBy("chance").agg(F.count("*").alias("n"))
    up_to = levels.select("chance", F.sum("n").over(Window.orderBy("chance")).alias("rank"), F.sum("n").over(Window.partitionBy()).alias("all"))
    last = up_to.where(F.col("chance") <= RATE * F.col("rank") / F.col("all")).agg(F.max("chance")).first()[0]
    return -1.0 if last is None else last


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``spans`` (array of ``kind``, ``start``, ``end``) of the secrets in each text, by start and then kind.

    Kinds: ``assign`` (a value of 8 or more characters assigned to a name like
    ``password``), ``access`` (access keys starting with AKIA), ``hex`` (32 and
    more hexadecimal digits) and ``random`` (other runs of 20 and more key
    characters that look random).  ``random`` spans never touch the others.
    Null and empty texts have none; repeated rows are searched each on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
        "id",
        F.filter(spans(text, ASSIGN, 1), lambda x: F.length(x["value"]) >= 8).alias("assign"),
        spans(text, ACCESS).alias("access"),
        spans(text, HEX).alias("hex"),
        spans(text, CANDIDATE).alias("random"),
    )
    places = lambda kind: F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    found = found.select("id", *(places(k).alias(k) for k in KINDS[:3]), "random").select("*", F.concat(*KINDS[:3]).alias("known"))
    free = F.filter("random", lambda x: ~F.exists("known", lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    judged = F.transform(F.transform(F.transform(free, _read), _tally), _judge)
    found = stage_table(docs.sparkSession, found.withColumn("random", judged).drop("known"), "secrets")
    least = _least_chance(found)
    chosen = F.filter("random", lambda x: (x["strange"] <= LIMIT) & (x["chance"] <= least))
    named = lambda spans, i: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("order"), x["end"].alias("end"), F.lit(KINDS[i]).alias("kind")))
    together = F.array_sort(F.concat(*(named(F.col(k), i) for i, k in enumerate(KINDS[:3])), named(chosen, 3)))
    return found.select("id", F.transform(together, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind, a digest of the spans of known forms, and all spans as text, for every document."""
    found = find_secrets(read_documents(spark, folder))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"] != KINDS[3])
    return found.select(
        F.col("id").alias("doc_id"), *(of_kind(k) for k in KINDS[:3]), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), of_kind(KINDS[3])
    )
