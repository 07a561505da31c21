"""HTTP delivery of events and the analysis of recorded delivery attempts.

Delivery posts each event once, as the JSON body of a POST, and records one
outcome per event.  A failed post is recorded, never retried and never fatal.
Posting runs on the executors through ``mapInPandas``: each task opens one
client and posts the events of a directory in log order, several directories at
once.  Spark may rerun a task after an
executor loss, which posts that task's events again, so delivery is at least
once; outcomes are stored by exactly one write per run.

The attempt table records every post: ``attempt_id``, the event's log
position, the endpoint, the time, the HTTP status (null when no response
came), ``ok`` for a 2xx status, the error text and the elapsed time.  Rows
with the same ``attempt_id`` are copies of one attempt.
"""

from __future__ import annotations

import datetime
import json
import os
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timing import MICROS_PER_MINUTE, diff_millis, epoch_micros
from .ordered import running_max

# Path the events are posted to under the endpoint root, and the content type.
EVENT_PATH = "/api/generateFile"
CONTENT_TYPE = "application/json;charset=UTF-8"
# Requests that one task has open at the same time.
REQUESTS_AT_ONCE = 8

OUTCOME_COLUMNS = ["partition", "offset", "key", "body", "ok", "status", "error"]
OUTCOME_DDL = (
    "partition int, offset bigint, key string, body string, ok boolean, status int, error string, "
    "url string, attempted_at timestamp_ntz, elapsed_ms int"
)


class HttpTransport:
    """POSTs bodies to a URL with the standard library; one attempt, a timeout."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def post(self, url: str, body: bytes, headers: dict[str, str]) -> int:
        request = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status
        except urllib.error.HTTPError as err:
            return err.code


class SpoolTransport:
    """Writes requests as JSON lines into a folder, one file per task, and answers 202.

    A spool folder on shared storage decouples the job from the receiving
    service: a forwarder can pick the files up later.  Each line holds the URL,
    the headers and the body of one request.  The folder is a local path or a
    URI that ``pyarrow.fs`` understands (``file:``, ``hdfs:``, ``s3:``).
    """

    ACCEPTED = 202

    def __init__(self, folder: str):
        self.folder = folder

    @contextmanager
    def session(self) -> Iterator[SpoolFile]:
        """What one task posts to; its file exists once the first request is written."""
        spool = SpoolFile(self.folder)
        try:
            yield spool
        finally:
            spool.close()


class SpoolFile:
    """One file of a spool folder."""

    def __init__(self, folder: str):
        self._folder, self._out, self._lock = folder, None, threading.Lock()

    def post(self, url: str, body: bytes, headers: dict[str, str]) -> int:
        line = json.dumps({"url": url, "headers": headers, "body": body.decode("utf-8")}) + "\n"
        with self._lock:
            if self._out is None:
                filesystem, root = fs.FileSystem.from_uri(_uri(self._folder))
                filesystem.create_dir(root, recursive=True)
                self._out = filesystem.open_output_stream(f"{root}/{uuid.uuid4().hex}.jsonl")
            self._out.write(line.encode("utf-8"))
        return SpoolTransport.ACCEPTED

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


def _uri(folder: str) -> str:
    """The folder as ``pyarrow`` names it: ``s3:`` for ``s3a:``, ``file:`` for a local path (also ``file:/x`` as Spark writes it)."""
    if "://" in folder:
        return folder.replace("s3a://", "s3://", 1)
    return "file://" + os.path.abspath(folder.removeprefix("file:"))


def _attempt(client, url: str, body: str) -> tuple:
    """Post once; ``ok, status, error, attempted_at, elapsed_ms``."""
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    clock = time.perf_counter()
    try:
        status = int(client.post(url, body.encode("utf-8"), {"Content-Type": CONTENT_TYPE}))
        ok, error = 200 <= status < 300, None
        if not ok:
            error = f"HTTP {status}"
    except Exception as err:  # a failed post is recorded, never fatal
        ok, status, error = False, None, f"{type(err).__name__}: {err}"
    return ok, status, error, started, int((time.perf_counter() - clock) * 1000)


def _poster(transport, url: str, at_once: int):
    def post_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with transport.session() if hasattr(transport, "session") else nullcontext(transport) as client, ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                bodies, answers = batch["body"].tolist(), [None] * len(batch)
                of_key: dict = {}
                for i, key in enumerate(batch["key"]):
                    of_key.setdefault(key, []).append(i)

                def post_in_order(places: list[int]) -> None:
                    for i in places:
                        answers[i] = _attempt(client, url, bodies[i])

                list(pool.map(post_in_order, of_key.values()))
                ok, status, error, started, elapsed = zip(*answers, strict=True) if answers else [()] * 5
                yield batch.assign(
                    ok=pd.Series(ok, dtype="boolean", index=batch.index),
                    status=pd.Series(status, dtype="Int32", index=batch.index),
                    error=pd.Series(error, dtype="object", index=batch.index),
                    url=url,
                    attempted_at=pd.Series(pd.to_datetime(list(started)), index=batch.index),
                    elapsed_ms=pd.Series(elapsed, dtype="Int32", index=batch.index),
                )

    return post_all


def post_events(events: DataFrame, root_url: str, transport=None, keep_key_order: bool = False, at_once: int = REQUESTS_AT_ONCE) -> DataFrame:
    """Post every row's ``body`` once to ``<root_url>/api/generateFile``.

    ``events`` has ``partition, offset, key, body``.  Returns one outcome row
    per event (``ok, status, error, url, attempted_at, elapsed_ms`` added).  A
    task has at most ``at_once`` requests open and posts the events of one
    directory one after the other, so ``transport`` must be safe to use from
    several threads.  By default events are spread over tasks by log position;
    ``keep_key_order`` sends each directory's events from one task, in log
    order, at the cost of one task per busy directory.  The result is lazy:
    write it once to store the outcomes.
    """
    transport = transport or HttpTransport()
    url = root_url.rstrip("/") + EVENT_PATH
    rows = events.select("partition", "offset", "key", "body")
    if keep_key_order:
        rows = rows.repartition("key").sortWithinPartitions("partition", "offset")
    else:
        rows = rows.sortWithinPartitions("partition", "offset")
    return rows.mapInPandas(_poster(transport, url, at_once), OUTCOME_DDL)


# ------------------------------------------------------------------ attempts
def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``; copies of an attempt collapse."""
    return attempts.dropDuplicates(["attempt_id"])


def _latest_order() -> Column:
    """Attempts are ordered by time, then by id."""
    return F.struct("attempted_at", "attempt_id")


def latest_outcomes(attempts: DataFrame) -> DataFrame:
    """Per event position: its latest attempt's outcome, attempts and ever-ok."""
    latest = F.max_by(F.struct("key", "url", "ok", "status", "error"), _latest_order())
    return (
        attempts.groupBy("event_partition", "event_offset")
        .agg(
            latest.alias("_l"),
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.bool_or("ok").alias("ever_ok"),
        )
        .select(
            "event_partition",
            "event_offset",
            F.col("_l.key").alias("key"),
            F.col("_l.url").alias("url"),
            F.col("_l.ok").alias("ok"),
            F.col("_l.status").alias("status"),
            F.col("_l.error").alias("error"),
            "attempts",
            "ever_ok",
        )
    )


def success_rate(attempts: DataFrame) -> DataFrame:
    """Attempts, successes and silent failures per endpoint and day."""
    return (
        attempts.groupBy("url", F.to_date("attempted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("ok")).alias("succeeded"),
            F.count_if(F.col("status").isNull()).alias("no_response"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("attempts"))
    )


def status_mix(attempts: DataFrame) -> DataFrame:
    """Attempts per HTTP status (null = no response), share and distinct errors."""
    total = attempts.agg(F.count(F.lit(1))).scalar()
    return (
        attempts.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("error").alias("distinct_errors"),
        )
        .select("status", "attempts", (F.col("attempts") / total).alias("share"), "distinct_errors")
    )


def repeated_successes(attempts: DataFrame) -> DataFrame:
    """Events the endpoint accepted more than once."""
    return (
        attempts.where(F.col("ok"))
        .groupBy("event_partition", "event_offset")
        .agg(
            F.max_by("key", _latest_order()).alias("key"),
            F.count(F.lit(1)).cast("int").alias("ok_posts"),
            F.min("attempted_at").alias("first_ok_at"),
            F.max("attempted_at").alias("last_ok_at"),
        )
        .where(F.col("ok_posts") >= 2)
    )


def first_success(attempts: DataFrame) -> DataFrame:
    """Per event position with an ok attempt: first ok time and failures before it."""
    per_event = attempts.groupBy("event_partition", "event_offset").agg(
        F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("first_ok_at"),
        F.collect_list(F.when(~F.col("ok"), F.col("attempted_at"))).alias("_failed_at"),
    )
    return per_event.where(F.col("first_ok_at").isNotNull()).select(
        "event_partition",
        "event_offset",
        "first_ok_at",
        F.size(F.filter("_failed_at", lambda t: t < F.col("first_ok_at"))).cast("int").alias("failed_before"),
    )


def error_streaks(attempts: DataFrame, min_length: int = 3, bucket_minutes: int = 1) -> DataFrame:
    """Runs of consecutive failed attempts per endpoint, ``min_length`` or longer.

    Attempts are ordered by ``(attempted_at, attempt_id)`` per endpoint.  A
    failure belongs to the streak that follows the endpoint's last success
    before it, so the streak key is a running maximum over successes, taken
    in time buckets so that one endpoint's attempts spread over many tasks.
    """
    order_key = F.struct("attempted_at", "attempt_id")
    bucket = F.floor(epoch_micros(F.col("attempted_at")) / F.lit(bucket_minutes * MICROS_PER_MINUTE))
    marked = running_max(
        attempts.select("url", "attempted_at", "attempt_id", "ok", "status"),
        by=["url"],
        order=["attempted_at", "attempt_id"],
        value=F.when(F.col("ok"), order_key),
        bucket=bucket,
        out="_last_success",
        inclusive=True,
        frame="rows",
    )
    return (
        marked.where(~F.col("ok"))
        .groupBy("url", "_last_success")
        .agg(
            F.min("attempted_at").alias("started_at"),
            F.max("attempted_at").alias("ended_at"),
            F.count(F.lit(1)).cast("int").alias("failures"),
            F.count_if(F.col("status").isNull()).cast("int").alias("no_response"),
        )
        .where(F.col("failures") >= min_length)
        .drop("_last_success")
    )


def delivery_status(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Events with ``status``: delivered, failed (attempted, never ok) or never."""
    per_event = attempts.groupBy(
        F.col("event_partition").alias("partition"), F.col("event_offset").alias("offset")
    ).agg(
        F.bool_or("ok").alias("_any_ok"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("error", _latest_order()).alias("last_error"),
    )
    status: Column = (
        F.when(F.col("_any_ok"), F.lit("delivered"))
        .when(F.col("attempts") > 0, F.lit("failed"))
        .otherwise(F.lit("never"))
    )
    return (
        events.join(per_event, ["partition", "offset"], "left")
        .withColumn("attempts", F.coalesce("attempts", F.lit(0)))
        .withColumn("status", status)
        .drop("_any_ok")
    )


def latency(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per delivered event: first ok time, latency from publication, prior failures."""
    firsts = first_success(attempts).withColumnRenamed("event_partition", "partition").withColumnRenamed(
        "event_offset", "offset"
    )
    return events.join(firsts, ["partition", "offset"]).select(
        "partition",
        "offset",
        F.col("key_text").alias("key"),
        "first_ok_at",
        diff_millis(F.col("first_ok_at"), F.col("timestamp")).alias("latency_ms"),
        "failed_before",
    )

