"""Delivery jobs: posting events and reading the attempt table.

Events to post are the distinct positions of ``event_log`` with a key and a
value that decodes; the body is the event re-encoded as compact JSON with
list defaults filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery as dl
from ..operators import events as ev
from ..operators.validate import distinct_positions
from ..functions.text import key_text
from ..functions.timing import window_start
from ..sources.tables import read_event_log, read_post_attempts
from ..schemas import POST_ATTEMPTS_SCHEMA
from ..workspace import new_work_folder, stage_table


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return dl.distinct_attempts(read_post_attempts(spark, folder))


def _postable(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_body(ev.postable_events(read_event_log(spark, folder)))


def delivery_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each posted event's current outcome, from its latest attempt."""
    return dl.latest_outcomes(_attempts(spark, folder))


def delivery_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of successful posts per endpoint and day."""
    return dl.success_rate(_attempts(spark, folder))


def delivery_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per HTTP status, no response being its own class."""
    return dl.status_mix(_attempts(spark, folder))


def repeated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Events accepted by the endpoint more than once."""
    return dl.repeated_successes(_attempts(spark, folder))


def endpoint_error_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive failed posts per endpoint."""
    return dl.error_streaks(_attempts(spark, folder))


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from publication to first successful post, per delivered event."""
    events = (
        distinct_positions(read_event_log(spark, folder).select("topic", "partition", "offset", "key", "timestamp"))
        .select("partition", "offset", "timestamp", key_text(F.col("key")).alias("key_text"))
    )
    return dl.latency(events, _attempts(spark, folder))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Postable events per day and delivery status: delivered, failed or never."""
    events = ev.postable_events(read_event_log(spark, folder)).select("partition", "offset", "timestamp")
    return (
        dl.delivery_status(events, _attempts(spark, folder))
        .groupBy(F.to_date("timestamp").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def file_delivery_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per directory key and file name: the events that list the file, and how often and since when it was received."""
    events = ev.postable_events(read_event_log(spark, folder)).select(
        "partition", "offset", "key_text", F.array_distinct(F.col("files.filename")).alias("filenames")
    )
    attempts = (
        _attempts(spark, folder)
        .groupBy(F.col("event_partition").alias("partition"), F.col("event_offset").alias("offset"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("ok").alias("received"),
            F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("received_at"),
        )
    )
    status = F.when(F.col("received") > 0, "delivered").when(F.col("attempts") > 0, "failed").otherwise("never")
    return (
        events.join(attempts, ["partition", "offset"], "left")
        .select("key_text", F.explode("filenames").alias("filename"), "attempts", "received", "received_at")
        .where(F.col("filename").isNotNull())
        .groupBy("key_text", "filename")
        .agg(
            F.count("*").alias("events"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
            F.min("received_at").alias("first_received_at"),
            F.sum("attempts").alias("attempts"),
        )
        .select("key_text", "filename", "events", "received", "first_received_at", status.alias("status"))
    )


def undelivered_events(spark: SparkSession, folder: str, attempts: DataFrame | None = None) -> DataFrame:
    """Postable events no attempt delivered, with their attempts and last error.

    ``attempts`` replaces the attempt table of ``folder``.
    """
    attempts = _attempts(spark, folder) if attempts is None else dl.distinct_attempts(attempts)
    events = _postable(spark, folder).select("partition", "offset", "timestamp", "key_text", "body")
    return (
        dl.delivery_status(events, attempts)
        .where(F.col("status") != "delivered")
        .select(
            "partition",
            "offset",
            F.col("key_text").alias("key"),
            "attempts",
            "last_error",
            "body",
        )
    )


def redeliver_failed_events(
    spark: SparkSession, folder: str, root_url: str | None = None, transport=None, attempts_table: str | None = None
) -> DataFrame:
    """Post every undelivered event once more and append the outcomes to the attempt table.

    ``attempts_table`` is the path of the attempt table (a folder) to read and
    append to, so that the next run leaves out what this one delivered; without
    it a copy in the run's folder is used.  New attempts are numbered after the
    largest attempt id.
    Without an endpoint the requests are spooled to a folder of the run.
    Returns the events that were posted, as listed before posting.
    """
    work = new_work_folder(spark, "redeliver_failed_events")
    if attempts_table is None:
        attempts_table = f"{work}/post_attempts"
        read_post_attempts(spark, folder).write.parquet(attempts_table)
    stored = spark.read.schema(POST_ATTEMPTS_SCHEMA).parquet(attempts_table)
    todo = stage_table(spark, undelivered_events(spark, folder, stored), "undelivered")
    if transport is None and root_url is None:
        transport = dl.SpoolTransport(f"{work}/spool")
        root_url = "spool://events"
    last_id = stored.agg(F.max("attempt_id")).scalar()
    posted = dl.post_events(todo.select("partition", "offset", "key", "body"), root_url, transport)
    new_attempts = posted.select(
        (F.coalesce(last_id, F.lit(0)) + F.lit(1) + F.monotonically_increasing_id()).alias("attempt_id"),
        F.col("partition").alias("event_partition"),
        F.col("offset").alias("event_offset"),
        "key",
        "url",
        "attempted_at",
        "status",
        "ok",
        "error",
        "elapsed_ms",
    )
    stage_table(spark, new_attempts, "new_attempts").write.mode("append").parquet(attempts_table)
    return todo


# Reference SQL (DuckDB dialect, tables as views under their own names) for
# the reports above, used to check them on small tables.
_ATTEMPTS_CTE = "WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM post_attempts ORDER BY attempt_id)"

LATEST_OUTCOMES_SQL = f"""
{_ATTEMPTS_CTE},
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY event_partition, event_offset
                       ORDER BY attempted_at DESC, attempt_id DESC) AS rn,
    count(*) OVER (PARTITION BY event_partition, event_offset) AS n,
    bool_or(ok) OVER (PARTITION BY event_partition, event_offset) AS any_ok
  FROM a)
SELECT event_partition, event_offset, key, url, ok, status, error,
       CAST(n AS INTEGER) AS attempts, any_ok AS ever_ok
FROM r WHERE rn = 1
"""

SUCCESS_RATE_SQL = f"""
{_ATTEMPTS_CTE}
SELECT url, CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       (count(*) FILTER (WHERE ok)) / count(*) AS success_rate
FROM a GROUP BY 1, 2
"""

STATUS_MIX_SQL = f"""
{_ATTEMPTS_CTE}
SELECT status, count(*) AS attempts, count(*) / (SELECT count(*) FROM a) AS share,
       count(DISTINCT error) AS distinct_errors
FROM a GROUP BY status
"""

REPEATED_SUCCESSES_SQL = f"""
{_ATTEMPTS_CTE}
SELECT event_partition, event_offset,
       first(key ORDER BY attempted_at DESC, attempt_id DESC) AS key,
       CAST(count(*) AS INTEGER) AS ok_posts,
       min(attempted_at) AS first_ok_at, max(attempted_at) AS last_ok_at
FROM a WHERE ok GROUP BY event_partition, event_offset HAVING count(*) >= 2
"""

ERROR_STREAKS_SQL = f"""
{_ATTEMPTS_CTE},
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY url ORDER BY attempted_at, attempt_id)
    - row_number() OVER (PARTITION BY url, ok ORDER BY attempted_at, attempt_id) AS island
  FROM a)
SELECT url, min(attempted_at) AS started_at, max(attempted_at) AS ended_at,
       CAST(count(*) AS INTEGER) AS failures,
       CAST(count(*) FILTER (WHERE status IS NULL) AS INTEGER) AS no_response
FROM o WHERE NOT ok GROUP BY url, island HAVING count(*) >= 3
"""


def delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Postable events no attempt has reached yet, per publication hour, oldest first.

    Sizes a redelivery run: how many events and listed files wait, and since
    when.  Columns: ``hour_start, events, files, oldest``.
    """
    events = ev.postable_events(read_event_log(spark, folder)).select(
        "partition", "offset", "timestamp", F.size("files").alias("files")
    )
    attempted = _attempts(spark, folder).select(
        F.col("event_partition").alias("partition"), F.col("event_offset").alias("offset")
    ).distinct()
    waiting = events.join(attempted, ["partition", "offset"], "left_anti")
    return waiting.groupBy(window_start(F.col("timestamp"), "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("files").cast("bigint").alias("files"),
        F.min("timestamp").alias("oldest"),
    )
