"""The whole service as running queries: records become events, and events are posted while more records arrive.

Two streaming queries share the output log.  One validates the input log and
publishes closed windows; the other reads what is published and posts it.  Each
has a checkpoint of its own, so a slow endpoint delays posts but no events, and
both go on where they were after a restart.  When one of them fails, the other
is stopped too.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.windows import DEFAULT_GRACE, DEFAULT_WIDTH
from . import pipeline as pl
from .delivery import start_delivery, stored_outcomes

POSTED_COLUMNS = ["partition", "offset", "name", "window_start", "window_end", "event_type", "file_count", "payload", "ok", "status", "error"]


@dataclass
class Service:
    """The running queries of one deployment."""

    spark: SparkSession
    paths: pl.PipelinePaths
    width: str
    grace: str
    pipeline: StreamingQuery
    delivery: StreamingQuery

    def wait(self, seconds: int | None = None) -> bool:
        """Wait until both queries have ended, or for some seconds; True when they have. An error of one ends both and is raised."""
        queries = (self.pipeline, self.delivery)
        waited = 0
        while any(q.isActive for q in queries):
            for query in queries:
                if query.exception() is not None:
                    self.stop()
                    raise query.exception()
            if seconds is not None and waited >= seconds:
                return False
            (self.pipeline if self.pipeline.isActive else self.delivery).awaitTermination(1)
            waited += 1
        return True

    def stop(self) -> None:
        """Stop both queries; a service started on the same folders goes on from here."""
        self.pipeline.stop()
        self.delivery.stop()

    def finish(self) -> None:
        """The input has ended: read the rest of it, publish what its latest record closes, post that, and stop."""
        self.pipeline.processAllAvailable()
        self.pipeline.stop()
        pl.publish_rest(self.spark, self.paths, self.width, self.grace)
        self.delivery.processAllAvailable()
        self.delivery.stop()


def start_service(
    spark: SparkSession,
    log: DataFrame,
    paths: pl.PipelinePaths,
    partitions: Iterable[int],
    root_url: str,
    transport=None,
    width: str = DEFAULT_WIDTH,
    grace: str = DEFAULT_GRACE,
    idle: str | None = None,
    interval: str = "10 seconds",
) -> Service:
    """Start validating, publishing and posting; the arguments are those of the two queries.

    With ``idle`` the input never counts as ended, so stop such a service with
    :meth:`Service.stop`.
    """
    pipeline = pl.start_pipeline(spark, log, paths, partitions, width, grace, idle, available_now=False, interval=interval)
    delivery = start_delivery(
        spark,
        pl.read_events_stream(spark, paths),
        f"{paths.root}/outcomes",
        f"{paths.root}/checkpoints/delivery",
        root_url,
        transport,
        quarantine_path=f"{paths.root}/undeliverable",
        available_now=False,
        interval=interval,
    )
    return Service(spark, paths, width, grace, pipeline, delivery)


def posted_events(spark: SparkSession, paths: pl.PipelinePaths) -> DataFrame:
    """Every published event with the endpoint's answer, null where it has not been posted yet."""
    outcomes = stored_outcomes(spark, f"{paths.root}/outcomes").select("partition", "offset", "ok", "status", "error")
    return pl.read_events(spark, paths).join(outcomes, ["partition", "offset"], "left").select(*POSTED_COLUMNS)


def service_counts(spark: SparkSession, paths: pl.PipelinePaths) -> DataFrame:
    """One row: records received, quarantined and late, events published, events posted, and those the endpoint took."""
    received = pl.read_progress(spark, paths).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "quarantined", "late", "events")))
    posted = stored_outcomes(spark, f"{paths.root}/outcomes").agg(F.count("*").alias("posted"), F.count_if("ok").alias("accepted"))
    return received.join(posted, F.lit(True))
