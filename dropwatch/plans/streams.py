"""Streaming jobs run to completion over the input log.

Each job reads ``record_log`` as a stream, runs the streaming pipeline in a
fresh folder under the checkpoint folder, and returns the table it wrote.  The
same queries run continuously with a processing-time trigger (see
:mod:`dropwatch.streaming.pipeline` and :mod:`dropwatch.streaming.service`).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery as delivery_ops
from ..operators.validate import flat_file_columns
from ..sources.listing import arrival_records, arrivals
from ..schemas import LOG_SCHEMA
from ..sources.logs import to_log_rows, write_log
from ..sources.tables import read_dir_entries, read_record_log, table_path
from ..streaming import counts
from ..streaming import delivery as delivery_stream
from ..streaming import pipeline as pl
from ..streaming import service
from ..workspace import move_folder, new_work_folder
from .listing import LOG_PARTITIONS, WATCH_START

#: Window length and grace of the service job, in minutes.
WINDOW_MINUTES = 5


def _log_glob(folder: str) -> str:
    return table_path(folder, "record_log").removesuffix(".parquet") + "*.parquet"


def _ingested(spark: SparkSession, folder: str, name: str) -> pl.PipelinePaths:
    paths = pl.PipelinePaths.fresh(spark, name)
    pl.run_available(spark, pl.read_log_stream(spark, _log_glob(folder)), paths, pl.log_partitions(read_record_log(spark, folder)))
    return paths


EVENT_COLUMNS = ["name", "window_start", "window_end", "event_type", "file_count", "payload"]


def stream_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Closed window events of the streaming pipeline after the whole log is read."""
    paths = _ingested(spark, folder, "stream_file_events")
    return pl.read_events(spark, paths).select(*EVENT_COLUMNS)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Records the streaming pipeline drops as late, as written to its table."""
    paths = _ingested(spark, folder, "stream_late_data")
    return pl.read_late(spark, paths).drop("file")


def stream_record_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and quarantined records written by the streaming ingest, each position once."""
    paths = _ingested(spark, folder, "stream_record_ingest_quarantine")
    return pl.read_validated(spark, paths).select(
        "partition", "offset", "key_text", "valid", "reason", *flat_file_columns("file")
    )


def _delivered_in_slices(spark: SparkSession, log: DataFrame, root: str, source: str, slices: int) -> Iterator[int]:
    """Let a stored log arrive in the folder ``source`` slice by slice; yields after each.

    Each log partition is cut at offsets of its own, so partitions reach very
    different times in a slice, and the first slice has only some of them.  A slice
    appears at once, so no micro-batch sees a part of it.
    """
    ends = log.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    share = (F.col("offset") - F.col("first")) / (F.col("last") - F.col("first") + 1)
    # The power moves the cuts of each partition: some deliver most of their records early, others late.
    index = F.floor(F.pow(share, 1 + F.col("partition") % 3) * slices)
    index = F.when(F.col("partition") % 2 == 1, F.greatest(index, F.lit(1))).otherwise(index).cast("int")
    in_slices = log.join(F.broadcast(ends), "partition")
    for i in range(slices):
        write_log(in_slices.where(index == i), f"{root}/arriving/{i}")
        move_folder(spark, f"{root}/arriving/{i}", f"{source}/{i}")
        yield i


def resume_file_events(spark: SparkSession, folder: str, slices: int = 3) -> DataFrame:
    """Events after the log arrived in slices, with the pipeline stopped and restarted between them."""
    paths = pl.PipelinePaths.fresh(spark, "resume_file_events")
    log, source = read_record_log(spark, folder), f"{paths.root}/input"
    partitions = pl.log_partitions(log)
    for i in _delivered_in_slices(spark, log, paths.root, source, slices):
        pl.run_available(spark, pl.read_log_stream(spark, source), paths, partitions, ended=i == slices - 1)
    return pl.read_events(spark, paths).select(*EVENT_COLUMNS)


def stream_and_deliver_events(
    spark: SparkSession, folder: str, window_minutes: int = WINDOW_MINUTES, root_url: str | None = None, transport=None, slices: int = 2
) -> DataFrame:
    """Run the service while the log arrives: closed windows are published and posted, each event once.

    Returns one row per published event with its position in the output log and
    the endpoint's answer.  Without an endpoint the requests are spooled to a
    folder of the run.
    """
    paths = pl.PipelinePaths.fresh(spark, "stream_and_deliver_events")
    if transport is None and root_url is None:
        transport, root_url = _spool(paths.root)
    log, source = read_record_log(spark, folder), f"{paths.root}/input"
    width = f"{window_minutes} minutes"
    running = service.start_service(
        spark, _empty_log(spark, source), paths, pl.log_partitions(log), root_url, transport, width, width, interval="1 second"
    )
    try:
        for _ in _delivered_in_slices(spark, log, paths.root, source, slices):
            running.pipeline.processAllAvailable()
        running.finish()
    finally:
        running.stop()
    return service.posted_events(spark, paths)


def stream_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly file counts per directory, kept current as the log streams in."""
    paths = _ingested(spark, folder, "stream_arrival_counts")
    table = f"{paths.root}/counts"
    counts.start_counts(spark, pl.read_validated_stream(spark, paths), table, f"{paths.root}/checkpoints/counts").awaitTermination()
    return counts.current_counts(spark, table)


def _spool(root: str):
    """A spool transport in the run's folder, for runs without an endpoint."""
    return delivery_ops.SpoolTransport(f"{root}/spool"), "spool://events"


def deliver_event_stream(
    spark: SparkSession, folder: str, root_url: str | None = None, transport=None
) -> DataFrame:
    """Post every event of the output log once, read as a stream; return the outcomes.

    Without an endpoint the requests are spooled to a folder of the run.
    Undecodable events are quarantined; the checkpoint lets a stopped run
    resume after the last batch whose outcomes it stored.
    """
    root = new_work_folder(spark, "deliver_events")
    if transport is None and root_url is None:
        transport, root_url = _spool(root)
    log = pl.read_log_stream(spark, table_path(folder, "event_log").removesuffix(".parquet") + "*.parquet")
    delivery_stream.start_delivery(
        spark,
        log,
        f"{root}/outcomes",
        f"{root}/checkpoints/delivery",
        root_url,
        transport,
        quarantine_path=f"{root}/quarantine",
    ).awaitTermination()
    return delivery_stream.stored_outcomes(spark, f"{root}/outcomes")


def end_to_end_file_events(
    spark: SparkSession, folder: str, since: str = WATCH_START, root_url: str | None = None, transport=None
) -> DataFrame:
    """Arrivals become records, records become closed events, events become posts.

    New entries of the directory listing are published to an input log,
    the streaming pipeline turns the log into closed window events, and each
    event is posted once.  Returns one delivery outcome per event.
    """
    paths = pl.PipelinePaths.fresh(spark, "end_to_end")
    if transport is None and root_url is None:
        transport, root_url = _spool(paths.root)
    input_log = f"{paths.root}/input_log"
    arrived = arrivals(read_dir_entries(spark, folder), since)
    write_log(to_log_rows(arrival_records(arrived, LOG_PARTITIONS), "key_text", "json"), f"{paths.root}/arriving")
    running = service.start_service(spark, _empty_log(spark, input_log), paths, range(LOG_PARTITIONS), root_url, transport, interval="1 second")
    try:
        move_folder(spark, f"{paths.root}/arriving", f"{input_log}/arrivals")
        running.finish()
    finally:
        running.stop()
    return delivery_stream.stored_outcomes(spark, f"{paths.root}/outcomes").select("key", "body", "ok", "status", "error")


def _empty_log(spark: SparkSession, path: str) -> DataFrame:
    """A stream over a log folder that has no records yet."""
    write_log(spark.createDataFrame([], LOG_SCHEMA), f"{path}/start")
    return pl.read_log_stream(spark, path)
