"""Running the streaming pipeline: sources, sinks, checkpoints and triggers.

One streaming query reads the input log.  For each micro-batch it

1. writes every record, each log position once, to the *validated* table
   (``status`` is ``clean`` or ``quarantine``);
2. writes the valid ones with their windows to a folder of *open* records, and
   those that come too late to the *late* table;
3. publishes the events of all windows that no partition can add to any more,
   that is, whose end plus grace the slowest partition's clock has passed;
4. stores how far every partition got, what is still open, and the counts.

The caller names the partitions of the log, so one that has not delivered yet
holds back what it may still add to.  With ``idle`` a partition does so only
that long after its last record.  When the input has ended, :func:`publish_rest`
publishes what the latest record closes.

A micro-batch reads the open records of the windows it publishes and nothing
older, however long the stream has run.  Every step writes to a folder of its
batch and a finished batch is never run again, so a restarted query neither
loses nor repeats rows.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timing import duration_micros, epoch_micros, from_instant
from ..operators.windows import DEFAULT_GRACE, DEFAULT_WIDTH
from ..schemas import LOG_SCHEMA
from ..workspace import file_names, move_folder, new_work_folder, path_exists, read_text, remove_folder, write_text
from .aggregate import EVENTS_DDL, closed_events
from .ingest import LATE_COLUMNS, LATE_DDL, TIMED_DDL, VALIDATED_DDL, first_reads, start_on_arrivals, timed_records, validated_batch

PROGRESS_DDL = "batch bigint, closed_until bigint, records bigint, quarantined bigint, late bigint, events bigint"
#: How long a log position is remembered, to drop copies of it that arrive later.
REMEMBER = "7 days"


@dataclass(frozen=True)
class PipelinePaths:
    """Folders of one deployment of the pipeline."""

    root: str

    @property
    def validated(self) -> str:
        return f"{self.root}/validated"

    @property
    def open(self) -> str:
        return f"{self.root}/open"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/pipeline"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "PipelinePaths":
        return cls(new_work_folder(spark, name))


@dataclass(frozen=True)
class State:
    """What one micro-batch hands to the next; times are epoch microseconds."""

    batch: int = -1
    closed_until: int | None = None
    records: int = 0
    quarantined: int = 0
    late: int = 0
    events: int = 0
    #: Largest timestamp of each log partition that has delivered a valid record.
    clocks: dict[int, int] = field(default_factory=dict)
    #: When each expected partition last did so, by this machine's clock.
    heard: dict[int, int] = field(default_factory=dict)
    #: Folders of open records, with the first and last window end in each.
    open: list[tuple[str, int, int]] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, paths: PipelinePaths, batch: int) -> "State":
        text = read_text(spark, f"{paths.state}/{batch}-rest") or read_text(spark, f"{paths.state}/{batch}")
        if text is None:
            return cls(batch)
        found = json.loads(text)
        for name in ("clocks", "heard"):
            found[name] = {int(p): t for p, t in found[name].items()}
        return cls(**found)

    def save(self, spark: SparkSession, paths: PipelinePaths, name: str) -> None:
        write_text(spark, f"{paths.state}/{name}", json.dumps(asdict(self)))

    def passed(self, now: int, idle: int | None) -> int | None:
        """Up to which time every partition that is waited for has delivered; None where one has not begun."""
        waited_for = [p for p, t in self.heard.items() if idle is None or now - t < idle]
        if not waited_for:
            return max(self.clocks.values(), default=None)
        if any(p not in self.clocks for p in waited_for):
            return None
        return min(self.clocks[p] for p in waited_for)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet log (a folder or a glob of files) read as a stream, explicit schema."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic read as a stream, in the log envelope layout.

    Needs the Kafka connector on the classpath.  Reading starts at the
    earliest offsets unless ``startingOffsets`` is given.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset", from_instant(F.col("timestamp")).alias("timestamp")
    )


def log_partitions(log: DataFrame) -> list[int]:
    """The partitions that a stored log has records of (a few numbers)."""
    return [r["partition"] for r in log.select("partition").distinct().collect()]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).option("recursiveFileLookup", "true").parquet(path)


def _with_ticks(log: DataFrame) -> DataFrame:
    """Add a row without a position each second, so that micro-batches run while no record arrives."""
    ticks = log.sparkSession.readStream.format("rate").option("rowsPerSecond", "1").option("numPartitions", "1").load()
    return log.unionByName(ticks.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in log.schema)))


def start_pipeline(
    spark: SparkSession,
    log: DataFrame,
    paths: PipelinePaths,
    partitions: Iterable[int],
    width: str = DEFAULT_WIDTH,
    grace: str = DEFAULT_GRACE,
    idle: str | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    quarantine: bool = True,
    remember: str = REMEMBER,
) -> StreamingQuery:
    """Start the query that validates the log and publishes window events.

    ``partitions`` are those of the log that may deliver records; a window is
    published once all of them have passed it.  One that turns up without being
    named is waited for from then on.  ``idle`` (a duration, by default without
    end) is how long a silent partition is waited for; what it delivers later for
    published windows is stored as late.

    ``width`` is the length of the windows, ``grace`` how long they stay open for
    late records.  Both, and whether ``idle`` is given, must stay the same for one
    set of ``paths``.
    """
    for path, ddl in ((paths.validated, VALIDATED_DDL), (paths.events, EVENTS_DDL), (paths.late, LATE_DDL)):
        if not path_exists(spark, path):
            spark.createDataFrame([], ddl).write.parquet(f"{path}/start")
    expected, patience = list(partitions), idle and duration_micros(idle)
    own_folders: set[str] = set()

    def process(batch: DataFrame, number: int) -> None:
        if path_exists(spark, f"{paths.state}/{number}"):
            return  # finished before the query stopped
        before = State.load(spark, paths, number - 1)
        now = time.time_ns() // 1000
        before = replace(before, heard={p: now for p in expected} | before.heard)
        validated_batch(batch.where(F.col("partition").isNotNull()), number, quarantine).write.mode("overwrite").parquet(f"{paths.validated}/{number}")
        found = _table(spark, f"{paths.validated}/{number}", VALIDATED_DDL)
        latest = F.max(F.when(F.col("valid"), epoch_micros(F.col("timestamp")))).alias("clock")
        seen = found.groupBy("partition").agg(latest, F.count("*").alias("n"), F.count_if("valid").alias("valid")).collect()
        new_clocks = {r["partition"]: r["clock"] for r in seen if r["valid"]}
        after = replace(
            before,
            batch=number,
            records=sum(r["n"] for r in seen),
            quarantined=sum(r["n"] - r["valid"] for r in seen),
            late=0,
            events=0,
            clocks={p: max(t for t in (before.clocks.get(p), new_clocks.get(p)) if t is not None) for p in before.clocks | new_clocks},
            heard=before.heard | {p: now for p in new_clocks},
        )
        if new_clocks:
            folder = f"{paths.open}/{number}"
            counts = Observation()
            kept_end = F.when(~F.col("late"), epoch_micros(F.col("window_end")))
            timed_records(found, before.clocks, before.closed_until, width, grace).observe(
                counts, F.count_if("late").alias("late"), F.min(kept_end).alias("first"), F.max(kept_end).alias("last")
            ).write.mode("overwrite").parquet(folder)
            own_folders.add(folder)
            late, first, last = (counts.get[x] for x in ("late", "first", "last"))
            if late:
                _table(spark, folder, TIMED_DDL).where("late").select(*LATE_COLUMNS).write.mode("overwrite").parquet(f"{paths.late}/{number}")
            after = replace(after, late=late, open=before.open + ([(folder, first, last)] if first is not None else []))
        _publish(spark, paths, after, after.passed(now, patience), width, grace, 2 * number, f"{number}", own_folders)

    log = first_reads(log, remember)
    writer = (_with_ticks(log) if idle else log).writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return start_on_arrivals(_trigger(writer, available_now, interval), spark)


def _publish(spark, paths: PipelinePaths, state: State, until: int | None, width: str, grace: str, run: int, name: str, own_folders: set[str]) -> None:
    """Publish the windows that close by ``until``, then store the state under ``name``."""
    decided = read_text(spark, f"{paths.root}/closing/{name}")  # by an attempt that did not finish
    until = int(decided) if decided else until
    closed = []
    if until is not None and (state.closed_until is None or until > state.closed_until):
        end = until - duration_micros(grace)
        closing = [folder for folder, first, _ in state.open if first <= end]
        if closing:
            if not decided:
                write_text(spark, f"{paths.root}/closing/{name}", str(until))
            target = f"{paths.events}/{name}"
            if not path_exists(spark, target):
                events = closed_events(spark.read.schema(TIMED_DDL).parquet(*closing), state.closed_until, until, width, grace, run)
                events.write.mode("overwrite").parquet(f"{paths.root}/unfinished/{name}")
                move_folder(spark, f"{paths.root}/unfinished/{name}", target)
            state = replace(state, events=_table(spark, target, EVENTS_DDL).count())
        closed = [x for x in state.open if x[2] <= end]
        state = replace(state, closed_until=until, open=[x for x in state.open if x[2] > end])
    state.save(spark, paths, name)
    for folder, _, _ in closed:
        if folder in own_folders:  # those of an earlier run stay, unread
            remove_folder(spark, folder)


def publish_rest(spark: SparkSession, paths: PipelinePaths, width: str = DEFAULT_WIDTH, grace: str = DEFAULT_GRACE) -> None:
    """Publish the windows that the latest record of all partitions closes; for when the input has ended."""
    number = max((int(name) for name in file_names(spark, paths.state) if name.isdigit()), default=None)
    if number is not None and not path_exists(spark, f"{paths.state}/{number}-rest"):
        state = replace(State.load(spark, paths, number), records=0, quarantined=0, late=0, events=0)
        _publish(spark, paths, state, max(state.clocks.values(), default=None), width, grace, 2 * number + 1, f"{number}-rest", set())


def run_available(
    spark: SparkSession,
    log: DataFrame,
    paths: PipelinePaths,
    partitions: Iterable[int],
    width: str = DEFAULT_WIDTH,
    grace: str = DEFAULT_GRACE,
    ended: bool = True,
) -> None:
    """Process everything the log holds now, then stop; ``ended`` says that no more will come."""
    start_pipeline(spark, log, paths, partitions, width, grace).awaitTermination()
    if ended:
        publish_rest(spark, paths, width, grace)


def read_validated_stream(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    return spark.readStream.schema(VALIDATED_DDL).option("recursiveFileLookup", "true").parquet(paths.validated)


def read_validated(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The validated table as a batch."""
    return _table(spark, paths.validated, VALIDATED_DDL)


def read_late(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The records that were left out of the events because their window had closed."""
    return _table(spark, paths.late, LATE_DDL)


def read_events_stream(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The output log as a stream, in the log envelope; it grows while the pipeline runs."""
    return spark.readStream.schema(EVENTS_DDL).option("recursiveFileLookup", "true").parquet(paths.events).select(*LOG_SCHEMA.fieldNames())


def read_events(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The events table as a batch."""
    return _table(spark, paths.events, EVENTS_DDL)


def read_progress(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """Records received, quarantined and late, and events published, by micro-batch."""
    return spark.read.schema(PROGRESS_DDL).json(paths.state)


def start_kafka_sink(
    events: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Publish a stream of envelope rows (``key``, ``value``) to a Kafka topic.

    Works on the events table read as a stream, so publication is decoupled
    from aggregation and has its own checkpoint.  Needs the Kafka connector.
    """
    writer = (
        events.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, "10 seconds").start()
