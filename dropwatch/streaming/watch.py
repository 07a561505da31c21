"""A directory watcher that remembers: it compares successive listings and reports each new entry once.

Whether an entry is new depends only on the listing before, never on its
modification time: a file that is changed is no arrival, and one that is moved in
with an old time is.  What existed at the first listing is not reported.  The
listings are taken and compared on the executors.  Each is kept until the next
has been compared with it, so a restarted watcher also reports what was created
while it was down.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import strip_file_scheme
from ..schemas import LOG_SCHEMA
from ..sources.dirlisting import read_listing
from ..sources.listing import append_arrivals, with_path_parts
from ..workspace import move_folder, path_exists, remove_folder

LOG_PARTITIONS = 8
#: Offsets of one listing's records in each log partition.
OFFSETS_OF_LISTING = 1 << 36
ENTRIES_DDL = "path string, directory string, name string, length bigint"


class Watcher:
    """Compares listings and appends what was created to an input log; all its files are under ``root``."""

    def __init__(self, spark: SparkSession, root: str, partitions: int = LOG_PARTITIONS):
        self.spark, self.root, self.partitions = spark, root, partitions
        self._own: set[int] = set()

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _listed(self, number: int) -> str:
        return f"{self.root}/listings/{number}"

    def take(self, listing: DataFrame, number: int) -> int:
        """Compare listing ``number`` with the one before and publish what is new; returns how many entries.

        ``listing`` has ``path`` and ``length`` of the entries of watched
        directories.  Entries without a readable length are not reported, now or
        later.  A listing that was stored before an interruption is used again
        instead of the new one.
        """
        spark, path, found = self.spark, self._listed(number), f"{self.root}/created/{number}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            entries = with_path_parts(listing).select("path", strip_file_scheme(F.col("parent")).alias("directory"), "name", "length")
            entries.write.mode("overwrite").parquet(path)
            self._own.add(number)
        count = 0
        if number > 0 and not path_exists(spark, f"{self.log_path}/{number}"):
            now, before = (spark.read.schema(ENTRIES_DDL).parquet(self._listed(n)) for n in (number, number - 1))
            now.where("length IS NOT NULL").join(before.select("path"), "path", "left_anti").write.mode("overwrite").parquet(found)
            unfinished = f"{self.root}/unfinished/{uuid.uuid4().hex}"
            spark.createDataFrame([], LOG_SCHEMA).write.parquet(unfinished)
            count = append_arrivals(spark.read.schema(ENTRIES_DDL).parquet(found), unfinished, self.partitions, first=number * OFFSETS_OF_LISTING)
            move_folder(spark, unfinished, f"{self.log_path}/{number}")
        if number - 2 in self._own:
            remove_folder(spark, self._listed(number - 2))
        return count

    def created(self, number: int) -> DataFrame:
        """Entries that were new in listing ``number`` (1 or more): ``path, directory, name, length``."""
        return self.spark.read.schema(ENTRIES_DDL).parquet(f"{self.root}/created/{number}")


def start_watch(spark: SparkSession, directories: list[str], root: str, interval: str = "10 seconds") -> StreamingQuery:
    """Watch mounted directories; records of new entries go to the log under ``root``, which the pipeline can stream.

    Every ``interval`` one micro-batch takes one listing.
    """
    watcher = Watcher(spark, root)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").option("numPartitions", "1").load()
    return (
        ticks.writeStream.foreachBatch(lambda _, number: watcher.take(read_listing(spark, directories), number) and None)
        .trigger(processingTime=interval)
        .option("checkpointLocation", f"{root}/checkpoint")
        .start()
    )
