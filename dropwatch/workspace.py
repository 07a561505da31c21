"""Shared work folders for tables and checkpoints a job writes.

Jobs that write (log tables, outcome tables, stream checkpoints) put their
files under the session's checkpoint folder, ``spark.checkpoint.dir``, which
on a cluster names shared storage that every executor and a restarted driver
can reach.  On a cluster a job never picks a machine-local folder by itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is configured, a session that runs on one machine gets a new
    temporary folder; on a cluster that is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dropwatch-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "this job writes tables: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/dropwatch/{name}/{uuid.uuid4().hex}"


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Used where a job reads the same derived rows in several branches (a
    running maximum and its summary, a global maximum): the expensive steps
    before the table run once, each branch scans only the columns it needs,
    and the lineage is cut, so a lost executor does not replay them.
    The folder is removed when the session's JVM ends.
    """
    path = new_work_folder(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`stage_table`, but the table is gone after the ``with`` block; for jobs that run for ever."""
    path = new_work_folder(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote earlier in the same run."""
    files, path = _file_system(spark, path)
    files.delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    files, path = _file_system(spark, path)
    return files.exists(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name, so that readers see all of its files or none."""
    files, source = _file_system(spark, source)
    target = spark._jvm.org.apache.hadoop.fs.Path(target)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; it appears under its name once it is complete."""
    folder, _, name = path.rpartition("/")
    unfinished = f"{folder}/_{name}-{uuid.uuid4().hex}"
    files, target = _file_system(spark, unfinished)
    out = files.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    move_folder(spark, unfinished, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    files, path = _file_system(spark, path)
    if not files.exists(path):
        return None
    source = files.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones; none where the folder is missing."""
    files, path = _file_system(spark, path)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return [n for n in names if n[0] not in "._"]
