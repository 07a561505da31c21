"""Schemas of the log envelope, file records, events and side tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A file record: the watched directory, the file name, two detection times
# written as ISO local date-times, and the size in bytes.
FILE_FIELDS = ("directory", "filename", "lastModifiedTime", "creationTime", "size")

FILE_TYPE = StructType(
    [
        StructField("directory", StringType()),
        StructField("filename", StringType()),
        StructField("lastModifiedTime", StringType()),
        StructField("creationTime", StringType()),
        StructField("size", LongType()),
    ]
)

# An event: the directory key, its code, and the files of one window.
# ``filelist.size`` is the number of files, not bytes.
FILELIST_TYPE = StructType(
    [
        StructField("size", IntegerType()),
        StructField("file", ArrayType(FILE_TYPE)),
    ]
)

EVENT_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("eventType", StringType()),
        StructField("filelist", FILELIST_TYPE),
    ]
)

# The envelope shared by the input log (file records) and the output log
# (events); the column names are those of Spark's Kafka source.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)

POST_ATTEMPTS_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("event_partition", IntegerType()),
        StructField("event_offset", LongType()),
        StructField("key", StringType()),
        StructField("url", StringType()),
        StructField("attempted_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("ok", BooleanType()),
        StructField("error", StringType()),
        StructField("elapsed_ms", IntegerType()),
    ]
)

DIR_ENTRIES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampNTZType()),
        StructField("length", LongType()),
        StructField("is_dir", BooleanType()),
    ]
)

PATH_RULES_SCHEMA = StructType(
    [
        StructField("priority", IntegerType()),
        StructField("pattern", StringType()),
        StructField("code", StringType()),
    ]
)

# Outcome of one HTTP delivery.
OUTCOME_SCHEMA = StructType(
    [
        StructField("ok", BooleanType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
    ]
)
