"""Table reads and writes.

Tables are addressed by path or by their name in Spark's catalog (anything
without a slash, such as ``lake.positions``), in a format that defaults to Parquet.
Batch reads always pass the fixed schema, so nothing is inferred and column
pruning and filter pushdown reach the scan. Streaming reads of a table use
Spark's file source, which records the files it has read in the query's
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolake.schemas import EVENT_SCHEMA, SNAPSHOT_SCHEMA, TOPIC_SCHEMA
from aerolake.session import table_path

DEFAULT_FORMAT = "parquet"

# Spark's file source skips files much older than the newest one it has seen, a
# week by default; back-filled and copied files have to be read too.
ANY_AGE = "36500d"

LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = "100"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

LANDING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("modified", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

#: Landed lines with the topic record that each was written from.
LANDED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("modified", T.TimestampType(), True),
        T.StructField("partition", T.LongType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def is_table_name(target: str) -> bool:
    """Whether a target is the name of a catalog table and not a path, which has a slash."""
    return "/" not in target


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reaches, is a single file."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isFile()


def prefer_few_listing_tasks(spark: SparkSession) -> None:
    """List the files of a stream in at most 100 tasks unless the session names a number.

    Spark lists each micro-batch's files in a job with a task per file, up to
    10,000. Each task's result costs the driver far more than a file's entry.
    """
    if not spark.conf.get(LISTING_TASKS_KEY, None):
        spark.conf.set(LISTING_TASKS_KEY, LISTING_TASKS)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a whole table, given by path or by its name in the catalog, as a batch."""
    if is_table_name(path):
        return spark.read.table(path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table of a data folder."""
    return read_table(spark, table_path(data_dir, "flight_events"), EVENT_SCHEMA)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved API responses of a data folder."""
    return read_table(spark, table_path(data_dir, "snapshots"), SNAPSHOT_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records of a data folder."""
    return read_table(spark, table_path(data_dir, "messages"), MESSAGE_SCHEMA)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing-file lines of a data folder, one row per line."""
    return read_table(spark, table_path(data_dir, "landing_lines"), LANDING_LINE_SCHEMA)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = DEFAULT_FORMAT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the rows appended to a table since the query's last run.

    A path naming a single file is streamed through its folder with a file
    name filter, since the file source only watches folders.
    """
    prefer_few_listing_tasks(spark)
    if is_table_name(path):
        return spark.readStream.option("maxFileAge", ANY_AGE).table(path)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_flight_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event table as a stream, read in row order."""
    return stream_table(spark, table_path(data_dir, "flight_events"), EVENT_SCHEMA)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A file-backed stand-in for the event topic: records in offset order."""
    return stream_table(spark, table_path(data_dir, "messages"), MESSAGE_SCHEMA)


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT,
                    partition_by: list[str] | None = None) -> None:
    """Replace a table's whole contents."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_table_name(path):
        writer.saveAsTable(path)
    else:
        writer.save(path)


def append_stream(stream: DataFrame, path: str, checkpoint: str,
                  fmt: str = DEFAULT_FORMAT, processing_time: str | None = None,
                  output_mode: str = "append",
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Start appending a stream to a table, creating it on first use.

    The checkpoint holds the source progress and any operator state; a table
    and its checkpoint must be kept or discarded together. Without a
    processing time the query processes what is available and stops.
    """
    writer: DataStreamWriter = (
        stream.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = (
        writer.trigger(processingTime=processing_time)
        if processing_time
        else writer.trigger(availableNow=True)
    )
    return writer.toTable(path) if is_table_name(path) else writer.start(path)


def run_available(stream: DataFrame, path: str, checkpoint: str,
                  fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Process everything available into a table, then stop."""
    append_stream(stream, path, checkpoint, fmt, partition_by=partition_by).awaitTermination()


__all__ = [
    "DEFAULT_FORMAT",
    "EVENT_SCHEMA",
    "LANDED_RECORD_SCHEMA",
    "LANDING_LINE_SCHEMA",
    "MESSAGE_SCHEMA",
    "SNAPSHOT_SCHEMA",
    "TOPIC_SCHEMA",
    "append_stream",
    "overwrite_table",
    "prefer_few_listing_tasks",
    "read_flight_events",
    "read_landing_lines",
    "read_messages",
    "read_snapshots",
    "read_table",
    "run_available",
    "stream_flight_events",
    "stream_messages",
    "stream_table",
]
