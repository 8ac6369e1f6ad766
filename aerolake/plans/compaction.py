"""Compaction of landing files: many small NDJSON files become a few large ones per day.

Landing files arrive by the hundred lines, which makes every later listing and
read slow. Compaction copies their lines, as they are, into a folder of its own.
It reads the landing files as a stream, so Spark's checkpoint is the record of
what is compacted: a later run takes only files that came since, of any date.

Before a batch is written, its size decides into how many files it goes. Lines
are dealt over them by date and path in equal ranges, so a busy day is written by
many tasks and a quiet one by one. Each batch owns a folder named by its number.
A run that died halfway repeats its last batch, which replaces that folder; so no
line is lost and none comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import utc_date
from aerolake.sources.tables import ANY_AGE

#: Size to aim at for each file, before compression.
TARGET_BYTES = 256 << 20

COMPACTED_SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("batch", T.LongType()), T.StructField("landing_date", T.DateType())])


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder as a stream of path, modified and line."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file = F.col("_metadata")
    return reader.load(landing_dir).select(file["file_path"].alias("path"), file["file_modification_time"].alias("modified"), F.col("value").alias("line"))


def compact_landing(lines: DataFrame, target: str, checkpoint: str, target_bytes: int = TARGET_BYTES) -> None:
    """Add the lines of a stream (path, modified, line) to the compacted folder, then stop.

    ``target`` and ``checkpoint`` belong together. Line breaks inside a line become spaces.
    """
    def write(batch: DataFrame, number: int) -> None:
        size = batch.agg(F.sum(F.octet_length("line") + 1)).first()[0]
        if size is None:
            return
        (batch.select("path", F.translate("line", "\r\n", "  ").alias("value"), utc_date("modified").alias("landing_date"))
         .repartitionByRange(-(-size // target_bytes), "landing_date", "path")
         .select("value", "landing_date")
         .write.mode("overwrite").partitionBy("landing_date").text(f"{target}/batch={number}"))

    (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """All compacted lines with their landing_date; a filter on it skips other days' files."""
    return spark.read.schema(COMPACTED_SCHEMA).option("lineSep", "\n").text(target).select("landing_date", "line")
