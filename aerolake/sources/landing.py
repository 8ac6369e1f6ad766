"""NDJSON landing files.

Landing files are write-once: each write adds new files under fresh names and
never replaces one. A file holds at most ``max_records`` lines (a hard cap),
one compact JSON object per line with every field present and nulls written
out. Nothing is written for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources import topic

DEFAULT_MAX_RECORDS = 100


def land_ndjson(events: DataFrame, landing_dir: str,
                max_records: int = DEFAULT_MAX_RECORDS) -> bool:
    """Append events to a landing folder as new NDJSON files.

    Returns False, writing nothing, when there are no events. The emptiness
    probe reads at most one row.
    """
    lines = topic.encode_events(events).select(F.col("value").cast("string"))
    if lines.isEmpty():
        return False
    lines.write.mode("append").option("maxRecordsPerFile", max_records).text(landing_dir)
    return True


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed line decoded with the fixed 15-field schema."""
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(landing_dir)
    )
    return topic.decode_lines(lines, "value")


def landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files of a landing folder with size and modification time.

    The binary file source lists the files; only metadata columns are
    selected, so file contents are never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("modified"))
    )
