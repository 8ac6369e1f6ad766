"""Repair of landing files: topic records whose lines were lost or damaged land again.

A line belongs to the record with its topic partition and offset. Files hold
lines only, so the positions of the new ones are kept in a table beside them,
which later runs read too. Existing files are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans.incremental import is_complete
from aerolake.sources import topic
from aerolake.sources.landing import DEFAULT_MAX_RECORDS

POSITIONS = "partition int, offset long, line string"


def _one_line(text: Column) -> Column:
    return F.translate(text, "\r\n", "  ")


def unlanded_records(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Readable records without an undamaged line: partition, offset and the line to land.

    Texts are compared by digest, so only record positions and digests of the
    landed lines are shuffled.
    """
    place = [F.col("partition").cast("int").alias("partition"), F.col("offset").cast("long").alias("offset")]
    records = (messages.filter(topic.bad_message_reason("value").isNull())
               .select(*place, _one_line(topic.value_text("value")).alias("line")).withColumn("digest", F.sha2("line", 256)))
    good = landed.select(*place, F.sha2(_one_line(F.col("line")), 256).alias("digest"))
    return records.join(good, ["partition", "offset", "digest"], "left_anti").drop("digest").dropDuplicates(["partition", "offset"])


def repair_landing(messages: DataFrame, landed: DataFrame, folder: str, run: str) -> DataFrame:
    """Land what is missing in new files under ``folder``; returns the new lines read back, with their positions.

    ``landed`` holds the lines landed so far (partition, offset, line), without
    those of earlier repairs in the same folder. ``run`` is a new name for each
    run; one that died is finished by repeating it under its name. Nothing
    missing gives no landing file.
    """
    spark = messages.sparkSession
    positions, lines = f"{folder}/positions/run={run}", f"{folder}/lines/run={run}"
    if not is_complete(spark, positions):
        columns = ["partition", "offset", "line"]
        known = landed.select(*columns).unionByName(repaired_lines(spark, folder))
        unlanded_records(messages, known).write.mode("append").parquet(positions)
    missing = spark.read.schema(POSITIONS).parquet(positions)
    if missing.isEmpty():
        return missing
    if not is_complete(spark, lines):
        missing.select("line").write.mode("append").option("maxRecordsPerFile", DEFAULT_MAX_RECORDS).text(lines)
    written = spark.read.option("lineSep", "\n").text(lines).select(F.col("value").alias("line"))
    return missing.join(written, "line", "left_semi").select("partition", "offset", "line")


def repaired_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that earlier repairs landed, with their topic positions."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/positions")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], POSITIONS)
    return spark.read.schema(POSITIONS).parquet(f"{folder}/positions").select("partition", "offset", "line")
