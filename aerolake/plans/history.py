"""The history of the aircraft dimension: every version with its period of validity.

A version is a run of observations of one aircraft with the same callsign and
country. An observation that arrives late may split a version, stretch it or
shorten it, so versions alone aren't enough to merge it in. Next to the history
lies a table of candidates, cut by day: each aircraft's first observation of a
day, and those that differ from the one before on the same day.

New arrivals change the candidates of their own days and nothing else. Only those
days are read again from the cleaned table and replaced. The history then
follows from all candidates, which are few: those that repeat the candidate
before start no version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import epoch_to_timestamp, utc_date
from aerolake.operators.analytics import with_previous_in_track
from aerolake.plans import incremental
from aerolake.sources.tables import overwrite_table

VALUES = ["callsign", "origin_country"]
CANDIDATE_SCHEMA = T.StructType([T.StructField("icao24", T.StringType()), T.StructField("event_time", T.LongType()),
                                 *[T.StructField(c, T.StringType()) for c in VALUES], T.StructField("event_date", T.DateType())])


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}callsign").eqNullSafe(F.col(f"{b}callsign")) & F.col(f"{a}origin_country").eqNullSafe(F.col(f"{b}origin_country"))


def version_candidates(cleaned: DataFrame) -> DataFrame:
    """Observations that may start a version, judged within each aircraft's day."""
    rows = cleaned.filter("event_timestamp IS NOT NULL").select("icao24", "event_time", *VALUES, utc_date("event_timestamp").alias("event_date"))
    day = Window.partitionBy("icao24", "event_date").orderBy("event_time")
    before = F.lag(F.struct("event_time", *VALUES)).over(day)
    return rows.withColumn("before", before).filter(F.col("before").isNull() | ~_same("", "before.")).select(*CANDIDATE_SCHEMA.names)


def versions(candidates: DataFrame) -> DataFrame:
    """The history: icao24, callsign, origin_country, valid_from and valid_to, null for the newest."""
    rows = candidates.select("icao24", "event_time", *VALUES)
    starts = with_previous_in_track(rows, VALUES).filter(F.col("_prev").isNull() | ~_same("", "_prev.")).drop("_prev")
    # a version ends where the next one starts
    ended = with_previous_in_track(starts, VALUES).filter("_prev IS NOT NULL").select("icao24", "_prev", F.col("event_time").alias("until"))
    newest = starts.groupBy("icao24").agg(F.max(F.struct("event_time", *VALUES)).alias("_prev")).withColumn("until", F.lit(None).cast("long"))
    return ended.unionByName(newest).select(
        "icao24", *[f"_prev.{c}" for c in VALUES], epoch_to_timestamp(F.col("_prev.event_time")).alias("valid_from"), epoch_to_timestamp("until").alias("valid_to"))


def _write_history(spark: SparkSession, root: str) -> None:
    overwrite_table(versions(spark.read.schema(CANDIDATE_SCHEMA).parquet(f"{root}/candidates")), f"{root}/history")


def build_history(cleaned: DataFrame, root: str) -> None:
    """Write candidates and history from a whole cleaned table."""
    overwrite_table(version_candidates(cleaned).repartition("event_date"), f"{root}/candidates", partition_by=["event_date"])
    _write_history(cleaned.sparkSession, root)


def merge_history(cleaned: DataFrame, arrived: DataFrame, root: str, staging: str) -> None:
    """Bring a stored history up to date with newly arrived observations.

    ``cleaned`` is the whole cleaned table, the arrived rows included;
    ``staging`` is a new folder for each merge, used again if that merge is repeated.
    """
    spark = cleaned.sparkSession
    days = arrived.select(utc_date("event_timestamp").alias("event_date")).filter("event_date IS NOT NULL").distinct()
    touched = cleaned.withColumn("event_date", utc_date("event_timestamp")).join(days, "event_date", "left_semi").drop("event_date")
    incremental.replace_partitions(spark, version_candidates(touched), f"{root}/candidates", staging, "event_date", CANDIDATE_SCHEMA)
    _write_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/history")
