"""Corrections of stored tables: days built anew, aircraft taken out.

The tables lie in one folder: ``raw``, ``cleaned`` and ``positions``, the latter
two and ``metrics`` cut by UTC event date, ``dimension``, and ``removed``, the
codes of aircraft that must not be stored.

* A rebuild reads only the raw rows of the chosen days and replaces those days.
* A removal writes the tables without the aircraft to a new folder. Readers move
  there at once and never see a table half done; the old folder, which still
  holds the aircraft, is then for its owner to delete.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import utc_date
from aerolake.operators import marts, refine
from aerolake.plans import incremental
from aerolake.schemas import EVENT_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

DATE = T.StructField("event_date", T.DateType())
DATED = {"cleaned": T.StructType([*SILVER_SCHEMA, DATE]), "positions": T.StructType([*POSITION_SCHEMA, DATE])}
COLUMNS = {"cleaned": SILVER_COLUMNS, "positions": POSITION_COLUMNS}


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored raw, cleaned or positions table."""
    if name == "raw":
        return spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/raw")
    return spark.read.schema(DATED[name]).parquet(f"{root}/{name}").select(*COLUMNS[name])


def _write_dated(rows: DataFrame, path: str) -> None:
    """Write a table cut by date; ranges of aircraft share a day's work among tasks."""
    (rows.withColumn("event_date", utc_date("event_timestamp")).repartitionByRange("event_date", "icao24", "event_timestamp")
     .write.partitionBy("event_date").parquet(path))


def build_tables(cleaned: DataFrame, events: DataFrame, root: str) -> None:
    """Store all tables in a new folder, from raw events and what the cleaning stage made of them."""
    spark = events.sparkSession
    events.write.parquet(f"{root}/raw")
    _write_dated(cleaned.select(*SILVER_COLUMNS), f"{root}/cleaned")
    stored = read_stored(spark, root, "cleaned")
    _write_dated(marts.positions_fact(stored), f"{root}/positions")
    incremental.write_metrics(marts.daily_country_metrics(stored), f"{root}/metrics")
    marts.aircraft_dimension(stored).write.parquet(f"{root}/dimension")


def rebuild_days(spark: SparkSession, root: str, days: list[dt.date], staging: str) -> None:
    """Build the cleaned, position and metrics rows of some days anew from the raw table.

    All other days stay as stored, rows without a date too. ``staging`` is a new
    folder for each rebuild, used again if that rebuild is repeated.
    """
    start = lambda day: int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    # a range of the stored column, so that the scan skips other days
    chosen = reduce(lambda a, b: a | b, [F.col("event_time").between(start(d), start(d) + 86399) for d in days], F.lit(False))
    cleaned = refine.silver_observations(read_stored(spark, root, "raw").filter(chosen)).withColumn("event_date", utc_date("event_timestamp"))
    _replace_days(spark, cleaned.repartitionByRange("event_date", "icao24", "event_time"), f"{root}/cleaned", f"{staging}/cleaned", DATED["cleaned"], days)
    fresh = spark.read.schema(DATED["cleaned"]).parquet(f"{staging}/cleaned")
    _replace_days(spark, fresh.select(*POSITION_COLUMNS, "event_date"), f"{root}/positions", f"{staging}/positions", DATED["positions"], days)
    _replace_days(spark, marts.daily_country_metrics(fresh.drop("event_date")), f"{root}/metrics", f"{staging}/metrics", incremental.METRICS_SCHEMA, days)


def _replace_days(spark: SparkSession, rows: DataFrame, path: str, staging: str, schema: T.StructType, days: list[dt.date]) -> None:
    incremental.replace_partitions(spark, rows, path, staging, "event_date", schema, gather=False)
    held = {r[0] for r in spark.read.schema(schema).parquet(staging).filter(F.col("event_date").isin(days)).select("event_date").distinct().collect()}
    for day in set(days) - held:
        # a day that lost all its rows has no partition to replace the old one with
        nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name != "event_date"]))
        nothing.write.mode("overwrite").parquet(f"{path}/event_date={day}")


def remove_aircraft(spark: SparkSession, root: str, codes: DataFrame, target: str) -> None:
    """Write all tables of ``root`` without the listed aircraft (icao24) to the new folder ``target``.

    Any spelling of a code goes. Metrics are computed anew only for the days and
    countries that the aircraft were counted in. ``target/removed`` keeps the
    list, with those of earlier removals, for later refreshes to leave them out.
    """
    listed = codes.select(refine.aircraft_code().alias("icao24"))
    if incremental.is_complete(spark, f"{root}/removed"):
        listed = listed.unionByName(spark.read.parquet(f"{root}/removed"))
    listed.filter("icao24 != ''").distinct().write.parquet(f"{target}/removed")
    removed = spark.read.parquet(f"{target}/removed")
    refine.without_aircraft(read_stored(spark, root, "raw"), removed).write.parquet(f"{target}/raw")
    for name in DATED:
        _write_dated(refine.without_aircraft(read_stored(spark, root, name), removed), f"{target}/{name}")
    refine.without_aircraft(spark.read.parquet(f"{root}/dimension"), removed).write.parquet(f"{target}/dimension")

    group = [utc_date("event_timestamp").alias("_date"), F.col("origin_country").alias("_country")]
    gone = read_stored(spark, root, "cleaned").join(removed.withColumnRenamed("icao24", "_listed"), refine.aircraft_code() == F.col("_listed"), "left_semi")
    gone.select(*group).distinct().write.parquet(f"{target}/corrected_groups")
    touched = spark.read.parquet(f"{target}/corrected_groups")
    of_group = lambda date: date.eqNullSafe(F.col("_date")) & F.col("origin_country").eqNullSafe(F.col("_country"))
    left = read_stored(spark, target, "cleaned").join(touched, of_group(utc_date("event_timestamp")), "left_semi")
    kept = incremental.read_metrics(spark, f"{root}/metrics").join(touched, of_group(F.col("event_date")), "left_anti")
    incremental.write_metrics(kept.unionByName(marts.daily_country_metrics(left)), f"{target}/metrics")
