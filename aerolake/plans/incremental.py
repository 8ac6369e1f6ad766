"""Incremental maintenance of the metrics table and the aircraft dimension.

Both tables are Parquet folders rewritten partition by partition (copy on
write), so an update touches only the partitions that change:

* metrics are partitioned by event_date. Newly arrived cleaned rows name the
  (event_date, origin_country) groups they touch; those groups are recomputed
  from all cleaned rows of the group (an exact distinct count cannot be
  patched from a delta), and only the touched dates' partitions are
  replaced, their untouched groups copied over as written;
* the dimension is partitioned by a hash bucket of icao24 and keeps each
  aircraft's newest event_time next to its attributes. Arrived rows are
  reduced to the newest row per aircraft and merged: new aircraft are
  inserted, known ones replaced only by a later event_time (a time beats
  none), and no aircraft is ever deleted. Only touched buckets are rewritten.

Partition replacement uses Spark's dynamic partition overwrite. The new
contents are staged in a separate folder first, because a job cannot
overwrite partitions it is still reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import utc_date
from aerolake.operators import marts
from aerolake.schemas import AIRCRAFT_COLUMNS, METRIC_COLUMNS

METRIC_KEYS = ["event_date", "origin_country"]

# Hash buckets of the dimension table. The table holds one row per aircraft
# code, bounded by the 24-bit code space plus malformed variants, so 16
# buckets keep each one at tens of megabytes even when every code is seen.
DIMENSION_BUCKETS = 16

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("origin_country", T.StringType()),
        T.StructField("total_observations", T.LongType()),
        T.StructField("active_aircraft", T.LongType()),
        T.StructField("avg_baro_altitude", T.DoubleType()),
        T.StructField("avg_geo_altitude", T.DoubleType()),
        T.StructField("avg_velocity", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
)

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing a folder, by the marker that it leaves last."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, staging: str,
                        partition_col: str, schema: T.StructType, gather: bool = True) -> None:
    """Stage ``df`` and replace only the partitions of ``path`` it holds.

    Replacing deletes a partition before the new one is moved in, so a run that
    dies in between leaves a hole. ``staging`` must therefore be one folder for
    each batch: a repeated run finds it complete and uses it as it is, since
    the table may no longer hold what ``df`` was made from. ``gather`` makes one
    file of each partition; large partitions are better left in several.
    """
    if not is_complete(spark, staging):
        df.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.schema(schema).parquet(staging)
    (
        (staged.repartition(partition_col) if gather else staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# --- metrics ------------------------------------------------------------------


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write a full metrics table, one partition per event date."""
    metrics.repartition("event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRIC_COLUMNS)


def refresh_metrics(spark: SparkSession, path: str, cleaned: DataFrame, arrived: DataFrame,
                    staging: str) -> None:
    """Recompute the metric groups touched by ``arrived`` and replace their
    dates' partitions; every other partition is left as written.

    ``cleaned`` is the whole cleaned table, arrived rows included. When it
    carries an ``event_date`` partition column, only the touched dates'
    partitions (and the null-date one) are read: the semi-join on the
    partition column lets Spark prune the others at run time.
    """
    touched = arrived.select(
        utc_date("event_timestamp").alias("event_date"), "origin_country"
    ).distinct()
    if "event_date" in cleaned.columns:
        touched_dates = touched.filter(F.col("event_date").isNotNull()).select("event_date")
        cleaned = cleaned.join(touched_dates.distinct(), "event_date", "left_semi").unionByName(
            cleaned.filter(F.col("event_date").isNull())
        ).drop("event_date")
    dated = cleaned.withColumn("_event_date", utc_date("event_timestamp"))
    in_touched = dated.join(
        touched,
        dated["_event_date"].eqNullSafe(touched["event_date"])
        & dated["origin_country"].eqNullSafe(touched["origin_country"]),
        "left_semi",
    ).drop("_event_date")
    recomputed = marts.daily_country_metrics(in_touched)

    existing = read_metrics(spark, path)
    touched_dates = touched.select("event_date").distinct()
    same_dates = existing.join(
        touched_dates, existing["event_date"].eqNullSafe(touched_dates["event_date"]),
        "left_semi",
    )
    kept = same_dates.join(touched, _null_safe_keys(same_dates, touched, METRIC_KEYS),
                           "left_anti")
    replace_partitions(spark, kept.unionByName(recomputed), path, staging, "event_date",
                        METRICS_SCHEMA)


# --- dimension ----------------------------------------------------------------


def _bucket(n: int = DIMENSION_BUCKETS) -> Column:
    return F.pmod(F.xxhash64("icao24"), F.lit(n)).cast("int")


def newest_per_aircraft(cleaned: DataFrame) -> DataFrame:
    """Per icao24, the attributes of its newest row and that row's time."""
    newest = F.max(
        F.struct(
            F.col("event_time").isNotNull().alias("_has_time"),
            F.col("event_time"),
            F.col("callsign"),
            F.col("origin_country"),
        )
    ).alias("_n")
    return (
        cleaned.filter(F.col("icao24").isNotNull())
        .groupBy("icao24")
        .agg(newest)
        .select("icao24", "_n.callsign", "_n.origin_country", "_n.event_time")
    )


def write_dimension(cleaned: DataFrame, path: str, buckets: int = DIMENSION_BUCKETS) -> None:
    """Build the dimension from cleaned rows and write it bucketed."""
    dim = newest_per_aircraft(cleaned).withColumn("bucket", _bucket(buckets))
    dim.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIMENSION_SCHEMA).parquet(path).select(*AIRCRAFT_COLUMNS)


def upsert_dimension(spark: SparkSession, path: str, arrived: DataFrame, staging: str,
                     buckets: int = DIMENSION_BUCKETS) -> None:
    """Merge newly arrived cleaned rows into the bucketed dimension."""
    incoming = newest_per_aircraft(arrived).withColumn("bucket", _bucket(buckets))
    touched = incoming.select("bucket").distinct()
    existing = spark.read.schema(DIMENSION_SCHEMA).parquet(path)
    current = existing.join(touched, "bucket", "left_semi")

    old = current.alias("old")
    new = incoming.alias("new")
    merged = old.join(new, F.col("old.icao24") == F.col("new.icao24"), "full_outer")
    new_wins = F.col("old.icao24").isNull() | (
        F.col("new.icao24").isNotNull()
        & F.col("new.event_time").isNotNull()
        & (F.col("old.event_time").isNull() | (F.col("new.event_time") > F.col("old.event_time")))
    )
    result = merged.select(
        *[
            F.when(new_wins, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
            for c in ["icao24", "callsign", "origin_country", "event_time", "bucket"]
        ]
    )
    replace_partitions(spark, result, path, staging, "bucket", DIMENSION_SCHEMA)
