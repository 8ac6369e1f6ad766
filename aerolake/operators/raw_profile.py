"""Profiles of the raw event table: null counts, ranges, repeats, name
variants and holes in the snapshot sequence.

Whole-row comparisons group on all 15 columns. Spark normalises floating
point grouping keys, so NaN equals NaN there, and nulls group together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import outside_range, trim_spaces
from aerolake.operators.ordered import strict_prefix_max
from aerolake.schemas import EVENT_COLUMNS

# Snapshots are polled every 60 seconds; a hole is more than two polls.
POLL_SECONDS = 60
GAP_THRESHOLD_SECONDS = 2 * POLL_SECONDS


def _stack(df: DataFrame, rows: list[tuple[str, str]], label: str, value: str) -> DataFrame:
    """Turn named columns of a one-row frame into (label, value) rows."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias(label), F.col(col).cast("bigint").alias(value))
                    for name, col in rows
                ]
            )
        ).alias("_r")
    ).select(f"_r.{label}", f"_r.{value}")


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count of every raw column, with the table's row count."""
    totals = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in EVENT_COLUMNS],
    )
    rows = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_n_{c}").alias("null_rows"),
                        F.col("_total").alias("total_rows"),
                    )
                    for c in EVENT_COLUMNS
                ]
            )
        ).alias("_r")
    )
    return rows.select("_r.column_name", "_r.null_rows", "_r.total_rows")


def coordinate_range_profile(raw: DataFrame) -> DataFrame:
    """Rows with latitude outside [-90, 90] and longitude outside [-180, 180]."""
    totals = raw.agg(
        F.count_if(outside_range("latitude", -90, 90)).alias("latitude"),
        F.count_if(outside_range("longitude", -180, 180)).alias("longitude"),
    )
    return _stack(totals, [("latitude", "latitude"), ("longitude", "longitude")],
                  "check", "failed_records")


def negative_velocity_profile(raw: DataFrame) -> DataFrame:
    """Rows with a velocity below zero; the cleaning stage keeps them."""
    totals = raw.agg(F.count_if(F.col("velocity") < 0).alias("velocity"))
    return _stack(totals, [("velocity", "velocity")], "check", "failed_records")


def _payload_counts(raw: DataFrame) -> DataFrame:
    """Distinct whole rows with their number of copies."""
    return raw.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def repeat_profile(raw: DataFrame) -> DataFrame:
    """Keys held by several rows, and whole rows that occur several times."""
    per_key = _payload_counts(raw).groupBy("icao24", "event_time").agg(
        F.sum("_copies").alias("_key_rows"),
        F.count_if(F.col("_copies") > 1).alias("_repeated_payloads"),
    )
    return per_key.agg(
        F.count_if(F.col("_key_rows") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum("_repeated_payloads"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def duplicate_keys_report(raw: DataFrame) -> DataFrame:
    """Keys (icao24 non-null) that arrive more than once, with copy and
    distinct-payload counts."""
    return (
        _payload_counts(raw.filter(F.col("icao24").isNotNull()))
        .groupBy("icao24", "event_time")
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("distinct_payloads"),
        )
        .filter(F.col("copies") >= 2)
        .withColumn("exact_repeats", F.col("copies") - F.col("distinct_payloads"))
    )


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Normalised country names reached from two or more raw spellings."""
    raw_forms = (
        raw.filter(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        raw_forms.groupBy(trim_spaces("origin_country").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("raw_forms"),
            F.sum("_rows").cast("bigint").alias("rows"),
        )
        .filter(F.col("raw_forms") >= 2)
    )


def snapshot_gaps(raw: DataFrame, threshold_seconds: int = GAP_THRESHOLD_SECONDS,
                  bucket_seconds: int = 86400) -> DataFrame:
    """Consecutive distinct snapshot times more than the threshold apart.

    A gap longer than a long can hold is reported with null seconds.
    """
    times = (
        raw.select(F.col("event_time").alias("t"))
        .filter(F.col("t").isNotNull())
        .distinct()
    )
    with_prev = strict_prefix_max(times, "t", "t", "_prev", bucket_seconds)
    return (
        with_prev.filter(F.col("_prev").isNotNull())
        .withColumn("_gap", F.try_subtract("t", "_prev"))
        .filter(F.col("_gap").isNull() | (F.col("_gap") > threshold_seconds))
        .select(
            F.col("_prev").alias("gap_start"),
            F.col("t").alias("gap_end"),
            F.col("_gap").alias("gap_seconds"),
        )
    )
