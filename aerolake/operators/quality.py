"""Data quality checks over the cleaned and gold tables.

Four rule types cover the 16 checks of the report:

* not null: rows whose column is null;
* in range: rows whose value lies outside [low, high], NaN failing and null
  passing;
* unique: keys held by more than one row (three copies count once);
* non-negative: rows whose value is below zero, null and NaN passing.

Each table is read once. Its row checks are ``count_if`` sums, and when the
table has a uniqueness rule they ride along in the same grouped pass on that
key: rows are grouped by the key (combined map-side), the row checks are summed
per key, and a final one-row aggregate adds them up and counts keys held more
than once. A failing verdict is returned as data; nothing is raised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import outside_range
from aerolake.operators.analytics import single_row


@dataclass(frozen=True)
class Check:
    """One labelled row check: a boolean column that marks failing rows."""

    label: str
    fails: Column


def not_null(label: str, column: str) -> Check:
    return Check(label, F.col(column).isNull())


def in_range(label: str, column: str, low: float, high: float) -> Check:
    return Check(label, outside_range(column, low, high))


def non_negative(label: str, column: str) -> Check:
    return Check(label, F.col(column) < 0)


def table_checks(df: DataFrame, checks: list[Check], unique_label: str | None = None,
                 unique_key: list[str] | None = None) -> DataFrame:
    """Run a table's checks in one pass; one (check, failed_records) row each."""
    names = [f"_c{i}" for i in range(len(checks))]
    if unique_key:
        per_key = df.groupBy(*unique_key).agg(
            F.count(F.lit(1)).alias("_copies"),
            *[F.count_if(c.fails).alias(n) for c, n in zip(checks, names)],
        )
        totals = per_key.agg(
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names],
            F.count_if(F.col("_copies") > 1).alias("_dup"),
        )
        labels = [c.label for c in checks] + [unique_label]
        names = names + ["_dup"]
    else:
        totals = df.agg(*[F.count_if(c.fails).alias(n) for c, n in zip(checks, names)])
        labels = [c.label for c in checks]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(lbl).alias("check"), F.col(n).cast("bigint").alias("failed_records"))
                for lbl, n in zip(labels, names)
            ]
        )
    )
    return totals.select(stacked.alias("_r")).select("_r.check", "_r.failed_records")


def silver_checks(silver: DataFrame) -> DataFrame:
    return table_checks(
        silver,
        [
            not_null("Silver - NULL ICAO24", "icao24"),
            not_null("Silver - NULL event timestamp", "event_timestamp"),
            in_range("Silver - Invalid latitude", "latitude", -90, 90),
            in_range("Silver - Invalid longitude", "longitude", -180, 180),
        ],
        "Silver - Duplicate observations",
        ["icao24", "event_time"],
    )


def position_checks(positions: DataFrame) -> DataFrame:
    return table_checks(
        positions,
        [
            not_null("Gold Positions - NULL ICAO24", "icao24"),
            not_null("Gold Positions - NULL event timestamp", "event_timestamp"),
            in_range("Gold Positions - Invalid latitude", "latitude", -90, 90),
            in_range("Gold Positions - Invalid longitude", "longitude", -180, 180),
        ],
        "Gold Positions - Duplicate positions",
        ["icao24", "event_timestamp"],
    )


def dimension_checks(dimension: DataFrame) -> DataFrame:
    return table_checks(
        dimension,
        [not_null("Dim Aircraft - NULL ICAO24", "icao24")],
        "Dim Aircraft - Duplicate ICAO24",
        ["icao24"],
    )


def metric_checks(metrics: DataFrame) -> DataFrame:
    return table_checks(
        metrics,
        [
            not_null("Gold Metrics - NULL event date", "event_date"),
            non_negative("Gold Metrics - Negative observations", "total_observations"),
            non_negative("Gold Metrics - Negative aircraft count", "active_aircraft"),
            non_negative("Gold Metrics - Negative average velocity", "avg_velocity"),
        ],
    )


def quality_report(silver: DataFrame, positions: DataFrame, dimension: DataFrame,
                   metrics: DataFrame) -> DataFrame:
    """All 16 checks in report order, zeros included."""
    return (
        silver_checks(silver)
        .unionByName(position_checks(positions))
        .unionByName(dimension_checks(dimension))
        .unionByName(metric_checks(metrics))
    )


def quality_verdict(report: DataFrame) -> DataFrame:
    """PASS when no check failed, else FAIL with the number of failing checks."""
    failed = F.count_if(F.col("failed_records") > 0)
    return report.agg(failed.alias("failed_checks")).select(
        F.when(F.col("failed_checks") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
        "failed_checks",
    )


def layer_consistency_checks(silver: DataFrame, positions: DataFrame, metrics: DataFrame,
                             dimension: DataFrame) -> DataFrame:
    """Cross-table invariants the row checks cannot see."""
    counts = single_row(
        silver.agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_distinct("icao24").alias("silver_aircraft"),
        ),
        positions.agg(F.count(F.lit(1)).alias("position_rows")),
        metrics.agg(F.sum("total_observations").cast("bigint").alias("metric_rows")),
        dimension.agg(F.count(F.lit(1)).alias("dimension_rows")),
    )
    pairs = [
        ("positions_match_silver", "position_rows", "silver_rows"),
        ("metrics_sum_match_silver", "metric_rows", "silver_rows"),
        ("dimension_match_aircraft", "dimension_rows", "silver_aircraft"),
    ]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias("check"),
                    F.coalesce(F.col(left), F.lit(0)).cast("bigint").alias("left_value"),
                    F.coalesce(F.col(right), F.lit(0)).cast("bigint").alias("right_value"),
                )
                for label, left, right in pairs
            ]
        )
    )
    return (
        counts.select(rows.alias("_r"))
        .select("_r.check", "_r.left_value", "_r.right_value")
        .withColumn("passed", F.col("left_value") == F.col("right_value"))
    )
