"""Gold tables built from cleaned observations.

* the position fact: a pure projection, no shuffle;
* daily (or hourly) per-country metrics: one aggregation keyed on the time
  bucket and country, with an exact distinct count of aircraft;
* the aircraft dimension: one row per aircraft, taken from its newest row.

All of them are rebuilt in full from the cleaned table, which stays correct
however late a row arrives. Incremental forms live in ``aerolake.plans``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import round_half_up, utc_date, utc_hour
from aerolake.operators.refine import require_aircraft_id
from aerolake.schemas import AIRCRAFT_COLUMNS, METRIC_COLUMNS, POSITION_COLUMNS

# log2 of the number of buckets of the HLL sketches behind the approximate
# distinct counts. Relative standard error is about 1.04 / sqrt(2 ** lg_k):
# 0.8% per group at 14 (the allowed 5% is six errors away; small groups are
# counted almost exactly) and 0.4% for the headline count at 16 (2% allowed).
GROUP_SKETCH_LG_K = 14
TOTAL_SKETCH_LG_K = 16


def positions_fact(silver: DataFrame) -> DataFrame:
    """The position fact table: ten columns of every cleaned row."""
    return silver.select(*POSITION_COLUMNS)


def _metric_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_observations"),
        F.count_distinct("icao24").alias("active_aircraft"),
        round_half_up(F.avg("baro_altitude")).alias("avg_baro_altitude"),
        round_half_up(F.avg("geo_altitude")).alias("avg_geo_altitude"),
        round_half_up(F.avg("velocity")).alias("avg_velocity"),
    ]


def daily_country_metrics(silver: DataFrame) -> DataFrame:
    """Per UTC day and country: observations, distinct aircraft, rounded means.

    Null dates and null countries form groups of their own.
    """
    return (
        silver.select(
            utc_date("event_timestamp").alias("event_date"),
            "origin_country",
            "icao24",
            "baro_altitude",
            "geo_altitude",
            "velocity",
        )
        .groupBy("event_date", "origin_country")
        .agg(*_metric_measures())
        .select(*METRIC_COLUMNS)
    )


def country_hourly_metrics(silver: DataFrame) -> DataFrame:
    """The daily metrics at one-hour grain, keyed on the UTC hour start."""
    return (
        silver.select(
            utc_hour("event_timestamp").alias("event_hour"),
            "origin_country",
            "icao24",
            "baro_altitude",
            "geo_altitude",
            "velocity",
        )
        .groupBy("event_hour", "origin_country")
        .agg(*_metric_measures())
        .select("event_hour", *METRIC_COLUMNS[1:])
    )


def aircraft_dimension(silver: DataFrame) -> DataFrame:
    """One row per icao24 with callsign and country of its newest row.

    The newest row is the one with the greatest event_time; the null-time row
    wins only when it is the aircraft's only row. Callsign and country come
    together from that row. (icao24, event_time) is unique in the cleaned
    table, so the choice is deterministic.
    """
    newest = F.max(
        F.struct(
            F.col("event_time").isNotNull().alias("_has_time"),
            F.col("event_time"),
            F.col("callsign"),
            F.col("origin_country"),
        )
    ).alias("_newest")
    return (
        require_aircraft_id(silver)
        .groupBy("icao24")
        .agg(newest)
        .select("icao24", "_newest.callsign", "_newest.origin_country")
        .select(*AIRCRAFT_COLUMNS)
    )


def daily_aircraft_sketches(silver: DataFrame, lg_k: int = GROUP_SKETCH_LG_K) -> DataFrame:
    """Per UTC day and country: exact row count and an HLL sketch of icao24.

    Sketches are small binary values that merge losslessly
    (``hll_union_agg``), so per-day sketches can be stored, rolled up to
    weeks or over all countries, or kept by a stream, without revisiting rows.
    A hash of the code is sketched, because sketches ignore empty strings.
    """
    return (
        silver.select(
            utc_date("event_timestamp").alias("event_date"), "origin_country", "icao24"
        )
        .groupBy("event_date", "origin_country")
        .agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.hll_sketch_agg(F.xxhash64("icao24"), lg_k).alias("aircraft_sketch"),
        )
    )


def approx_daily_active_aircraft(silver: DataFrame, lg_k: int = GROUP_SKETCH_LG_K) -> DataFrame:
    """Daily per-country groups with an exact row count and a sketched
    distinct-aircraft estimate."""
    return daily_aircraft_sketches(silver, lg_k).select(
        "event_date",
        "origin_country",
        "total_observations",
        F.hll_sketch_estimate("aircraft_sketch").alias("active_aircraft_estimate"),
    )


def approx_total_aircraft(positions: DataFrame, lg_k: int = TOTAL_SKETCH_LG_K) -> DataFrame:
    """Exact position count and sketched distinct-aircraft count in one pass.

    Each task builds a fixed-size sketch and only sketches are shuffled, so
    the cost does not grow with the number of distinct aircraft.
    """
    return positions.agg(
        F.count(F.lit(1)).alias("observations"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("icao24"), lg_k)).alias("aircraft_estimate"),
    )


def approx_country_aircraft_rollup(sketches: DataFrame) -> DataFrame:
    """Per country over all days: days seen, observations and distinct
    aircraft, merged from stored per-day sketches (no row is read again).

    An aircraft seen on many days counts once, which a sum of daily counts
    cannot give.
    """
    return sketches.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_observations").cast("bigint").alias("total_observations"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft_sketch")).alias("aircraft_estimate"),
    )
