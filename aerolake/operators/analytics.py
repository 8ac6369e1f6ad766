"""Reports over the gold tables: previews, top-k lists, dashboard numbers,
per-aircraft activity and the fact-to-dimension join.

Top-k lists are ``orderBy(...).limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own n best rows and only those
reach the final merge, so no full sort happens. Every order ends in a unique
key, so the k rows are fully determined.

Joins against the aircraft dimension are many-to-one on icao24. The join
strategy is left to Spark: with adaptive execution on, a dimension found small
at run time is broadcast, and a skewed fact key (a placeholder transponder
code) is split by the skew-join rule. No side is broadcast by hint, because the
dimension's size grows with the number of codes seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import great_circle_km, round_half_up, utc_date, utc_day_start, utc_hour
from aerolake.schemas import POSITION_COLUMNS


def single_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row.

    Each part is aggregated on its own (with map-side partial aggregation);
    the one-row results are stacked and folded with ``max``, which avoids a
    cartesian product.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any n rows, for a quick look."""
    return df.limit(n)


def layer_counts(raw: DataFrame, silver: DataFrame, positions: DataFrame,
                 dimension: DataFrame) -> DataFrame:
    """Row counts of the raw, cleaned, position and aircraft tables."""
    return single_row(
        raw.agg(F.count(F.lit(1)).alias("total_events")),
        silver.agg(F.count(F.lit(1)).alias("silver_events")),
        positions.agg(F.count(F.lit(1)).alias("total_positions")),
        dimension.agg(F.count(F.lit(1)).alias("total_aircraft")),
    ).select("total_events", "silver_events", "total_positions", "total_aircraft")


def recent_observations(silver: DataFrame, n: int = 20) -> DataFrame:
    """The n newest cleaned observations, ties broken by icao24."""
    return (
        silver.orderBy(F.col("event_timestamp").desc_nulls_last(), F.col("icao24").asc())
        .limit(n)
        .select(
            "icao24",
            "callsign",
            "origin_country",
            "event_timestamp",
            "latitude",
            "longitude",
            "baro_altitude",
            "velocity",
        )
    )


def recent_positions(positions: DataFrame, n: int = 20) -> DataFrame:
    """The n newest position rows across all aircraft."""
    return (
        positions.orderBy(F.col("event_timestamp").desc_nulls_last(), F.col("icao24").asc())
        .limit(n)
        .select(*POSITION_COLUMNS)
    )


def top_daily_metrics(metrics: DataFrame, n: int = 20) -> DataFrame:
    """Metric rows of the newest days, most active aircraft first."""
    return metrics.orderBy(
        F.col("event_date").desc_nulls_last(),
        F.col("active_aircraft").desc(),
        F.col("origin_country").asc_nulls_last(),
    ).limit(n)


def top_aircraft_by_observations(silver: DataFrame, n: int = 20) -> DataFrame:
    """The n aircraft with the most cleaned observations."""
    return (
        silver.groupBy("icao24")
        .agg(F.count(F.lit(1)).alias("observations"))
        .orderBy(F.col("observations").desc(), F.col("icao24").asc())
        .limit(n)
    )


def dashboard_kpis(positions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Headline numbers: observations, aircraft, countries, mean speed and
    mean altitude. Means are over observations, not over daily means."""
    return single_row(
        positions.agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.count_distinct("icao24").alias("total_active_aircraft"),
            round_half_up(F.avg("velocity")).alias("average_velocity"),
            round_half_up(F.avg("baro_altitude")).alias("average_altitude"),
        ),
        metrics.agg(F.count_distinct("origin_country").alias("countries_represented")),
    ).select(
        "total_observations",
        "total_active_aircraft",
        "countries_represented",
        "average_velocity",
        "average_altitude",
    )


def observations_over_time(positions: DataFrame, grain: str = "day") -> DataFrame:
    """Position counts per UTC day or hour; null times are left out."""
    bucket = {"day": utc_day_start, "hour": utc_hour}[grain]
    return (
        positions.filter(F.col("event_timestamp").isNotNull())
        .groupBy(bucket("event_timestamp").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("observations"))
    )


def positions_with_aircraft(positions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every position with its aircraft's callsign and country.

    A left join: positions and the dimension refresh independently, so an
    aircraft may lack a dimension row, and its positions are kept with nulls.
    """
    return positions.join(
        dimension.select("icao24", "callsign", "origin_country"), "icao24", "left"
    ).select(*POSITION_COLUMNS, "callsign", "origin_country")


def top_countries_by_aircraft(positions: DataFrame, dimension: DataFrame,
                              n: int = 10) -> DataFrame:
    """Countries (from the dimension) with the most distinct aircraft seen in
    the positions.

    Distinct aircraft are taken from the positions before the join, so the
    join sees one row per aircraft instead of one per position.
    """
    seen = positions.select("icao24").distinct()
    return (
        seen.join(
            dimension.filter(F.col("origin_country").isNotNull()).select(
                "icao24", "origin_country"
            ),
            "icao24",
        )
        .groupBy("origin_country")
        .agg(F.count(F.lit(1)).alias("active_aircraft"))
        .orderBy(F.col("active_aircraft").desc(), F.col("origin_country").asc())
        .limit(n)
    )


def top_countries_by_observations(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Countries with the most observations, summed over their metric rows."""
    return (
        metrics.filter(F.col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(F.sum("total_observations").cast("bigint").alias("total_observations"))
        .orderBy(F.col("total_observations").desc(), F.col("origin_country").asc())
        .limit(n)
    )


def latest_aircraft_positions(positions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each aircraft's newest position with its callsign and country.

    The newest row per aircraft is a max over a struct led by the timestamp
    (nulls last), computed with map-side partial aggregation.
    """
    fields = ["latitude", "longitude", "baro_altitude", "velocity", "true_track", "on_ground"]
    newest = (
        positions.groupBy("icao24")
        .agg(
            F.max(
                F.struct(
                    F.col("event_timestamp").isNotNull().alias("_has_time"),
                    F.col("event_timestamp"),
                    *[F.col(c) for c in fields],
                )
            ).alias("_n")
        )
        .select("icao24", "_n.event_timestamp", *[f"_n.{c}" for c in fields])
    )
    return newest.join(
        dimension.select("icao24", "callsign", "origin_country"), "icao24", "left"
    ).select("icao24", "event_timestamp", *fields, "callsign", "origin_country")


def positions_in_window(positions: DataFrame, start_epoch: int, end_epoch: int) -> DataFrame:
    """Positions with start <= event_timestamp < end, bounds in epoch seconds."""
    ts = F.col("event_timestamp")
    return positions.filter(
        (ts >= F.timestamp_seconds(F.lit(start_epoch)))
        & (ts < F.timestamp_seconds(F.lit(end_epoch)))
    ).select(*POSITION_COLUMNS)


def aircraft_callsign_history(silver: DataFrame) -> DataFrame:
    """Every callsign an aircraft used, with first and last time seen."""
    return (
        silver.filter(F.col("callsign").isNotNull())
        .groupBy("icao24", "callsign")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def aircraft_daily_activity(silver: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: counts, first and last seen, callsigns."""
    return (
        silver.groupBy("icao24", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count_if(F.col("on_ground")).alias("ground_observations"),
            F.count_distinct("callsign").alias("callsigns"),
        )
    )


def aircraft_activity_span(dimension: DataFrame, silver: DataFrame) -> DataFrame:
    """Dimension rows with first and last sighting, observations and active
    days from the cleaned rows."""
    spans = silver.groupBy("icao24").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(utc_date("event_timestamp")).alias("active_days"),
    )
    return dimension.join(spans, "icao24", "left").select(
        "icao24",
        "callsign",
        "origin_country",
        "first_seen",
        "last_seen",
        F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
    )


def daily_new_aircraft(silver: DataFrame) -> DataFrame:
    """Per UTC day, the number of aircraft first seen that day."""
    first = (
        silver.groupBy("icao24")
        .agg(F.min("event_timestamp").alias("first_seen"))
        .filter(F.col("first_seen").isNotNull())
    )
    return first.groupBy(utc_date("first_seen").alias("event_date")).agg(
        F.count(F.lit(1)).alias("new_aircraft")
    )


def country_daily_rank(metrics: DataFrame) -> DataFrame:
    """Countries ranked within each day by active aircraft, 1, 2, 3, ..."""
    w = Window.partitionBy("event_date").orderBy(
        F.col("active_aircraft").desc(), F.col("origin_country").asc()
    )
    return (
        metrics.filter(F.col("event_date").isNotNull() & F.col("origin_country").isNotNull())
        .select("event_date", "origin_country", "active_aircraft")
        .withColumn("rank", F.row_number().over(w))
    )


def aircraft_country_conflicts(silver: DataFrame) -> DataFrame:
    """Aircraft seen under two or more countries.

    Rows are first reduced to one per (aircraft, country), so the per-aircraft
    list holds distinct countries only, never raw rows.
    """
    per_country = silver.groupBy("icao24", "origin_country").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_country.groupBy("icao24")
        .agg(
            F.count("origin_country").alias("country_count"),
            F.array_sort(F.collect_list("origin_country")).alias("countries"),
            F.sum("_rows").cast("bigint").alias("observations"),
        )
        .filter(F.col("country_count") >= 2)
        .select("icao24", "country_count", "countries", "observations")
    )


def position_age_stats(silver: DataFrame) -> DataFrame:
    """Per UTC day, the age of position fixes at snapshot time."""
    age = F.try_subtract(F.col("event_time"), F.col("time_position"))
    return (
        silver.select(utc_date("event_timestamp").alias("event_date"), age.alias("age"))
        .filter(F.col("age").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows_with_fix"),
            F.avg("age").alias("avg_age_seconds"),
            F.max("age").alias("max_age_seconds"),
        )
    )


def with_previous_in_track(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``_prev``: a struct of ``event_time`` and ``cols`` taken from the
    same aircraft's previous row by event_time, null for its first row.

    Rows need a non-null ``event_time``, unique per ``icao24``. A window over a
    whole aircraft would put every row of a placeholder code in one task, so
    the order is cut by UTC day: within an aircraft-day (at most 86,400 rows)
    a window gives the previous row; the first row of a day takes the last row
    of the aircraft's previous active day, found with a window over one
    summary row per aircraft-day.
    """
    carried = F.struct("event_time", *cols)
    dated = rows.withColumn("_day", F.floor(F.col("event_time") / 86400))
    in_day = Window.partitionBy("icao24", "_day").orderBy("event_time")
    lagged = dated.withColumn("_prev_row", F.lag(carried).over(in_day))
    last_of_day = dated.groupBy("icao24", "_day").agg(F.max(carried).alias("_last"))
    days = Window.partitionBy("icao24").orderBy("_day")
    day_before = last_of_day.select("icao24", "_day", F.lag("_last").over(days).alias("_prev_day"))
    return (
        lagged.join(day_before, ["icao24", "_day"], "left")
        .withColumn("_prev", F.coalesce("_prev_row", "_prev_day"))
        .drop("_day", "_prev_row", "_prev_day")
    )


def position_history(silver: DataFrame) -> DataFrame:
    """Each timed position with the aircraft's previous fix, for track replay."""
    timed = silver.filter(F.col("event_time").isNotNull()).select(
        "icao24", "event_time", "event_timestamp", "latitude", "longitude"
    )
    prev_time = F.col("_prev.event_time")
    return with_previous_in_track(timed, ["latitude", "longitude"]).select(
        "icao24",
        "event_time",
        "event_timestamp",
        "latitude",
        "longitude",
        prev_time.alias("prev_event_time"),
        F.col("_prev.latitude").alias("prev_latitude"),
        F.col("_prev.longitude").alias("prev_longitude"),
        F.try_subtract(F.col("event_time"), prev_time).alias("seconds_since_prev"),
    )


def daily_distance_flown(silver: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: position fixes, legs, great-circle kilometres
    between consecutive fixes and the longest leg.

    A leg joins a timed fix with the same aircraft's previous timed fix and is
    counted on the later fix's day, so a leg across midnight belongs to the
    new day. Placeholder codes shared by many transponders show up as long
    legs between scattered positions.
    """
    fixes = silver.filter(
        F.col("event_time").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select("icao24", "event_time", "event_timestamp", "latitude", "longitude")
    leg = great_circle_km("_prev.latitude", "_prev.longitude", "latitude", "longitude")
    return (
        with_previous_in_track(fixes, ["latitude", "longitude"])
        .withColumn("_leg", leg)
        .groupBy("icao24", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.count("_leg").alias("legs"),
            F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("distance_km"),
            F.max("_leg").alias("longest_leg_km"),
        )
    )


def daily_takeoffs_landings(silver: DataFrame) -> DataFrame:
    """Per UTC day and country, takeoffs and landings: changes of ``on_ground``
    between an aircraft's consecutive timed observations whose ground state is
    known (true to false is a takeoff, false to true a landing). The day and
    country are those of the observation after the change; groups without a
    change are left out.
    """
    known = silver.filter(
        F.col("event_time").isNotNull() & F.col("on_ground").isNotNull()
    ).select("icao24", "event_time", "event_timestamp", "origin_country", "on_ground")
    changed = with_previous_in_track(known, ["on_ground"]).filter(
        F.col("_prev.on_ground") != F.col("on_ground")
    )
    return changed.groupBy(
        utc_date("event_timestamp").alias("event_date"), "origin_country"
    ).agg(
        F.count_if(~F.col("on_ground")).alias("takeoffs"),
        F.count_if(F.col("on_ground")).alias("landings"),
    )
