"""Flights, close encounters and emergency codes from aircraft observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import epoch_to_timestamp, great_circle_km, utc_date
from aerolake.functions.columns import EARTH_RADIUS_KM
from aerolake.operators.analytics import with_previous_in_track

#: An aircraft silent for longer than this has ended its flight.
MAX_SILENCE_SECONDS = 3600

#: The usual separation minima: 5 nautical miles and 1000 feet.
SEPARATION_METRES = 9260.0
SEPARATION_VERTICAL_METRES = 304.8
SPHERE_METRES = 6371000.0

#: What each emergency transponder code means.
EMERGENCY_CODES = {"7500": "hijacking", "7600": "radio_failure", "7700": "emergency"}


def aircraft_flights(silver: DataFrame) -> DataFrame:
    """One row per flight: a run of airborne observations without a long silence.

    A ground observation or a silence above MAX_SILENCE_SECONDS ends a flight.
    Observations without a time or ground state are left out first. Tracks are
    cut by day, so a code that many transponders share is no single task's work:
    an observation's flight is the latest start on its own day, or else the
    latest on any day before, found from one row for each aircraft and day.
    """
    rows = silver.filter("event_timestamp IS NOT NULL AND on_ground IS NOT NULL").select(
        "icao24", "event_time", "event_timestamp", "callsign", "latitude", "longitude", "on_ground")
    continues = ~F.col("_prev.on_ground") & (F.col("event_time") - F.col("_prev.event_time") <= MAX_SILENCE_SECONDS)
    start = F.when(~F.coalesce(continues, F.lit(False)), F.col("event_time"))
    airborne = (with_previous_in_track(rows, ["on_ground"]).withColumn("start", start).filter("NOT on_ground")
                .withColumn("day", F.floor(F.col("event_time") / 86400)))
    days = Window.partitionBy("icao24").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = airborne.groupBy("icao24", "day").agg(F.max("start").alias("start")).select("icao24", "day", F.max("start").over(days).alias("before"))
    flight = F.coalesce(F.max("start").over(Window.partitionBy("icao24", "day").orderBy("event_time")), "before")
    ends = F.struct("event_time", "event_timestamp", "callsign", "latitude", "longitude")
    return (
        airborne.join(before, ["icao24", "day"]).withColumn("flight", flight)
        .groupBy("icao24", "flight")
        .agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count("*").alias("observations"))
        .select("icao24", F.col("first.event_timestamp").alias("start_time"), F.col("last.event_timestamp").alias("end_time"),
                "last.callsign", "observations",
                F.col("first.latitude").alias("start_latitude"), F.col("first.longitude").alias("start_longitude"),
                F.col("last.latitude").alias("end_latitude"), F.col("last.longitude").alias("end_longitude"))
    )


def _cells(value: Column, reach: float, around: bool) -> Column:
    """The cell of a coordinate, or all cells within reach of it; cells are four times as wide as the reach."""
    cell = lambda v: F.floor(v / (4 * reach)).cast("long")
    return F.sequence(cell(value - reach), cell(value + reach)) if around else F.array(cell(value))


def close_encounters(silver: DataFrame) -> DataFrame:
    """Pairs of airborne aircraft closer than the separation minima at the same moment.

    Positions are placed in space, where the 180th meridian and the poles are
    nothing special, and space is cut into cells. One aircraft of a pair is
    looked up in its own cell only, the other is listed in every cell within
    reach, so each pair meets exactly once and distant aircraft never do.
    Aircraft without a finite barometric altitude take no part.
    """
    reach = SEPARATION_METRES + 1  # a little more, for rounding
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon) * SPHERE_METRES, "y": F.cos(lat) * F.sin(lon) * SPHERE_METRES, "z": F.sin(lat) * SPHERE_METRES}
    flying = silver.filter("event_time IS NOT NULL AND NOT on_ground AND abs(baro_altitude) < double('infinity')").select(
        "event_time", "icao24", "latitude", "longitude", F.col("baro_altitude").alias("altitude"))

    def placed(side: str, around: bool) -> DataFrame:
        rows = flying.select("event_time", *[F.col(c).alias(f"{c}_{side}") for c in flying.columns[1:]],
                             *[_cells(axis, reach, around).alias(name) for name, axis in axes.items()],
                             _cells(F.col("altitude"), SEPARATION_VERTICAL_METRES + 1, around).alias("level"))
        for name in (*axes, "level"):
            rows = rows.withColumn(name, F.explode(name))
        return rows

    metres = great_circle_km("latitude_a", "longitude_a", "latitude_b", "longitude_b") * (SPHERE_METRES / EARTH_RADIUS_KM)
    return (
        placed("a", False).join(placed("b", True), ["event_time", *axes, "level"])
        .filter("icao24_a < icao24_b")
        .select("event_time", "icao24_a", "icao24_b", metres.alias("distance_m"), F.abs(F.col("altitude_a") - F.col("altitude_b")).alias("vertical_m"))
        .filter((F.col("distance_m") < SEPARATION_METRES) & (F.col("vertical_m") < SEPARATION_VERTICAL_METRES))
    )


def emergency_alerts(raw: DataFrame) -> DataFrame:
    """One alert per aircraft, emergency code and UTC day, from raw events, batch or stream.

    Neither a valid position nor a valid time is needed; events without a
    usable time share one alert with a null date. Repeated events count once.
    """
    seen = (raw.filter(F.col("icao24").isNotNull() & F.col("squawk").isin(*EMERGENCY_CODES))
            .select("icao24", "squawk", "event_time").dropDuplicates())
    at = epoch_to_timestamp("event_time")
    alert = F.create_map(*[F.lit(v) for pair in EMERGENCY_CODES.items() for v in pair])
    return (
        seen.groupBy("icao24", "squawk", utc_date(at).alias("event_date"))
        .agg(F.min(at).alias("first_seen"), F.max(at).alias("last_seen"), F.count("*").alias("observations"))
        .select("icao24", "squawk", "event_date", alert[F.col("squawk")].alias("alert"), "first_seen", "last_seen", "observations")
    )
