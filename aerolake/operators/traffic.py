"""Traffic figures for dashboards: a cube with totals, percentiles, and map tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import utc_date
from aerolake.operators.marts import GROUP_SKETCH_LG_K

CUBE_DIMENSIONS = ["event_date", "origin_country", "airline"]

#: Size of the KLL sketches: their rank error is about 0.13%, where 0.5% is allowed.
PERCENTILE_SKETCH_K = 4096
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

#: The deepest zoom of the heat map, and the latitude at which web maps end.
MAX_ZOOM = 8
MAP_EDGE = 85.0511


def airline(callsign: str | Column) -> Column:
    """The three letters that airlines put before a flight number, or null."""
    code = F.substring(callsign, 1, 3)
    return F.when(F.rlike(callsign, F.lit("^[A-Z]{3}[0-9]")), code)


def traffic_cube(silver: DataFrame) -> DataFrame:
    """Observations and aircraft for every combination of day, country and airline, with all totals.

    The rows are read once, into the finest groups. Each holds a count and a
    sketch of its aircraft; all coarser groups are merged from these. The
    ``by_`` columns say which dimensions a row is broken down by, so a missing
    country isn't mistaken for a total.
    """
    finest = (silver.select(utc_date("event_timestamp").alias("event_date"), "origin_country", airline("callsign").alias("airline"), "icao24")
              .groupBy(*CUBE_DIMENSIONS)
              .agg(F.count("*").alias("n"), F.hll_sketch_agg(F.xxhash64("icao24"), GROUP_SKETCH_LG_K).alias("sketch")))
    by = {f"by_{name}": (F.grouping(column) == 0).alias(f"by_{name}") for name, column in zip(("date", "country", "airline"), CUBE_DIMENSIONS)}
    return (finest.cube(*CUBE_DIMENSIONS)
            .agg(*by.values(), F.sum("n").alias("observations"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft_estimate"))
            .filter("observations IS NOT NULL")
            .select(*by, *CUBE_DIMENSIONS, "observations", "aircraft_estimate"))


def daily_measure_sketches(silver: DataFrame) -> DataFrame:
    """One mergeable KLL sketch for each day and measure (event_date, measure, sketch).

    Measures are altitude, speed and how old a position was when it was sent.
    Only finite values count.
    """
    measures = {"baro_altitude": F.col("baro_altitude"), "velocity": F.col("velocity"),
                "position_delay": F.try_subtract("event_time", "time_position").cast("double")}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])).alias("m")
    return (silver.filter("event_timestamp IS NOT NULL").select(utc_date("event_timestamp").alias("event_date"), values).select("event_date", "m.*")
            .filter("abs(value) < double('infinity')")
            .groupBy("event_date", "measure").agg(F.kll_sketch_agg_double("value", PERCENTILE_SKETCH_K).alias("sketch")))


def measure_percentiles(sketches: DataFrame) -> DataFrame:
    """Percentiles of each day, and of all days together, from stored daily sketches."""
    overall = sketches.groupBy("measure").agg(F.kll_merge_agg_double("sketch", PERCENTILE_SKETCH_K).alias("sketch"))
    rows = sketches.select("measure", F.lit("day").alias("period"), "event_date", "sketch").unionByName(
        overall.select("measure", F.lit("all").alias("period"), F.lit(None).cast("date").alias("event_date"), "sketch"))
    return rows.select("measure", "period", "event_date", F.kll_sketch_get_n_double("sketch").alias("value_count"),
                       *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])


def heatmap_tiles(positions: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Positions and distinct aircraft per web-map tile, from zoom 0 to ``max_zoom``.

    Each aircraft is first counted in its finest tiles, and only these counts
    go up the zoom levels; so the one tile of zoom 0 sees a row per aircraft
    and finest tile, added up before any shuffle.
    """
    n = 1 << max_zoom
    west = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    north = F.asinh(F.tan(F.radians("latitude"))) / math.pi
    last = lambda place: F.greatest(F.least(F.floor(place), F.lit(n - 1)), F.lit(0)).cast("int")
    finest = (positions.filter(F.abs("latitude") <= MAP_EDGE)
              .groupBy(last(n * (west + 180) / 360).alias("x"), last(n * (1 - north) / 2).alias("y"), "icao24").agg(F.count("*").alias("n")))
    up = F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("up")
    tile = [(F.lit(max_zoom) - F.col("up")).alias("zoom"), *[F.expr(f"shiftright({c}, up)").alias(c) for c in "xy"]]
    return (finest.select("*", up).groupBy(*tile, "icao24").agg(F.sum("n").alias("n"))
            .groupBy("zoom", "x", "y").agg(F.sum("n").alias("observations"), F.count("icao24").alias("aircraft")))
