"""Aircraft tracks: where aircraft were at given moments, and tracks thinned out for a map."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import utc_date
from aerolake.operators.analytics import with_previous_in_track

#: Between positions further apart in time than this, nobody knows where an aircraft was.
MAX_GAP_SECONDS = 3600
#: Width of the time buckets in which tracks and instants meet.
BUCKET_SECONDS = 3600
#: How far a thinned-out track may be off, in degrees.
TOLERANCE_DEGREES = 0.5


def _wrapped(longitude: Column) -> Column:
    """A longitude in [-180, 180)."""
    return F.when(longitude >= 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)


def positions_at(positions: DataFrame, instants: DataFrame) -> DataFrame:
    """Each aircraft's position at each instant (a table of timestamps), between its fixes.

    A fix at the very instant counts as it is. Otherwise the fixes before and
    after it must be at most MAX_GAP_SECONDS apart, and the values lie between
    theirs in proportion to time; longitude goes the shorter way round.

    Every fix and the way to it meet the instants in hourly buckets, so no join
    compares times across the whole table.
    """
    fixes = positions.filter("event_timestamp IS NOT NULL").select(
        "icao24", F.unix_seconds("event_timestamp").alias("event_time"), "latitude", "longitude", "baro_altitude")
    before = F.col("_prev")
    known = F.col("event_time") - before["event_time"] <= MAX_GAP_SECONDS
    bucket = lambda second: F.floor(second / BUCKET_SECONDS)
    legs = (with_previous_in_track(fixes, ["latitude", "longitude", "baro_altitude"])
            .withColumn("_prev", F.when(known, before))
            .withColumn("after", F.coalesce(before["event_time"], F.col("event_time") - 1))
            .withColumn("bucket", F.explode(F.sequence(bucket(F.col("after")), bucket(F.col("event_time"))))))
    asked = instants.select(F.col(instants.columns[0]).alias("instant")).filter("instant IS NOT NULL").distinct().withColumn("micros", F.unix_micros("instant"))
    asked = asked.withColumn("bucket", F.floor(F.col("micros") / (BUCKET_SECONDS * 1_000_000)))
    end = F.col("event_time") * 1_000_000
    met = legs.join(asked, "bucket").filter((F.col("micros") > F.col("after") * 1_000_000) & (F.col("micros") <= end)
                                            & (before["event_time"].isNotNull() | (F.col("micros") == end)))
    share = (F.col("micros") / 1_000_000 - before["event_time"]) / (F.col("event_time") - before["event_time"])
    turn = F.col("longitude") - before["longitude"]
    turn = F.when(turn > 180, turn - 360).when(turn <= -180, turn + 360).otherwise(turn)
    here = F.col("micros") == end
    between = lambda name, way: F.when(here, F.col(name)).otherwise(before[name] + share * way)
    return met.select(
        "instant", "icao24", between("latitude", F.col("latitude") - before["latitude"]).alias("latitude"),
        _wrapped(between("longitude", turn)).alias("longitude"),
        between("baro_altitude", F.col("baro_altitude") - before["baro_altitude"]).alias("baro_altitude"))


def every(positions: DataFrame, seconds: int) -> DataFrame:
    """Instants on the clock, ``seconds`` apart, that cover the time of all positions."""
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    clock = lambda t: F.timestamp_seconds(F.floor(F.unix_seconds(t) / seconds) * seconds)
    span = positions.agg(F.min("event_timestamp").alias("a"), F.max("event_timestamp").alias("b")).filter("a IS NOT NULL")
    return span.select(F.explode(F.sequence(clock(F.col("a")), clock(F.col("b")), step)).alias("instant"))


def kept_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line stay so that no other is further than the tolerance from it."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_ends = [(0, len(x) - 1)]
    while open_ends:
        a, b = open_ends.pop()
        if b - a < 2:
            continue
        px, py, dx, dy = x[a + 1:b] - x[a], y[a + 1:b] - y[a], x[b] - x[a], y[b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else np.zeros(len(px))
        off = np.hypot(px - along * dx, py - along * dy)
        # the first of all that are equally far, but for rounding
        far = int(np.argmax(off >= off.max() - 1e-12))
        if off[far] > tolerance:
            keep[a + 1 + far] = True
            open_ends += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def simplified_tracks(positions: DataFrame, tolerance: float = TOLERANCE_DEGREES) -> DataFrame:
    """Each aircraft's daily track with only the points that its shape needs.

    A point is dropped if it lies within ``tolerance`` degrees of the straight
    line between its kept neighbours. A track holds at most one point for each
    second of its day, so even a code that many transponders share gives no task
    more than that at once.
    """
    def thinned(tracks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for track in tracks:
            rows = [np.array([(p["longitude"], p["latitude"]) for p in points], float).T for points in track.to_pylist()]
            yield pa.array([np.flatnonzero(kept_points(*xy, tolerance)).tolist() for xy in rows], pa.list_(pa.int32()))

    thinned.__annotations__ = {"tracks": Iterator[pa.Array], "return": Iterator[pa.Array]}
    day = utc_date("event_timestamp").alias("event_date")
    points = F.struct("event_timestamp", "longitude", "latitude", "baro_altitude")
    tracks = (positions.filter("event_timestamp IS NOT NULL").groupBy(day, "icao24").agg(F.array_sort(F.collect_list(points)).alias("points"))
              .withColumn("kept", F.arrow_udf(thinned, "array<int>")("points")))
    return (tracks.select("event_date", "icao24", F.explode(F.transform("kept", lambda i: F.get("points", i))).alias("p"))
            .select("event_date", "icao24", "p.event_timestamp", "p.latitude", "p.longitude", "p.baro_altitude"))
