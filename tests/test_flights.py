"""Flights, close encounters and emergency alerts against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.operators import flights
from aerolake.schemas import EVENT_SCHEMA
from aerolake.sources import tables
from aerolake.streaming import stages


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_flights_follow_the_track(spark, folder):
    tracks = defaultdict(list)
    for r in jobs.silver_observations(spark, folder).filter("event_timestamp is not null and on_ground is not null").collect():
        tracks[r["icao24"]].append(r)
    want = set()
    for code, rows in tracks.items():
        run = []
        for r in [*sorted(rows, key=lambda r: r["event_time"]), None]:
            if run and (r is None or r["on_ground"] or r["event_time"] - run[-1]["event_time"] > 3600):
                a, b = run[0], run[-1]
                want.add((code, a["event_timestamp"], b["event_timestamp"], b["callsign"], len(run),
                          a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
                run = []
            if r is not None and not r["on_ground"]:
                run.append(r)
    got = jobs.aircraft_flights(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _metres(a, b):
    p, q = math.radians(a["latitude"]), math.radians(b["latitude"])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def _pairs(rows):
    moments = defaultdict(list)
    for r in rows:
        if r["event_time"] is not None and r["on_ground"] is False and r["baro_altitude"] is not None and math.isfinite(r["baro_altitude"]):
            moments[r["event_time"]].append(r)
    return {(t, a["icao24"], b["icao24"]): _metres(a, b) for t, at in moments.items() for a in at for b in at
            if a["icao24"] < b["icao24"] and abs(a["baro_altitude"] - b["baro_altitude"]) < 304.8 and _metres(a, b) < 9260}


def test_encounters_match_all_pairs(spark, folder):
    want = _pairs(jobs.silver_observations(spark, folder).collect())
    got = jobs.close_encounters(spark, folder).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: r["distance_m"] for r in got} == pytest.approx(want, abs=0.01)


def test_encounters_at_the_edges_of_the_map(spark):
    # made-up positions at the 180th meridian, a pole and the origin
    spots = [(0.0, 179.99), (0.0, -179.99), (0.01, 180.0), (89.99, 10.0), (89.99, -170.0), (90.0, 0.0), (0.0, 0.0), (0.0, 0.05), (0.0, 0.09)]
    rows = [(7, f"{i:02}", lat, lon, 1000.0 + 100 * (i % 3), False) for i, (lat, lon) in enumerate(spots)]
    rows += [(7, "x", 0.0, 0.0, math.nan, False), (7, "y", 0.0, 0.0, None, False), (7, "z", 0.0, 0.0, 1e300, False), (None, "w", 0.0, 0.0, 1000.0, False)]
    df = spark.createDataFrame(rows, "event_time long, icao24 string, latitude double, longitude double, baro_altitude double, on_ground boolean")
    got = flights.close_encounters(df).collect()
    want = _pairs(df.collect())
    assert len(want) >= 8 and len(got) == len(want) and {tuple(r)[:3] for r in got} == set(want)


def test_alerts_over_two_runs(spark, tmp_path):
    def arrive(*rows):
        spark.createDataFrame([(t, code, squawk) for t, code, squawk in rows], "event_time long, icao24 string, squawk string").select(
            *[F.col(f.name) if f.name in ("event_time", "icao24", "squawk") else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]
        ).write.mode("append").parquet(f"{tmp_path}/raw")
        stages.emergency_alerts(tables.stream_table(spark, f"{tmp_path}/raw", EVENT_SCHEMA), f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
        return {(r["icao24"], r["alert"], str(r["event_date"])): r["observations"] for r in spark.read.parquet(f"{tmp_path}/alerts").collect()}

    first = arrive((86400, "a", "7700"), (86400, "a", "7700"), (5, "b", "1234"), (5, None, "7500"), (None, "c", "7600"))
    assert first == {("a", "emergency", "1970-01-02"): 1, ("c", "radio_failure", "None"): 1}
    second = arrive((86400, "a", "7700"), (86500, "a", "7700"), (None, "c", "7600"), (1 << 62, "c", "7600"), (5, "b", "7500"))
    assert second == {("a", "emergency", "1970-01-02"): 2, ("c", "radio_failure", "None"): 2, ("b", "hijacking", "1970-01-01"): 1}


def test_streamed_alerts_equal_the_batch(spark, folder):
    want = flights.emergency_alerts(tables.read_flight_events(spark, folder)).collect()
    got = jobs.emergency_squawk_alerts(spark, folder).collect()
    assert sorted(map(str, got)) == sorted(map(str, want))
