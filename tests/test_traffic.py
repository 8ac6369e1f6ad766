"""Cube, percentiles and thinned tracks against direct computations over the same rows."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.functions import utc_date
from aerolake.operators import tracks
from aerolake.operators.duckdb_sql import SILVER_CTE
from aerolake.plans import history
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cube_levels(spark, folder):
    exact = duck_for(folder).execute(f"""WITH {SILVER_CTE},
        rows AS (SELECT event_timestamp::DATE AS d, origin_country AS c, CASE WHEN regexp_matches(callsign, '^[A-Z]{{3}}[0-9]') THEN callsign[:3] END AS a, icao24 FROM silver)
        SELECT grouping(d) = 0, grouping(c) = 0, grouping(a) = 0, d, c, a, count(*), count(DISTINCT icao24) FROM rows GROUP BY CUBE (d, c, a)""").fetchall()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.traffic_cube(spark, folder).collect()}
    assert len(got) == len(exact)
    for *key, observations, aircraft in exact:
        found = got[tuple(key)]
        assert found[0] == observations and abs(found[1] - aircraft) <= math.ceil(0.05 * aircraft)


def test_percentiles_within_rank_error(spark, folder):
    values = defaultdict(list)
    silver = jobs.silver_observations(spark, folder).filter("event_timestamp IS NOT NULL")
    for r in silver.select(utc_date("event_timestamp").alias("d"), "baro_altitude", "velocity", (F.col("event_time") - F.col("time_position")).alias("position_delay")).collect():
        for measure in ("baro_altitude", "velocity", "position_delay"):
            if r[measure] is not None and math.isfinite(r[measure]):
                values[measure, "day", r["d"]].append(r[measure])
                values[measure, "all", None].append(r[measure])
    got = {tuple(r)[:3]: r for r in jobs.measure_percentiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for key, inside in values.items():
        inside.sort()
        n = len(inside)
        assert got[key]["value_count"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[key][name]
            assert value in inside
            assert bisect_left(inside, value) <= (q + 0.005) * n and bisect_right(inside, value) >= (q - 0.005) * n


def kept(points, a, b):
    """Indices between a and b that stay, by the rule as it is stated."""
    (x, y), (u, v) = points[a], points[b]
    length, best = (u - x) ** 2 + (v - y) ** 2, (0.5, None)
    for i in range(a + 1, b):
        p, q = points[i]
        t = min(1, max(0, ((p - x) * (u - x) + (q - y) * (v - y)) / length)) if length else 0
        off = math.hypot(p - x - t * (u - x), q - y - t * (v - y))
        if off > best[0] + 1e-12:
            best = off, i
    return [] if best[1] is None else [*kept(points, a, best[1]), best[1], *kept(points, best[1], b)]


def test_thinned_tracks(spark, folder):
    days = defaultdict(list)
    for r in jobs.positions_fact(spark, folder).filter("event_timestamp IS NOT NULL").orderBy("event_timestamp").collect():
        days[r["event_timestamp"].date(), r["icao24"]].append(r)
    want = set()
    for (day, code), rows in days.items():
        points = [(r["longitude"], r["latitude"]) for r in rows]
        for i in {0, len(rows) - 1, *kept(points, 0, len(rows) - 1)}:
            want.add((day, code, rows[i]["event_timestamp"], rows[i]["latitude"], rows[i]["longitude"], rows[i]["baro_altitude"]))
    got = [tuple(r) for r in jobs.simplified_tracks(spark, folder).collect()]
    assert len(got) == len(want) and set(map(str, got)) == set(map(str, want))


def test_a_long_line_needs_its_ends_only():
    x = np.linspace(0, 50, 86_400)
    assert tracks.kept_points(x, np.where(x == 0, 0, 0.4), 0.5).sum() == 2


def test_instants_across_the_180th_meridian(spark):
    # made-up fixes: over the meridian, a gap too long, and an exact hit at longitude 180
    rows = [(0, "a", 10.0, 179.0, 100.0), (100, "a", 20.0, -179.0, None), (4000, "a", 0.0, 0.0, 0.0), (50, "b", 1.0, 180.0, 5.0), (None, "c", 0.0, 0.0, 0.0),
            (0, "d", 0.0, -90.0, 1.0), (100, "d", 0.0, 90.0, 2.0)]
    positions = spark.createDataFrame(rows, "t long, icao24 string, latitude double, longitude double, baro_altitude double").withColumn("event_timestamp", F.timestamp_seconds("t"))
    instants = spark.createDataFrame([(50.0,), (50.0,), (75.5,), (2000.0,), (None,)], "s double").select(F.timestamp_seconds("s").alias("at"))
    got = {(r["icao24"], r["s"]): (r["latitude"], r["longitude"], r["baro_altitude"])
           for r in tracks.positions_at(positions, instants).withColumn("s", F.col("instant").cast("double")).collect()}
    assert got == {("a", 50.0): (15.0, -180.0, None), ("a", 75.5): (pytest.approx(17.55), pytest.approx(-179.49), None), ("b", 50.0): (1.0, -180.0, 5.0),
                   ("d", 50.0): (0.0, 0.0, 1.5), ("d", 75.5): (0.0, pytest.approx(45.9), pytest.approx(1.755))}


@pytest.mark.parametrize("late_first", [False, True])
def test_history_in_any_order_of_arrival(spark, tmp_path, late_first):
    """Made-up observations: late ones split a version, stretch one and start another."""
    rows = [(t, "x", f"C{c}", "Land") for t, c in ((10, 1), (20, 1), (30, 1), (90_000, 1), (180_000, 2), (270_000, 1))]
    late = [(25, "x", "C2", "Land"), (5, "x", "C1", "Land"), (200_000, "x", None, None), (7, "y", "C1", None)]
    columns = "event_time long, icao24 string, callsign string, origin_country string"
    frames = [spark.createDataFrame(part, columns).withColumn("event_timestamp", F.timestamp_seconds("event_time")) for part in ((late, rows) if late_first else (rows, late))]
    history.build_history(frames[0], f"{tmp_path}/h")
    for run in range(2):
        history.merge_history(frames[0].unionByName(frames[1]), frames[1], f"{tmp_path}/h", f"{tmp_path}/staging{run}")
        got = {(r["icao24"], r["callsign"], r["a"], r["b"]) for r in history.read_history(spark, f"{tmp_path}/h").selectExpr("*", "unix_seconds(valid_from) a", "unix_seconds(valid_to) b").collect()}
        assert got == {("x", "C1", 5, 25), ("x", "C2", 25, 30), ("x", "C1", 30, 180_000), ("x", "C2", 180_000, 200_000), ("x", None, 200_000, 270_000), ("x", "C1", 270_000, None), ("y", "C1", 7, None)}
