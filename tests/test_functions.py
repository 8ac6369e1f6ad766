"""Column functions and decoding rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import (
    epoch_to_timestamp,
    normalize_callsign,
    normalize_country,
    strip_callsign,
    utc_date,
    utc_hour,
    valid_coordinates,
)
from aerolake.operators.ordered import strict_prefix_max
from aerolake.sources import topic

# marks a field left out of a test line
_DROP = object()


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_callsign_rules(spark):
    rows = [(None,), ("",), ("   ",), ("\tab c  ",), (" abc  ",), ("ab ",)]
    assert _one(spark, "c string", rows, strip_callsign("c")) == [
        None, None, "", "ab c", "abc", "ab"]
    assert _one(spark, "c string", rows, normalize_callsign("c")) == [
        None, "", "", "\tAB C ", "ABC", "AB "]
    assert _one(spark, "c string", [(" France ",), ("\tx ",)], normalize_country("c")) == [
        "France", "\tx"]


def test_epoch_range_guard(spark):
    rows = [(0,), (-62135596800,), (253402300799,), (253402300800,), (-62135596801,), (None,)]
    got = _one(spark, "e long", rows, F.unix_seconds(epoch_to_timestamp("e")))
    assert got == [0, -62135596800, 253402300799, None, None, None]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1704067199,), (1704067200,), (-1,)], "e long").select(
            utc_date(F.timestamp_seconds("e")).alias("d"),
            F.unix_seconds(utc_hour(F.timestamp_seconds("e"))).alias("h"),
        )
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.d for r in rows] == [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(1969, 12, 31)]
    assert [r.h for r in rows] == [1704063600, 1704067200, -3600]


def test_coordinate_bounds(spark):
    nan = float("nan")
    rows = [(90.0, 180.0), (-90.0, -180.0), (90.0001, 0.0), (0.0, -181.0), (nan, 0.0), (None, 0.0)]
    got = _one(spark, "lat double, lon double", rows,
               F.coalesce(valid_coordinates("lat", "lon"), F.lit(False)))
    assert got == [True, True, False, False, False, False]


def test_decoding_rules(spark):
    # made-up messages covering each decoding rule
    values = [
        b'{"event_time": 5, "icao24": "a", "velocity": "fast", "on_ground": true}',
        b'{"event_time": 5.5, "velocity": "NaN", "on_ground": "true", "extra": 1}',
        b'{"event_time": 5, "icao24": "a"',
        b'{"event_time": 5} trailing',
        b'\xff\xfe{"event_time": 5}',
        b'{"icao24": "\\u00e9t\\u00e9"}',
        None,
        b'{"event_time": 5}{"event_time": 6}',
        b'{"event_time": 5, "icao24": "t"}\t\r\n',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = topic.decode_messages(df).select("event_time", "icao24", "velocity", "on_ground").collect()
    assert [tuple(r) for r in rows] == [
        (5, "a", None, True),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, "été", None, None),
        (None, None, None, None),
        (None, None, None, None),
        (5, "t", None, None),
    ]
    reasons = [r[0] for r in df.select(topic.bad_message_reason("value")).collect()]
    assert reasons == [None, None, "not_json", "not_json", "not_utf8", None, "null_value",
                       "not_json", None]


def test_strict_prefix_max_matches_brute_force(spark):
    rows = [(t, v) for t, v in [(1, 5), (1, 7), (2, None), (5, 1), (9, 2), (9, 3), (30, 0),
                               (31, 8), (None, 100), (-4, 6)]]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("t", T.LongType()), T.StructField("v", T.LongType())]))
    got = sorted((r.t, r.v, r.p) for r in
                 strict_prefix_max(df, "t", "v", "p", bucket_width=4).collect()
                 if r.t is not None)
    want = []
    for t, v in rows:
        if t is None:
            continue
        earlier = [w for s, w in rows if s is not None and s < t and w is not None]
        want.append((t, v, max(earlier) if earlier else None))
    assert got == sorted(want)


def test_line_defect_flags(spark):
    from aerolake.operators.landing import line_defects

    # made-up event lines, several deliberately broken for the test
    good = {
        "event_time": 1709510400, "icao24": "abc123", "callsign": "TST101",
        "origin_country": "Testland", "time_position": 1709510390,
        "last_contact": 1709510399, "longitude": 10.5, "latitude": 50.25,
        "baro_altitude": 1000.0, "on_ground": False, "velocity": 200.5,
        "true_track": 90.0, "vertical_rate": -1.5, "geo_altitude": 1010.0,
        "squawk": "1234",
    }

    def line(**changes):
        body = {**good, **changes}
        return json.dumps({k: v for k, v in body.items() if v is not _DROP})

    cases = [
        (line(), (False, False, False, False)),
        (line(velocity=None, callsign=None), (False, False, False, False)),
        (line(velocity="fast"), (False, False, False, True)),
        (line(event_time="1709510400"), (False, False, False, True)),
        (line(on_ground="false"), (False, False, False, True)),
        (line(latitude={"deg": 50}), (False, False, False, True)),
        (line(callsign=123), (False, False, False, True)),
        (line(squawk=True), (False, False, False, True)),
        (line(squawk=_DROP), (False, True, False, False)),
        (line(spi=False), (False, False, True, False)),
        (line(squawk=_DROP, velocity="fast"), (False, True, False, True)),
        (line()[:-5], (True, False, False, False)),
        (line() + line(), (True, False, False, False)),
        ("  " + line() + "\r", (False, False, False, False)),
        ("[1, 2]", (True, False, False, False)),
        (None, (True, False, False, False)),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "id INT, line STRING")
    got = {
        r["id"]: (r["_unparseable"], r["_missing"], r["_extra"], r["_mistyped"])
        for r in line_defects(df).collect()
    }
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_takeoffs_and_landings_cross_days_and_skip_unknown_states(spark):
    from aerolake.operators.analytics import daily_takeoffs_landings

    day = 86400
    t0 = 19800 * day  # 2024-03-18 00:00 UTC
    rows = [
        # a: lands before midnight, takes off after it; the unknown state
        # in between is skipped, so ground -> (unknown) -> air is a takeoff
        ("a", t0 - 120, "X", False),
        ("a", t0 - 60, "X", True),
        ("a", t0 + 60, "X", None),
        ("a", t0 + 120, "Y", False),
        # b: on the ground for two days, one silent day, then in the air
        ("b", t0 - day, "X", True),
        ("b", t0 + day, "X", False),
        # c: no change at all
        ("c", t0, "X", True),
        ("c", t0 + 1, "X", True),
        # no time: ignored
        ("d", None, "X", False),
        ("d", t0, "X", True),
    ]
    df = spark.createDataFrame(
        rows, "icao24 STRING, event_time BIGINT, origin_country STRING, on_ground BOOLEAN"
    ).withColumn("event_timestamp", F.timestamp_seconds("event_time"))
    got = {
        (str(r["event_date"]), r["origin_country"]): (r["takeoffs"], r["landings"])
        for r in daily_takeoffs_landings(df).collect()
    }
    assert got == {
        ("2024-03-17", "X"): (0, 1),
        ("2024-03-18", "Y"): (1, 0),
        ("2024-03-19", "X"): (1, 0),
    }


def test_great_circle_km(spark):
    from aerolake.functions import great_circle_km

    rows = [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0), (50.0, 8.0, 50.0, 8.0),
            (90.0, 0.0, -90.0, 0.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    radius = 6371.0088
    assert abs(got[0] - math.pi / 180 * radius) < 1e-9
    assert abs(got[1] - math.pi * radius) < 1e-6
    assert got[2] == 0.0
    assert abs(got[3] - math.pi * radius) < 1e-6
    assert got[4] is None
