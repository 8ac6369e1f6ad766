"""Lost contact and overdue records against plain Python over the same rows, in one run and in several."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.schemas import EVENT_SCHEMA
from aerolake.sources import tables
from aerolake.streaming import contact, overdue

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def lost(rows):
    """(aircraft, last seen) of each silence in the air, with the next time and the possible positions."""
    seen = defaultdict(lambda: defaultdict(list))
    for code, time, ground, lat, lon in rows:
        if code is not None and time is not None:
            seen[code][time].append((ground, str(lat), str(lon)))
    newest = max((t for times in seen.values() for t in times), default=0)
    found = {}
    for code, times in seen.items():
        order = sorted(times)
        for t, after in zip(order, [*order[1:], None]):
            states = {ground for ground, _, _ in times[t]}
            if False in states and True not in states and (after is None or after > t + 3600) and newest > t + 3600:
                found[code, t] = after, {p[1:] for p in times[t]}
    return found


def check(alerts, want):
    got = {(r["icao24"], r["last_seen"]): r for r in alerts.collect()}
    assert got.keys() == want.keys()
    for key, (after, positions) in want.items():
        assert got[key]["seen_again"] == after
        assert (str(got[key]["latitude"]), str(got[key]["longitude"])) in positions


def test_alerts_for_the_whole_table(spark, folder):
    rows = tables.read_flight_events(spark, folder).select("icao24", "event_time", "on_ground", "latitude", "longitude").collect()
    want = lost(map(tuple, rows))
    assert want
    check(jobs.lost_contact_alerts(spark, folder), want)


def test_late_events_and_restarts(spark, tmp_path):
    """Made-up events of a few aircraft in random order, read in five runs."""
    rng = random.Random(2)
    rows = [(rng.choice("abc"), rng.randrange(0, 60_000, 600), rng.choice((False, False, False, True, None)), rng.choice((1.5, None, float("nan"))), 2.0)
            for _ in range(120)]
    log, seen = f"{tmp_path}/log", []
    for i in range(5):
        arrived = rows[i * 24:(i + 1) * 24]
        seen += arrived
        frame = spark.createDataFrame(arrived, "icao24 string, event_time long, on_ground boolean, latitude double, longitude double")
        frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]
                     ).write.mode("append").parquet(f"{tmp_path}/events")
        contact.watch_contact(tables.stream_table(spark, f"{tmp_path}/events", EVENT_SCHEMA), log, f"{tmp_path}/checkpoint")
        check(contact.lost_aircraft(spark, log), lost(seen))
    changes = spark.read.parquet(log)
    before = changes.count()
    contact.watch_contact(tables.stream_table(spark, f"{tmp_path}/events", EVENT_SCHEMA), log, f"{tmp_path}/checkpoint")
    assert changes.filter("withdrawn").count() > 0 and spark.read.parquet(log).count() == before


def test_alert_comes_without_a_new_event(spark, tmp_path):
    """Made-up events: aircraft a falls silent, and only b tells that time goes on."""
    log = f"{tmp_path}/log"
    for time, code, expected in ((100, "a", []), (3700, "b", []), (3701, "b", [("a", 100)])):
        (spark.createDataFrame([(time, code, False)], "event_time long, icao24 string, on_ground boolean")
         .select(*[F.col(f.name) if f.name in ("event_time", "icao24", "on_ground") else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA])
         .write.mode("append").parquet(f"{tmp_path}/events"))
        contact.watch_contact(tables.stream_table(spark, f"{tmp_path}/events", EVENT_SCHEMA), log, f"{tmp_path}/checkpoint")
        assert [(r["icao24"], r["last_seen"]) for r in contact.lost_aircraft(spark, log).collect()] == expected


def late(records, lines):
    landed = defaultdict(list)
    for r in lines:
        landed[r["partition"], r["offset"]].append(r["modified"])
    return {(r["partition"], r["offset"], r["timestamp"]) for r in records if not any(m <= r["timestamp"] + 5 * MINUTE for m in landed[r["partition"], r["offset"]])}


def test_overdue_records(spark, folder):
    bad = {(r["partition"], r["offset"]) for r in jobs.topic_bad_messages(spark, folder).collect()}
    records = [r for r in tables.read_messages(spark, folder).collect() if (r["partition"], r["offset"]) not in bad]
    lines = tables.read_table(spark, f"{folder}/landed_records.parquet").collect()
    end = min(max(r["timestamp"] for r in records), max(r["modified"] for r in lines)) - 15 * MINUTE
    got = [tuple(r) for r in jobs.overdue_topic_records(spark, folder).collect()]
    want = late(records, lines)
    assert len(got) == len(set(got)) and set(got) <= want
    assert {r for r in want if r[2] <= end} <= set(got)


def test_overdue_records_over_several_runs(spark, tmp_path):
    """Made-up records, one a minute; some lines come late or never."""
    start = dt.datetime(2024, 1, 1)
    delay = {0: 1, 1: None, 2: 4, 3: 9, 4: None, 5: 5}
    records = [(i % 3, i, start + i * MINUTE, "t", None, b"{}" if i % 7 else b"{") for i in range(60)]
    lines = [("f", i, start + (i + delay[i % 6]) * MINUTE, i % 3, i, "{}") for i in range(60) if delay[i % 6] is not None]
    for first in range(0, 75, 15):
        inside = lambda t: start + first * MINUTE <= t < start + (first + 15) * MINUTE
        spark.createDataFrame([r for r in records if inside(r[2])], tables.MESSAGE_SCHEMA).write.mode("append").parquet(f"{tmp_path}/records")
        spark.createDataFrame([r for r in lines if inside(r[2])], tables.LANDED_RECORD_SCHEMA).write.mode("append").parquet(f"{tmp_path}/lines")
        overdue.report_overdue(tables.stream_table(spark, f"{tmp_path}/records", tables.MESSAGE_SCHEMA),
                               tables.stream_table(spark, f"{tmp_path}/lines", tables.LANDED_RECORD_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        got = [r["offset"] for r in spark.read.parquet(f"{tmp_path}/out").collect()]
        want = [i for i in range(60) if i % 7 and i % 6 in (1, 3, 4)]
        assert len(got) == len(set(got)) and set(got) <= set(want)
        # both streams have passed this minute by more than the time that they wait
        assert {i for i in want if i < min(first, 45) + 3} <= set(got)
