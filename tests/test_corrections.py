"""Corrections of stored tables: other rows stay, and a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import glob
import json
from collections import Counter

from pyspark.sql import functions as F

from aerolake.operators import marts, refine
from aerolake.plans import corrections, incremental, pipeline, relanding
from aerolake.schemas import EVENT_DDL, EVENT_SCHEMA
from tests.frames import spark_rows

DAY = 1_709_856_000  # 2024-03-08
DATES = [dt.date(2024, 3, 8), dt.date(2024, 3, 10)]


def made_up_events(spark):
    """Two aircraft, one in several spellings, over four days and without a time; made up for the test."""
    rows = []
    for code, day in [("abc7", 0), (" ABC7", 0), ("abc8", 0), ("abc7", 1), ("abc8", 2), ("ABC7 ", 3), ("abc7", None), ("abc8", None), ("", 1), (None, 1)]:
        time = None if day is None else DAY + day * 86400 + len(rows)
        rows.append({"event_time": time, "icao24": code, "origin_country": "Here" if code else None, "latitude": 1.0, "longitude": 2.0, "velocity": 10.0 * len(rows)})
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_SCHEMA.names) for r in rows], EVENT_DDL)


def contents(spark, root):
    found = {name: Counter(spark_rows(corrections.read_stored(spark, root, name))) for name in ("raw", "cleaned", "positions")}
    return {**found, "metrics": Counter(spark_rows(incremental.read_metrics(spark, f"{root}/metrics")))}


def test_rebuilt_days(spark, tmp_path):
    events, root = made_up_events(spark), f"{tmp_path}/tables"
    good = refine.silver_observations(events)
    # the fault: no speeds, and rows on a day that has none
    stray = good.filter("icao24 = 'abc7'").limit(1).withColumn("event_timestamp", F.lit("2024-03-12 01:00:00").cast("timestamp"))
    corrections.build_tables(good.withColumn("velocity", F.lit(None).cast("double")).unionByName(stray), events, root)
    before = contents(spark, root)
    chosen = [*DATES, dt.date(2024, 3, 12)]
    corrections.rebuild_days(spark, root, chosen, f"{tmp_path}/first")
    after = contents(spark, root)
    want = {r for r in spark_rows(marts.daily_country_metrics(good)) if r[0] in chosen} | {r for r in before["metrics"] if r[0] not in chosen}
    assert after["metrics"] == Counter(want) and after["raw"] == before["raw"]
    day_of = lambda row, at: row[at] and row[at].date()
    for name, at, whole in (("cleaned", 15, good), ("positions", 1, marts.positions_fact(good))):
        rebuilt = Counter(r for r in spark_rows(whole) if day_of(r, at) in chosen)
        assert after[name] == rebuilt + Counter({r: n for r, n in before[name].items() if day_of(r, at) not in chosen})
    corrections.rebuild_days(spark, root, chosen, f"{tmp_path}/second")
    assert contents(spark, root) == after


def test_removed_aircraft(spark, tmp_path):
    events, root = made_up_events(spark), f"{tmp_path}/tables"
    corrections.build_tables(refine.silver_observations(events), events, root)
    codes = spark.createDataFrame([("Abc7 ",), ("",), (None,)], "icao24 string")
    corrections.remove_aircraft(spark, root, codes, f"{tmp_path}/after")
    rest = events.filter("icao24 IS NULL OR lower(trim(icao24)) != 'abc7'")
    corrections.build_tables(refine.silver_observations(rest), rest, f"{tmp_path}/want")
    after = contents(spark, f"{tmp_path}/after")
    assert after == contents(spark, f"{tmp_path}/want") and len(after["metrics"]) == 4
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/after/dimension").select("icao24").collect()} == {"abc8", ""}
    corrections.remove_aircraft(spark, f"{tmp_path}/after", codes, f"{tmp_path}/again")
    assert contents(spark, f"{tmp_path}/again") == after


def test_refresh_leaves_removed_aircraft_out(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    lines = [json.dumps({"event_time": DAY + i, "icao24": code, "latitude": 1, "longitude": 2}) for i, code in enumerate(["ABC7", "abc8", None])]
    (tmp_path / "landing" / "a").write_text("\n".join(lines) + "\n")
    layout = pipeline.Layout(f"{tmp_path}/lake")
    pipeline.run_streams(spark, f"{tmp_path}/landing", layout, removed=spark.createDataFrame([("abc7",)], "icao24 string"))
    assert [r["icao24"] for r in pipeline.read_silver(spark, layout).collect()] == ["abc8"]
    assert spark.read.parquet(layout.table("raw")).count() == 2


def test_repaired_landing(spark, tmp_path):
    """Made-up records: landed, lost, damaged, spread over lines, unreadable, and landed in an earlier repair."""
    values = [b'{"a":1}', b'{"a":2}', b'{"a":3}', b'{"a":\r\n4}', b'{"a":5', None, b'{"a":1}'] + [b'{"n":%d}' % n for n in range(250)]
    messages = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    landed = spark.createDataFrame([(0, 0, '{"a":1}'), (0, 2, '{"a":'), (0, 2, '{"a":9}'), (0, 3, '{"a":  4}'), (9, 1, '{"a":2}')], "partition long, offset long, line string")
    folder = f"{tmp_path}/repair"
    new = relanding.repair_landing(messages, landed, folder, "first")
    want = {(0, 1, '{"a":2}'), (0, 2, '{"a":3}'), (0, 6, '{"a":1}')} | {(0, 7 + n, '{"n":%d}' % n) for n in range(250)}
    assert sorted(map(tuple, new.collect())) == sorted(want)
    files = glob.glob(f"{folder}/lines/*/part*")
    assert all(len(open(f).readlines()) <= 100 for f in files)
    # repeating the run and running anew both land nothing more
    assert relanding.repair_landing(messages, landed, folder, "first").count() == len(want)
    assert relanding.repair_landing(messages, landed, folder, "second").count() == 0
    assert glob.glob(f"{folder}/lines/*/part*") == files
