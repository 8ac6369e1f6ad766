"""Hand-written inputs with known answers: snapshots, two landing batches
run through the whole refresh, and deliberately corrupt tables for the
quality checks. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerolake.operators import analytics, quality, snapshots
from aerolake.plans import pipeline
from aerolake.sources.snapshots import read_snapshot_files

SNAPSHOT_LINES = [
    '{"time":1704067200,"states":[["a00001","ABC123  ","France",1704067198,1704067199,2.5,48.5,'
    '1000.0,false,200.0,90.0,-1.5,null,1100.0,"0123"],["short","X"],["a00002","","France",null,'
    '1704067190,null,null,null,true,0,null,null,[1,2],null,null,false,0],["a00003","   ","Spain",'
    'null,1704067191,-3.5,40.25,null,true,0,null,null,null,50,"7000"]]}',
    '{"time":1704067260,"states":null}',
    '{"time":1704067320,"states":[]}',
    '{"time":1704067380}',
]

BATCH_1 = [
    '{"event_time":1704067200,"icao24":"a00001","callsign":" abc123  ","origin_country":" France ","last_contact":1704067199,"longitude":2.5,"latitude":48.5,"baro_altitude":1000.0,"geo_altitude":1100.0,"velocity":200.0,"on_ground":false,"squawk":"0123"}',
    '{"event_time":1704067200,"icao24":"a00001","callsign":" abc123  ","origin_country":" France ","last_contact":1704067199,"longitude":2.5,"latitude":48.5,"baro_altitude":1000.0,"geo_altitude":1100.0,"velocity":200.0,"on_ground":false,"squawk":"0123"}',
    '{"event_time":1704067260,"icao24":"a00001","callsign":"abc124","origin_country":"France","longitude":2.75,"latitude":48.75,"baro_altitude":2000.0,"velocity":210.5}',
    '{"event_time":1704067200,"icao24":"a00002","callsign":"","origin_country":"France","longitude":-180,"latitude":90,"velocity":0,"on_ground":true}',
    '{"event_time":1704067200,"icao24":"a00003","callsign":"bad1","origin_country":"Spain","longitude":0,"latitude":90.01}',
    '{"event_time":1704067200,"icao24":"a00003","callsign":"ok1","origin_country":"Spain","longitude":0,"latitude":40,"velocity":-5}',
    '{"event_time":1704067200,"icao24":"a00004","origin_country":"Spain","longitude":null,"latitude":40}',
    '{"event_time":1704067200,"icao24":null,"origin_country":"Spain","longitude":1,"latitude":1}',
    '{"event_time":null,"icao24":"a00005","origin_country":"Italy","longitude":12,"latitude":42}',
    '{"event_time":1704153600,"icao24":"a00006","origin_country":null,"longitude":1,"latitude":1,"velocity":"fast"}',
    "{not json",
]

BATCH_2 = [
    '{"event_time":1704067260,"icao24":"a00001","callsign":"changed","origin_country":"France","longitude":9,"latitude":9,"velocity":999}',
    '{"event_time":1704067199,"icao24":"a00001","callsign":"late1","origin_country":"France","longitude":2,"latitude":48,"velocity":100}',
    '{"event_time":null,"icao24":"a00005","origin_country":"Italy","longitude":13,"latitude":43}',
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_snapshot_flattening(spark):
    folder = tempfile.mkdtemp(prefix="snapshots-")
    _write(folder, "responses.json", SNAPSHOT_LINES)
    events = snapshots.snapshot_to_events(read_snapshot_files(spark, folder))
    got = {r.icao24: r for r in events.collect()}
    assert set(got) == {"a00001", "a00002", "a00003"}
    assert {r.event_time for r in got.values()} == {1704067200}
    a1, a2, a3 = got["a00001"], got["a00002"], got["a00003"]
    assert (a1.callsign, a1.longitude, a1.latitude, a1.on_ground, a1.geo_altitude, a1.squawk) == (
        "ABC123", 2.5, 48.5, False, 1100.0, "0123")
    assert (a2.callsign, a2.longitude, a2.latitude, a2.on_ground, a2.geo_altitude, a2.squawk) == (
        None, None, None, True, None, None)
    assert (a3.callsign, a3.longitude, a3.latitude, a3.on_ground, a3.geo_altitude, a3.squawk) == (
        "", -3.5, 40.25, True, 50.0, "7000")
    rejects = snapshots.snapshot_rejects(read_snapshot_files(spark, folder)).collect()
    assert [(r.snapshot_time, r.vector_index, r.vector_length, r.icao24) for r in rejects] == [
        (1704067200, 1, 2, "short")]
    sizes = {r.snapshot_time: tuple(r)[1:] for r in
             snapshots.snapshot_sizes(read_snapshot_files(spark, folder)).collect()}
    assert sizes == {1704067200: (1, 4, 4, 2), 1704067260: (1, 0, 0, 0),
                     1704067320: (1, 0, 0, 0), 1704067380: (1, 0, 0, 0)}


def test_two_landing_batches_through_the_whole_refresh(spark):
    root = tempfile.mkdtemp(prefix="pipeline-")
    landing = os.path.join(root, "landing")
    _write(landing, "batch1.json", BATCH_1)
    first = pipeline.refresh_pipeline(spark, landing, os.path.join(root, "lake"))
    assert first.raw.count() == 11
    assert first.silver.count() == 6
    assert first.positions.count() == 6
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert _rows(first.metrics) == sorted([
        (None, "Italy", 1, 1, None, None, None),
        (d1, "France", 3, 2, 1500.0, 1100.0, 136.83),
        (d1, "Spain", 1, 1, None, None, -5.0),
        (d2, None, 1, 1, None, None, None),
    ], key=str)
    dimension = [
        ("a00001", "ABC124", "France"), ("a00002", "", "France"), ("a00003", "OK1", "Spain"),
        ("a00005", None, "Italy"), ("a00006", None, None),
    ]
    assert _rows(first.dimension) == sorted(dimension, key=str)
    report = {r.check: r.failed_records for r in first.report.collect()}
    assert len(report) == 16
    assert {k for k, v in report.items() if v} == {
        "Silver - NULL event timestamp", "Gold Positions - NULL event timestamp",
        "Gold Metrics - NULL event date", "Gold Metrics - Negative average velocity"}
    assert set(report.values()) == {0, 1}
    assert tuple(first.verdict.collect()[0]) == ("FAIL", 4)
    kpis = analytics.dashboard_kpis(first.positions, first.metrics).collect()[0]
    assert tuple(kpis) == (6, 5, 3, 101.38, 1500.0)

    _write(landing, "batch2.json", BATCH_2)
    second = pipeline.refresh_pipeline(spark, landing, os.path.join(root, "lake"))
    assert second.raw.count() == 14
    assert second.silver.count() == 7
    metrics = _rows(second.metrics)
    assert (dt.date(2023, 12, 31), "France", 1, 1, None, None, 100.0) in metrics
    assert len(metrics) == 5
    assert _rows(second.dimension) == sorted(dimension, key=str)
    kpis = analytics.dashboard_kpis(second.positions, second.metrics).collect()[0]
    assert tuple(kpis) == (7, 5, 3, 101.1, 1500.0)

    third = pipeline.refresh_pipeline(spark, landing, os.path.join(root, "lake"))
    assert (third.raw.count(), third.silver.count(), third.positions.count()) == (14, 7, 7)


def _corrupt_tables(spark):
    rows = [("a", 100, 0.0, 0.0)] * 3 + [
        (None, 100, 0.0, 0.0), ("b", None, 0.0, 0.0), ("c", 100, 91.0, 0.0),
        ("d", 100, float("nan"), 0.0), ("e", 100, 0.0, -181.0), ("f", 100, None, None)]
    base = spark.createDataFrame(rows, "icao24 string, event_time long, latitude double, longitude double")
    silver = base.withColumn("event_timestamp", F.timestamp_seconds("event_time"))
    positions = silver.drop("event_time")
    dimension = spark.createDataFrame([("a",), ("a",), (None,)], "icao24 string")
    metrics = spark.createDataFrame(
        [(None, 1, 1, 1.0), (dt.date(2024, 1, 1), -1, -1, -0.5), (dt.date(2024, 1, 2), 0, 0, None)],
        "event_date date, total_observations long, active_aircraft long, avg_velocity double")
    return silver, positions, dimension, metrics


def test_every_check_fires_on_corrupt_tables(spark):
    report = quality.quality_report(*_corrupt_tables(spark))
    got = [r.failed_records for r in report.collect()]
    assert got == [1, 1, 2, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1, 1, 1, 1]
    assert tuple(quality.quality_verdict(report).collect()[0]) == ("FAIL", 16)


def test_empty_tables_pass(spark):
    silver, positions, dimension, metrics = (t.limit(0) for t in _corrupt_tables(spark))
    report = quality.quality_report(silver, positions, dimension, metrics)
    assert [r.failed_records for r in report.collect()] == [0] * 16
    assert tuple(quality.quality_verdict(report).collect()[0]) == ("PASS", 0)


def test_pipeline_tables_prune_by_date(spark):
    root = tempfile.mkdtemp(prefix="pipeline-dates-")
    landing = os.path.join(root, "landing")
    _write(landing, "batch1.json", BATCH_1)
    layout = pipeline.Layout(os.path.join(root, "lake"))
    pipeline.refresh_pipeline(spark, landing, layout.root)
    folders = set(os.listdir(layout.table("positions")))
    assert {"event_date=2024-01-01", "event_date=2024-01-02"} <= folders
    one_day = pipeline.read_positions(spark, layout).filter(
        F.col("event_timestamp").isNotNull())
    dated = spark.read.parquet(layout.table("positions")).filter(
        F.col("event_date") == F.lit("2024-01-02").cast("date"))
    plan = dated._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert dated.count() == 1
    assert one_day.count() == 5


def test_incremental_refresh_equals_full_rebuild(spark):
    root = tempfile.mkdtemp(prefix="pipeline-incremental-")
    landing = os.path.join(root, "landing")
    _write(landing, "batch1.json", BATCH_1)
    full_root, inc_root = os.path.join(root, "full"), os.path.join(root, "inc")
    for batch in (None, BATCH_2):
        if batch:
            _write(landing, "batch2.json", batch)
        full = pipeline.refresh_pipeline(spark, landing, full_root)
        inc = pipeline.refresh_pipeline(spark, landing, inc_root, incremental=True)
        assert _rows(inc.metrics) == _rows(full.metrics)
        assert _rows(inc.dimension) == _rows(full.dimension)
        assert _rows(inc.report) == _rows(full.report)


def _keys(df):
    return sorted(((r.icao24, r.event_time) for r in df.collect()), key=str)


def test_small_micro_batches_give_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="pipeline-batches-")
    landing = os.path.join(root, "landing")
    for i, line in enumerate(BATCH_1):
        _write(landing, f"part{i:02d}.json", [line])
    one = pipeline.refresh_pipeline(spark, landing, os.path.join(root, "one"))
    many = pipeline.refresh_pipeline(spark, landing, os.path.join(root, "many"),
                                     max_files_per_trigger=2)
    assert many.raw.count() == one.raw.count() == 11
    assert _keys(many.silver) == _keys(one.silver)
    assert _rows(many.metrics) == _rows(one.metrics)
