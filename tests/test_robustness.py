"""Old files, odd JSON, odd numbers, replays after a crash, and tables by name."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.operators import landing as landing_reports
from aerolake.operators import marts, raw_profile, refine, snapshots
from aerolake.plans import exports, incremental
from aerolake.sources import landing, tables, topic
from aerolake.streaming import stages


def test_back_filled_landing_files_are_read(spark, tmp_path):
    folder, raw = tmp_path / "landing", f"{tmp_path}/raw"
    folder.mkdir()
    for i, age in enumerate((0, 0, 30 * 86400)):
        file = folder / f"{i}.json"
        file.write_text(f'{{"event_time":{i}}}\n')
        os.utime(file, (time.time() - age,) * 2)
        stages.ingest_landing(spark, str(folder), raw, f"{tmp_path}/checkpoint")
    assert sorted(r["event_time"] for r in spark.read.parquet(raw).collect()) == [0, 1, 2]


@pytest.mark.parametrize("text, good", [
    ('{"event_time":5}', True), (' {"event_time":5,\n"icao24":"a"}\r\n', True), ('{"a":1,"a":2}', True),
    ('{"event_time":5}]}', False), ('{"event_time":5}],[{"event_time":6}', False), ("{'event_time': 5}", False),
    ('{"icao24":"a\tb"}', False), ('{"event_time":5', False), ("[1]", False), ("", False),
])
def test_exactly_one_json_object(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(topic.is_json_object("t").alias("ok")).first()
    assert row["ok"] is good


def test_a_record_with_line_breaks_lands_as_one_line(spark, tmp_path):
    values = ['{"event_time":1}', '{"event_time":\n2}', '{"event_time":3}\n', '\r\n{"event_time":4}']
    source = f"{tmp_path}/topic"
    spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, v string").select(
        "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.lit("t").alias("topic"),
        F.lit(None).cast("binary").alias("key"), F.col("v").cast("binary").alias("value")).write.parquet(source)
    stages.topic_to_landing(tables.stream_table(spark, source, tables.MESSAGE_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/ck")
    assert sorted(r["event_time"] for r in landing.read_landing(spark, f"{tmp_path}/out").collect()) == [1, 2, 3, 4]


def test_only_decimal_text_is_a_number(spark):
    texts = ["48.5", "1e3", "-7", "NaN", "Infinity", "48.5f", "1d", "0x1p3", None]
    state = lambda t: ["a", None, "x", None, None, t] + [None] * 9
    frame = spark.createDataFrame([(1, [state(t) for t in texts])], "time long, states array<array<string>>")
    assert [r["longitude"] for r in snapshots.snapshot_to_events(frame).collect()] == [48.5, 1000.0, -7.0] + [None] * 6


def test_times_too_far_apart_to_subtract(spark):
    frame = spark.createDataFrame([(-(1 << 63),), (5,), (100,)], "event_time long")
    assert {tuple(r) for r in raw_profile.snapshot_gaps(frame).collect()} == {(-(1 << 63), 5, None)}


def test_an_empty_code_is_an_aircraft(spark):
    assert marts.approx_total_aircraft(spark.createDataFrame([("",), ("",)], "icao24 string")).first()["aircraft_estimate"] == 1


def test_export_of_a_stored_fact_table(spark, sf_dir, tmp_path):
    facts = marts.positions_fact(refine.silver_observations(tables.read_flight_events(spark, sf_dir)))
    tables.overwrite_table(facts, f"{tmp_path}/facts")
    stored = tables.read_table(spark, f"{tmp_path}/facts")
    exports.export_positions_by_date(stored, f"{tmp_path}/dated")
    assert exports.read_positions_by_date(spark, f"{tmp_path}/dated").count() == stored.count()


def test_a_replay_restores_partitions_lost_in_a_crash(spark, sf_dir, tmp_path):
    cleaned = refine.silver_observations(tables.read_flight_events(spark, sf_dir)).cache()
    late = F.col("last_contact") % 2 == 0
    metrics, dimension = f"{tmp_path}/metrics", f"{tmp_path}/dimension"
    before, arrived = cleaned.filter(~F.coalesce(late, F.lit(False))), cleaned.filter(late).limit(50).cache()
    incremental.write_metrics(marts.daily_country_metrics(before.unionByName(arrived)), metrics)
    incremental.write_dimension(before, dimension)
    for lost in (False, True):
        if lost:  # as if the run had died after deleting these partitions
            for table in (metrics, dimension):
                for part in [p for p in os.listdir(table) if "=" in p][:3]:
                    if os.path.isdir(f"{tmp_path}/{'m' if table == metrics else 'd'}/{part}"):
                        shutil.rmtree(f"{table}/{part}")
        incremental.refresh_metrics(spark, metrics, before.unionByName(arrived), arrived, f"{tmp_path}/m")
        incremental.upsert_dimension(spark, dimension, arrived, f"{tmp_path}/d")
        whole = before.unionByName(arrived)
        assert incremental.read_metrics(spark, metrics).count() == marts.daily_country_metrics(whole).count()
        assert {tuple(r) for r in incremental.read_dimension(spark, dimension).collect()} == {tuple(r) for r in marts.aircraft_dimension(whole).collect()}


def test_tables_by_name(spark, sf_dir):
    name = f"facts_{time.time_ns()}"
    tables.overwrite_table(marts.positions_fact(refine.silver_observations(tables.read_flight_events(spark, sf_dir))), name)
    assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] == tables.read_table(spark, name).count() > 0
    spark.sql(f"DROP TABLE {name}")


def test_dimension_takes_one_scan_and_one_shuffle(spark, sf_dir):
    plan = marts.aircraft_dimension(refine.newest_observations(tables.read_flight_events(spark, sf_dir)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_a_message_is_parsed_once(spark, sf_dir):
    cleaned = refine.valid_events(topic.decode_messages(tables.read_messages(spark, sf_dir)))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(event_time") == 1


def test_every_record_and_line_is_reconciled(spark, sf_dir):
    rows = jobs.topic_landing_reconciliation(spark, sf_dir).collect()
    assert all(r["published_records"] == r["delivered_records"] + r["unreadable_records"] + r["lost_records"] for r in rows)
    assert sum(r["published_records"] for r in rows) == tables.read_messages(spark, sf_dir).count()
    lines = spark.read.parquet(os.path.join(sf_dir, "landed_records.parquet")).count()
    assert sum(r["delivered_records"] + r["extra_lines"] + r["orphan_lines"] for r in rows) == lines


def test_numbers_that_json_cannot_hold(spark, tmp_path):
    """Made-up state vectors: what a DOUBLE can't hold is null, before and after publishing."""
    state = ["a", None, None, "1", "1", "1e999", "5", "-1e400", "false", "1e308", None, None, None, None, None]
    events = snapshots.snapshot_to_events(spark.createDataFrame([(1, [state])], "time long, states array<array<string>>"))
    row = events.first()
    assert (row["longitude"], row["baro_altitude"], row["velocity"]) == (None, None, 1e308)
    odd = events.withColumns({"latitude": F.lit(float("nan")), "longitude": F.lit(float("-inf"))})
    assert b"NaN" not in bytes(topic.encode_events(odd).first()["value"])
    landing.land_ndjson(odd, f"{tmp_path}/landing")
    back = landing.read_landing(spark, f"{tmp_path}/landing").first()
    assert (back["latitude"], back["longitude"], back["velocity"]) == (None, None, 1e308)


@pytest.mark.parametrize("line, mistyped", [
    ('{"event_time": 123456789012345678901234567890}', 0), ('{"event_time": 1.5}', 1), ('{"event_time": "123456789012345678901234567890"}', 1),
    ('{"squawk": "7700", "squawk": 7700}', 1), ('{"squawk": "7700", "squawk": "7701"}', 0), ('{"squawk": true, "icao24": "a", "icao24": "b"}', 1),
])
def test_field_types_of_odd_lines(spark, line, mistyped):
    row = landing_reports.landing_line_validation(spark.createDataFrame([("p", line)], "path string, line string")).first()
    assert (row["unparseable_lines"], row["mistyped_lines"]) == (0, mistyped)
