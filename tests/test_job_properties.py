"""Jobs whose result is open in part, checked against what must hold:
error bounds, containment, key sets, round trips and partition layout."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.operators import marts, refine, snapshots
from aerolake.schemas import EVENT_COLUMNS
from aerolake.sources import tables, topic
from tests.frames import diff_rows, spark_rows

FOLDERS = ["sf_dir", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _exact_daily(spark, folder):
    return {
        (r.event_date, r.origin_country): r.active_aircraft
        for r in marts.daily_country_metrics(jobs.silver_observations(spark, folder)).collect()
    }


def test_daily_estimate_within_bound(spark, folder):
    exact = _exact_daily(spark, folder)
    est = jobs.approx_daily_active_aircraft(spark, folder).collect()
    assert {(r.event_date, r.origin_country) for r in est} == set(exact)
    for r in est:
        x = exact[(r.event_date, r.origin_country)]
        assert abs(r.active_aircraft_estimate - x) <= math.ceil(0.05 * x)


def test_streamed_daily_estimate_within_bound(spark, folder):
    import tempfile

    from aerolake.streaming import stages

    root = tempfile.mkdtemp(prefix="sketch-stream-")
    stages.clean_events_stream(tables.stream_flight_events(spark, folder), f"{root}/silver",
                               f"{root}/ck-silver")
    cleaned = spark.read.parquet(f"{root}/silver")
    stages.daily_aircraft_sketches(tables.stream_table(spark, f"{root}/silver", cleaned.schema),
                                   f"{root}/sketches", f"{root}/ck-sketches")
    est = spark.read.parquet(f"{root}/sketches").select(
        "event_date", "origin_country", "total_observations",
        F.hll_sketch_estimate("aircraft_sketch").alias("e")).collect()
    exact = {(r.event_date, r.origin_country): (r.total_observations, r.active_aircraft)
             for r in marts.daily_country_metrics(cleaned).collect()}
    assert {(r.event_date, r.origin_country) for r in est} == set(exact)
    for r in est:
        n, x = exact[(r.event_date, r.origin_country)]
        assert r.total_observations == n
        assert abs(r.e - x) <= math.ceil(0.05 * x)
    assert jobs.stream_approx_daily_active_aircraft(spark, folder).columns == [
        "event_date", "origin_country", "total_observations", "active_aircraft_estimate"]


def test_total_estimate_within_bound(spark, folder):
    kpi = jobs.dashboard_kpis(spark, folder).collect()[0]
    est = jobs.approx_total_aircraft(spark, folder).collect()[0]
    assert est.observations == kpi.total_observations
    exact = kpi.total_active_aircraft
    assert abs(est.aircraft_estimate - exact) <= math.ceil(0.02 * exact)


def test_preview_bronze_rows_come_from_the_table(spark, folder):
    preview = spark_rows(jobs.preview_bronze(spark, folder))
    raw = spark_rows(tables.read_flight_events(spark, folder))
    assert len(preview) == min(10, len(raw))
    pool = list(raw)
    for row in preview:
        assert row in pool
        pool.remove(row)


def test_preview_dimension_rows_are_distinct_dimension_rows(spark, folder):
    preview = spark_rows(jobs.preview_dimension(spark, folder))
    dim = set(spark_rows(jobs.aircraft_dimension(spark, folder)))
    assert len(preview) == min(20, len(dim))
    assert len(set(preview)) == len(preview)
    assert set(preview) <= dim


def _valid_rows_with_timestamps(spark, folder):
    return refine.with_timestamps(refine.valid_events(tables.read_flight_events(spark, folder)))


def _keys(df):
    return sorted(spark_rows(df.select("icao24", "event_time")), key=str)


def test_silver_refresh_has_the_batch_key_set_and_valid_rows(spark, folder):
    streamed = jobs.silver_refresh(spark, folder)
    batch = jobs.silver_observations(spark, folder)
    assert streamed.columns == batch.columns
    assert _keys(streamed) == _keys(batch)
    unmatched = streamed.exceptAll(_valid_rows_with_timestamps(spark, folder).select(*batch.columns))
    assert unmatched.count() == 0


def test_topic_to_silver_keys_are_the_valid_decoded_keys(spark, folder):
    cleaned = jobs.topic_to_silver(spark, folder)
    decoded = topic.decode_messages(tables.read_messages(spark, folder))
    want = refine.silver_observations(decoded).select("icao24", "event_time")
    got = cleaned.select("icao24", "event_time")
    assert got.count() == got.distinct().count()
    assert diff_rows(spark_rows(got), spark_rows(want)) == []


def test_stream_latest_positions(spark, folder):
    latest = jobs.stream_latest_positions(spark, folder)
    valid = _valid_rows_with_timestamps(spark, folder)
    newest = valid.groupBy("icao24").agg(F.max("event_time").alias("t"))
    expected = newest.select("icao24", refine.epoch_to_timestamp("t").alias("event_timestamp"))
    assert diff_rows(spark_rows(latest.select("icao24", "event_timestamp")),
                     spark_rows(expected)) == []
    fields = ["icao24", "event_timestamp", "latitude", "longitude", "baro_altitude",
              "velocity", "on_ground"]
    assert latest.select(*fields).exceptAll(valid.select(*fields)).count() == 0


def test_dedup_within_watermark_emits_valid_rows_without_repeats_in_a_run(spark, folder):
    out = jobs.stream_dedup_within_watermark(spark, folder)
    keys = out.select("icao24", "event_time")
    assert keys.count() == keys.distinct().count()
    valid_keys = refine.valid_events(tables.read_flight_events(spark, folder)).select(
        "icao24", "event_time")
    assert keys.exceptAll(valid_keys.distinct()).count() == 0


def test_published_values_decode_back_to_the_events(spark, folder):
    values = jobs.publish_events(spark, folder)
    assert values.columns == ["value"]
    decoded = topic.decode_messages(values)
    events = snapshots.snapshot_to_events(tables.read_snapshots(spark, folder))
    assert diff_rows(spark_rows(decoded), spark_rows(events)) == []
    # every field is present, nulls written out
    keys = values.select(F.json_object_keys(F.col("value").cast("string")).alias("k"))
    assert keys.filter(F.size("k") != len(EVENT_COLUMNS)).count() == 0


def test_positions_by_date_export_layout(spark, sf_dir):
    out = jobs.positions_by_date_export(spark, sf_dir)
    positions = jobs.positions_fact(spark, sf_dir)
    assert diff_rows(spark_rows(out.drop("event_date")), spark_rows(positions)) == []
    files = out.inputFiles()
    folder = os.path.dirname(os.path.dirname(files[0].removeprefix("file:")))
    subdirs = {d for d in os.listdir(folder) if d.startswith("event_date=")}
    assert "event_date=2024-03-10" in subdirs
    one_day = spark.read.parquet(f"{folder}/event_date=2024-03-10")
    want = out.filter(F.col("event_date") == F.lit("2024-03-10").cast("date")).drop("event_date")
    assert one_day.count() == want.count()
    assert diff_rows(spark_rows(one_day), spark_rows(want)) == []


def test_positions_by_date_export_spreads_each_date(spark, sf_dir):
    # with more write tasks than dates, a date's rows land in several files
    # of similar size instead of going to one task per date
    saved = {k: spark.conf.get(k) for k in (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = jobs.positions_by_date_export(spark, sf_dir)
        per_file = (out.select(F.input_file_name().alias("f"), "event_date")
                    .groupBy("event_date", "f").count())
        files = per_file.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("files"), F.max("count").alias("largest"),
            F.sum("count").alias("rows")).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    busiest = max(files, key=lambda r: r["rows"])
    assert busiest["files"] > 1
    assert busiest["largest"] < busiest["rows"]


def test_landing_files_hold_at_most_100_lines(spark, sf_dir):
    landed = jobs.snapshots_to_landing(spark, sf_dir)
    per_file = landed.select(F.input_file_name().alias("f")).groupBy("f").count()
    assert per_file.agg(F.max("count")).collect()[0][0] <= 100
    assert landed.count() == snapshots.snapshot_to_events(
        tables.read_snapshots(spark, sf_dir)).count()


def test_country_rollup_within_bound(spark, folder):
    silver = jobs.silver_observations(spark, folder)
    exact = {
        r.origin_country: (r.n, r.x, r.d)
        for r in silver.groupBy("origin_country").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("icao24").alias("x"),
            F.count_distinct(refine.epoch_to_timestamp("event_time").cast("date")).alias("d"),
        ).collect()
    }
    rows = jobs.approx_country_aircraft_rollup(spark, folder).collect()
    assert {r.origin_country for r in rows} == set(exact)
    for r in rows:
        n, x, _ = exact[r.origin_country]
        assert r.total_observations == n
        assert abs(r.aircraft_estimate - x) <= math.ceil(0.02 * x)


def test_top_daily_metrics_over_many_days_matches_full_computation(spark):
    import tempfile

    from aerolake.operators import analytics
    from aerolake.schemas import EVENT_SCHEMA

    folder = tempfile.mkdtemp(prefix="many-days-")
    rows = []
    # made-up observations over 25 days, several countries, plus odd times
    for day in range(25):
        for k in range(day % 4 + 1):
            t = 1_700_000_000 + day * 86400 + k * 60
            rows.append((t, f"a{k}", None, f"C{k % 3}", None, t, 1.0, 2.0, 100.0 + k,
                         False, 50.0 + day, None, None, None, None))
    rows.append((10**13, "zz", None, "C9", None, 1, 1.0, 2.0, None, None, None, None, None,
                 None, None))
    rows.append((None, "zz", None, "C8", None, 1, 1.0, 2.0, None, None, None, None, None,
                 None, None))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(f"{folder}/flight_events.parquet")
    got = jobs.top_daily_metrics(spark, folder)
    full = analytics.top_daily_metrics(
        marts.daily_country_metrics(jobs.silver_observations(spark, folder)), 20)
    assert diff_rows(spark_rows(got), spark_rows(full)) == []
    assert got.count() == 20


def test_layers_are_consistent(spark, folder):
    rows = jobs.layer_consistency_checks(spark, folder).collect()
    assert [r.check for r in rows] == [
        "positions_match_silver", "metrics_sum_match_silver", "dimension_match_aircraft"]
    assert all(r.passed for r in rows)
    counts = jobs.layer_counts(spark, folder).collect()[0]
    assert counts.silver_events == counts.total_positions == rows[0].right_value
    assert counts.total_aircraft == rows[2].left_value


def test_daily_distance_flown_matches_a_direct_computation(spark, folder):
    import numpy as np

    got = spark_rows(jobs.daily_distance_flown(spark, folder))
    silver = jobs.silver_observations(spark, folder).select(
        "icao24", "event_time", "event_timestamp", "latitude", "longitude").toPandas()
    fixes = silver.dropna(subset=["event_time", "latitude", "longitude"]).sort_values(
        ["icao24", "event_time"], na_position="first")
    prev = fixes.groupby("icao24", dropna=False)[["latitude", "longitude"]].shift(1)
    p1, p2 = np.radians(prev["latitude"]), np.radians(fixes["latitude"])
    dlon = np.radians(fixes["longitude"]) - np.radians(prev["longitude"])
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    fixes["leg"] = 2 * 6371.0088 * np.arcsin(np.minimum(1.0, np.sqrt(h)))
    fixes["event_date"] = pd.to_datetime(fixes["event_timestamp"]).dt.date
    want = []
    for (icao, day), g in fixes.groupby(["icao24", "event_date"], dropna=False):
        legs = g["leg"].dropna()
        want.append((icao, day, len(g), len(legs), float(legs.sum()),
                     float(legs.max()) if len(legs) else None))
    want = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in want]
    assert len(got) == len(want)
    assert diff_rows(got, want, tol=1e-6) == []
