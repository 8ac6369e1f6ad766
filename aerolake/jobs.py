"""Runnable jobs over a data folder.

Each job takes a SparkSession and a folder holding the Parquet tables
(``flight_events``, ``snapshots``, ``messages``, ``landing_lines``), runs one
piece of the pipeline end to end and returns the result as a DataFrame.
Jobs that must write a table write it under the session's shared folder (see
``aerolake.session``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import (
    analytics,
    flights,
    landing,
    marts,
    messages,
    quality,
    raw_profile,
    refine,
    snapshots,
    tracks,
    traffic,
)
from aerolake.plans import compaction, exports, named_tables, relanding
from aerolake.schemas import SILVER_SCHEMA
from aerolake.session import run_dir, table_path, use_utc
from aerolake.sources import tables, topic
from aerolake.sources import landing as landing_files
from aerolake.streaming import contact, overdue, stages

# The replay window of the map view: 2024-03-10 00:00 to 06:00 UTC.
MAP_WINDOW_START = 1710028800
MAP_WINDOW_END = 1710050400


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a Parquet table in a fresh run folder and read it
    back, cutting the lineage so later branches share one computation."""
    path = f"{run_dir(spark, name)}/table"
    tables.overwrite_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_flight_events(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.silver_observations(_raw(spark, data_dir))


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving observation keys, for reports that only count or time them."""
    return refine.observation_keys(_raw(spark, data_dir))


def _gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Cleaned table written once; positions, metrics and dimension on it."""
    silver = materialize(spark, _silver(spark, data_dir), "silver")
    return {
        "silver": silver,
        "positions": marts.positions_fact(silver),
        "metrics": marts.daily_country_metrics(silver),
        "dimension": marts.aircraft_dimension(silver),
    }


# --- cleaning stage -------------------------------------------------------


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, validated, deduplicated observations (batch form)."""
    return _silver(spark, data_dir)


def silver_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event_time and reject reason: rows the cleaning stage
    drops, and their share of that day's raw rows."""
    return refine.reject_summary(_raw(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the cleaning filters drop, written to a quarantine table."""
    rejects = refine.silver_rejects(_raw(spark, data_dir))
    return materialize(spark, rejects, "quarantine")


# --- gold tables ------------------------------------------------------------


def positions_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position fact table, appended as a stream from the cleaned table."""
    run = run_dir(spark, "positions")
    silver = _silver(spark, data_dir)
    tables.overwrite_table(silver, f"{run}/silver")
    stages.append_positions(
        spark, f"{run}/silver", f"{run}/positions", f"{run}/checkpoints/positions",
        SILVER_SCHEMA,
    )
    return spark.read.parquet(f"{run}/positions")


def daily_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-country metrics, overwriting the metrics table in full."""
    metrics = marts.daily_country_metrics(_silver(spark, data_dir))
    return materialize(spark, metrics, "metrics")


def _newest_per_aircraft_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's newest cleaned row."""
    return refine.newest_observations(_raw(spark, data_dir))


def aircraft_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft dimension, overwriting the dimension table in full."""
    dimension = marts.aircraft_dimension(_newest_per_aircraft_silver(spark, data_dir))
    return materialize(spark, dimension, "dimension")


def country_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and country: observations, distinct aircraft, rounded means."""
    return marts.country_hourly_metrics(_silver(spark, data_dir))


def approx_daily_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and country: exact observations and an HLL estimate of distinct aircraft."""
    return marts.approx_daily_active_aircraft(_silver(spark, data_dir))


def approx_total_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact position count and an HLL estimate of distinct aircraft over all positions."""
    return marts.approx_total_aircraft(_keys(spark, data_dir))


def positions_by_date_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions written as one sub-folder per UTC event date."""
    out = f"{run_dir(spark, 'positions_by_date')}/positions"
    positions = marts.positions_fact(_silver(spark, data_dir))
    exports.export_positions_by_date(positions, out)
    return exports.read_positions_by_date(spark, out)


# --- reports ----------------------------------------------------------------


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten raw rows, unchanged."""
    return analytics.preview(_raw(spark, data_dir), 10)


def preview_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty aircraft dimension rows."""
    dimension = marts.aircraft_dimension(_newest_per_aircraft_silver(spark, data_dir))
    return analytics.preview(dimension, 20)


def _newest_silver(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Cleaned rows of the n newest keys only.

    The n newest keys are taken from the key set (a four-column scan and a
    top-n that keeps n rows per task); only raw rows of those keys, all their
    copies included, then go through the cleaning stage. The key list is
    broadcast: its size is n by construction.
    """
    keys = _keys(spark, data_dir)
    newest = (
        keys.orderBy(F.col("event_timestamp").desc_nulls_last(), F.col("icao24").asc())
        .limit(n)
        .select("icao24", "event_time")
    )
    raw = _raw(spark, data_dir)
    chosen = F.broadcast(newest)
    rows = raw.join(
        chosen,
        (raw["icao24"] == chosen["icao24"]) & raw["event_time"].eqNullSafe(chosen["event_time"]),
        "left_semi",
    )
    return refine.silver_observations(rows)


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest cleaned observations (newest first, ties by icao24)."""
    return analytics.recent_observations(_newest_silver(spark, data_dir, 20), 20)


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest position rows across all aircraft."""
    positions = marts.positions_fact(_newest_silver(spark, data_dir, 20))
    return analytics.recent_positions(positions, 20)


def top_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 metric rows of the newest days, most active aircraft first."""
    return analytics.top_daily_metrics(marts.daily_country_metrics(_silver(spark, data_dir)), 20)


def top_aircraft_by_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 aircraft with the most cleaned observations; shows placeholder-code skew."""
    return analytics.top_aircraft_by_observations(_keys(spark, data_dir), 20)


def observations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position counts per UTC day (null times left out)."""
    return analytics.observations_over_time(_keys(spark, data_dir), "day")


def observations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position counts per UTC hour (null times left out)."""
    return analytics.observations_over_time(_keys(spark, data_dir), "hour")


def top_countries_by_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most observations, summed over days."""
    metrics = marts.daily_country_metrics(_silver(spark, data_dir))
    return analytics.top_countries_by_observations(metrics, 10)


def country_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked within each day by active aircraft, 1, 2, 3 without ties."""
    return analytics.country_daily_rank(marts.daily_country_metrics(_silver(spark, data_dir)))


def positions_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the six-hour map window.

    The window bound is also applied to the raw event_time before cleaning:
    deduplication is per (icao24, event_time), so dropping other times first
    changes no surviving row, and the bound reaches the Parquet scan.
    """
    raw = _raw(spark, data_dir).filter(
        (F.col("event_time") >= MAP_WINDOW_START) & (F.col("event_time") < MAP_WINDOW_END)
    )
    positions = marts.positions_fact(refine.silver_observations(raw))
    return analytics.positions_in_window(positions, MAP_WINDOW_START, MAP_WINDOW_END)


def aircraft_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed cleaned position with the same aircraft's previous fix."""
    return analytics.position_history(_silver(spark, data_dir))


def daily_distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and UTC day, kilometres flown between consecutive fixes."""
    return analytics.daily_distance_flown(_silver(spark, data_dir))


def daily_takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and country, takeoffs and landings seen as ground-state changes."""
    return analytics.daily_takeoffs_landings(_silver(spark, data_dir))


def aircraft_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight log: each aircraft's flights with start, end, callsign and end points."""
    return flights.aircraft_flights(_silver(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airborne aircraft closer than the separation minima, snapshot by snapshot."""
    return flights.close_encounters(materialize(spark, _silver(spark, data_dir), "close_encounters"))


def positions_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every aircraft was at every full ten minutes, as frames for a replay."""
    positions = marts.positions_fact(_silver(spark, data_dir))
    return tracks.positions_at(positions, tracks.every(_keys(spark, data_dir), 600))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's daily track with only the points that its shape on a map needs."""
    return tracks.simplified_tracks(marts.positions_fact(_silver(spark, data_dir)))


def heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and aircraft per map tile at every zoom level."""
    return traffic.heatmap_tiles(marts.positions_fact(_silver(spark, data_dir)))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and aircraft by day, country and airline in every combination."""
    return traffic.traffic_cube(_silver(spark, data_dir))


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of altitude, speed and position delay per day and overall.

    One sketch per day and measure is stored; longer periods are answered from these.
    """
    sketches = materialize(spark, traffic.daily_measure_sketches(_silver(spark, data_dir)), "measure_sketches")
    return traffic.measure_percentiles(sketches)


def aircraft_callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (aircraft, callsign) with first and last time seen and observations."""
    return analytics.aircraft_callsign_history(_silver(spark, data_dir))


def aircraft_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and UTC day: observations, first/last seen, ground rows, callsigns."""
    return analytics.aircraft_daily_activity(_silver(spark, data_dir))


def daily_new_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the number of aircraft seen for the first time."""
    return analytics.daily_new_aircraft(_keys(spark, data_dir))


def aircraft_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft reported under two or more countries, with the sorted list."""
    return analytics.aircraft_country_conflicts(_silver(spark, data_dir))


def position_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, count, mean and max of event_time - time_position."""
    return analytics.position_age_stats(_silver(spark, data_dir))


def positions_with_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position left-joined to its aircraft's callsign and country."""
    g = _gold(spark, data_dir)
    return analytics.positions_with_aircraft(g["positions"], g["dimension"])


def latest_aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's newest position with its callsign and country."""
    g = _gold(spark, data_dir)
    return analytics.latest_aircraft_positions(g["positions"], g["dimension"])


def top_countries_by_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten dimension countries with the most distinct aircraft in the positions.

    Which aircraft have positions depends only on the surviving keys, so the
    positions side is the key set; the dimension is built from each
    aircraft's newest key.
    """
    dimension = marts.aircraft_dimension(_newest_per_aircraft_silver(spark, data_dir))
    return analytics.top_countries_by_aircraft(_keys(spark, data_dir), dimension, 10)


def aircraft_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows with first/last sighting, observations and active days.

    Sightings, counts and active days depend only on the surviving keys; the
    dimension attributes come from each aircraft's newest key.
    """
    dimension = marts.aircraft_dimension(_newest_per_aircraft_silver(spark, data_dir))
    return analytics.aircraft_activity_span(dimension, _keys(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline numbers: observations, aircraft, countries, mean speed, mean altitude."""
    g = _gold(spark, data_dir)
    return analytics.dashboard_kpis(g["positions"], g["metrics"])


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, cleaned, position and dimension tables.

    The cleaned and position tables hold one row per surviving key and the
    dimension one row per aircraft among them, so their counts come from the
    keys alone; the three branches share one shuffle.
    """
    keys = _keys(spark, data_dir)
    return analytics.layer_counts(_raw(spark, data_dir), keys, keys,
                                  keys.select("icao24").distinct())


# --- quality ------------------------------------------------------------------


def named_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers as catalog tables and report what each then holds."""
    use_utc(spark)
    named_tables.refresh_named_tables(spark, table_path(data_dir, "flight_events"), run_dir(spark, "named_tables"))
    return named_tables.describe_named_tables(spark)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 quality checks over cleaned, position, dimension and metric tables."""
    g = _gold(spark, data_dir)
    return quality.quality_report(g["silver"], g["positions"], g["dimension"], g["metrics"])


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS or FAIL with the number of failing checks, returned as data."""
    g = _gold(spark, data_dir)
    report = quality.quality_report(g["silver"], g["positions"], g["dimension"], g["metrics"])
    return quality.quality_verdict(report)


def layer_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-table invariants: positions vs cleaned, metric sums, dimension size."""
    g = _gold(spark, data_dir)
    return quality.layer_consistency_checks(g["silver"], g["positions"], g["metrics"],
                                            g["dimension"])


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every raw column, with the row count."""
    return raw_profile.null_profile(_raw(spark, data_dir))


def dq_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with latitude or longitude out of range (NaN out, null not counted)."""
    return raw_profile.coordinate_range_profile(_raw(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated observation keys and exactly repeated rows in the raw table."""
    return raw_profile.repeat_profile(_raw(spark, data_dir))


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with negative velocity."""
    return raw_profile.negative_velocity_profile(_raw(spark, data_dir))


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys arriving more than once, with copies and distinct payloads."""
    return raw_profile.duplicate_keys_report(_raw(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names reached from several raw spellings by space trimming."""
    return raw_profile.country_name_variants(_raw(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in the snapshot sequence: consecutive times more than 120 s apart."""
    return raw_profile.snapshot_gaps(_raw(spark, data_dir))


# --- snapshots ----------------------------------------------------------------


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_snapshots(spark, data_dir)


def snapshot_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API responses flattened into one 15-field event per state vector."""
    return snapshots.snapshot_to_events(_snapshots(spark, data_dir))


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """State vectors too short to map, with their snapshot time and position."""
    return snapshots.snapshot_rejects(_snapshots(spark, data_dir))


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot time: responses, vectors, distinct aircraft, ground vectors."""
    return snapshots.snapshot_sizes(_snapshots(spark, data_dir))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode flattened events and publish them, keyless, to the event topic
    (a topic table under the shared folder); returns the published values."""

    target = f"{run_dir(spark, 'topic')}/aircraft-states"
    values = topic.encode_events(snapshots.snapshot_to_events(_snapshots(spark, data_dir)))
    topic.publish(values, target)
    return spark.read.parquet(target).select("value")


def snapshots_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land flattened events as NDJSON files of at most 100 lines; returns the
    landed lines read back."""

    folder = f"{run_dir(spark, 'landing')}/raw_events"
    landing_files.land_ndjson(snapshots.snapshot_to_events(_snapshots(spark, data_dir)), folder)
    return landing_files.read_landing(spark, folder)


# --- topic records --------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_messages(spark, data_dir)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the event fields, with partition and offset."""
    return messages.decode_topic_messages(_messages(spark, data_dir))


def topic_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that are null, not UTF-8 or not one JSON object, with the reason."""
    return messages.topic_bad_messages(_messages(spark, data_dir))


def topic_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: topic records landed, unreadable, lost, repeated or altered, and lines without a record."""
    use_utc(spark)
    landed = tables.read_table(spark, table_path(data_dir, "landed_records"))
    return messages.topic_landing_reconciliation(tables.read_messages(spark, data_dir), landed)


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, offset range, missing offsets, publish time span."""
    return messages.topic_partition_summary(_messages(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values published more than once, byte for byte, across partitions."""
    return messages.producer_retry_duplicates(_messages(spark, data_dir))


def publish_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: delay from snapshot time to publish time."""
    return messages.publish_latency_stats(_messages(spark, data_dir))


def topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw table from its checkpoint; returns the
    raw table."""

    use_utc(spark)
    run = run_dir(spark, "topic_to_bronze")
    stages.topic_to_bronze(tables.stream_messages(spark, data_dir), f"{run}/raw",
                           f"{run}/checkpoints/raw")
    return spark.read.schema(tables.EVENT_SCHEMA).parquet(f"{run}/raw")


def topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic straight into the cleaned table; returns it."""
    use_utc(spark)
    run = run_dir(spark, "topic_to_silver")
    stages.topic_to_silver(tables.stream_messages(spark, data_dir), f"{run}/silver",
                           f"{run}/checkpoints/silver")
    return spark.read.parquet(f"{run}/silver")


def topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into NDJSON landing files, quarantining unreadable
    records; returns the landed lines decoded."""

    use_utc(spark)
    run = run_dir(spark, "topic_to_landing")
    stages.topic_to_landing(tables.stream_messages(spark, data_dir), f"{run}/landing",
                            f"{run}/quarantine", f"{run}/checkpoints")
    return landing_files.read_landing(spark, f"{run}/landing")


def continuous_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the raw table from the topic on a processing-time trigger. The
    query runs until everything available has been appended, then stops;
    returns the raw table."""

    use_utc(spark)
    run = run_dir(spark, "continuous_ingest")
    query = stages.continuous_ingest(tables.stream_messages(spark, data_dir), f"{run}/raw",
                                     f"{run}/checkpoints/raw", interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(tables.EVENT_SCHEMA).parquet(f"{run}/raw")


def continuous_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep landing the topic's records as NDJSON files while it is live. The
    queries run until everything available has landed, then stop; returns the
    landed lines decoded."""
    use_utc(spark)
    run = run_dir(spark, "continuous_landing")
    queries = stages.topic_to_landing(tables.stream_messages(spark, data_dir), f"{run}/landing",
                                      f"{run}/quarantine", f"{run}/checkpoints", processing_time="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return landing_files.read_landing(spark, f"{run}/landing")


# --- landing lines ----------------------------------------------------------------


def _landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_landing_lines(spark, data_dir)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: modification time, lines and size in bytes."""
    return landing.landing_inventory(_landing_lines(spark, data_dir))


def landing_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: valid lines and counts of each kind of defect."""
    return landing.landing_line_validation(_landing_lines(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines already delivered by an earlier file."""
    return landing.redelivery_report(_landing_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: events older than what earlier files delivered."""
    return landing.late_arrival_report(_landing_lines(spark, data_dir))


def landing_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: seconds from snapshot time to file write."""
    return landing.landing_latency_stats(_landing_lines(spark, data_dir))


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines copied into few large files per day; returns them read back."""
    use_utc(spark)
    run = run_dir(spark, "compaction")
    lines = tables.stream_table(spark, table_path(data_dir, "landing_lines"), tables.LANDING_LINE_SCHEMA)
    compaction.compact_landing(lines, f"{run}/compacted", f"{run}/checkpoint")
    return compaction.read_compacted(spark, f"{run}/compacted")


def landing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose landing lines were lost or damaged, landed again; returns the new lines read back."""
    use_utc(spark)
    landed = tables.read_table(spark, table_path(data_dir, "landed_records"), tables.LANDED_RECORD_SCHEMA)
    return relanding.repair_landing(tables.read_messages(spark, data_dir), landed, run_dir(spark, "landing_repair"), "first")


def overdue_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records that had not landed after five minutes, from both live streams."""
    use_utc(spark)
    run = run_dir(spark, "overdue")
    lines = tables.stream_table(spark, table_path(data_dir, "landed_records"), tables.LANDED_RECORD_SCHEMA)
    overdue.report_overdue(tables.stream_messages(spark, data_dir), lines, f"{run}/overdue", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/overdue")


# --- streams over the raw table -------------------------------------------------


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table into the cleaned table (filter, then dedup with
    state kept in the checkpoint); returns the cleaned table."""

    use_utc(spark)
    run = run_dir(spark, "silver_refresh")
    stages.clean_events_stream(tables.stream_flight_events(spark, data_dir),
                               f"{run}/silver", f"{run}/checkpoints/silver")
    return spark.read.parquet(f"{run}/silver")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream to the cleaned table, and the cleaned stream to live hourly
    counts, each stage with its own checkpoint."""

    use_utc(spark)
    run = run_dir(spark, "hourly_counts")
    stages.clean_events_stream(tables.stream_flight_events(spark, data_dir),
                               f"{run}/silver", f"{run}/checkpoints/silver")
    silver = tables.stream_table(spark, f"{run}/silver", SILVER_SCHEMA)
    stages.hourly_counts(silver, f"{run}/hourly", f"{run}/checkpoints/hourly")
    return spark.read.parquet(f"{run}/hourly")


def stream_approx_daily_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stream to the cleaned table, and the cleaned stream to live per-day
    HLL sketches of aircraft; returns the estimates read from the sketches."""


    use_utc(spark)
    run = run_dir(spark, "daily_sketches")
    stages.clean_events_stream(tables.stream_flight_events(spark, data_dir),
                               f"{run}/silver", f"{run}/checkpoints/silver")
    silver = tables.stream_table(spark, f"{run}/silver", SILVER_SCHEMA)
    stages.daily_aircraft_sketches(silver, f"{run}/sketches", f"{run}/checkpoints/sketches")
    return spark.read.parquet(f"{run}/sketches").select(
        "event_date",
        "origin_country",
        "total_observations",
        F.hll_sketch_estimate("aircraft_sketch").alias("active_aircraft_estimate"),
    )


def emergency_squawk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for aircraft that send an emergency code, kept by a stream over raw events."""
    use_utc(spark)
    run = run_dir(spark, "emergency_alerts")
    stages.emergency_alerts(tables.stream_flight_events(spark, data_dir), f"{run}/alerts", f"{run}/checkpoints")
    return spark.read.parquet(f"{run}/alerts")


def lost_contact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that fell silent for over an hour in the air, watched by a stream over raw events."""
    use_utc(spark)
    run = run_dir(spark, "lost_contact")
    contact.watch_contact(tables.stream_flight_events(spark, data_dir), f"{run}/log", f"{run}/checkpoint")
    return contact.lost_aircraft(spark, f"{run}/log")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aircraft's newest valid position, kept current by a stream."""
    use_utc(spark)
    run = run_dir(spark, "latest_positions")
    stages.latest_positions(tables.stream_flight_events(spark, data_dir), f"{run}/latest",
                            f"{run}/checkpoints/latest")
    return spark.read.parquet(f"{run}/latest")


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows deduplicated with state bounded by an event-time watermark."""
    use_utc(spark)
    run = run_dir(spark, "dedup_watermark")
    stages.dedup_within_watermark(tables.stream_flight_events(spark, data_dir),
                                  f"{run}/silver", f"{run}/checkpoints/silver")
    return spark.read.parquet(f"{run}/silver")


def approx_country_aircraft_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sketches are written once as a table; the per-country rollup
    over the whole period then merges sketches instead of rescanning rows."""
    sketches = materialize(spark, marts.daily_aircraft_sketches(_silver(spark, data_dir)),
                           "aircraft_sketches")
    return marts.approx_country_aircraft_rollup(sketches)
