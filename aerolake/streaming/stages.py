"""Restartable streaming stages.

Every stage reads only what arrived since its last run, processes everything
available and stops (an available-now trigger), so a scheduler can run it on
demand. Progress and operator state live in the stage's own checkpoint; a
table and the checkpoint that feeds it must be kept or discarded together.

* raw ingest: landing files (or topic records) to the raw table, unchanged;
* cleaning: raw rows to the cleaned table, filtered first, then deduplicated
  on (icao24, event_time) against every key seen in this or any earlier run;
* positions: cleaned rows to the fact table, a projection;
* live views: hourly counts and each aircraft's newest position, kept as
  streaming aggregation state and written out whole after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions import epoch_to_timestamp, utc_date
from aerolake.operators import flights, marts, refine
from aerolake.plans import incremental
from aerolake.operators.snapshots import snapshot_to_events
from aerolake.sources import tables, topic
from aerolake.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from aerolake.streaming.state import prefer_rocksdb_state

# Watermark delay of the bounded dedup: how far behind the newest event time
# a row may arrive and still be compared with the keys seen. Landing files
# carry events up to about half a day old, so a day leaves room.
DEDUP_WATERMARK_DELAY = "24 hours"

# Partition column of date-partitioned cleaned and position tables.
DATE_PARTITION = "event_date"


def landing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of landing files not read before, decoded with the fixed schema.

    Files are read as text split on newline characters only, so each line is
    exactly one row whatever it holds; a line that is not one JSON object
    becomes a row of nulls.
    """
    tables.prefer_few_listing_tasks(spark)
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("maxFileAge", tables.ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return topic.decode_lines(reader.load(landing_dir), "value")


def ingest_landing(spark: SparkSession, landing_dir: str, raw_path: str,
                   checkpoint: str, max_files_per_trigger: int | None = None,
                   removed: DataFrame | None = None) -> None:
    """Append new landing files to the raw table, creating it on first use.

    Aircraft listed in ``removed`` (icao24) are left out.

    ``max_files_per_trigger`` splits a large backlog into micro-batches of
    that many files; everything available is still processed in one run.
    """
    events = landing_stream(spark, landing_dir, max_files_per_trigger)
    if removed is not None:
        events = refine.without_aircraft(events, removed)
    tables.run_available(events, raw_path, checkpoint)


def refresh_silver(spark: SparkSession, raw_path: str, silver_path: str,
                   checkpoint: str, by_date: bool = False,
                   max_files_per_trigger: int | None = None) -> None:
    """Append newly arrived raw rows to the cleaned table."""
    raw = tables.stream_table(spark, raw_path, tables.EVENT_SCHEMA,
                              max_files_per_trigger=max_files_per_trigger)
    clean_events_stream(raw, silver_path, checkpoint, by_date)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE_PARTITION, utc_date("event_timestamp"))


def clean_events_stream(raw: DataFrame, silver_path: str, checkpoint: str,
                        by_date: bool = False) -> None:
    """Append a raw event stream's new cleaned rows to the cleaned table.

    With ``by_date`` the table is partitioned by the UTC event date (null
    times under the null partition), so date-bounded reads skip other days.
    """
    prefer_rocksdb_state(raw.sparkSession)
    cleaned = refine.clean_stream(raw)
    if by_date:
        tables.run_available(_dated(cleaned), silver_path, checkpoint,
                             partition_by=[DATE_PARTITION])
    else:
        tables.run_available(cleaned, silver_path, checkpoint)


def append_positions(spark: SparkSession, silver_path: str, positions_path: str,
                     checkpoint: str, silver_schema: T.StructType,
                     by_date: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Append newly cleaned rows to the position fact table.

    With ``by_date`` both tables are partitioned by UTC event date: the
    cleaned table is read with its partition column, and the fact is written
    under the same partitions.
    """
    if by_date:
        schema = T.StructType(silver_schema.fields + [T.StructField(DATE_PARTITION, T.DateType())])
        silver = tables.stream_table(spark, silver_path, schema, max_files_per_trigger=max_files_per_trigger)
        tables.run_available(
            silver.select(*POSITION_COLUMNS, DATE_PARTITION),
            positions_path, checkpoint, partition_by=[DATE_PARTITION])
        return
    silver = tables.stream_table(spark, silver_path, silver_schema, max_files_per_trigger=max_files_per_trigger)
    tables.run_available(marts.positions_fact(silver), positions_path, checkpoint)


def topic_to_bronze(records: DataFrame, raw_path: str, checkpoint: str) -> None:
    """Append every topic record as one raw row; unreadable values give nulls."""
    tables.run_available(topic.decode_messages(records), raw_path, checkpoint)


def topic_to_silver(records: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Decode, clean and deduplicate topic records straight into the cleaned
    table, without landing files."""
    clean_events_stream(topic.decode_messages(records), silver_path, checkpoint)


def snapshots_to_landing(snapshots: DataFrame, landing_dir: str, checkpoint: str,
                         max_lines_per_file: int = 100,
                         processing_time: str | None = None) -> StreamingQuery:
    """Flatten newly saved API responses and land their events as NDJSON.

    Each line holds all 15 fields with nulls written out; files hold at most
    ``max_lines_per_file`` lines and are never overwritten, and an empty
    micro-batch writes no file. Returns the started query (available-now
    unless a processing time is given).
    """
    lines = topic.encode_events(snapshot_to_events(snapshots)).select(
        F.col("value").cast("string").alias("value"))
    writer = (
        lines.writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_lines_per_file)
    )
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start(landing_dir)


def topic_to_landing(records: DataFrame, landing_dir: str, quarantine_path: str,
                     checkpoint_root: str, max_lines_per_file: int = 100,
                     processing_time: str | None = None) -> list[StreamingQuery]:
    """Land readable topic records as NDJSON files; quarantine the rest.

    Each readable value is written as one line, at most ``max_lines_per_file``
    lines per file. A line break in a JSON object can only be white space
    between its parts, so it is written as a space. With a processing time
    (such as "30 seconds") both queries keep running at that interval and are
    returned; without one they process what is there and stop. The file sink commits a batch's
    files before the batch's offsets are marked done, so progress is never
    committed ahead of the written files, and a restart resumes after the
    last committed batch. Files are never overwritten.
    """
    reason = topic.bad_message_reason("value")
    flagged = records.withColumn("_reason", reason)
    good = flagged.filter(F.col("_reason").isNull()).select(
        F.translate(F.col("value").cast("string"), "\r\n", "  ").alias("value")
    )
    bad = flagged.filter(F.col("_reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("_reason").alias("reason"),
        F.octet_length("value").cast("int").alias("raw_length"),
    )
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    landing = (
        good.writeStream.format("text")
        .option("checkpointLocation", f"{checkpoint_root}/landing")
        .option("maxRecordsPerFile", max_lines_per_file)
        .trigger(**trigger)
        .start(landing_dir)
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(**trigger)
        .start(quarantine_path)
    )
    if not processing_time:
        landing.awaitTermination()
        quarantine.awaitTermination()
    return [landing, quarantine]


def maintain_gold(spark: SparkSession, silver_path: str, silver_schema: T.StructType,
                  metrics_path: str, dimension_path: str, checkpoint: str,
                  staging_root: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the metrics and dimension tables current from newly cleaned rows.

    Each micro-batch of new cleaned rows refreshes only the metric groups it
    touches (recomputed from the whole cleaned table, since exact distinct
    counts cannot be patched) and upserts the dimension buckets it touches.
    A batch replayed after a failure reuses what it had staged, so it leaves the
    same tables even if the failure came while partitions were being replaced. The first batch of an empty lake builds both tables.
    """
    schema = T.StructType(silver_schema.fields + [T.StructField(DATE_PARTITION, T.DateType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cleaned = spark.read.schema(schema).parquet(silver_path)
        arrived = batch.drop(DATE_PARTITION)
        staging = f"{staging_root}/{batch_id}"
        if _exists(spark, metrics_path):
            incremental.refresh_metrics(spark, metrics_path, cleaned, arrived, f"{staging}/metrics")
        else:
            incremental.write_metrics(marts.daily_country_metrics(cleaned.drop(DATE_PARTITION)),
                                      metrics_path)
        cleaned = cleaned.drop(DATE_PARTITION)
        if _exists(spark, dimension_path):
            incremental.upsert_dimension(spark, dimension_path, arrived, f"{staging}/dimension")
        else:
            incremental.write_dimension(cleaned, dimension_path)

    (
        tables.stream_table(spark, silver_path, schema, max_files_per_trigger=max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been written in full at least once."""
    return incremental.is_complete(spark, path)


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def hourly_counts(silver: DataFrame, out_path: str, checkpoint: str) -> None:
    """Cleaned rows per one-hour UTC window, kept as streaming state.

    No watermark is set, so no late row is dropped; the whole result is
    rewritten after each micro-batch.
    """
    prefer_rocksdb_state(silver.sparkSession)
    counts = (
        silver.filter(F.col("event_timestamp").isNotNull())
        .groupBy(F.window("event_timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("observations"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "observations",
        )
    )
    (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_path))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def daily_aircraft_sketches(silver: DataFrame, out_path: str, checkpoint: str) -> None:
    """Per UTC day and country: observations and an HLL sketch of aircraft,
    kept as streaming state over the cleaned stream.

    The state per group is one fixed-size sketch, so it stays small however
    many aircraft a group holds; the sketches are written out whole after
    each micro-batch and can be merged further by readers.
    """
    prefer_rocksdb_state(silver.sparkSession)
    sketches = marts.daily_aircraft_sketches(silver)
    (
        sketches.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_path))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


LATEST_FIELDS = ["latitude", "longitude", "baro_altitude", "velocity", "on_ground"]


def latest_positions(raw: DataFrame, out_path: str, checkpoint: str) -> None:
    """Each aircraft's newest valid position, kept as streaming state.

    State holds one row per aircraft: the maximum of a struct led by the
    event time (nulls last), so a late row older than the current newest never
    replaces it.
    """
    prefer_rocksdb_state(raw.sparkSession)
    newest = (
        refine.valid_events(raw)
        .groupBy("icao24")
        .agg(
            F.max(
                F.struct(
                    F.col("event_time").isNotNull().alias("_has_time"),
                    F.col("event_time"),
                    *[F.col(c) for c in LATEST_FIELDS],
                )
            ).alias("_n")
        )
        .select(
            "icao24",
            epoch_to_timestamp(F.col("_n.event_time")).alias("event_timestamp"),
            *[F.col(f"_n.{c}").alias(c) for c in LATEST_FIELDS],
        )
    )
    (
        newest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_path))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def emergency_alerts(raw: DataFrame, out_path: str, checkpoint: str) -> None:
    """Emergency alerts kept current from the raw stream.

    The checkpoint remembers every event behind an alert, so a restart counts
    none twice; emergencies are rare, and so is this state. The alerts are
    rewritten after each micro-batch, in the run that reads their first event.
    """
    prefer_rocksdb_state(raw.sparkSession)
    (
        flights.emergency_alerts(raw)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(out_path))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def dedup_within_watermark(raw: DataFrame, out_path: str, checkpoint: str,
                           delay: str = DEDUP_WATERMARK_DELAY) -> None:
    """Clean and deduplicate with bounded state.

    Keys are remembered until the event-time watermark (the newest event time
    seen minus ``delay``) passes them, then forgotten, so state stays bounded
    on an endless stream. Rows whose event time is already behind the
    watermark when they arrive are dropped as too late, which is the price of
    bounded state: set ``delay`` above the lateness the source shows. Rows
    without an event time are kept; Spark forgets their keys as soon as the
    watermark advances.
    """
    prefer_rocksdb_state(raw.sparkSession)
    cleaned = (
        refine.with_timestamps(refine.valid_events(raw))
        .withWatermark("event_timestamp", delay)
        .dropDuplicatesWithinWatermark(refine.OBSERVATION_KEY)
    )
    tables.run_available(cleaned.select(*EVENT_COLUMNS, "event_timestamp",
                                        "position_timestamp", "last_contact_timestamp"),
                         out_path, checkpoint)


def continuous_ingest(records: DataFrame, raw_path: str, checkpoint: str,
                      interval: str = "10 seconds") -> StreamingQuery:
    """Start feeding the raw table from a live topic on a processing-time
    trigger; the caller owns the running query."""
    return tables.append_stream(
        topic.decode_messages(records), raw_path, checkpoint, processing_time=interval
    )
