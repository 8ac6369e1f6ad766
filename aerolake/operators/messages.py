"""Reports over topic records: decoding, quarantine and consumer-side
monitoring. Records are identified by (partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import utc_date
from aerolake.sources import topic


def seconds_between(ts: str, epoch_seconds: str):
    """ts minus an epoch in seconds, with microsecond fractions. The difference
    is taken exactly in microseconds before converting to seconds."""
    micros = F.try_subtract(
        F.unix_micros(ts), F.try_multiply(F.col(epoch_seconds), F.lit(1_000_000))
    )
    return micros / F.lit(1e6)


def decode_topic_messages(messages: DataFrame) -> DataFrame:
    """Each record decoded into the 15 event fields, with partition and offset."""
    return topic.decode_messages(messages, keep=["partition", "offset"])


def topic_bad_messages(messages: DataFrame) -> DataFrame:
    """Records whose value is null, not UTF-8 or not one JSON object."""
    return (
        messages.select(
            "partition",
            "offset",
            topic.bad_message_reason("value").alias("reason"),
            F.octet_length("value").cast("int").alias("raw_length"),
        )
        .filter(F.col("reason").isNotNull())
    )


def topic_landing_reconciliation(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per UTC day, what became of the records of a topic in its landing files.

    A line belongs to the record with its partition and offset. Records and
    their lines count on the record's day, lines without a record on the day
    their file was written. Lines are first summed per record and distinct
    text, so only one text per record is usually compared with its value.
    """
    key = ["partition", "offset"]
    lines = (landed.select(*[F.col(c).cast("long").alias(c) for c in key], F.sha2("line", 256).alias("_line"), "modified")
             .groupBy(*key, "_line", utc_date("modified").alias("_landed")).agg(F.count(F.lit(1)).alias("_n")))
    lines = lines.groupBy(*key).agg(F.collect_list(F.struct("_line", "_landed", "_n")).alias("_lines"))
    records = messages.select(
        *[F.col(c).cast("long").alias(c) for c in key], utc_date("timestamp").alias("_day"),
        F.sha2("value", 256).alias("_value"), topic.bad_message_reason("value").isNotNull().alias("_bad"), F.lit(True).alias("_record"))
    both = records.join(lines, key, "full_outer").select("*", F.posexplode_outer("_lines").alias("_nth", "_l"))
    record, line = F.col("_record").isNotNull(), F.col("_l").isNotNull()
    first = record & (F.coalesce("_nth", F.lit(0)) == 0)
    total = lambda condition, n: F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")
    altered = ~F.coalesce(F.col("_l._line") == F.col("_value"), F.lit(False))
    return both.groupBy(F.when(record, F.col("_day")).otherwise(F.col("_l._landed")).alias("day")).agg(
        F.count_if(first).alias("published_records"),
        F.count_if(first & line).alias("delivered_records"),
        F.count_if(first & ~line & F.col("_bad")).alias("unreadable_records"),
        F.count_if(first & ~line & ~F.col("_bad")).alias("lost_records"),
        (total(record & line, F.col("_l._n")) - F.count_if(first & line)).alias("extra_lines"),
        total(record & line & altered, F.col("_l._n")).alias("altered_lines"),
        total(~record, F.col("_l._n")).alias("orphan_lines"))


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: records, offset range, missing offsets, time span."""
    return (
        messages.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .withColumn(
            "missing_offsets",
            F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"),
        )
        .select("partition", "records", "min_offset", "max_offset", "missing_offsets",
                "first_timestamp", "last_timestamp")
    )


def producer_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Values published more than once, byte for byte, across partitions.

    Records are grouped on the SHA-256 digest of the value bytes, combined
    map-side, so a value retried many times is counted without gathering its
    copies and the shuffle carries 32-byte keys instead of whole messages.
    """
    per_value = (
        messages.filter(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return per_value.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("records"),
        F.count_if(F.col("_copies") > 1).alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col("_copies") > 1, F.col("_copies") - 1)), F.lit(0))
        .cast("bigint")
        .alias("extra_records"),
    )


def publish_latency_stats(messages: DataFrame) -> DataFrame:
    """Per partition: delay from snapshot time to publish time, in seconds."""
    decoded = topic.decode_messages(messages, keep=["partition", "timestamp"])
    delay = seconds_between("timestamp", "event_time")
    return (
        decoded.filter(F.col("event_time").isNotNull())
        .select("partition", delay.alias("delay"))
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("delay").alias("avg_delay_seconds"),
            F.min("delay").alias("min_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
