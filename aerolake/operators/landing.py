"""Reports over landing-file lines.

Input rows are (path, line_no, modified, line): one row per line of a landing
file, the file's modification time repeated on each of its lines. Lines are
decoded with the same rules as topic messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import utc_date
from aerolake.operators.messages import seconds_between
from aerolake.operators.ordered import strict_prefix_max
from aerolake.schemas import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA
from aerolake.sources import topic

# Lines later than this after their snapshot count as late arrivals.
LATE_LATENCY_SECONDS = 3600

# Bucket width, in microseconds of file time, for prefix maxima over files.
FILE_TIME_BUCKET_MICROS = 60 * 1_000_000

_STRING_FIELDS = [n for n, t in EVENT_FIELDS if t.simpleString() == "string"]
_WHOLE_FIELDS = [n for n, t in EVENT_FIELDS if t.simpleString() == "bigint"]


def landing_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: modification time, line count and size in bytes
    (lines joined by single newlines, no trailing newline)."""
    return lines.groupBy("path").agg(
        F.max("modified").alias("modified"),
        F.count(F.lit(1)).alias("line_count"),
        (F.sum(F.octet_length("line")) + F.count(F.lit(1)) - 1).cast("bigint").alias("size_bytes"),
    ).select("path", "modified", "line_count", "size_bytes")


def line_defects(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Flag each line: unparseable, missing fields, extra fields, mistyped.

    Types are judged on the JSON value: a numeric or boolean field is
    mistyped when it holds a non-null value that the typed reader rejects;
    a text field is mistyped when its value is not a JSON string.
    """
    text = F.col(text_col)
    parseable = F.coalesce(topic.is_json_object(text), F.lit(False))
    keys = F.json_object_keys(text)
    expected = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    typed = F.from_json(text, EVENT_SCHEMA, topic.JSON_OPTIONS)
    # one parse into a variant answers "present and not JSON null" for every
    # field, and gives the JSON type of the text fields
    variant = F.try_parse_json(text)

    def wrong(name: str) -> Column:
        value = F.variant_get(variant, f"$.{name}", "variant")
        held = value.isNotNull() & ~F.is_variant_null(value)
        if name in _STRING_FIELDS:
            return F.coalesce(held & (F.schema_of_variant(value) != "STRING"), F.lit(False))
        rejected = held & typed[name].isNull()
        if name in _WHOLE_FIELDS:
            # a whole number may be too large for the reader and still be one
            number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
            rejected = rejected & ~(number & F.get_json_object(text, f"$.{name}").rlike(r"^-?[0-9]+$"))
        return F.coalesce(rejected, F.lit(False))

    mistyped = F.lit(False)
    for name in EVENT_COLUMNS:
        mistyped = mistyped | wrong(name)
    # no variant holds an object that repeats a name; its text fields are wrong if they read as another type
    repeated = F.lit(False)
    for other in ("double", "boolean"):
        read = F.from_json(text, ", ".join(f"{name} {other}" for name in _STRING_FIELDS), topic.JSON_OPTIONS)
        repeated = repeated | F.coalesce(*[read[name].cast("string") for name in _STRING_FIELDS]).isNotNull()
    mistyped = F.when(variant.isNull(), repeated).otherwise(mistyped)
    missing = F.size(F.array_except(expected, keys)) > 0
    extra = F.size(F.array_except(keys, expected)) > 0
    return lines.select(
        "*",
        (~parseable).alias("_unparseable"),
        (parseable & missing).alias("_missing"),
        (parseable & extra).alias("_extra"),
        (parseable & mistyped).alias("_mistyped"),
    )


def landing_line_validation(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid lines and counts of each defect."""
    flagged = line_defects(lines)
    return flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~(F.col("_unparseable") | F.col("_missing") | F.col("_extra")
                     | F.col("_mistyped"))).alias("valid_lines"),
        F.count_if("_unparseable").alias("unparseable_lines"),
        F.count_if("_missing").alias("missing_fields"),
        F.count_if("_extra").alias("extra_fields"),
        F.count_if("_mistyped").alias("mistyped_lines"),
    )


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Per file: lines already delivered, byte for byte, by an earlier file.

    Lines are keyed by the SHA-256 digest of their UTF-8 bytes, so the two
    shuffles (earliest file time per distinct text, then the join back) move
    32-byte keys instead of whole lines; copies of a text collapse map-side
    before the first one.
    """
    keyed = lines.select("path", "modified", F.sha2(F.col("line"), 256).alias("_digest"))
    first = keyed.groupBy("_digest").agg(F.min("modified").alias("_first"))
    flagged = keyed.join(first, "_digest")
    return (
        flagged.groupBy("path")
        .agg(
            F.max("modified").alias("modified"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("_first") < F.col("modified")).alias("replayed_lines"),
        )
        .withColumn("whole_file_replay", F.col("replayed_lines") == F.col("line_count"))
    )


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per file: events older than the newest event of strictly earlier files.

    Files are first reduced to one row each (time, newest event). The running
    maximum over strictly earlier file times is a bucketed prefix maximum, so
    no step orders all files in one task. Lines are then compared with their
    file's watermark.
    """
    decoded = topic.decode_lines(lines, "line", keep=["path", "modified"])
    events = decoded.select("path", "modified", "event_time")
    files = events.groupBy("path").agg(
        F.max("modified").alias("modified"),
        F.max("event_time").alias("_file_max"),
    ).withColumn("_micros", F.unix_micros("modified"))
    watermarks = strict_prefix_max(
        files, "_micros", "_file_max", "watermark_time", FILE_TIME_BUCKET_MICROS
    ).select("path", "watermark_time")
    late = F.col("event_time") < F.col("watermark_time")
    # null where the difference exceeds a long
    lateness = F.try_subtract("watermark_time", "event_time")
    return (
        events.join(watermarks, "path")
        .groupBy("path")
        .agg(
            F.max("modified").alias("modified"),
            F.max("watermark_time").alias("watermark_time"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(late).alias("late_lines"),
            F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
        )
    )


def landing_latency_stats(lines: DataFrame) -> DataFrame:
    """Per UTC landing day: seconds from snapshot time to file write."""
    decoded = topic.decode_lines(lines, "line", keep=["modified"])
    latency = seconds_between("modified", "event_time")
    return (
        decoded.filter(F.col("event_time").isNotNull())
        .select(utc_date("modified").alias("landing_date"), latency.alias("latency"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("latency").alias("avg_latency_seconds"),
            F.max("latency").alias("max_latency_seconds"),
            F.count_if(F.col("latency") > LATE_LATENCY_SECONDS).alias("late_lines"),
        )
    )
