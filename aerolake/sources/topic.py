"""Event messages: JSON encoding and decoding, and the topic transport.

A message value is one event as a UTF-8 JSON object holding the 15 event
fields by name, nulls written out. Decoding is strict about the envelope and
lenient inside it:

* a value that is null, not valid UTF-8, or not one complete JSON object
  decodes to 15 nulls;
* inside an object, fields match by exact name, unknown fields are ignored,
  and a field holding the wrong JSON type is null on its own (BIGINT fields
  take integral numbers only, DOUBLE fields any number, BOOLEAN fields only
  true or false; text such as ``"NaN"`` is not a number).

The transport is a parameter. ``kafka`` reads and writes a live topic; any
other format treats a table with the topic record columns (partition, offset,
timestamp, topic, key, value) as the topic, which is how the jobs run without a
broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.columns import finite
from aerolake.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from aerolake.sources.tables import MESSAGE_SCHEMA, stream_table

# JSON reader options for event decoding: no NaN or Infinity from text.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def value_text(value: Column | str) -> Column:
    """A binary value as text, or null when it is null or not valid UTF-8."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# JSON white space: space, tab, line feed and carriage return.
_JSON_SPACE = "[ \\t\\n\\r]*"


def is_json_object(text: Column | str) -> Column:
    """True when text is exactly one JSON object, false otherwise (null too).

    Wrapped in brackets, one complete value parses as a one-element array,
    while trailing content, a second value or a truncated value does not;
    the first and last characters other than JSON white space must be the
    object's braces. The text must also parse strictly as the value of a field:
    that rejects texts that only balance inside the brackets, single quotes and
    raw control characters in strings.
    """
    text = F.col(text) if isinstance(text, str) else text
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    braces = F.regexp_like(text, F.lit(f"^{_JSON_SPACE}\\{{")) & F.regexp_like(
        text, F.lit(f"\\}}{_JSON_SPACE}$"))
    field = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _bad string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"})
    return F.coalesce(braces & one_value & field["_bad"].isNull(), F.lit(False))


def decode_event_text(text: Column | str) -> Column:
    """Struct of the 15 event fields decoded from JSON text."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(text, EVENT_SCHEMA, JSON_OPTIONS)
    return F.when(F.coalesce(is_json_object(text), F.lit(False)), parsed).otherwise(
        F.struct(*[F.lit(None).cast(t.dataType).alias(t.name) for t in EVENT_SCHEMA.fields])
    )


def decode_lines(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """Decode a text column of JSON events into the 15 event columns."""
    keep = keep or []
    # a generator, so that later filters on the fields don't repeat the parse
    return df.select(*keep, F.inline(F.array(decode_event_text(text_col)))).select(*keep, *EVENT_COLUMNS)


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic records into event rows, keeping the named record columns."""
    keep = keep or []
    return decode_lines(
        messages.select(*keep, value_text("value").alias("_text")), "_text", keep
    )


def bad_message_reason(value: Column | str = "value") -> Column:
    """Why a record cannot be read as one JSON object, or null when it can."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~F.coalesce(is_json_object(text), F.lit(False)), F.lit("not_json"))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """One JSON value per event: all 15 fields by name, nulls written out.

    JSON has no NaN or infinity; they are written as null, not as text.
    """
    fields = [(finite(f.name) if f.dataType.simpleString() == "double" else F.col(f.name)).alias(f.name) for f in EVENT_SCHEMA]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(body.cast("binary").alias("value"))


#: Kafka options that let a stream wait for 100 records, but no longer than 30 seconds.
LANDING_PACE = {"minOffsetsPerTrigger": "100", "maxTriggerDelay": "30s"}


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, streaming: bool = True) -> DataFrame:
    """Topic records from the earliest offsets.

    With ``fmt="kafka"``, ``source`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers`` and the like. To land a live topic by batch size
    or age, add LANDING_PACE. Otherwise ``source`` is the path of a table with
    the topic record columns.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        return (
            reader.format("kafka")
            .options(**options)
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .load()
        )
    if streaming:
        return stream_table(spark, source, MESSAGE_SCHEMA, fmt)
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).load(source)


def publish(values: DataFrame, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append keyless messages to a topic (or to a table standing in for one)."""
    options = dict(options or {})
    if fmt == "kafka":
        values.select("value").write.format("kafka").options(**options).option(
            "topic", target
        ).save()
        return
    values.select(F.lit(None).cast("binary").alias("key"), "value").write.format(fmt).mode(
        "append"
    ).save(target)


def publish_stream(values: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start publishing a stream of keyless messages to a topic (or a table
    standing in for one). Progress is kept in ``checkpoint``; without a
    processing time the query publishes what is available and stops."""
    options = dict(options or {})
    out = values.select(F.lit(None).cast("binary").alias("key"), "value")
    writer = out.writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = writer.format("kafka").options(**options).option("topic", target)
    else:
        writer = writer.format(fmt).option("path", target)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()
