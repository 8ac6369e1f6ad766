"""Schemas of every layer, in column order.

The event schema is fixed: the same 15 nullable fields travel from the API
snapshot through the topic and the landing files into the raw table. Nothing
downstream infers a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 event fields, in table order, with their Spark types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_time", T.LongType()),
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
]

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

EVENT_DDL = ", ".join(f"{n} {t.simpleString().upper()}" for n, t in EVENT_FIELDS)

# Positions of the event fields inside an API state vector. Position 12 (the
# sensor list) and positions above 14 are not part of the event.
STATE_VECTOR_POSITIONS: list[tuple[str, int]] = [
    ("icao24", 0),
    ("callsign", 1),
    ("origin_country", 2),
    ("time_position", 3),
    ("last_contact", 4),
    ("longitude", 5),
    ("latitude", 6),
    ("baro_altitude", 7),
    ("on_ground", 8),
    ("velocity", 9),
    ("true_track", 10),
    ("vertical_rate", 11),
    ("geo_altitude", 13),
    ("squawk", 14),
]

# A state vector must hold at least this many elements to be mapped.
MIN_STATE_VECTOR_LENGTH = 15

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType(), True),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType(), True), True), True),
    ]
)

SILVER_COLUMNS = EVENT_COLUMNS + [
    "event_timestamp",
    "position_timestamp",
    "last_contact_timestamp",
]

SILVER_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField(c, T.TimestampType(), True) for c in SILVER_COLUMNS[len(EVENT_COLUMNS):]]
)

POSITION_COLUMNS = [
    "icao24",
    "event_timestamp",
    "latitude",
    "longitude",
    "baro_altitude",
    "geo_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "on_ground",
]

METRIC_COLUMNS = [
    "event_date",
    "origin_country",
    "total_observations",
    "active_aircraft",
    "avg_baro_altitude",
    "avg_geo_altitude",
    "avg_velocity",
]

POSITION_SCHEMA = T.StructType([SILVER_SCHEMA[c] for c in POSITION_COLUMNS])

AIRCRAFT_COLUMNS = ["icao24", "callsign", "origin_country"]

# Columns a topic record carries, whatever transport delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
