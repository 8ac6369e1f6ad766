"""API snapshots to events.

A snapshot is one API response: a time and a list of state vectors, each a
positional list of JSON values kept as text. Flattening stamps every vector
with its snapshot's time and maps positions to the 15 named event fields.

* A null or empty list gives no rows; a repeated response gives repeated
  events.
* A vector shorter than 15 elements cannot be mapped and is dropped on its
  own (see ``snapshot_rejects``); the rest of its snapshot is kept.
* Text converts to the field type: integers for BIGINT, decimal numbers for
  DOUBLE, exactly ``true``/``false`` for BOOLEAN; anything else, and what no
  DOUBLE can hold, is null.
* callsign: null or empty gives null, otherwise all leading and trailing
  Unicode white space is removed (a blank callsign becomes empty text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import strip_callsign
from aerolake.functions.columns import finite
from aerolake.schemas import EVENT_COLUMNS, EVENT_FIELDS, MIN_STATE_VECTOR_LENGTH, STATE_VECTOR_POSITIONS

_TYPES = dict(EVENT_FIELDS)


def explode_states(snapshots: DataFrame) -> DataFrame:
    """One row per state vector: (event_time, vector_index, state)."""
    return snapshots.select(
        F.col("time").alias("event_time"),
        F.posexplode("states").alias("vector_index", "state"),
    )


# JSON's number format, which the source uses; casts alone also take NaN, 1d and 0x1p3.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _element(state: Column, index: int, name: str) -> Column:
    text = F.get(state, index)
    kind = _TYPES[name].simpleString()
    if name == "callsign":
        return strip_callsign(text)
    if kind == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if kind in ("bigint", "double"):
        number = F.when(text.rlike(_NUMBER), text.try_cast(kind))
        # numbers too large for a double can't travel on as JSON
        return finite(number) if kind == "double" else number
    return text


def state_to_event(vectors: DataFrame) -> DataFrame:
    """Map positional state vectors to the 15 event columns."""
    state = F.col("state")
    mapped = {name: _element(state, idx, name) for name, idx in STATE_VECTOR_POSITIONS}
    return vectors.select(
        F.col("event_time"), *[mapped[c].alias(c) for c in EVENT_COLUMNS if c != "event_time"]
    )


def snapshot_to_events(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots into events, dropping vectors too short to map."""
    vectors = explode_states(snapshots).filter(
        F.size("state") >= MIN_STATE_VECTOR_LENGTH
    )
    return state_to_event(vectors)


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """State vectors too short to map, with the snapshot they came from."""
    vectors = explode_states(snapshots).filter(
        F.col("state").isNotNull() & (F.size("state") < MIN_STATE_VECTOR_LENGTH)
    )
    return vectors.select(
        F.col("event_time").alias("snapshot_time"),
        F.col("vector_index").cast("int"),
        F.size("state").cast("int").alias("vector_length"),
        F.get("state", 0).alias("icao24"),
    )


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Per snapshot time: responses, state vectors, distinct aircraft and
    vectors on the ground.

    ``posexplode_outer`` keeps a response with a null or empty list as one row
    with a null index, so each response is counted at index 0 or null.
    """
    vectors = snapshots.select(
        "time", F.posexplode_outer("states").alias("_pos", "_state")
    )
    return vectors.groupBy(F.col("time").alias("snapshot_time")).agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("responses"),
        F.count("_pos").alias("vectors"),
        F.count_distinct(F.get("_state", 0)).alias("aircraft"),
        F.count_if(F.get("_state", 8) == "true").alias("on_ground"),
    )
