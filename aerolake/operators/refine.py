"""Cleaning stage: raw events to one validated observation per key.

The rules, in order:

1. Normalise: callsign loses leading and trailing U+0020 and is upper-cased;
   origin_country loses those spaces and keeps its case. icao24 is never
   touched, so an empty code is an aircraft of its own.
2. Filter: keep rows with a non-null icao24 and coordinates inside
   [-90, 90] x [-180, 180], bounds included. Null and NaN coordinates fail.
   Filtering comes before deduplication, so an invalid row never claims a key.
3. Deduplicate on (icao24, event_time), a null event_time being one value.
   The batch form keeps the row with the greatest last_contact (nulls last),
   then the smallest remaining columns in column order (nulls first), which
   makes the survivor deterministic.
4. Derive UTC timestamps from the three epoch columns, null when out of range.

Deduplication is ``row_number() = 1`` over a window keyed on both columns.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so a key
repeated millions of times (a faulty transponder's placeholder code) leaves
each map task as one row, and the shuffle itself is keyed on both columns,
which spreads one aircraft's snapshots over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import (
    epoch_to_timestamp,
    normalize_callsign,
    normalize_country,
    utc_date,
    valid_coordinates,
)
from aerolake.schemas import EVENT_COLUMNS, SILVER_COLUMNS

OBSERVATION_KEY = ["icao24", "event_time"]

# Columns that break ties between copies of a key, in column order.
_TIE_BREAK_COLUMNS = [
    c for c in EVENT_COLUMNS if c not in ("icao24", "event_time", "last_contact")
]


def aircraft_code(column: str = "icao24") -> Column:
    """A code without its padding and in lower case, to match every spelling of it."""
    return F.lower(F.trim(column))


def without_aircraft(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows, of a table or a stream, of all aircraft that aren't listed in ``removed`` (icao24).

    Null and empty codes are never taken for listed ones.
    """
    listed = removed.select(aircraft_code().alias("_listed")).filter("_listed != ''").distinct()
    return rows.join(listed, aircraft_code() == F.col("_listed"), "left_anti")


def normalize_events(events: DataFrame) -> DataFrame:
    """Apply the callsign and country normalisation of the cleaned layers."""
    return events.withColumns(
        {
            "callsign": normalize_callsign("callsign"),
            "origin_country": normalize_country("origin_country"),
        }
    )


def require_aircraft_id(df: DataFrame) -> DataFrame:
    """Rows with a known aircraft: icao24 is not null (empty text is kept)."""
    return df.filter(F.col("icao24").isNotNull())


def is_valid_observation() -> Column:
    """Predicate of the cleaning filters: known aircraft, valid coordinates."""
    return F.col("icao24").isNotNull() & valid_coordinates("latitude", "longitude")


def valid_events(events: DataFrame) -> DataFrame:
    """Normalised events that pass the cleaning filters; duplicates kept."""
    return normalize_events(events).filter(is_valid_observation())


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add the UTC timestamps of event_time, time_position and last_contact."""
    return df.withColumns(
        {
            "event_timestamp": epoch_to_timestamp("event_time"),
            "position_timestamp": epoch_to_timestamp("time_position"),
            "last_contact_timestamp": epoch_to_timestamp("last_contact"),
        }
    )


def _survivor_order() -> list[Column]:
    """Window order whose first row is the surviving copy of a key: greatest
    last_contact first (nulls last), then the remaining columns ascending
    (nulls first)."""
    return [F.col("last_contact").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in _TIE_BREAK_COLUMNS
    ]


def dedupe_observations(valid: DataFrame) -> DataFrame:
    """One row per (icao24, event_time): greatest last_contact, then smallest
    remaining columns."""
    w = Window.partitionBy(*OBSERVATION_KEY).orderBy(*_survivor_order())
    return (
        valid.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*EVENT_COLUMNS)
    )


def observation_keys(events: DataFrame) -> DataFrame:
    """The cleaned table's keys, (icao24, event_time, event_timestamp), one
    row per surviving observation.

    Which copy of a key survives never changes the key set, so reports that
    only count observations or use their times can skip the survivor choice:
    the scan reads four columns instead of fifteen, and the dedup is a hash
    aggregation instead of a sort.
    """
    keys = events.filter(is_valid_observation()).select(*OBSERVATION_KEY).distinct()
    return keys.withColumn("event_timestamp", epoch_to_timestamp("event_time"))


def silver_observations(events: DataFrame) -> DataFrame:
    """Batch cleaning stage: raw events to the 18-column cleaned table."""
    return with_timestamps(dedupe_observations(valid_events(events))).select(
        *SILVER_COLUMNS
    )


def newest_observations(events: DataFrame) -> DataFrame:
    """Each aircraft's newest row of the cleaned table, straight from raw events.

    The newest key comes first, a null time last, and of its copies the one
    that the cleaning stage keeps. Spark keeps one row per aircraft in every
    task before the only shuffle.
    """
    w = Window.partitionBy("icao24").orderBy(F.col("event_time").desc_nulls_last(), *_survivor_order())
    newest = valid_events(events).withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return with_timestamps(newest.select(*EVENT_COLUMNS)).select(*SILVER_COLUMNS)


def clean_stream(events: DataFrame) -> DataFrame:
    """Streaming cleaning stage: filter first, then keep the first copy of each
    key ever seen. Dedup state is kept in the query's checkpoint and never
    expires, so late rows are always accepted and replays are dropped."""
    return with_timestamps(
        valid_events(events).dropDuplicates(OBSERVATION_KEY)
    ).select(*SILVER_COLUMNS)


REJECT_REASONS = ["invalid_coordinates", "null_icao24"]


def _reject_reason() -> Column:
    coords_ok = F.coalesce(valid_coordinates("latitude", "longitude"), F.lit(False))
    return F.when(~coords_ok, F.lit("invalid_coordinates")).when(
        F.col("icao24").isNull(), F.lit("null_icao24")
    )


def reject_summary(events: DataFrame) -> DataFrame:
    """Per UTC day of event_time (null for null or out-of-range times) and
    reason: rejected rows, the day's raw rows and the rejected share.

    One grouped pass over the raw rows: each day's row count and per-reason
    counts are summed together, then spread to one row per reason that
    occurs.
    """
    day = utc_date(epoch_to_timestamp("event_time")).alias("event_date")
    reason = _reject_reason()
    per_day = events.groupBy(day).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(reason == r).alias(r) for r in REJECT_REASONS],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejected_rows"))
                  for r in REJECT_REASONS])
    )
    return (
        per_day.select("event_date", "raw_rows", stacked.alias("_r"))
        .select("event_date", "_r.reason", "_r.rejected_rows", "raw_rows")
        .filter(F.col("rejected_rows") > 0)
        .withColumn("rejected_share", F.col("rejected_rows") / F.col("raw_rows"))
    )


def silver_rejects(events: DataFrame) -> DataFrame:
    """Raw rows that the cleaning filters drop, unnormalised, with the reason.

    Coordinates are tested first, so a row failing both tests (such as an
    all-null line) is an ``invalid_coordinates`` reject.
    """
    return (
        events.select(*EVENT_COLUMNS)
        .withColumn("reason", _reject_reason())
        .filter(F.col("reason").isNotNull())
    )
