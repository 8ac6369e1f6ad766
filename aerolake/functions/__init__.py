"""Scalar column functions shared by all layers."""

from aerolake.functions.columns import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_to_timestamp,
    great_circle_km,
    normalize_callsign,
    normalize_country,
    outside_range,
    round_half_up,
    strip_callsign,
    trim_spaces,
    utc_date,
    utc_day_start,
    utc_hour,
    utf8_length,
    valid_coordinates,
)

__all__ = [
    "MAX_EPOCH_SECONDS",
    "MIN_EPOCH_SECONDS",
    "epoch_to_timestamp",
    "great_circle_km",
    "normalize_callsign",
    "normalize_country",
    "outside_range",
    "round_half_up",
    "strip_callsign",
    "trim_spaces",
    "utc_date",
    "utc_day_start",
    "utc_hour",
    "utf8_length",
    "valid_coordinates",
]
