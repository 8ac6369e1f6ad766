"""Scalar column expressions.

Every function here returns a Spark ``Column`` built from built-in functions,
so it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# Spark timestamp can hold. Epochs outside it become null instead of failing.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Mean Earth radius in kilometres (IUGG mean radius R1).
EARTH_RADIUS_KM = 6371.0088

# Unicode white space as Java regular expressions know it, plus the four
# information separators U+001C..U+001F that Python's str.strip also removes.
_UNICODE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """UTC instant of an epoch in seconds; null when null or out of range."""
    c = _col(c)
    return F.when(
        c.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(c)
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def utc_day_start(ts: Column | str) -> Column:
    """Start of the UTC day holding a timestamp, as a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def normalize_callsign(c: Column | str) -> Column:
    """Callsign as the cleaned layers keep it: spaces trimmed, upper case."""
    return F.upper(trim_spaces(c))


def normalize_country(c: Column | str) -> Column:
    """Country as the cleaned layers keep it: spaces trimmed, case kept."""
    return trim_spaces(c)


def strip_callsign(c: Column | str) -> Column:
    """Producer-side callsign cleanup.

    Null or empty becomes null; anything else loses all leading and trailing
    Unicode white space, so a whitespace-only callsign becomes empty text.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$", "")
    return F.when(c != "", stripped)


def valid_coordinates(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included.

    Null makes the predicate null and NaN makes it false, so both fail a
    filter.
    """
    return _col(lat).between(-90, 90) & _col(lon).between(-180, 180)


def outside_range(c: Column | str, low: float, high: float) -> Column:
    """True when a value lies outside [low, high]; NaN is outside, null is not."""
    c = _col(c)
    return c.isNotNull() & ~c.between(low, high)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero, as Spark's ``round`` does."""
    return F.round(_col(c), scale)


def finite(c: Column | str) -> Column:
    """A number, or null if it is NaN or infinite."""
    return F.when(F.abs(_col(c)) < float("inf"), _col(c))


def utf8_length(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def great_circle_km(lat1: Column | str, lon1: Column | str,
                    lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in kilometres between two points in degrees
    (haversine formula on a sphere of the mean Earth radius)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    half_dlat = (p2 - p1) / 2
    half_dlon = (F.radians(_col(lon2)) - F.radians(_col(lon1))) / 2
    h = F.pow(F.sin(half_dlat), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), 2)
    # clamp rounding overshoot to 1; a null point gives null (least would skip it)
    clamped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))
