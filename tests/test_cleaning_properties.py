"""The cleaning stage against a brute-force version of its rules, on random
small tables with nulls, NaN, bound values, repeated keys and padded text.
All rows are generated for the test."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolake.operators import marts, refine
from aerolake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

NAN = float("nan")
_texts = st.sampled_from([None, "", " ab", "ab ", "AB", "a b", "\tab", "x"])
_codes = st.sampled_from([None, "", "000000", "a1", "A1", " a1"])
_coords = st.sampled_from([None, NAN, 0.0, 90.0, -90.0, 90.0001, 180.0, -180.0, -181.0, 45.5])
_longs = st.sampled_from([None, 0, 1, 2, 5])
_doubles = st.sampled_from([None, NAN, -1.0, 0.0, 2.5])

_row = st.tuples(
    _longs, _codes, _texts, _texts, _longs, _longs, _coords, _coords, _doubles,
    st.sampled_from([None, True, False]), _doubles, _doubles, _doubles, _doubles, _texts,
)


def _asc(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _valid(lat, lon):
    return (lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon)
            and -90 <= lat <= 90 and -180 <= lon <= 180)


def brute_force_silver(rows):
    cleaned = []
    for r in rows:
        d = dict(zip(EVENT_COLUMNS, r))
        if d["icao24"] is None or not _valid(d["latitude"], d["longitude"]):
            continue
        d["callsign"] = None if d["callsign"] is None else d["callsign"].strip(" ").upper()
        d["origin_country"] = None if d["origin_country"] is None else d["origin_country"].strip(" ")
        cleaned.append(d)
    groups = {}
    for d in cleaned:
        groups.setdefault((d["icao24"], d["event_time"]), []).append(d)
    rest = [c for c in EVENT_COLUMNS if c not in ("icao24", "event_time", "last_contact")]
    out = []
    for copies in groups.values():
        copies.sort(key=lambda d: (
            (d["last_contact"] is None, -(d["last_contact"] or 0)),
            *[_asc(d[c]) for c in rest]))
        out.append(copies[0])
    return out


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=0, max_size=40))
def test_silver_matches_brute_force(spark, rows):
    raw = spark.createDataFrame(rows, EVENT_SCHEMA)
    silver = refine.silver_observations(raw)
    got = sorted((tuple(_norm(v) for v in r[:15]) for r in silver.collect()), key=str)
    want = sorted((tuple(_norm(d[c]) for c in EVENT_COLUMNS) for d in brute_force_silver(rows)),
                  key=str)
    assert got == want
    dims = {r.icao24: (r.callsign, r.origin_country)
            for r in marts.aircraft_dimension(silver).collect()}
    newest = {}
    for d in brute_force_silver(rows):
        best = newest.get(d["icao24"])
        t = d["event_time"]
        if best is None or (t is not None and (best["event_time"] is None or t > best["event_time"])):
            newest[d["icao24"]] = d
    assert dims == {k: (d["callsign"], d["origin_country"]) for k, d in newest.items()}
