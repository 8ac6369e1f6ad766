"""DuckDB SQL stating what the batch jobs return.

Each constant is a complete query over the raw tables registered as views
under their names (``flight_events`` and so on). They are independent
statements of the same rules the Spark jobs implement, used to test them.

Two details keep the engines comparable: means are rounded through a
decimal, because DuckDB rounds the binary double while Spark rounds its
decimal text; and ``trim(x, ' ')`` names the space explicitly, because
DuckDB's one-argument trim removes more than U+0020.
"""

from __future__ import annotations

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC.
_TS_RANGE = "BETWEEN -62135596800 AND 253402300799"


def _ts(col: str) -> str:
    return f"make_timestamp(CASE WHEN {col} {_TS_RANGE} THEN {col} * 1000000 END)"


def _round2(expr: str) -> str:
    return (
        f"CASE WHEN isnan({expr}) THEN {expr} "
        f"ELSE round(({expr})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END"
    )


_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in [
        "callsign", "origin_country", "time_position", "longitude", "latitude",
        "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate",
        "geo_altitude", "squawk",
    ]
)

# The cleaned table as a CTE named silver.
SILVER_CTE = f"""
valid AS (
    SELECT event_time, icao24, upper(trim(callsign, ' ')) AS callsign,
           trim(origin_country, ' ') AS origin_country, time_position, last_contact,
           longitude, latitude, baro_altitude, on_ground, velocity, true_track,
           vertical_rate, geo_altitude, squawk
    FROM flight_events
    WHERE icao24 IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY icao24, event_time
        ORDER BY last_contact DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM valid
),
silver AS (
    SELECT event_time, icao24, callsign, origin_country, time_position, last_contact,
           longitude, latitude, baro_altitude, on_ground, velocity, true_track,
           vertical_rate, geo_altitude, squawk,
           {_ts('event_time')} AS event_timestamp,
           {_ts('time_position')} AS position_timestamp,
           {_ts('last_contact')} AS last_contact_timestamp
    FROM ranked WHERE rn = 1
),
positions AS (
    SELECT icao24, event_timestamp, latitude, longitude, baro_altitude, geo_altitude,
           velocity, true_track, vertical_rate, on_ground
    FROM silver
),
metrics AS (
    SELECT CAST(event_timestamp AS DATE) AS event_date, origin_country,
           count(*)::BIGINT AS total_observations,
           count(DISTINCT icao24)::BIGINT AS active_aircraft,
           {_round2('avg(baro_altitude)')} AS avg_baro_altitude,
           {_round2('avg(geo_altitude)')} AS avg_geo_altitude,
           {_round2('avg(velocity)')} AS avg_velocity
    FROM silver GROUP BY 1, 2
),
dimension AS (
    SELECT icao24, callsign, origin_country FROM (
        SELECT icao24, callsign, origin_country, row_number() OVER (
            PARTITION BY icao24 ORDER BY event_time DESC NULLS LAST) AS rn
        FROM silver) WHERE rn = 1
)
"""


def _with(body: str) -> str:
    return f"WITH {SILVER_CTE} {body}"


SILVER_OBSERVATIONS_SQL = _with("SELECT * FROM silver")

POSITIONS_FACT_SQL = _with("SELECT * FROM positions")

DAILY_COUNTRY_METRICS_SQL = _with("SELECT * FROM metrics")

AIRCRAFT_DIMENSION_SQL = _with("SELECT * FROM dimension")

COUNTRY_HOURLY_METRICS_SQL = _with(f"""
SELECT date_trunc('hour', event_timestamp) AS event_hour, origin_country,
       count(*)::BIGINT AS total_observations,
       count(DISTINCT icao24)::BIGINT AS active_aircraft,
       {_round2('avg(baro_altitude)')} AS avg_baro_altitude,
       {_round2('avg(geo_altitude)')} AS avg_geo_altitude,
       {_round2('avg(velocity)')} AS avg_velocity
FROM silver GROUP BY 1, 2
""")

SILVER_REJECTS_SQL = """
SELECT *, CASE WHEN coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
               THEN 'null_icao24' ELSE 'invalid_coordinates' END AS reason
FROM flight_events
WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
   OR icao24 IS NULL
"""

SILVER_QUARANTINE_SUMMARY_SQL = f"""
WITH r AS (
    SELECT CAST({_ts('event_time')} AS DATE) AS event_date,
           CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
                THEN 'invalid_coordinates'
                WHEN icao24 IS NULL THEN 'null_icao24' END AS reason
    FROM flight_events),
d AS (SELECT event_date, count(*) AS raw_rows FROM r GROUP BY 1)
SELECT r.event_date, r.reason, count(*)::BIGINT AS rejected_rows, d.raw_rows::BIGINT AS raw_rows,
       count(*) / d.raw_rows AS rejected_share
FROM r JOIN d ON r.event_date IS NOT DISTINCT FROM d.event_date
WHERE r.reason IS NOT NULL
GROUP BY r.event_date, r.reason, d.raw_rows
"""

POSITIONS_BY_DATE_EXPORT_SQL = _with("""
SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM positions
""")

POSITIONS_WITH_AIRCRAFT_SQL = _with("""
SELECT p.*, d.callsign, d.origin_country
FROM positions p LEFT JOIN dimension d ON p.icao24 = d.icao24
""")

AIRCRAFT_POSITION_HISTORY_SQL = _with("""
SELECT icao24, event_time, event_timestamp, latitude, longitude,
       lag(event_time) OVER w AS prev_event_time,
       lag(latitude) OVER w AS prev_latitude,
       lag(longitude) OVER w AS prev_longitude,
       event_time - lag(event_time) OVER w AS seconds_since_prev
FROM silver WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY icao24 ORDER BY event_time)
""")

DAILY_TAKEOFFS_LANDINGS_SQL = _with("""
SELECT CAST(event_timestamp AS DATE) AS event_date, origin_country,
       count(*) FILTER (WHERE NOT on_ground)::BIGINT AS takeoffs,
       count(*) FILTER (WHERE on_ground)::BIGINT AS landings
FROM (SELECT event_timestamp, origin_country, on_ground,
             lag(on_ground) OVER (PARTITION BY icao24 ORDER BY event_time) AS prev_on_ground
      FROM silver WHERE event_time IS NOT NULL AND on_ground IS NOT NULL) t
WHERE prev_on_ground <> on_ground
GROUP BY 1, 2
""")

AIRCRAFT_CALLSIGN_HISTORY_SQL = _with("""
SELECT icao24, callsign, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*)::BIGINT AS observations
FROM silver WHERE callsign IS NOT NULL GROUP BY 1, 2
""")

AIRCRAFT_DAILY_ACTIVITY_SQL = _with("""
SELECT icao24, CAST(event_timestamp AS DATE) AS event_date, count(*)::BIGINT AS observations,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*) FILTER (WHERE on_ground)::BIGINT AS ground_observations,
       count(DISTINCT callsign)::BIGINT AS callsigns
FROM silver GROUP BY 1, 2
""")

AIRCRAFT_ACTIVITY_SPAN_SQL = _with("""
SELECT d.icao24, d.callsign, d.origin_country, s.first_seen, s.last_seen,
       coalesce(s.observations, 0)::BIGINT AS observations,
       coalesce(s.active_days, 0)::BIGINT AS active_days
FROM dimension d LEFT JOIN (
    SELECT icao24, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
           count(*) AS observations, count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days
    FROM silver GROUP BY 1) s ON d.icao24 = s.icao24
""")

TOP_AIRCRAFT_BY_OBSERVATIONS_SQL = _with("""
SELECT icao24, count(*)::BIGINT AS observations FROM silver
GROUP BY 1 ORDER BY observations DESC, icao24 ASC LIMIT 20
""")

DAILY_NEW_AIRCRAFT_SQL = _with("""
SELECT CAST(first_seen AS DATE) AS event_date, count(*)::BIGINT AS new_aircraft
FROM (SELECT icao24, min(event_timestamp) AS first_seen FROM silver GROUP BY 1)
WHERE first_seen IS NOT NULL GROUP BY 1
""")

COUNTRY_DAILY_RANK_SQL = _with("""
SELECT event_date, origin_country, active_aircraft,
       CAST(row_number() OVER (PARTITION BY event_date
            ORDER BY active_aircraft DESC, origin_country ASC) AS INTEGER) AS rank
FROM metrics WHERE event_date IS NOT NULL AND origin_country IS NOT NULL
""")

POSITIONS_IN_WINDOW_SQL = _with("""
SELECT * FROM positions
WHERE event_timestamp >= TIMESTAMP '2024-03-10 00:00:00'
  AND event_timestamp < TIMESTAMP '2024-03-10 06:00:00'
""")

RECENT_OBSERVATIONS_SQL = _with("""
SELECT icao24, callsign, origin_country, event_timestamp, latitude, longitude, baro_altitude,
       velocity
FROM silver ORDER BY event_timestamp DESC NULLS LAST, icao24 ASC LIMIT 20
""")

RECENT_POSITIONS_SQL = _with("""
SELECT * FROM positions ORDER BY event_timestamp DESC NULLS LAST, icao24 ASC LIMIT 20
""")

TOP_DAILY_METRICS_SQL = _with("""
SELECT * FROM metrics
ORDER BY event_date DESC NULLS LAST, active_aircraft DESC, origin_country ASC NULLS LAST LIMIT 20
""")

DASHBOARD_KPIS_SQL = _with(f"""
SELECT (SELECT count(*) FROM positions)::BIGINT AS total_observations,
       (SELECT count(DISTINCT icao24) FROM positions)::BIGINT AS total_active_aircraft,
       (SELECT count(DISTINCT origin_country) FROM metrics)::BIGINT AS countries_represented,
       (SELECT {_round2('avg(velocity)')} FROM positions) AS average_velocity,
       (SELECT {_round2('avg(baro_altitude)')} FROM positions) AS average_altitude
""")

OBSERVATIONS_BY_DAY_SQL = _with("""
SELECT date_trunc('day', event_timestamp) AS bucket, count(*)::BIGINT AS observations
FROM positions WHERE event_timestamp IS NOT NULL GROUP BY 1
""")

OBSERVATIONS_BY_HOUR_SQL = _with("""
SELECT date_trunc('hour', event_timestamp) AS bucket, count(*)::BIGINT AS observations
FROM positions WHERE event_timestamp IS NOT NULL GROUP BY 1
""")

TOP_COUNTRIES_BY_AIRCRAFT_SQL = _with("""
SELECT d.origin_country, count(DISTINCT p.icao24)::BIGINT AS active_aircraft
FROM positions p JOIN dimension d ON p.icao24 = d.icao24
WHERE d.origin_country IS NOT NULL
GROUP BY 1 ORDER BY active_aircraft DESC, origin_country ASC LIMIT 10
""")

TOP_COUNTRIES_BY_OBSERVATIONS_SQL = _with("""
SELECT origin_country, sum(total_observations)::BIGINT AS total_observations
FROM metrics WHERE origin_country IS NOT NULL
GROUP BY 1 ORDER BY total_observations DESC, origin_country ASC LIMIT 10
""")

LATEST_AIRCRAFT_POSITIONS_SQL = _with("""
SELECT p.icao24, p.event_timestamp, p.latitude, p.longitude, p.baro_altitude, p.velocity,
       p.true_track, p.on_ground, d.callsign, d.origin_country
FROM (SELECT *, row_number() OVER (PARTITION BY icao24
             ORDER BY event_timestamp DESC NULLS LAST) AS rn FROM positions) p
LEFT JOIN dimension d ON p.icao24 = d.icao24
WHERE p.rn = 1
""")

LAYER_COUNTS_SQL = _with("""
SELECT (SELECT count(*) FROM flight_events)::BIGINT AS total_events,
       (SELECT count(*) FROM silver)::BIGINT AS silver_events,
       (SELECT count(*) FROM positions)::BIGINT AS total_positions,
       (SELECT count(*) FROM dimension)::BIGINT AS total_aircraft
""")

_QUALITY_ROWS = """
quality AS (
    SELECT 1 AS n, 'Silver - NULL ICAO24' AS "check", (SELECT count(*) FROM silver WHERE icao24 IS NULL) AS f
    UNION ALL SELECT 2, 'Silver - NULL event timestamp', (SELECT count(*) FROM silver WHERE event_timestamp IS NULL)
    UNION ALL SELECT 3, 'Silver - Invalid latitude', (SELECT count(*) FROM silver WHERE NOT latitude BETWEEN -90 AND 90)
    UNION ALL SELECT 4, 'Silver - Invalid longitude', (SELECT count(*) FROM silver WHERE NOT longitude BETWEEN -180 AND 180)
    UNION ALL SELECT 5, 'Silver - Duplicate observations', (SELECT count(*) FROM (SELECT 1 FROM silver GROUP BY icao24, event_time HAVING count(*) > 1))
    UNION ALL SELECT 6, 'Gold Positions - NULL ICAO24', (SELECT count(*) FROM positions WHERE icao24 IS NULL)
    UNION ALL SELECT 7, 'Gold Positions - NULL event timestamp', (SELECT count(*) FROM positions WHERE event_timestamp IS NULL)
    UNION ALL SELECT 8, 'Gold Positions - Invalid latitude', (SELECT count(*) FROM positions WHERE NOT latitude BETWEEN -90 AND 90)
    UNION ALL SELECT 9, 'Gold Positions - Invalid longitude', (SELECT count(*) FROM positions WHERE NOT longitude BETWEEN -180 AND 180)
    UNION ALL SELECT 10, 'Gold Positions - Duplicate positions', (SELECT count(*) FROM (SELECT 1 FROM positions GROUP BY icao24, event_timestamp HAVING count(*) > 1))
    UNION ALL SELECT 11, 'Dim Aircraft - NULL ICAO24', (SELECT count(*) FROM dimension WHERE icao24 IS NULL)
    UNION ALL SELECT 12, 'Dim Aircraft - Duplicate ICAO24', (SELECT count(*) FROM (SELECT 1 FROM dimension GROUP BY icao24 HAVING count(*) > 1))
    UNION ALL SELECT 13, 'Gold Metrics - NULL event date', (SELECT count(*) FROM metrics WHERE event_date IS NULL)
    UNION ALL SELECT 14, 'Gold Metrics - Negative observations', (SELECT count(*) FROM metrics WHERE total_observations < 0)
    UNION ALL SELECT 15, 'Gold Metrics - Negative aircraft count', (SELECT count(*) FROM metrics WHERE active_aircraft < 0)
    UNION ALL SELECT 16, 'Gold Metrics - Negative average velocity', (SELECT count(*) FROM metrics WHERE avg_velocity < 0 AND NOT isnan(avg_velocity))
)
"""

QUALITY_REPORT_SQL = f'WITH {SILVER_CTE}, {_QUALITY_ROWS} SELECT "check", f::BIGINT AS failed_records FROM quality ORDER BY n'

QUALITY_VERDICT_SQL = f"""WITH {SILVER_CTE}, {_QUALITY_ROWS}
SELECT CASE WHEN count(*) FILTER (WHERE f > 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       count(*) FILTER (WHERE f > 0)::BIGINT AS failed_checks
FROM quality"""

LAYER_CONSISTENCY_CHECKS_SQL = _with("""
SELECT "check", l::BIGINT AS left_value, r::BIGINT AS right_value, l = r AS passed FROM (
    SELECT 1 AS n, 'positions_match_silver' AS "check", (SELECT count(*) FROM positions) AS l, (SELECT count(*) FROM silver) AS r
    UNION ALL SELECT 2, 'metrics_sum_match_silver', (SELECT sum(total_observations) FROM metrics), (SELECT count(*) FROM silver)
    UNION ALL SELECT 3, 'dimension_match_aircraft', (SELECT count(*) FROM dimension), (SELECT count(DISTINCT icao24) FROM silver)
) ORDER BY n
""")

_RAW_COLUMNS = [
    "event_time", "icao24", "callsign", "origin_country", "time_position", "last_contact",
    "longitude", "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
    "vertical_rate", "geo_altitude", "squawk",
]

DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows, "
    f"count(*)::BIGINT AS total_rows FROM flight_events"
    for c in _RAW_COLUMNS
)

DQ_IN_RANGE_SQL = """
SELECT 'latitude' AS "check", count(*) FILTER (WHERE NOT latitude BETWEEN -90 AND 90)::BIGINT AS failed_records FROM flight_events
UNION ALL
SELECT 'longitude', count(*) FILTER (WHERE NOT longitude BETWEEN -180 AND 180)::BIGINT FROM flight_events
"""

DQ_NON_NEGATIVE_SQL = """
SELECT 'velocity' AS "check", count(*) FILTER (WHERE velocity < 0 AND NOT isnan(velocity))::BIGINT AS failed_records
FROM flight_events
"""

_ALL = ", ".join(_RAW_COLUMNS)

DQ_UNIQUE_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT 1 FROM flight_events GROUP BY icao24, event_time HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       (SELECT count(*) FROM (SELECT 1 FROM flight_events GROUP BY {_ALL} HAVING count(*) > 1))::BIGINT AS duplicate_rows
"""

DUPLICATE_KEYS_REPORT_SQL = f"""
SELECT icao24, event_time, count(*)::BIGINT AS copies,
       count(DISTINCT ({_ALL}))::BIGINT AS distinct_payloads,
       (count(*) - count(DISTINCT ({_ALL})))::BIGINT AS exact_repeats
FROM flight_events WHERE icao24 IS NOT NULL
GROUP BY icao24, event_time HAVING count(*) >= 2
"""

COUNTRY_NAME_VARIANTS_SQL = """
SELECT trim(origin_country, ' ') AS country, count(DISTINCT origin_country)::BIGINT AS raw_forms,
       count(*)::BIGINT AS rows
FROM flight_events WHERE origin_country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT origin_country) >= 2
"""

SNAPSHOT_GAPS_SQL = """
SELECT prev AS gap_start, t AS gap_end, (t - prev)::BIGINT AS gap_seconds FROM (
    SELECT t, lag(t) OVER (ORDER BY t) AS prev
    FROM (SELECT DISTINCT event_time AS t FROM flight_events WHERE event_time IS NOT NULL))
WHERE prev IS NOT NULL AND t - prev > 120
"""

AIRCRAFT_COUNTRY_CONFLICTS_SQL = _with("""
SELECT icao24, count(DISTINCT origin_country)::BIGINT AS country_count,
       list_sort(list(DISTINCT origin_country) FILTER (WHERE origin_country IS NOT NULL)) AS countries,
       count(*)::BIGINT AS observations
FROM silver GROUP BY 1 HAVING count(DISTINCT origin_country) >= 2
""")

POSITION_AGE_STATS_SQL = _with("""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*)::BIGINT AS rows_with_fix,
       avg(event_time - time_position) AS avg_age_seconds,
       max(event_time - time_position)::BIGINT AS max_age_seconds
FROM silver WHERE event_time IS NOT NULL AND time_position IS NOT NULL GROUP BY 1
""")

QUERIES: dict[str, str] = {
    "silver_observations": SILVER_OBSERVATIONS_SQL,
    "silver_rejects": SILVER_REJECTS_SQL,
    "silver_quarantine_summary": SILVER_QUARANTINE_SUMMARY_SQL,
    "positions_fact": POSITIONS_FACT_SQL,
    "positions_by_date_export": POSITIONS_BY_DATE_EXPORT_SQL,
    "daily_country_metrics": DAILY_COUNTRY_METRICS_SQL,
    "aircraft_dimension": AIRCRAFT_DIMENSION_SQL,
    "country_hourly_metrics": COUNTRY_HOURLY_METRICS_SQL,
    "positions_with_aircraft": POSITIONS_WITH_AIRCRAFT_SQL,
    "aircraft_callsign_history": AIRCRAFT_CALLSIGN_HISTORY_SQL,
    "aircraft_position_history": AIRCRAFT_POSITION_HISTORY_SQL,
    "daily_takeoffs_landings": DAILY_TAKEOFFS_LANDINGS_SQL,
    "aircraft_daily_activity": AIRCRAFT_DAILY_ACTIVITY_SQL,
    "aircraft_activity_span": AIRCRAFT_ACTIVITY_SPAN_SQL,
    "top_aircraft_by_observations": TOP_AIRCRAFT_BY_OBSERVATIONS_SQL,
    "daily_new_aircraft": DAILY_NEW_AIRCRAFT_SQL,
    "country_daily_rank": COUNTRY_DAILY_RANK_SQL,
    "positions_in_window": POSITIONS_IN_WINDOW_SQL,
    "recent_observations": RECENT_OBSERVATIONS_SQL,
    "recent_positions": RECENT_POSITIONS_SQL,
    "top_daily_metrics": TOP_DAILY_METRICS_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "observations_by_day": OBSERVATIONS_BY_DAY_SQL,
    "observations_by_hour": OBSERVATIONS_BY_HOUR_SQL,
    "top_countries_by_aircraft": TOP_COUNTRIES_BY_AIRCRAFT_SQL,
    "top_countries_by_observations": TOP_COUNTRIES_BY_OBSERVATIONS_SQL,
    "latest_aircraft_positions": LATEST_AIRCRAFT_POSITIONS_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "quality_verdict": QUALITY_VERDICT_SQL,
    "layer_consistency_checks": LAYER_CONSISTENCY_CHECKS_SQL,
    "dq_not_null": DQ_NOT_NULL_SQL,
    "dq_in_range": DQ_IN_RANGE_SQL,
    "dq_non_negative": DQ_NON_NEGATIVE_SQL,
    "dq_unique": DQ_UNIQUE_SQL,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT_SQL,
    "country_name_variants": COUNTRY_NAME_VARIANTS_SQL,
    "snapshot_gaps": SNAPSHOT_GAPS_SQL,
    "aircraft_country_conflicts": AIRCRAFT_COUNTRY_CONFLICTS_SQL,
    "position_age_stats": POSITION_AGE_STATS_SQL,
}


# --- snapshots, topic records and landing lines ------------------------------

_EVENT_TYPES = [
    ("event_time", "BIGINT"), ("icao24", "VARCHAR"), ("callsign", "VARCHAR"),
    ("origin_country", "VARCHAR"), ("time_position", "BIGINT"), ("last_contact", "BIGINT"),
    ("longitude", "DOUBLE"), ("latitude", "DOUBLE"), ("baro_altitude", "DOUBLE"),
    ("on_ground", "BOOLEAN"), ("velocity", "DOUBLE"), ("true_track", "DOUBLE"),
    ("vertical_rate", "DOUBLE"), ("geo_altitude", "DOUBLE"), ("squawk", "VARCHAR"),
]

# JSON value types each field type accepts.
_JSON_TYPES = {
    "BIGINT": "('BIGINT', 'UBIGINT')",
    "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "BOOLEAN": "('BOOLEAN')",
    "VARCHAR": "('VARCHAR')",
}

# Python's str.strip white space: the Unicode separators plus these controls.
_STRIP_CLASS = r"[\t\n\x0B\x0C\r\x1C-\x1F\x{85}\pZ]"


def is_object_sql(text: str) -> str:
    """DuckDB predicate: the text is one JSON object."""
    return _is_object(text)


def decoded_fields_sql(j: str) -> str:
    """DuckDB select list decoding the 15 event fields from a JSON value."""
    return _decoded_fields(j)


def _is_object(text: str) -> str:
    return f"(json_valid({text}) AND json_type({text}) = 'OBJECT')"


def _decoded_field(j: str, name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "VARCHAR":
        value = f"json_extract_string({j}, {path})"
    else:
        value = f"TRY_CAST(json_extract({j}, {path}) AS {kind})"
    return f"CASE WHEN json_type({j}, {path}) IN {_JSON_TYPES[kind]} THEN {value} END AS {name}"


def _decoded_fields(j: str) -> str:
    return ",\n       ".join(_decoded_field(j, n, k) for n, k in _EVENT_TYPES)


def _utf8_text(blob: str) -> str:
    return f"CASE WHEN {blob} IS NOT NULL AND try(decode({blob})) IS NOT NULL THEN decode({blob}) END"


_MESSAGES_JSON = f"""
m AS (SELECT "partition", "offset", "timestamp", {_utf8_text('value')} AS txt FROM messages),
mj AS (SELECT "partition", "offset", "timestamp", txt,
              CASE WHEN {_is_object('txt')} THEN txt::JSON END AS j FROM m)
"""

DECODE_TOPIC_MESSAGES_SQL = f"""WITH {_MESSAGES_JSON}
SELECT "partition", "offset",
       {_decoded_fields('j')}
FROM mj"""

TOPIC_TO_BRONZE_SQL = f"""WITH {_MESSAGES_JSON}
SELECT {_decoded_fields('j')}
FROM mj"""

TOPIC_TO_LANDING_SQL = f"""WITH {_MESSAGES_JSON}
SELECT {_decoded_fields('j')}
FROM mj WHERE j IS NOT NULL"""

TOPIC_BAD_MESSAGES_SQL = f"""WITH {_MESSAGES_JSON}
SELECT m2."partition", m2."offset",
       CASE WHEN msg.value IS NULL THEN 'null_value'
            WHEN m2.txt IS NULL THEN 'not_utf8' ELSE 'not_json' END AS reason,
       CAST(octet_length(msg.value) AS INTEGER) AS raw_length
FROM mj m2 JOIN messages msg ON m2."partition" = msg."partition" AND m2."offset" = msg."offset"
WHERE m2.j IS NULL"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*)::BIGINT AS records, min("offset") AS min_offset,
       max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM messages GROUP BY 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT coalesce(sum(c), 0)::BIGINT AS records,
       count(*) FILTER (WHERE c > 1)::BIGINT AS duplicated_values,
       coalesce(sum(c - 1) FILTER (WHERE c > 1), 0)::BIGINT AS extra_records
FROM (SELECT value, count(*) AS c FROM messages WHERE value IS NOT NULL GROUP BY value)
"""

PUBLISH_LATENCY_STATS_SQL = f"""WITH {_MESSAGES_JSON},
d AS (SELECT "partition", (epoch_us("timestamp") - event_time * 1000000) / 1e6 AS delay
      FROM (SELECT "partition", "timestamp", {_decoded_field('j', 'event_time', 'BIGINT')} FROM mj)
      WHERE event_time IS NOT NULL)
SELECT "partition", count(*)::BIGINT AS records, avg(delay) AS avg_delay_seconds,
       min(delay) AS min_delay_seconds, max(delay) AS max_delay_seconds
FROM d GROUP BY 1"""

LANDING_INVENTORY_SQL = """
SELECT path, max(modified) AS modified, count(*)::BIGINT AS line_count,
       (sum(octet_length(encode(line))) + count(*) - 1)::BIGINT AS size_bytes
FROM landing_lines GROUP BY 1
"""

_FIELD_LIST = "[" + ", ".join(f"'{n}'" for n, _ in _EVENT_TYPES) + "]"

_MISTYPED = " OR ".join(
    f"coalesce(json_type(j, '$.{n}') NOT IN {_JSON_TYPES[k][:-1]}, 'NULL'), false)"
    for n, k in _EVENT_TYPES
)

LANDING_LINE_VALIDATION_SQL = f"""
WITH l AS (SELECT path, CASE WHEN {_is_object('line')} THEN line::JSON END AS j FROM landing_lines),
f AS (SELECT path, j IS NULL AS unparseable,
             j IS NOT NULL AND NOT list_has_all(json_keys(j), {_FIELD_LIST}) AS missing,
             j IS NOT NULL AND len(list_filter(json_keys(j), lambda k: NOT list_contains({_FIELD_LIST}, k))) > 0 AS extra,
             j IS NOT NULL AND ({_MISTYPED}) AS mistyped
      FROM l)
SELECT path, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE NOT (unparseable OR missing OR extra OR mistyped))::BIGINT AS valid_lines,
       count(*) FILTER (WHERE unparseable)::BIGINT AS unparseable_lines,
       count(*) FILTER (WHERE missing)::BIGINT AS missing_fields,
       count(*) FILTER (WHERE extra)::BIGINT AS extra_fields,
       count(*) FILTER (WHERE mistyped)::BIGINT AS mistyped_lines
FROM f GROUP BY 1
"""

REDELIVERY_REPORT_SQL = """
WITH first AS (SELECT line, min(modified) AS first_time FROM landing_lines GROUP BY 1)
SELECT l.path, max(l.modified) AS modified, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE f.first_time < l.modified)::BIGINT AS replayed_lines,
       count(*) FILTER (WHERE f.first_time < l.modified) = count(*) AS whole_file_replay
FROM landing_lines l JOIN first f ON l.line = f.line GROUP BY 1
"""

_LANDING_EVENT_TIME = f"""
le AS (SELECT path, modified,
              {_decoded_field('j', 'event_time', 'BIGINT')}
       FROM (SELECT path, modified, CASE WHEN {_is_object('line')} THEN line::JSON END AS j
             FROM landing_lines))
"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {_LANDING_EVENT_TIME},
files AS (SELECT path, max(modified) AS modified, max(event_time) AS file_max FROM le GROUP BY 1),
marks AS (SELECT f1.path, (SELECT max(f2.file_max) FROM files f2 WHERE f2.modified < f1.modified) AS wm
          FROM files f1)
SELECT le.path, max(le.modified) AS modified, max(marks.wm)::BIGINT AS watermark_time,
       count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE le.event_time < marks.wm)::BIGINT AS late_lines,
       max(marks.wm - le.event_time) FILTER (WHERE le.event_time < marks.wm)::BIGINT AS max_lateness_seconds
FROM le JOIN marks ON le.path = marks.path GROUP BY 1"""

LANDING_LATENCY_STATS_SQL = f"""WITH {_LANDING_EVENT_TIME},
lat AS (SELECT CAST(modified AT TIME ZONE 'UTC' AS DATE) AS landing_date,
               (epoch_us(modified) - event_time * 1000000) / 1e6 AS latency
        FROM le WHERE event_time IS NOT NULL)
SELECT landing_date, count(*)::BIGINT AS lines, avg(latency) AS avg_latency_seconds,
       max(latency) AS max_latency_seconds,
       count(*) FILTER (WHERE latency > 3600)::BIGINT AS late_lines
FROM lat GROUP BY 1"""

_SNAPSHOT_VECTORS = """
vec AS (SELECT time, unnest(states) AS s, generate_subscripts(states, 1) - 1 AS idx
        FROM snapshots)
"""


def _snapshot_field(name: str, kind: str, pos: int) -> str:
    el = f"s[{pos + 1}]"
    if name == "callsign":
        return (f"CASE WHEN {el} IS NULL OR {el} = '' THEN NULL ELSE "
                f"regexp_replace({el}, '^{_STRIP_CLASS}+|{_STRIP_CLASS}+$', '', 'g') END AS callsign")
    if kind == "BOOLEAN":
        return f"CASE {el} WHEN 'true' THEN true WHEN 'false' THEN false END AS {name}"
    if kind in ("BIGINT", "DOUBLE"):
        return f"TRY_CAST({el} AS {kind}) AS {name}"
    return f"{el} AS {name}"


_VECTOR_POSITIONS = {
    "icao24": 0, "callsign": 1, "origin_country": 2, "time_position": 3, "last_contact": 4,
    "longitude": 5, "latitude": 6, "baro_altitude": 7, "on_ground": 8, "velocity": 9,
    "true_track": 10, "vertical_rate": 11, "geo_altitude": 13, "squawk": 14,
}

SNAPSHOT_TO_EVENTS_SQL = f"""WITH {_SNAPSHOT_VECTORS}
SELECT time AS event_time,
       {", ".join(_snapshot_field(n, k, _VECTOR_POSITIONS[n]) for n, k in _EVENT_TYPES if n != "event_time")}
FROM vec WHERE len(s) >= 15"""

SNAPSHOTS_TO_LANDING_SQL = SNAPSHOT_TO_EVENTS_SQL

SNAPSHOT_REJECTS_SQL = f"""WITH {_SNAPSHOT_VECTORS}
SELECT time AS snapshot_time, CAST(idx AS INTEGER) AS vector_index,
       CAST(len(s) AS INTEGER) AS vector_length, s[1] AS icao24
FROM vec WHERE s IS NOT NULL AND len(s) < 15"""

SNAPSHOT_SIZES_SQL = f"""WITH {_SNAPSHOT_VECTORS},
r AS (SELECT time, count(*) AS responses, sum(coalesce(len(states), 0)) AS vectors
      FROM snapshots GROUP BY 1),
a AS (SELECT time, count(DISTINCT s[1]) AS aircraft,
             count(*) FILTER (WHERE s[9] = 'true') AS on_ground FROM vec GROUP BY 1)
SELECT r.time AS snapshot_time, r.responses::BIGINT AS responses, r.vectors::BIGINT AS vectors,
       coalesce(a.aircraft, 0)::BIGINT AS aircraft, coalesce(a.on_ground, 0)::BIGINT AS on_ground
FROM r LEFT JOIN a ON r.time IS NOT DISTINCT FROM a.time"""

STREAM_HOURLY_COUNTS_SQL = _with("""
SELECT date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS observations
FROM silver WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
""")

QUERIES.update({
    "decode_topic_messages": DECODE_TOPIC_MESSAGES_SQL,
    "topic_to_bronze": TOPIC_TO_BRONZE_SQL,
    "continuous_topic_ingest": TOPIC_TO_BRONZE_SQL,
    "topic_to_landing": TOPIC_TO_LANDING_SQL,
    "continuous_topic_landing": TOPIC_TO_LANDING_SQL,
    "topic_bad_messages": TOPIC_BAD_MESSAGES_SQL,
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY_SQL,
    "producer_retry_duplicates": PRODUCER_RETRY_DUPLICATES_SQL,
    "publish_latency_stats": PUBLISH_LATENCY_STATS_SQL,
    "landing_inventory": LANDING_INVENTORY_SQL,
    "landing_line_validation": LANDING_LINE_VALIDATION_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "landing_latency_stats": LANDING_LATENCY_STATS_SQL,
    "snapshot_to_events": SNAPSHOT_TO_EVENTS_SQL,
    "snapshots_to_landing": SNAPSHOTS_TO_LANDING_SQL,
    "snapshot_rejects": SNAPSHOT_REJECTS_SQL,
    "snapshot_sizes": SNAPSHOT_SIZES_SQL,
    "stream_hourly_counts": STREAM_HOURLY_COUNTS_SQL,
})

LANDING_COMPACTION_SQL = "SELECT CAST(modified AT TIME ZONE 'UTC' AS DATE) AS landing_date, translate(line, chr(13) || chr(10), '  ') AS line FROM landing_lines"

HEATMAP_TILES_SQL = f"""WITH {SILVER_CTE},
zooms AS (SELECT unnest(range(0, 9))::INTEGER AS zoom),
tiles AS (
    SELECT zoom, icao24,
           floor(2 ** zoom * (CASE longitude WHEN 180 THEN -180 ELSE longitude END + 180) / 360)::INTEGER AS x,
           floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INTEGER AS y
    FROM positions, zooms WHERE abs(latitude) <= 85.0511)
SELECT zoom, x, y, count(*)::BIGINT AS observations, count(DISTINCT icao24)::BIGINT AS aircraft FROM tiles GROUP BY ALL"""

POSITIONS_AT_INSTANTS_SQL = f"""WITH {SILVER_CTE},
fixes AS (
    SELECT *, lead(struct_pack(t := event_timestamp, lat := latitude, lon := longitude, alt := baro_altitude))
              OVER (PARTITION BY icao24 ORDER BY event_timestamp) AS n
    FROM positions WHERE event_timestamp IS NOT NULL),
found AS (
    SELECT instant, icao24, latitude, longitude, baro_altitude, n, epoch(instant - event_timestamp) / epoch(n.t - event_timestamp) AS share,
           CASE WHEN n.lon - longitude > 180 THEN n.lon - longitude - 360 WHEN n.lon - longitude <= -180 THEN n.lon - longitude + 360
                ELSE n.lon - longitude END AS turn, instant = event_timestamp AS here
    FROM (SELECT *, unnest(generate_series(time_bucket(INTERVAL 10 MINUTES, event_timestamp),
                                           CASE WHEN n.t - event_timestamp <= INTERVAL 1 HOUR THEN n.t ELSE event_timestamp END, INTERVAL 10 MINUTES)) AS instant FROM fixes)
    WHERE instant = event_timestamp OR instant > event_timestamp AND instant < n.t),
placed AS (SELECT *, CASE WHEN here THEN longitude ELSE longitude + share * turn END AS lon FROM found)
SELECT instant, icao24, CASE WHEN here THEN latitude ELSE latitude + share * (n.lat - latitude) END AS latitude,
       CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS longitude,
       CASE WHEN here THEN baro_altitude ELSE baro_altitude + share * (n.alt - baro_altitude) END AS baro_altitude
FROM placed"""

AIRCRAFT_DIMENSION_HISTORY_SQL = f"""WITH {SILVER_CTE},
marked AS (
    SELECT icao24, callsign, origin_country, event_timestamp,
           row_number() OVER track > 1 AND lag(callsign) OVER track IS NOT DISTINCT FROM callsign
               AND lag(origin_country) OVER track IS NOT DISTINCT FROM origin_country AS same
    FROM silver WHERE event_timestamp IS NOT NULL WINDOW track AS (PARTITION BY icao24 ORDER BY event_timestamp))
SELECT icao24, callsign, origin_country, event_timestamp AS valid_from, lead(event_timestamp) OVER (PARTITION BY icao24 ORDER BY event_timestamp) AS valid_to
FROM marked WHERE NOT same"""

LANDING_REPAIR_SQL = f"""WITH {_MESSAGES_JSON},
readable AS (SELECT "partition", "offset", translate(txt, chr(13) || chr(10), '  ') AS line FROM mj WHERE j IS NOT NULL)
SELECT * FROM readable r
WHERE NOT EXISTS (SELECT 1 FROM landed_records l
                  WHERE l."partition" = r."partition" AND l."offset" = r."offset" AND translate(l.line, chr(13) || chr(10), '  ') = r.line)"""

QUERIES.update({
    "landing_repair": LANDING_REPAIR_SQL,
    "landing_compaction": LANDING_COMPACTION_SQL,
    "heatmap_tiles": HEATMAP_TILES_SQL,
    "positions_at_instants": POSITIONS_AT_INSTANTS_SQL,
})
