"""DuckDB SQL equivalents of the ingest queries, written as single passes over the input tables."""

from tallyflow.queries.deliveries_sql import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyflow.queries.noise_sql import breach_stats_sql
from tallyflow.queries.text_sql import trim_sql


def _integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_PATTERN}) THEN TRY_CAST({expr} AS INT) END"


def _parse_decimal(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN TRY_CAST({expr} AS DOUBLE) END"


def _with_parsed_volumes(table: str, binary_col: str) -> str:
    return f"""
    SELECT *, {_integer("text")} AS strict_volume,
        TRY_CAST(trunc({_parse_decimal("text")}) AS INT) AS stored_volume
    FROM (SELECT *, {trim_sql(f"TRY(decode({binary_col}))")} AS text FROM {table})"""


def _json_string_field(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _json_number_field(key: str) -> str:
    return _parse_decimal(f"(doc ->> '$.{key}')")


def _has_json_key(key: str) -> str:
    return f"list_contains(json_keys(doc), '{key}')"


PARSED_VOLUMES = _with_parsed_volumes("volume_messages", "payload")
_NOISE_LINES = f"SELECT * FROM ({_with_parsed_volumes('serial_lines', 'raw_line')}) WHERE board = 'noise'"


def _parse_events_sql(fraction_quantifier: str) -> str:
    timestamp_pattern = (
        r"'^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d"
        rf"(?:\.\d{fraction_quantifier})?)"
        r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$'"
    )
    return f"""
    WITH documents AS MATERIALIZED (
        SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS doc
        FROM (SELECT *, TRY(decode(payload)) AS text FROM sensor_messages)
    ),
    members AS (
        SELECT *, {_json_string_field("type")} AS type, {_json_number_field("value")} AS value,
            regexp_extract(
                replace({_json_string_field("ts")}, '+00:00+00:00', '+00:00'), {timestamp_pattern},
                ['clock', 'sign', 'hours', 'minutes']
            ) AS ts
        FROM documents
    ),
    times AS (
        SELECT *, TRY_CAST(left(ts.clock, 26) AS TIMESTAMP) AS wall_clock,
            60 * TRY_CAST(ts.sign || ts.hours AS INT) + TRY_CAST(ts.sign || ts.minutes AS INT)
                AS offset_minutes
        FROM members
    )
    SELECT *, date_trunc('second', coalesce(wall_clock, logged_at)) AS stored_ts,
        CASE
            WHEN {_has_json_key("ts")} THEN wall_clock - to_minutes(coalesce(offset_minutes, 0))
            ELSE logged_at
        END AS live_ts
    FROM times"""


_EVENTS = _parse_events_sql("+")
_MICROSECOND_EVENTS = _parse_events_sql("{1,6}")

CALIBRATE_DISTANCE = """
SELECT sample_id, device_id, sampled_at, distance_cm, distance_cm IS NOT NULL AS is_valid
FROM (
    SELECT *, trunc(echo_us::DOUBLE * 0.034::DOUBLE / 2) AS centimetres,
        CASE WHEN centimetres BETWEEN 1 AND 4000 THEN centimetres::INT END AS distance_cm
    FROM board_samples
)
"""

SAMPLES_TO_LINES = f"""
SELECT sample_id, 1 AS line_no, device_id, sampled_at,
    'DISTANCE,' || coalesce(distance_cm::VARCHAR, 'ERROR') AS line
FROM ({CALIBRATE_DISTANCE})
UNION ALL
SELECT sample_id, 2, device_id, sampled_at, 'SOUND,' || sound
FROM board_samples WHERE sound IS NOT NULL
"""

VOLUME_PUBLISH = f"""
SELECT line_id, device_id, captured_at, 'volumes' AS topic, text AS payload
FROM ({_NOISE_LINES})
WHERE text <> ''
"""

SENSOR_PUBLISH = f"""
WITH halves AS (
    SELECT *, regexp_extract(
        {trim_sql("decode(raw_line, 'ignore')")}, '(?s)^([^,]*),(.*)$', ['kind', 'rest']
    ) AS line
    FROM serial_lines
    WHERE board = 'traffic'
)
SELECT line_id, device_id, line.kind AS sensor_type, {_integer(trim_sql("line.rest"))} AS value,
    strftime(captured_at, '%Y-%m-%dT%H:%M:%S.%f') AS ts
FROM halves
WHERE value IS NOT NULL
"""

VOLUME_STORE = f"""
SELECT kafka_partition, kafka_offset, device_id, logged_at AS read_at, stored_volume AS volume
FROM ({PARSED_VOLUMES})
WHERE stored_volume IS NOT NULL
"""

VOLUME_PAYLOAD_AUDIT = f"""
SELECT device_id, count(*) AS messages, count(strict_volume) AS strict_count,
    count(stored_volume) - count(strict_volume) AS lenient_count,
    count(*) - count(stored_volume) AS rejected_count,
    count(*) FILTER (strict_volume IS NULL AND stored_volume > 1000) AS lenient_above
FROM ({PARSED_VOLUMES})
GROUP BY device_id
"""


def _stored(events_sql: str) -> str:
    return f"""
    SELECT topic, kafka_partition, kafka_offset, device_id, type AS sensor_type, value,
        stored_ts AS event_ts, date_trunc('second', logged_at) AS received_at
    FROM ({events_sql})
    WHERE type IS NOT NULL AND value IS NOT NULL"""


SENSOR_STORE = _stored(_EVENTS)

SENSOR_REJECTS = f"""
SELECT kafka_partition, kafka_offset, device_id, logged_at,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'not_object'
        WHEN type IS NULL THEN 'no_type'
        WHEN (doc ->> '$.value') IS NULL THEN 'no_value'
        ELSE 'bad_value'
    END AS reason,
    coalesce(octet_length(payload), 0) AS payload_bytes
FROM ({_EVENTS})
WHERE type IS NULL OR value IS NULL
"""

MESSAGE_EVENT_TIMES = f"""
SELECT kafka_partition, kafka_offset, device_id,
    CASE
        WHEN NOT {_has_json_key("ts")} THEN 'missing'
        WHEN wall_clock IS NULL THEN 'bad'
        WHEN offset_minutes IS NULL THEN 'local'
        ELSE 'offset'
    END AS ts_form,
    stored_ts, live_ts
FROM ({_MICROSECOND_EVENTS})
WHERE doc IS NOT NULL
"""

LONG_EVENTS = f"""
    SELECT kafka_partition, kafka_offset, device_id, logged_at,
        coalesce(nullif(doc ->> '$.type', ''), doc ->> '$.sensor') AS sensor_type, value,
        CASE
            WHEN {_has_json_key("ts")} THEN {_json_string_field("ts")}
            ELSE strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%f')
        END AS ts_text
    FROM ({_EVENTS})
    WHERE sensor_type IN ('SOUND', 'DISTANCE') AND value IS NOT NULL"""

NORMALIZE_LONG = f"SELECT * EXCLUDE (logged_at) FROM ({LONG_EVENTS})"


def _channel_update_sql(sensor_type: str, key: str) -> str:
    """Build SQL for a channel's new value: null if not updated, NaN if the selected JSON field is not numeric."""
    return f"""CASE
            WHEN upper(type) = '{sensor_type}' THEN coalesce(value, 0)
            WHEN upper(type) IN ('SOUND', 'DISTANCE') THEN NULL
            WHEN {_has_json_key(key)} THEN coalesce({_json_number_field(key)}, 'NaN')
            WHEN {_has_json_key(sensor_type)} THEN coalesce({_json_number_field(sensor_type)}, 'NaN')
        END"""


WIDE_EVENTS = f"""
    SELECT kafka_partition, kafka_offset, device_id, logged_at, live_ts,
        {_channel_update_sql("SOUND", "sound_level")} AS sound_level,
        {_channel_update_sql("DISTANCE", "distance")} AS distance
    FROM ({_EVENTS})
    WHERE {_has_json_key("type")} = (type IS NOT NULL) AND {_has_json_key("value")} = (value IS NOT NULL)
        AND isnan(sound_level) IS NOT TRUE AND isnan(distance) IS NOT TRUE"""

NORMALIZE_WIDE = f"SELECT * EXCLUDE (logged_at, live_ts) FROM ({WIDE_EVENTS})"

SENSOR_STORE_CATCH_UP = f"""
SELECT *, true AS added
FROM ({_stored(_MICROSECOND_EVENTS)})
ANTI JOIN sensor_readings USING (topic, kafka_partition, kafka_offset)
UNION ALL BY NAME
SELECT *, false AS added FROM sensor_readings
"""

STORE_RECONCILIATION = """
WITH stored AS (
    SELECT topic, kafka_partition, count(*) AS stored_rows,
        count(*) - count(DISTINCT kafka_offset) AS repeated_rows,
        max(kafka_offset) AS last_stored_offset
    FROM sensor_readings GROUP BY ALL
),
known AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset, true AS is_stored FROM sensor_readings
),
topic_counts AS (
    SELECT topic, kafka_partition, count(*) AS retained, count(is_stored) AS matched,
        count(*) FILTER (is_stored IS NULL AND kafka_offset < last_stored_offset) AS skipped,
        count(*) FILTER (last_stored_offset IS NULL OR kafka_offset > last_stored_offset) AS waiting
    FROM sensor_messages
    LEFT JOIN known USING (topic, kafka_partition, kafka_offset)
    LEFT JOIN stored USING (topic, kafka_partition)
    GROUP BY ALL
)
SELECT topic, kafka_partition, coalesce(stored_rows, 0) AS stored_rows,
    coalesce(repeated_rows, 0) AS repeated_rows, last_stored_offset,
    coalesce(retained, 0) AS retained, coalesce(matched, 0) AS matched,
    coalesce(skipped, 0) AS skipped, coalesce(waiting, 0) AS waiting
FROM stored FULL JOIN topic_counts USING (topic, kafka_partition)
"""

_STORED_LINES = f"""
    SELECT device_id, line_id, captured_at AS read_at, stored_volume AS volume
    FROM ({_NOISE_LINES}) WHERE stored_volume IS NOT NULL"""

NOISE_END_TO_END = f"""
SELECT * EXCLUDE (longest_us, span_us)
FROM ({breach_stats_sql(_STORED_LINES, "device_id", "read_at, line_id")})
"""

TRAFFIC_END_TO_END = f"""
SELECT device_id, sensor_type, date_trunc('hour', sampled_at) AS hour_start,
    count(*) AS stored_rows, count(value) AS readings, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT device_id, sampled_at, 'DISTANCE' AS sensor_type, distance_cm::DOUBLE AS value
    FROM ({CALIBRATE_DISTANCE}) WHERE is_valid
    UNION ALL
    SELECT device_id, sampled_at, 'SOUND', CASE WHEN sound >= 50 THEN sound END
    FROM board_samples WHERE sound IS NOT NULL
)
GROUP BY ALL
"""
