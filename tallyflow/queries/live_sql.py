"""DuckDB SQL equivalents of the live views' final state, written as batch queries over full tables."""

from tallyflow.queries.ingest_sql import (
    LONG_EVENTS,
    SENSOR_STORE,
    PARSED_VOLUMES,
    WIDE_EVENTS,
)
from tallyflow.queries.noise_sql import breach_stats_sql, run_spans_sql
from tallyflow.queries.traffic_sql import (
    CHARTED_FILTER,
    SENSOR_CORRELATION,
    STATS_AGGREGATES,
    HAS_VALUE_FILTER,
)

_ARRIVAL_ORDER = "logged_at, kafka_partition, kafka_offset"


def _buffers(messages_sql: str, partition_by: str, buffer_size: int) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {_ARRIVAL_ORDER})::INT AS place
    FROM (
        SELECT * FROM ({messages_sql})
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY ({_ARRIVAL_ORDER}) DESC) <= {buffer_size}
    )"""


_LIVE_VOLUMES = f"""
    SELECT *, logged_at AS read_at, strict_volume AS volume
    FROM ({PARSED_VOLUMES}) WHERE strict_volume IS NOT NULL"""
_VOLUME_BUFFERS = _buffers(_LIVE_VOLUMES, "device_id", 500)

LIVE_VOLUME_TAIL = f"""
SELECT device_id, place, kafka_partition, kafka_offset, logged_at, volume FROM ({_VOLUME_BUFFERS})
"""

NOISE_LIVE_MONITOR = f"""
SELECT * EXCLUDE (longest_us, span_us)
FROM ({breach_stats_sql(_VOLUME_BUFFERS, "device_id", _ARRIVAL_ORDER)})
"""

LIVE_BREACH_EPISODES = f"""
SELECT device_id, count(*) FILTER (is_above) OVER series AS episode_no, started_at, ended_at,
    readings, peak_volume, lead(run_no) OVER series IS NULL AS is_open
FROM ({run_spans_sql(_LIVE_VOLUMES, "device_id", _ARRIVAL_ORDER)})
WINDOW series AS (PARTITION BY device_id ORDER BY run_no)
QUALIFY is_above
"""

LIVE_SENSOR_BUFFERS = f"""
SELECT device_id, sensor_type, place, kafka_partition, kafka_offset, value
FROM ({_buffers(LONG_EVENTS, "device_id, sensor_type", 60)})
"""

LIVE_CURRENT_VALUES = f"""
SELECT device_id, sensor_type, value, logged_at
FROM ({_buffers(LONG_EVENTS, "device_id, sensor_type", 1)})
"""

LIVE_MESSAGE_COUNTS = f"""
SELECT device_id, sensor_type, count(*) AS message_count, min(logged_at) AS first_logged_at
FROM ({LONG_EVENTS})
GROUP BY ALL
"""

TRAFFIC_LIVE_SUMMARY = f"""
SELECT device_id,
    coalesce(arg_max(value, place) FILTER (sensor_type = 'SOUND'), 0) AS sound_current,
    coalesce(arg_max(value, place) FILTER (sensor_type = 'DISTANCE'), 0) AS distance_current,
    coalesce(avg(value) FILTER (sensor_type = 'SOUND'), 0) AS sound_mean,
    coalesce(avg(value) FILTER (sensor_type = 'DISTANCE'), 0) AS distance_mean,
    message_count
FROM ({LIVE_SENSOR_BUFFERS})
JOIN (
    SELECT device_id, count(*) AS message_count FROM ({LONG_EVENTS}) GROUP BY ALL
) USING (device_id)
GROUP BY device_id, message_count
"""

TRAFFIC_LIVE_WIDE = f"""
SELECT device_id, row_number() OVER so_far AS message_no, live_ts AS event_ts,
    coalesce(last_value(sound_level IGNORE NULLS) OVER so_far, 0) AS sound_level,
    coalesce(last_value(distance IGNORE NULLS) OVER so_far, 0) AS distance
FROM ({WIDE_EVENTS})
WHERE live_ts IS NOT NULL
WINDOW so_far AS (PARTITION BY device_id ORDER BY {_ARRIVAL_ORDER})
QUALIFY message_no > count(*) OVER (PARTITION BY device_id) - 60
"""


def _consumer_progress_sql(consumer: str, accepted_sql: str) -> str:
    return f"""
    SELECT '{consumer}' AS consumer, kafka_partition, count(value) AS accepted,
        count(*) - count(value) AS rejected, coalesce(sum(value), 0) AS value_sum,
        max(kafka_offset) AS last_offset
    FROM sensor_messages LEFT JOIN ({accepted_sql}) USING (kafka_partition, kafka_offset)
    GROUP BY kafka_partition"""


TRAFFIC_FAN_OUT = f"{_consumer_progress_sql('store', SENSOR_STORE)} UNION ALL {_consumer_progress_sql('live', LONG_EVENTS)}"

LIVE_MINUTE_LEVELS = f"""
SELECT device_id, sensor_type, date_trunc('minute', event_ts) AS minute_start, count(*) AS readings,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM sensor_readings
WHERE {HAS_VALUE_FILTER}
GROUP BY ALL
"""

LIVE_SENSOR_CORRELATION = f"""
SELECT * FROM ({SENSOR_CORRELATION}) WHERE device_id IS NOT NULL AND pairs > 0
"""

TRAFFIC_REPORT_REFRESH = f"""
SELECT device_id, sensor_type, as_of, {STATS_AGGREGATES}
FROM (SELECT *, max(received_at) OVER () AS as_of FROM sensor_readings)
WHERE {CHARTED_FILTER} AND event_ts >= as_of - INTERVAL 24 HOURS
GROUP BY ALL
"""
