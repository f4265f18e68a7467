"""DuckDB SQL equivalents of the traffic queries, run directly on raw and paired readings."""

STATS_AGGREGATES = """count(*) AS readings, avg(value) AS mean_value, median(value) AS median_value,
    stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value"""
AUDIBLE_FILTER = "sensor_type = 'SOUND' AND value >= 50"
CHARTED_FILTER = f"({AUDIBLE_FILTER} OR sensor_type = 'DISTANCE')"
HAS_VALUE_FILTER = "sensor_type IN ('SOUND', 'DISTANCE') AND value IS NOT NULL"

_ARRIVAL_ORDER = "received_at, kafka_partition, kafka_offset"

SENSOR_STATS = f"""
SELECT device_id, sensor_type, {STATS_AGGREGATES}
FROM sensor_readings
WHERE {CHARTED_FILTER}
GROUP BY GROUPING SETS ((device_id, sensor_type), (sensor_type))
"""

VALUE_HISTOGRAM = f"""
SELECT device_id, sensor_type, bin_no, low + (bin_no - 1) * (high - low) / 30 AS bin_low,
    low + bin_no * (high - low) / 30 AS bin_high, count(*) AS readings
FROM (
    SELECT *,
        if(high = low, 1, least(30, 1 + floor(30 * (value - low) / (high - low))))::INT AS bin_no
    FROM (
        SELECT *, min(value) OVER sensor AS low, max(value) OVER sensor AS high
        FROM sensor_readings
        WHERE {CHARTED_FILTER} AND value IS NOT NULL
        WINDOW sensor AS (PARTITION BY device_id, sensor_type)
    )
)
GROUP BY ALL
"""

LOOKBACK_PRESET_STATS = f"""
SELECT hours_back, sensor_type, {STATS_AGGREGATES}
FROM (SELECT *, unnest([1, 6, 12, 24, 48]) AS hours_back FROM sensor_readings)
WHERE {CHARTED_FILTER} AND event_ts >= TIMESTAMP '2025-04-15' - to_hours(hours_back)
GROUP BY ALL
"""

NOISE_FLOOR_SWEEP = f"""
SELECT device_id, threshold, {STATS_AGGREGATES}
FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold FROM sensor_readings)
WHERE sensor_type = 'SOUND' AND (threshold = 0 OR value >= threshold)
GROUP BY ALL
"""

INTENSITY_SHARES = f"""
SELECT device_id, count(*) AS readings,
    100 * count(*) FILTER (value < 70) / count(*) AS low_pct,
    100 * count(*) FILTER (value >= 70 AND value < 85) / count(*) AS medium_pct,
    100 * count(*) FILTER (value >= 85) / count(*) AS high_pct
FROM sensor_readings
WHERE {AUDIBLE_FILTER}
GROUP BY device_id
"""

PROXIMITY_SHARES = """
SELECT device_id, count(*) AS readings,
    100 * count(*) FILTER (value <= 10) / count(*) AS very_close_pct,
    100 * count(*) FILTER (value > 10 AND value <= 30) / count(*) AS close_pct,
    100 * count(*) FILTER (value > 30) / count(*) AS far_pct
FROM sensor_readings
WHERE sensor_type = 'DISTANCE'
GROUP BY device_id
"""

HOURLY_PROFILE = f"""
SELECT device_id, hour(event_ts)::INT AS hour_of_day, count(*) AS readings, avg(value) AS mean_sound
FROM sensor_readings
WHERE {AUDIBLE_FILTER}
GROUP BY ALL
"""

PEAK_AND_QUIET_HOUR = f"""
SELECT device_id,
    first(hour_of_day ORDER BY mean DESC, hour_of_day) AS peak_hour, max(mean) AS peak_mean,
    first(hour_of_day ORDER BY mean, hour_of_day) AS quiet_hour, min(mean) AS quiet_mean
FROM (
    SELECT device_id, hour(event_ts)::INT AS hour_of_day, avg(value) AS mean
    FROM sensor_readings
    WHERE {AUDIBLE_FILTER}
    GROUP BY GROUPING SETS ((device_id, hour_of_day), (hour_of_day))
)
GROUP BY device_id
"""

ALIGN_SENSORS = """
SELECT sounds.device_id, date_trunc('second', sounds.event_ts) AS second_start,
    sounds.value AS sound, distances.value AS distance
FROM sensor_readings AS sounds
JOIN sensor_readings AS distances
    ON distances.device_id = sounds.device_id
    AND date_trunc('second', distances.event_ts) = date_trunc('second', sounds.event_ts)
WHERE sounds.sensor_type = 'SOUND' AND distances.sensor_type = 'DISTANCE'
"""

ALIGN_SENSORS_NEAREST = """
SELECT sounds.device_id, sounds.kafka_partition, sounds.kafka_offset, sounds.event_ts,
    sounds.value AS sound, distances.value AS distance, distances.event_ts AS distance_ts
FROM (
    SELECT *, row_number() OVER () AS sound_no
    FROM sensor_readings WHERE sensor_type = 'SOUND' AND value IS NOT NULL
) AS sounds
LEFT JOIN (
    SELECT *, date_trunc('second', event_ts) + to_seconds(unnest([-1, 0, 1])) AS reaches
    FROM sensor_readings WHERE sensor_type = 'DISTANCE' AND value IS NOT NULL
) AS distances
    ON distances.device_id = sounds.device_id AND reaches = date_trunc('second', sounds.event_ts)
    AND abs(epoch_us(distances.event_ts) - epoch_us(sounds.event_ts)) <= 1000000
QUALIFY row_number() OVER (
    PARTITION BY sound_no
    ORDER BY abs(epoch_us(distances.event_ts) - epoch_us(sounds.event_ts)), distances.event_ts,
        distances.kafka_partition, distances.kafka_offset, distances.received_at
) = 1
"""

SENSOR_CORRELATION = f"""
SELECT device_id, count(second_start) AS pairs,
    CASE
        WHEN count(second_start) <= 10 THEN NULL
        WHEN isfinite(corr(sound, distance)) THEN corr(sound, distance)
        ELSE 0
    END AS correlation
FROM (SELECT DISTINCT device_id FROM sensor_readings) LEFT JOIN ({ALIGN_SENSORS}) USING (device_id)
GROUP BY ROLLUP (device_id)
"""

_RECENT_SUMMARY = f"""
SELECT * FROM (
    WITH sensor_readings AS (SELECT * FROM recent),
    figures AS ({SENSOR_STATS}),
    sounds AS (SELECT * FROM figures WHERE sensor_type = 'SOUND'),
    distances AS (SELECT * FROM figures WHERE sensor_type = 'DISTANCE')
    SELECT device_id,
        coalesce(sounds.readings, 0) AS sound_count, sounds.mean_value AS sound_mean,
        sounds.median_value AS sound_median, sounds.stddev_value AS sound_stddev,
        sounds.min_value AS sound_min, sounds.max_value AS sound_max,
        coalesce(distances.readings, 0) AS distance_count, distances.mean_value AS distance_mean,
        distances.median_value AS distance_median, distances.stddev_value AS distance_stddev,
        distances.min_value AS distance_min, distances.max_value AS distance_max,
        low_pct, medium_pct, high_pct, very_close_pct, close_pct, far_pct,
        peak_hour, quiet_hour, correlation
    FROM ({SENSOR_CORRELATION})
    LEFT JOIN sounds USING (device_id)
    LEFT JOIN distances USING (device_id)
    LEFT JOIN ({INTENSITY_SHARES}) USING (device_id)
    LEFT JOIN ({PROXIMITY_SHARES}) USING (device_id)
    LEFT JOIN ({PEAK_AND_QUIET_HOUR}) USING (device_id)
)
WHERE device_id IS NOT NULL
"""

_LAST_DAY_READINGS = (
    "SELECT * FROM sensor_readings WHERE event_ts >= TIMESTAMP '2025-04-14'"
)

TRAFFIC_HISTORY_REPORT = f"WITH recent AS ({_LAST_DAY_READINGS}) {_RECENT_SUMMARY}"

FLEET_TRAFFIC_REPORT = f"""
WITH recent AS (
    SELECT * REPLACE ('fleet' AS device_id) FROM ({_LAST_DAY_READINGS})
    UNION ALL BY NAME
    SELECT 'fleet' AS device_id
)
SELECT * EXCLUDE (device_id) FROM ({_RECENT_SUMMARY})
"""

SENSOR_SERIES = f"""
SELECT device_id, sensor_type,
    row_number() OVER (
        PARTITION BY device_id, sensor_type
        ORDER BY event_ts, kafka_partition, kafka_offset, received_at
    ) AS point_no,
    event_ts, value
FROM sensor_readings
WHERE {CHARTED_FILTER}
"""

NEWEST_READINGS = """
SELECT
    row_number() OVER (
        ORDER BY event_ts DESC, kafka_partition DESC, kafka_offset DESC, received_at DESC
    ) AS place,
    device_id, sensor_type, event_ts, value
FROM sensor_readings
QUALIFY place <= 50000
"""

FORWARD_FILL = f"""
SELECT device_id, row_no, event_ts,
    coalesce(last_value(sound IGNORE NULLS) OVER so_far, 0) AS sound_level,
    coalesce(last_value(centimetres IGNORE NULLS) OVER so_far, 0) AS distance
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY {_ARRIVAL_ORDER}) AS row_no,
        CASE WHEN upper(sensor_type) = 'SOUND' THEN value END AS sound,
        CASE WHEN upper(sensor_type) = 'DISTANCE' THEN value END AS centimetres
    FROM sensor_readings
    WHERE value IS NOT NULL
)
WINDOW so_far AS (PARTITION BY device_id ORDER BY row_no)
"""

LAST_N_PER_SENSOR = f"""
SELECT device_id, sensor_type,
    row_number() OVER (
        PARTITION BY device_id, sensor_type
        ORDER BY received_at DESC, kafka_partition DESC, kafka_offset DESC
    )::INT AS place,
    event_ts, value
FROM sensor_readings
WHERE {HAS_VALUE_FILTER}
QUALIFY place <= 60
"""

RECENT_SENSOR_MEANS = f"""
SELECT device_id, sensor_type, count(*) AS readings, avg(value) AS recent_mean
FROM ({LAST_N_PER_SENSOR})
GROUP BY ALL
"""

ROLLING_MEAN = f"""
SELECT device_id, sensor_type, row_no, event_ts, value,
    avg(value) OVER (PARTITION BY device_id, sensor_type ORDER BY row_no ROWS 59 PRECEDING)
        AS recent_mean
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY device_id, sensor_type ORDER BY {_ARRIVAL_ORDER}) AS row_no
    FROM sensor_readings
    WHERE {HAS_VALUE_FILTER}
)
"""

LATEST_VALUES = f"""
WITH latest AS (SELECT * FROM ({LAST_N_PER_SENSOR}) WHERE place = 1)
SELECT device_id, coalesce(sounds.value, 0) AS sound_level, sounds.event_ts AS sound_ts,
    coalesce(distances.value, 0) AS distance, distances.event_ts AS distance_ts
FROM (SELECT DISTINCT device_id FROM sensor_readings)
LEFT JOIN (SELECT * FROM latest WHERE sensor_type = 'SOUND') AS sounds USING (device_id)
LEFT JOIN (SELECT * FROM latest WHERE sensor_type = 'DISTANCE') AS distances USING (device_id)
"""

DAILY_READING_COUNTS = """
SELECT device_id, sensor_type, received_at::DATE AS received_date, count(*) AS readings,
    count(*) - count(value) AS null_values,
    count(*) FILTER (received_at > event_ts + INTERVAL 60 SECONDS) AS late_rows,
    count(*) FILTER (event_ts > received_at) AS future_rows,
    max(epoch_us(received_at) - epoch_us(event_ts)) AS max_delay_us
FROM sensor_readings
GROUP BY ALL
"""

SENSOR_STORE_COMPACT = """
SELECT topic, kafka_partition, kafka_offset, device_id, sensor_type, value, event_ts, received_at,
    count(*) OVER (PARTITION BY topic, kafka_partition, kafka_offset) AS copies
FROM sensor_readings
QUALIFY row_number() OVER (
    PARTITION BY topic, kafka_partition, kafka_offset ORDER BY received_at
) = 1
"""
