"""DuckDB SQL equivalents of the noise queries, using a single window partition per time series."""


def runs(
    readings_sql: str, key_cols: str, order_by: str, threshold: str = "1000"
) -> str:
    """Build SQL that adds ``is_above``, ``is_change`` and ``run_no`` to the ``readings_sql`` query."""
    window_spec = f"(PARTITION BY {key_cols} ORDER BY {order_by})"
    return f"""
    SELECT *, (sum(is_change::INT) OVER {window_spec})::BIGINT AS run_no
    FROM (
        SELECT *, is_above IS DISTINCT FROM lag(is_above) OVER {window_spec} AS is_change
        FROM (SELECT *, coalesce(volume > {threshold}, false) AS is_above FROM ({readings_sql}))
    )"""


def run_spans_sql(
    readings_sql: str, key_cols: str, order_by: str, threshold: str = "1000"
) -> str:
    """Build SQL for one row per run, above the threshold or not, using ``read_at`` as the timestamp."""
    return f"""
    SELECT {key_cols}, run_no, is_above, min(read_at) AS started_at, max(read_at) AS ended_at,
        epoch_us(max(read_at)) - epoch_us(min(read_at)) AS duration_us,
        count(*) AS readings, max(volume) AS peak_volume
    FROM ({runs(readings_sql, key_cols, order_by, threshold)})
    GROUP BY {key_cols}, run_no, is_above"""


def breach_stats_sql(
    readings_sql: str, key_cols: str, order_by: str, threshold: str = "1000"
) -> str:
    """Build SQL for one row of breach statistics per time series."""
    return f"""
    SELECT *, coalesce(100 * breach_us / nullif(span_us, 0), 0) AS breach_pct
    FROM (
        SELECT {key_cols}, sum(readings)::BIGINT AS readings, count(*) FILTER (is_above) AS breaches,
            sum(duration_us * is_above::INT)::BIGINT AS breach_us,
            max(duration_us * is_above::INT) AS longest_us,
            epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS span_us
        FROM ({run_spans_sql(readings_sql, key_cols, order_by, threshold)})
        GROUP BY {key_cols}
    )"""


_TIME_ORDER = "read_at, reading_id"
_ALL_READINGS = "SELECT * FROM volume_readings"
_POOLED_READINGS = "SELECT *, 0 AS pool FROM volume_readings"
_READINGS_WITH_DATE = "SELECT *, read_at::DATE AS reading_date FROM volume_readings"
_READINGS_WITH_THRESHOLDS = "SELECT *, unnest([500, 600, 700, 800, 900, 1000, 1020]) AS threshold FROM volume_readings"

READINGS_DATABASE_LOAD = """
SELECT reading_id, device_id, read_at, volume
FROM volume_readings
WHERE read_at BETWEEN TIMESTAMP '2025-04-07' AND TIMESTAMP '2025-04-14'
"""

VOLUME_RANGE_EXPORT = f"""
SELECT *, row_number() OVER (ORDER BY {_TIME_ORDER}) AS place FROM ({READINGS_DATABASE_LOAD})
"""

NOISE_HISTORY_REPORT = f"""
SELECT * EXCLUDE (longest_us) FROM ({breach_stats_sql(READINGS_DATABASE_LOAD, "device_id", _TIME_ORDER)})
"""

DAILY_BREACH_SUMMARY = f"""
SELECT * EXCLUDE (span_us) FROM ({breach_stats_sql(_READINGS_WITH_DATE, "device_id, reading_date", _TIME_ORDER)})
"""

BREACH_SUMMARY_POOLED = f"""
SELECT coalesce(max(COLUMNS(* EXCLUDE (pool, longest_us))), 0)
FROM ({breach_stats_sql(_POOLED_READINGS, "pool", _TIME_ORDER)})
"""

BREACH_THRESHOLD_SWEEP = f"""
SELECT device_id, threshold, breaches, breach_us, breach_pct
FROM ({breach_stats_sql(_READINGS_WITH_THRESHOLDS, "device_id, threshold", _TIME_ORDER, "threshold")})
"""

LABEL_RUNS = f"""
SELECT reading_id, device_id, is_above, is_change, run_no FROM ({runs(_ALL_READINGS, "device_id", _TIME_ORDER)})
"""

BREACH_EPISODES = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY run_no) AS episode_no,
    started_at, ended_at, duration_us, readings, peak_volume
FROM ({run_spans_sql(_ALL_READINGS, "device_id", _TIME_ORDER)})
WHERE is_above
"""

RECORDING_GAPS = f"""
SELECT device_id, lag(read_at) OVER series AS gap_start, read_at AS gap_end,
    epoch_us(read_at) - epoch_us(lag(read_at) OVER series) AS gap_us,
    coalesce(volume > 1000 AND lag(volume) OVER series > 1000, false) AS inside_breach
FROM volume_readings
WINDOW series AS (PARTITION BY device_id ORDER BY {_TIME_ORDER})
QUALIFY gap_us > 60000000
"""

NOISE_WEEK_PROFILE = """
SELECT device_id, isodow(read_at)::INT AS day_of_week, hour(read_at)::INT AS hour_of_day,
    count(*) AS readings, avg(volume) AS mean_volume, median(volume::DOUBLE) AS median_volume,
    100 * avg((volume > 1000)::INT) AS above_pct, 100 * avg((volume >= 1023)::INT) AS ceiling_pct
FROM volume_readings
WHERE volume IS NOT NULL
GROUP BY ALL
"""

VOLUME_CHART_SERIES = f"""
SELECT device_id, date_trunc('minute', read_at) AS minute_start, count(*) AS readings,
    first(volume ORDER BY {_TIME_ORDER}) AS first_volume,
    last(volume ORDER BY {_TIME_ORDER}) AS last_volume,
    min(volume) AS min_volume, max(volume) AS max_volume, avg(volume) AS mean_volume
FROM volume_readings
WHERE volume IS NOT NULL
GROUP BY ALL
"""

VOLUME_REPLAY_CLEANUP = f"""
WITH stepped AS (
    SELECT *, row_number() OVER series AS place,
        epoch_us(read_at) - epoch_us(lag(read_at) OVER series) <= 10000 AS goes_on
    FROM volume_readings
    WINDOW series AS (PARTITION BY device_id ORDER BY {_TIME_ORDER})
), numbered AS (
    SELECT *, max(if(goes_on, 0, place)) OVER (PARTITION BY device_id ORDER BY place) AS start
    FROM stepped
), bursts AS (
    FROM numbered QUALIFY count(*) OVER (PARTITION BY device_id, start) >= 20
), stretches AS (
    SELECT b.device_id, b.start, o.place - (b.place - b.start) AS source,
        coalesce(min(b.place - b.start) FILTER (b.volume <> o.volume), count(*)) AS matched
    FROM bursts b JOIN numbered o ON o.device_id = b.device_id AND o.place < b.start
    WHERE o.place > b.place - b.start
    GROUP BY ALL
), best AS (
    FROM stretches WHERE matched >= 20
    QUALIFY row_number() OVER (PARTITION BY device_id, start ORDER BY matched DESC, source) = 1
), traced AS (
    SELECT n.*, if(place - start < matched, source + place - start, NULL) AS origin
    FROM numbered n LEFT JOIN best USING (device_id, start)
)
SELECT t.reading_id, t.device_id, t.read_at, t.volume, o.reading_id AS replay_of
FROM traced t LEFT JOIN numbered o ON o.device_id = t.device_id AND o.place = t.origin
"""
