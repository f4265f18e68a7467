"""Consumer-side rules for validating topic messages and parsing them into typed columns.

The consumers differ on purpose: a store is lenient, while a live view accepts only what it can
display. Each ``validate_`` function keeps every message and adds typed columns and a rejection
``reason``, which is null if the consumer accepts the message. All transforms support both batch
and streaming DataFrames.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    upper,
    when,
)

from tallyflow.functions.arrays import with_pushdown_barrier
from tallyflow.functions.json_members import (
    as_string,
    as_text,
    is_object,
    member,
    parse_document,
)
from tallyflow.functions.numbers import parse_decimal, parse_finite, parse_int
from tallyflow.functions.text import strip, try_decode_utf8
from tallyflow.functions.times import (
    parse_iso_offset,
    format_iso,
    parse_iso_local,
    truncate_to_second,
)
from tallyflow.sensors import BREACH_THRESHOLD, CHANNELS, DISTANCE, SOUND

# Columns that sort messages into arrival order.
ARRIVAL_COLUMNS = ("logged_at", "kafka_partition", "kafka_offset")

# The JSON fields that set each channel in a wide-format message, in order of precedence.
_WIDE_KEYS = {"sound_level": ("sound_level", SOUND), "distance": ("distance", DISTANCE)}


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``reason`` column."""
    return validated_df.filter(isnull("reason")).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return validated_df.filter(isnotnull("reason"))


def _with_decoded_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", try_decode_utf8(col("payload")))


def _unreadable_reason(default_reason: str) -> Column:
    return (
        when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(isnull("_text"), "bad_encoding")
        .otherwise(default_reason)
    )


def _finalise_validation(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Add the ``reason`` column and drop the underscore-prefixed temporary columns."""
    output_cols = (
        name
        for name in parsed_df.columns
        if not name.startswith("_") and name != "reason"
    )
    return parsed_df.withColumn("reason", reason).select(
        *output_cols, with_pushdown_barrier(reason=col("reason"))
    )


def _with_volumes(messages: DataFrame) -> DataFrame:
    number_text = col("_number")
    return (
        _with_decoded_text(messages)
        .withColumn("_number", strip(col("_text")))
        .withColumn("_integer", parse_int(number_text))
        .withColumn(
            "_truncated",
            coalesce("_integer", parse_decimal(number_text).try_cast("int")),
        )
    )


def _validate_volumes(messages: DataFrame, volume_col: str) -> DataFrame:
    parsed_df = _with_volumes(messages).withColumn("volume", col(volume_col))
    return _finalise_validation(
        parsed_df, when(isnull("volume"), _unreadable_reason("bad_value"))
    )


def validate_stored_volumes(messages: DataFrame) -> DataFrame:
    """Validate for the noise store: accept any decimal number, truncated to a 32-bit ``volume``."""
    return _validate_volumes(messages, "_truncated")


def validate_live_volumes(messages: DataFrame) -> DataFrame:
    """Validate for the live noise view: accept only a 32-bit integer as ``volume``."""
    return _validate_volumes(messages, "_integer")


def audit_volumes(messages: DataFrame, threshold: int = BREACH_THRESHOLD) -> DataFrame:
    """Count payloads per device accepted by both noise consumers, only the store, or neither.

    ``lenient_above`` counts readings above ``threshold`` that the live view rejects.
    """
    live_volume = col("_integer")
    stored_volume = col("_truncated")
    return (
        _with_volumes(messages)
        .groupBy("device_id")
        .agg(
            count("*").alias("messages"),
            count(live_volume).alias("strict_count"),
            count_if(live_volume.isNull() & stored_volume.isNotNull()).alias(
                "lenient_count"
            ),
            count_if(stored_volume.isNull()).alias("rejected_count"),
            count_if(live_volume.isNull() & (stored_volume > threshold)).alias(
                "lenient_above"
            ),
        )
    )


def _parse_json_payload(messages: DataFrame, *keys: str) -> DataFrame:
    """Parse each payload once, so that :func:`_payload_field` can read any of ``keys``."""
    return _with_decoded_text(messages).withColumn(
        "_document", parse_document(col("_text"), keys)
    )


def _payload_field(key: str) -> Column:
    return member(col("_document"), key)


def _non_object_reason() -> Column:
    """Start the ``when`` chain of rejection reasons shared by all JSON validators."""
    return when(~is_object(col("_document")), _unreadable_reason("not_object"))


def _with_event_times(
    events: DataFrame, zone: str = "UTC", long_fractions: bool = True
) -> DataFrame:
    """Parse ``ts`` using both the store's and the live view's rules.

    The store keeps the sender's wall-clock time in whole seconds and falls back to the arrival
    time. The live view converts a timestamp with an offset to the local ``zone``, falls back only
    if ``ts`` is missing, and gets null if it is invalid.
    """
    ts_text = col("_ts")
    sender_ts = col("_written")
    offset = col("_offset")
    stored_ts = truncate_to_second(coalesce(sender_ts, "logged_at"))
    live_ts = (
        when(_payload_field("ts").isNull(), col("logged_at"))
        .when(offset.isNull(), sender_ts)
        .otherwise(convert_timezone(lit("UTC"), lit(zone), sender_ts - offset))
    )
    return (
        events.withColumn("_ts", as_text(_payload_field("ts")))
        .withColumn("_written", parse_iso_local(ts_text, long_fractions))
        .withColumn("_offset", parse_iso_offset(ts_text))
        .withColumns({"_stored_ts": stored_ts, "_live_ts": live_ts})
    )


def parse_event_times(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Classify the format of each JSON object's ``ts`` and parse it by the store and live rules.

    This audit enforces the boards' format strictly: more than six fractional digits is ``bad``.
    """
    ts_format = (
        when(_payload_field("ts").isNull(), "missing")
        .when(isnull("_written"), "bad")
        .when(isnull("_offset"), "local")
        .otherwise("offset")
    )
    ts_cols = {
        "ts_form": ts_format,
        "stored_ts": col("_stored_ts"),
        "live_ts": col("_live_ts"),
    }
    parsed_df = _with_event_times(
        _parse_json_payload(messages, "ts"), zone, long_fractions=False
    ).withColumns(ts_cols)
    return accepted(_finalise_validation(parsed_df, _non_object_reason()))


def _with_numeric_value(events: DataFrame, output_col: str) -> DataFrame:
    """Parse the ``value`` field, a number or a decimal string, into ``output_col``."""
    with_text_df = events.withColumn("_value_text", as_text(_payload_field("value")))
    return with_text_df.withColumn(output_col, parse_finite(col("_value_text")))


def validate_stored_events(
    messages: DataFrame, long_fractions: bool = True
) -> DataFrame:
    """Validate for the traffic store: accept any string ``type`` with a numeric ``value``.

    Adds ``sensor_type``, ``value``, ``event_ts`` and ``received_at``. If ``long_fractions`` is
    false, a ``ts`` with more than six fractional digits is replaced by the arrival time.
    """
    events = _with_event_times(
        _parse_json_payload(messages, "type", "value", "ts"),
        long_fractions=long_fractions,
    )
    parsed_df = _with_numeric_value(events, "value").withColumns(
        {
            "sensor_type": as_string(_payload_field("type")),
            "event_ts": col("_stored_ts"),
            "received_at": truncate_to_second(col("logged_at")),
        }
    )
    reason = (
        _non_object_reason()
        .when(isnull("sensor_type"), "no_type")
        .when(isnull("_value_text"), "no_value")
        .when(isnull("value"), "bad_value")
    )
    return _finalise_validation(parsed_df, reason)


def validate_long_events(messages: DataFrame) -> DataFrame:
    """Validate for the per-sensor live view: exactly SOUND or DISTANCE, with a numeric ``value``.

    Falls back to the ``sensor`` field if ``type`` is missing or empty. Adds ``sensor_type``,
    ``value`` and the unparsed ``ts_text``.
    """
    raw_type = col("_type")
    ts = _payload_field("ts")
    ts_text = when(ts.isNull(), format_iso(col("logged_at"))).otherwise(as_string(ts))
    parsed_df = (
        _with_numeric_value(
            _parse_json_payload(messages, "type", "sensor", "value", "ts"), "value"
        )
        .withColumn("_type", as_text(_payload_field("type")))
        .withColumn(
            "sensor_type",
            when(raw_type != "", raw_type).otherwise(as_text(_payload_field("sensor"))),
        )
        .withColumn("ts_text", ts_text)
    )
    is_known_sensor = coalesce(col("sensor_type").isin(SOUND, DISTANCE), lit(False))
    reason = (
        _non_object_reason()
        .when(~is_known_sensor, "unknown_sensor")
        .when(isnull("value"), "bad_value")
    )
    return _finalise_validation(parsed_df, reason)


def validate_wide_events(
    messages: DataFrame, timed: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Validate for the two-channel live view, adding nullable ``sound_level`` and ``distance``.

    A ``type`` of SOUND or DISTANCE (case-insensitive) sets that channel to ``value``, or to 0 if
    ``value`` is missing. Any other message updates the channels it has fields for, possibly none.
    ``timed`` also adds ``event_ts`` and rejects messages with an invalid ``ts``.
    """
    normalized_type = col("_kind")
    keys = ("type", "value", "ts", *itertools.chain(*_WIDE_KEYS.values()))
    parsed_df = _with_numeric_value(_parse_json_payload(messages, *keys), "_value")
    parsed_df = parsed_df.withColumn("_kind", upper(as_string(_payload_field("type"))))
    reason = (
        _non_object_reason()
        .when(normalized_type.isNull() & _payload_field("type").isNotNull(), "bad_type")
        .when(isnull("_value") & _payload_field("value").isNotNull(), "bad_value")
    )
    is_wide = ~coalesce(normalized_type.isin(SOUND, DISTANCE), lit(False))
    for channel, sensor_type in CHANNELS.items():
        wide_value = col(f"_{channel}")
        wide_text = col(f"_{channel}_text")
        channel_field = coalesce(*map(_payload_field, _WIDE_KEYS[channel]))
        update = when(normalized_type == sensor_type, coalesce("_value", lit(0.0)))
        parsed_df = (
            parsed_df.withColumn(f"_{channel}", when(is_wide, channel_field))
            .withColumn(f"_{channel}_text", as_text(wide_value))
            .withColumn(channel, update.otherwise(parse_finite(wide_text)))
        )
        reason = reason.when(isnull(channel) & wide_value.isNotNull(), "bad_value")
    if timed:
        parsed_df = _with_event_times(parsed_df, zone).withColumn(
            "event_ts", col("_live_ts")
        )
        reason = reason.when(isnull("event_ts"), "bad_time")
    return _finalise_validation(parsed_df, reason)
