"""Tests for parsing serial lines and validating messages. All corrupted inputs are synthetic."""

from datetime import datetime

from tallyflow.operators import lines
from tallyflow.operators.messages import (
    validate_live_volumes,
    validate_long_events,
    validate_stored_events,
    validate_stored_volumes,
    validate_wide_events,
    parse_event_times,
)
from tests.support import at, column, messages, rows, table


def make_serial_lines_df(spark, board_type, *raw_lines):
    records = [
        (i, "board", board_type, at(i / 2), raw) for i, raw in enumerate(raw_lines)
    ]
    return table(spark, "serial_lines", records)


def collect_validation_results(validated_df, *columns):
    """Return each message's rejection reason, or its ``columns`` if valid, in offset order."""
    sorted_rows = sorted(validated_df.collect(), key=lambda row: row.kafka_offset)
    return [row.reason or tuple(row[name] for name in columns) for row in sorted_rows]


def test_distances_are_truncated_and_null_when_out_of_range(spark):
    expected = {
        None: None,
        -900: None,
        0: None,
        58: None,
        59: 1,
        583: 9,
        1000: 17,
        30_000: 510,
    }
    expected |= {235_352: 4000, 240_000: None, 2**63 - 1: None}
    samples_df = table(spark, "n int, echo_us long", enumerate(expected))
    assert column(lines.calibrate_distance(samples_df), "distance_cm", by="n") == [
        *expected.values()
    ]


def test_sample_emits_distance_line_then_sound_line(spark):
    samples_df = table(
        spark, "board_samples", [(1, "d", at(), 1000, -3), (2, "d", at(), 0, None)]
    )
    assert rows(lines.samples_to_lines(samples_df), "sample_id", "line_no", "line") == [
        (1, 1, "DISTANCE,17"),
        (1, 2, "SOUND,-3"),
        (2, 1, "DISTANCE,ERROR"),
    ]


def test_noise_lines_are_trimmed_and_invalid_encoding_is_rejected(spark):
    raw_df = make_serial_lines_df(
        spark, "noise", b" 5 1\r\n", b"\r\n", None, b"A\xffB", " hi".encode()
    )
    assert rows(lines.volume_payloads(raw_df), "line_id", "payload", "reason") == [
        (0, b"5 1", None),
        (3, None, "bad_encoding"),
        (4, b"hi", None),
    ]


def test_traffic_lines_require_sensor_type_and_integer_value(spark):
    valid_lines = [
        b"SOUND,41\r\n",
        b"LIGHT, -3",
        b"A\xffB,1\xf82",
        b",+07",
        b"\xef\xbf\xbd\xef,1",
    ]
    invalid_lines = [
        b"DISTANCE,ERROR",
        b"SOUND,4.5",
        b"SOUND,1,2",
        b"booting",
        b"A,2147483648",
        None,
    ]
    payloads_df = lines.sensor_payloads(
        make_serial_lines_df(spark, "traffic", *valid_lines, *invalid_lines)
    )
    assert column(payloads_df, "sensor_type", by="line_id") == [
        "SOUND",
        "LIGHT",
        "AB",
        "",
        "\ufffd",
    ]
    assert column(payloads_df, "value", by="line_id") == [41, -3, 12, 7, 1]
    assert column(payloads_df, "payload", by="line_id")[:2] == [
        b'{"type":"SOUND","value":41,"ts":"2025-04-14T00:00:00.000000"}',
        b'{"type":"LIGHT","value":-3,"ts":"2025-04-14T00:00:00.500000"}',
    ]


def test_store_accepts_more_volume_formats_than_live_view(spark):
    payloads = ["512", " +7\n", "7.9", "-7.9", "1e3", "nan", "7d", "1_000", "3e9", "٣"]
    messages_df = messages(spark, [*payloads, "", b"\xff1"])
    decode_errors = ["empty", "bad_encoding"]
    expected_stored = [
        (512,),
        (7,),
        (7,),
        (-7,),
        (1000,),
        *["bad_value"] * 5,
        *decode_errors,
    ]
    assert (
        collect_validation_results(validate_stored_volumes(messages_df), "volume")
        == expected_stored
    )
    expected_live = [(512,), (7,), *["bad_value"] * 8, *decode_errors]
    assert (
        collect_validation_results(validate_live_volumes(messages_df), "volume")
        == expected_live
    )


def test_stored_volumes_accept_leading_or_trailing_decimal_point(spark):
    payloads = [".5", "5.", "-.5e1", "5.e1", ".", ".e1", "5.."]
    validated_df = validate_stored_volumes(messages(spark, payloads))
    assert collect_validation_results(validated_df, "volume") == [
        (0,),
        (5,),
        (-5,),
        (50,),
        *["bad_value"] * 3,
    ]


def test_traffic_store_rejection_reasons(spark):
    cases = {
        None: "empty",
        b"\xff{}": "bad_encoding",
        "{not json": "not_object",
        '[{"type": "A", "value": 1}]': "not_object",
        '{"type": "A", "value": 1} x': "not_object",
        '{"type": "A", "value": 1}, {}': "not_object",
        '{"type": "A", "value": 1}]': "not_object",
        '{"type":"SOUND","value":1},{"end_of_payload":1}] junk': "not_object",
        "{'type': 'A', 'value': 1}": "not_object",
        '{"TYPE": "A", "sensor": "A", "value": 1}': "no_type",
        '{"type": 5, "value": 1}': "no_type",
        '{"type": "A", "value": null, "more": {"value": 1}}': "no_value",
        '{"type": "A", "value": true}': "bad_value",
        '{"type": "A", "value": "NaN"}': "bad_value",
        '{"type": "A", "value": 1e999}': "bad_value",
        ' {"type": "", "value": "-6.5e1"}\n': ("", -65.0),
        '{"type": 1, "value": 1, "type": "\\u0041"}': ("A", 1.0),
    }
    validated_df = validate_stored_events(messages(spark, cases))
    assert collect_validation_results(validated_df, "sensor_type", "value") == list(
        cases.values()
    )


def test_store_ignores_utc_offset_and_live_view_applies_it(spark):
    def make_timestamp(hour, minute=0, micros=0):
        return datetime(2025, 11, 3, hour, minute, 0, micros)

    expected_by_suffix = {
        ".75": ("local", make_timestamp(10, micros=750_000)),
        "Z": ("local", make_timestamp(10)),
        "+02:00": ("offset", make_timestamp(8)),
        "-00:30": ("offset", make_timestamp(10, 30)),
        ".000001+00:00+00:00": ("offset", make_timestamp(10, micros=1)),
    }
    invalid_timestamps = [
        "junk",
        "",
        None,
        1762164000,
        "2025-02-30T10:00:00",
        "2025-11-03T10:00:00\n",
    ]
    timestamps = [
        *invalid_timestamps,
        *(f"2025-11-03T10:00:00{suffix}" for suffix in expected_by_suffix),
    ]
    parsed_df = parse_event_times(
        messages(spark, [{}, *({"ts": ts} for ts in timestamps), "[]"])
    )
    assert [
        row[1:]
        for row in rows(parsed_df, "kafka_offset", "ts_form", "stored_ts", "live_ts")
    ] == [
        ("missing", at(0), at(0)),
        *(
            ("bad", at(offset), None)
            for offset in range(1, len(invalid_timestamps) + 1)
        ),
        *(
            (ts_form, make_timestamp(10), live_ts)
            for ts_form, live_ts in expected_by_suffix.values()
        ),
    ]


def test_nanosecond_timestamp_is_accepted_by_consumers_and_flagged_by_audit(spark):
    event = {"type": "SOUND", "value": 1, "ts": "2025-04-10T10:00:00.123456789+01:00"}
    messages_df = messages(spark, [event])
    assert collect_validation_results(
        validate_stored_events(messages_df), "event_ts"
    ) == [(datetime(2025, 4, 10, 10),)]
    live_results = collect_validation_results(
        validate_wide_events(messages_df, timed=True), "event_ts"
    )
    assert live_results == [(datetime(2025, 4, 10, 9, 0, 0, 123_456),)]
    assert rows(parse_event_times(messages_df), "ts_form") == [("bad",)]


def test_utc_offsets_are_converted_to_local_time_zone(spark):
    messages_df = messages(
        spark, [{"ts": f"2025-07-01T10:00:00{suffix}"} for suffix in ("+00:00", "Z")]
    )
    timestamps = column(
        parse_event_times(messages_df, "Europe/Berlin"), "live_ts", by="kafka_offset"
    )
    assert [ts.hour for ts in timestamps] == [12, 10]


def test_long_and_wide_format_validation_rules(spark):
    cases = [
        (
            {"type": "SOUND", "value": 60, "distance": None},
            ("SOUND", 60.0),
            (60.0, None),
        ),
        ({"type": "distance", "value": 12}, "unknown_sensor", (None, 12.0)),
        ({"sensor": "SOUND", "value": "70"}, ("SOUND", 70.0), (None, None)),
        ({"type": None, "sensor": "SOUND", "value": 1}, ("SOUND", 1.0), "bad_type"),
        (
            {"sound_level": 80, "SOUND": "x", "DISTANCE": 5},
            "unknown_sensor",
            (80.0, 5.0),
        ),
        ({"distance": None, "DISTANCE": 5}, "unknown_sensor", "bad_value"),
        ({"type": "SOUND"}, "bad_value", (0.0, None)),
        ({"type": "SOUND", "value": None}, "bad_value", "bad_value"),
    ]
    payloads, expected_long, expected_wide = map(list, zip(*cases))
    messages_df = messages(spark, payloads)
    assert (
        collect_validation_results(
            validate_long_events(messages_df), "sensor_type", "value"
        )
        == expected_long
    )
    assert (
        collect_validation_results(
            validate_wide_events(messages_df), "sound_level", "distance"
        )
        == expected_wide
    )
