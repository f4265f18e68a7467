"""Producer-side transforms: raw samples to serial lines, and serial lines to payloads.

All transforms are stateless and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    shiftleft,
    split,
    stack,
    struct,
    to_json,
    when,
)

from tallyflow.functions.arrays import with_pushdown_barrier
from tallyflow.functions.numbers import parse_int
from tallyflow.functions.text import strip, try_decode_utf8, decode_utf8_lossy
from tallyflow.functions.times import format_iso

# The speed of sound in cm per microsecond, and the distance range in cm that a board accepts.
SPEED_OF_SOUND_CM_PER_US = 0.034
VALID_RANGE_CM = (1, 4000)


def calibrate_distance(samples: DataFrame) -> DataFrame:
    """Add ``distance_cm`` (half the echo's path, truncated; null if invalid) and ``is_valid``."""
    raw_distance = floor(col("echo_us") * SPEED_OF_SOUND_CM_PER_US / 2)
    distance = when(raw_distance.between(*VALID_RANGE_CM), raw_distance).cast("int")
    return samples.withColumns(
        {"distance_cm": distance, "is_valid": distance.isNotNull()}
    )


def samples_to_lines(samples: DataFrame) -> DataFrame:
    """Unpivot each sample into a distance line (``line_no`` 1) and, if present, a sound line (2)."""
    distance = coalesce(col("distance_cm").cast("string"), lit("ERROR"))
    lines = stack(
        lit(2),
        lit(1),
        concat(lit("DISTANCE,"), distance),
        lit(2),
        concat(lit("SOUND,"), col("sound").cast("string")),
    )
    return (
        calibrate_distance(samples)
        .select("sample_id", lines.alias("line_no", "line"), "device_id", "sampled_at")
        .filter(col("line").isNotNull())
        .select("sample_id", "line_no", "device_id", "sampled_at", "line")
    )


def to_captured_lines(sample_lines: DataFrame) -> DataFrame:
    """Convert the output of :func:`samples_to_lines` to the schema of captured serial lines."""
    return sample_lines.select(
        shiftleft("sample_id", 1).bitwiseOR(col("line_no") - 1).alias("line_id"),
        "device_id",
        lit("traffic").alias("board"),
        col("sampled_at").alias("captured_at"),
        col("line").cast("binary").alias("raw_line"),
    )


def volume_payloads(lines: DataFrame) -> DataFrame:
    """Return the noise boards' non-blank lines, stripped but not validated, as ``payload``.

    A line that is not valid UTF-8 gets a null payload and the ``reason`` ``bad_encoding``.
    """
    text = col("text")
    return (
        lines.filter((col("board") == "noise") & col("raw_line").isNotNull())
        .select(
            "*", with_pushdown_barrier(text=strip(try_decode_utf8(col("raw_line"))))
        )
        .filter(~text.eqNullSafe(""))
        .withColumn("payload", text.cast("binary"))
        .withColumn("reason", when(text.isNull(), "bad_encoding"))
        .drop("text")
    )


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse the traffic boards' ``TYPE,integer`` lines into ``sensor_type`` and ``value``.

    Invalid bytes are skipped and any sensor type is accepted. Other lines, such as
    ``DISTANCE,ERROR`` and start-up banners, are dropped.
    """
    fields = split(strip(decode_utf8_lossy(col("raw_line"))), ",", 2)
    return (
        lines.filter(col("board") == "traffic")
        .select("*", with_pushdown_barrier(halves=fields))
        .select(
            *lines.columns,
            with_pushdown_barrier(
                sensor_type=get("halves", 0), value=parse_int(strip(get("halves", 1)))
            ),
        )
        .filter(col("value").isNotNull())
    )


def sensor_payloads(lines: DataFrame) -> DataFrame:
    """Parse traffic lines and add a JSON ``payload`` with the type, value and capture time."""
    event = struct(
        col("sensor_type").alias("type"),
        "value",
        format_iso(col("captured_at")).alias("ts"),
    )
    return parse_sensor_lines(lines).withColumn(
        "payload", to_json(event).cast("binary")
    )
