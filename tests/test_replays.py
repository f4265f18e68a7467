"""Check replay detection in noise readings against a brute-force search of earlier readings."""

import random
from datetime import timedelta

import pytest

from tallyflow.cli import main
from tallyflow.operators import replays
from tallyflow.operators.replays import mark_replays
from tallyflow.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from tallyflow.sources.stores import volume_store
from tests.support import at, in_order, rows, settings, table


def make_burst_readings(bursts_by_device):
    """Build readings from each device's bursts. Ids descend so that ordering must use timestamps."""
    records = []
    for device, bursts in bursts_by_device.items():
        for burst_index, burst in enumerate(bursts):
            for i, volume in enumerate(burst):
                read_at = at(minutes=burst_index, milliseconds=10 * i)
                records.append((-len(records), device, read_at, volume))
    return records


def find_expected_replays(bursts_by_device, min_length):
    """Return all ``(reading_id, replay_of)`` pairs, with ids as in :func:`make_burst_readings`."""
    pairs, offset = [], 0
    for bursts in bursts_by_device.values():
        history = []
        for burst in bursts:
            lengths = [
                common_prefix_length(burst, history[source:])
                for source in range(len(history))
            ]
            if (longest := max(lengths, default=0)) >= min_length:
                start, source = offset + len(history), offset + lengths.index(longest)
                pairs += [(-start - i, -source - i) for i in range(longest)]
            history += burst
        offset += len(history)
    return in_order(pairs)


def common_prefix_length(left, right):
    mismatches = (
        i for i, pair in enumerate(zip(left, right)) if len({*pair} - {None}) > 1
    )
    return next(mismatches, min(len(left), len(right)))


def to_single_reading_bursts(volumes):
    return [[volume] for volume in volumes]


def generate_random_bursts(rng, levels):
    bursts, history = [], []
    for _ in range(14):
        new_volumes = rng.choices(levels, k=rng.choice([3, 19, 20, 90]))
        replayed = history[rng.randrange(len(history) + 1) :][
            : rng.choice([0, 19, 20, 64, 65, 200])
        ]
        burst = [
            None if rng.random() < 0.05 else volume for volume in replayed + new_volumes
        ]
        bursts += [burst] if replayed else to_single_reading_bursts(burst)
        history += burst
    return bursts


def collect_replays(spark, bursts_by_device, **options):
    records = make_burst_readings(bursts_by_device)
    marked = mark_replays(table(spark, "volume_readings", records), **options).collect()
    assert in_order(row[:4] for row in marked) == in_order(records)
    return in_order(
        (row[0], row.replay_of) for row in marked if row.replay_of is not None
    )


@pytest.mark.parametrize(
    "least_length, conf",
    [(20, {MIN_SLICE_ROWS.key: 50, MAX_BROADCAST_ROWS.key: 0}), (3, {})],
)
def test_replays_match_brute_force_search(spark, least_length, conf):
    rng, ramp = random.Random(5), list(range(100))
    bursts_by_device = {
        "lively": generate_random_bursts(rng, range(1024)),
        "quiet": generate_random_bursts(rng, [24] * 40 + [300]),
        "patchy": generate_random_bursts(rng, [None, None, 1, 2]),
        "blank": [*to_single_reading_bursts(ramp), [None] * 30, ramp[::-1]],
        "later is longer": [*to_single_reading_bursts(ramp[:70] + ramp), ramp],
        "repeats itself": [*to_single_reading_bursts(ramp[:25]), ramp[:25] * 3],
        "starts with a burst": [[7] * 60],
    }
    with settings(spark, conf):
        actual = collect_replays(spark, bursts_by_device, least_length=least_length)
    assert actual == find_expected_replays(bursts_by_device, least_length)


def test_constant_readings_skip_many_to_many_join(spark, monkeypatch):
    monkeypatch.delattr(replays, "many_to_many_join")
    bursts_by_device = {
        "stuck": [
            *to_single_reading_bursts([5, None] + [5] * 40),
            *[[None] + [5] * 49] * 30,
        ]
    }
    assert collect_replays(spark, bursts_by_device) == find_expected_replays(
        bursts_by_device, 20
    )


def test_readings_spaced_beyond_max_interval_are_not_a_burst(spark):
    bursts_by_device = {"room": [list(range(30))] * 2}
    assert (
        collect_replays(
            spark, bursts_by_device, greatest_step=timedelta(microseconds=9_999)
        )
        == []
    )


def test_remove_replays_command_splits_store_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyflow.cli.build_session", lambda: spark)
    readings = table(
        spark,
        "volume_readings",
        make_burst_readings({"room": [[4], [5], [6], [5, 6, 9]]}),
    )
    store = volume_store(f"{tmp_path}/store")
    lineage = (
        "'volumes' AS topic",
        "0L AS kafka_partition",
        "-reading_id AS kafka_offset",
    )
    store.append(readings.selectExpr("*", *lineage), 0)
    for _ in range(2):
        main(["remove-replays", store.path, str(tmp_path), "--least-length", "2"])
        clean, replayed = (
            spark.read.parquet(f"{tmp_path}/{n}") for n in ("clean", "replayed")
        )
        assert rows(clean, "kafka_offset") == [(0,), (1,), (2,), (5,)]
        assert rows(replayed, "kafka_offset", "replay_of.kafka_offset") == [
            (3, 1),
            (4, 2),
        ]
    assert store.read(spark).count() == 6
    with pytest.raises(ValueError, match="would be replaced"):
        main(["remove-replays", f"{tmp_path}/clean/", str(tmp_path)])
