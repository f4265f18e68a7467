"""Test queries on small synthetic datasets against hand-calculated expected results."""

from datetime import date

import pytest

from tallyflow.queries import ingest, live, noise, ratings, text, traffic
from tests.awkward_data import write_tables
from tests.support import (
    assert_rows_equal,
    at,
    make_message_records,
    make_reading_records,
    rows,
)

SECOND, HOUR = 1_000_000, 3600
IN_2009 = 1_250_000_000
IN_2010 = 1_280_000_000
IN_2019 = 1_560_000_000
IN_2020 = 1_590_000_000
MOVIE_TABLES = {
    "movies": [
        (1, "A", "War|War"),
        (2, "B", "War|Noir"),
        (3, "C", "Noir"),
        (4, "D", None),
    ],
    "movie_ratings": [
        (7, 1, 5.0, IN_2020),
        (8, 1, 2.0, IN_2019),
        (8, 1, None, IN_2019),
        (8, 2, 4.5, IN_2010),
        (None, 2, 3.5, IN_2009),
        (7, 99, 1.0, IN_2020),
        (7, None, 1.0, IN_2020),
    ],
    "movie_tags": [
        (7, 1, "Grim, grim", 0),
        (7, 1, None, 0),
        (None, 2, "grim tale", 0),
        (7, 99, "x", 0),
    ],
    "movie_links": [(1, None)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_volume_records(samples):
    return [
        (i, "room", at(second), volume) for i, (second, volume) in enumerate(samples)
    ]


def test_ratings_join_audit(run):
    assert dict(rows(run(ratings.ratings_join_audit, **MOVIE_TABLES))) == {
        "ratings_kept": 5,
        "ratings_dropped": 2,
        "ratings_null_value": 1,
        "ratings_repeated": 1,
        "rows_added_by_tags": 1,
        "tags_unmatched": 2,
        "movies_unrated": 2,
        "ratings_without_link": 2,
    }


def test_genre_tag_words(run):
    assert rows(run(ratings.genre_tag_words, **MOVIE_TABLES)) == [
        ("Noir", 1, "grim", 1, 1),
        ("Noir", 2, "tale", 1, 1),
        ("War", 1, "grim", 3, 2),
        ("War", 2, "tale", 1, 1),
    ]


def test_genre_yearly_trends(run):
    # War's latest year is 2020, so 2009 falls outside its window. The 2020 rating fans out
    # to 4 rows because it joins to two tags and the movie lists the genre twice.
    assert rows(run(ratings.genre_yearly_trends, **MOVIE_TABLES)) == [
        ("Noir", 2009, 1, 3.5, None),
        ("Noir", 2010, 1, 4.5, 3.5),
        ("War", 2010, 1, 4.5, None),
        ("War", 2019, 2, 2.0, None),
        ("War", 2020, 4, 5.0, 2.0),
    ]


def test_top_movies_per_genre(run):
    # A averages (5 + 5 + 2) / 3 and B averages (4.5 + 3.5) / 2, so the lower ID breaks the tie.
    expected = [
        ("Noir", 1, 2, "B", 4.0),
        ("War", 1, 1, "A", 4.0),
        ("War", 2, 2, "B", 4.0),
    ]
    assert rows(run(ratings.top_movies_per_genre, **MOVIE_TABLES)) == expected


def test_adjusted_movie_ratings(run):
    # Each valid rating deviates from the global mean by 2, split equally between the user
    # and movie biases: b = (2 - b) / 6, so b = 2 / 7.
    records = [
        (7, 1, 5.0, 0),
        (8, 2, 1.0, 0),
        (None, 1, 0.5, 0),
        (7, 99, 0.5, 0),
        (7, 2, None, 0),
    ]
    adjusted_df = run(
        ratings.adjusted_movie_ratings,
        movies=MOVIE_TABLES["movies"],
        movie_ratings=records,
    )
    assert_rows_equal(
        adjusted_df.collect(), [(1, 1, 5.0, 3 + 2 / 7), (2, 1, 1.0, 3 - 2 / 7)]
    )


def test_top_words_per_language(run):
    documents = [(1, "B's b", "en"), (2, "b a", "en"), (3, None, "de"), (4, "Ja", None)]
    assert rows(run(text.top_words_per_language, documents=documents)) == [
        (None, 1, "ja", 1, 1, 100.0),
        ("en", 1, "b", 3, 2, 60.0),
        ("en", 2, "a", 1, 1, 20.0),
        ("en", 3, "s", 1, 1, 20.0),
    ]


def test_store_reconciliation(run):
    partition_offsets = [(0, 3), (0, 11), (0, 11), (1, 0)]
    readings = [
        ("sensors", *position, "kerb", "SOUND", 1.0, at(), at())
        for position in partition_offsets
    ]
    messages = [
        *make_message_records(["x"] * 4, first_offset=10),
        ("sensors", 2, 0, "kerb", at(), None),
    ]
    counts_df = run(
        ingest.store_reconciliation, sensor_readings=readings, sensor_messages=messages
    )
    assert rows(counts_df) == [
        ("sensors", 0, 3, 1, 11, 4, 1, 1, 2),
        ("sensors", 1, 1, 0, 0, 0, 0, 0, 0),
        ("sensors", 2, 0, 0, None, 1, 0, 0, 1),
    ]


def test_daily_reading_counts(run):
    # Received at seconds 0, 1 and 2, so 60 seconds late, 61 seconds late and 3 seconds early.
    readings = make_reading_records(
        [("SOUND", 1, -60), ("SOUND", None, -60), ("sound", 1, 5)]
    )
    assert rows(run(traffic.daily_reading_counts, sensor_readings=readings)) == [
        ("kerb", "SOUND", date(2025, 4, 14), 2, 1, 1, 0, 61 * SECOND),
        ("kerb", "sound", date(2025, 4, 14), 1, 0, 0, 1, -3 * SECOND),
    ]


def test_noise_week_profile(run):
    readings = make_volume_records(
        [(0, 1000), (1, 1001), (2, None), (168 * HOUR, 1023), (3599, 24), (-1, 5)]
    )
    assert rows(run(noise.noise_week_profile, volume_readings=readings)) == [
        ("room", 1, 0, 4, 762.0, 1000.5, 50.0, 25.0),
        ("room", 7, 23, 1, 5.0, 5.0, 0.0, 0.0),
    ]


def test_volume_chart_series(run):
    readings = make_volume_records(
        [(59.9, 30), (0, 20), (0, 90), (59.9, 40), (60, None), (120, 7)]
    )
    assert rows(run(noise.volume_chart_series, volume_readings=readings)) == [
        ("room", at(0), 4, 20, 40, 20, 90, 45.0),
        ("room", at(120), 1, 7, 7, 7, 7, 7.0),
    ]


def test_breach_threshold_sweep(run):
    readings = make_volume_records(
        [(0, 1020), (1, 700), (4, 901), (5, 950), (6, None), (10, 600)]
    )
    expected_by_threshold = {
        500: (2, 5),
        600: (1, 5),
        700: (2, 1),
        800: (2, 1),
        900: (2, 1),
    }
    expected_by_threshold |= {1000: (1, 0), 1020: (0, 0)}
    assert rows(run(noise.breach_threshold_sweep, volume_readings=readings)) == [
        ("room", threshold, breaches, seconds * SECOND, 10.0 * seconds)
        for threshold, (breaches, seconds) in expected_by_threshold.items()
    ]


def test_lookback_preset_stats(run):
    # The reference time for the lookback windows is hour 24.
    samples = [
        ("SOUND", 50, 25),
        ("SOUND", 49, 24),
        ("SOUND", 60, 18),
        ("SOUND", 70, 18),
    ]
    samples += [("DISTANCE", None, -24), ("DISTANCE", 5, -25)]
    readings = make_reading_records(
        [(sensor_type, value, hour * HOUR) for sensor_type, value, hour in samples]
    )
    expected = [
        (1, "SOUND", 1, 50.0, 50.0, None, 50.0, 50.0),
        (48, "DISTANCE", 1, *[None] * 5),
    ]
    expected += [
        (hours, "SOUND", 3, 60.0, 60.0, 10.0, 50.0, 70.0) for hours in (6, 12, 24, 48)
    ]
    assert_rows_equal(
        run(traffic.lookback_preset_stats, sensor_readings=readings).collect(), expected
    )


def test_noise_floor_sweep(run):
    readings = make_reading_records(
        [*(("SOUND", v, 0) for v in (None, -4, 3, 10)), ("DISTANCE", 99, 0)]
    )
    expected = [("kerb", 0, 4, 3.0, 3.0, 7.0, -4.0, 10.0)]
    expected += [("kerb", floor, 1, 10.0, 10.0, None, 10.0, 10.0) for floor in (5, 10)]
    assert_rows_equal(
        run(traffic.noise_floor_sweep, sensor_readings=readings).collect(), expected
    )


def test_latest_values(run):
    samples = [
        ("SOUND", 70, 9),
        ("SOUND", 5, -9),
        ("SOUND", None, 10),
        ("distance", 3, 0),
    ]
    latest_df = run(
        traffic.latest_values, sensor_readings=make_reading_records(samples)
    )
    assert rows(latest_df) == [("kerb", 5.0, at(-9), 0.0, None)]


# SOUND readings 1 to 62 arrive sequentially, in descending event-time order.
SEQUENTIAL_READINGS = make_reading_records(
    [*(("SOUND", n, -n) for n in range(1, 63)), ("SOUND", None, 0), ("DISTANCE", 8, 0)]
)


def test_rolling_mean(run):
    result_df = run(traffic.rolling_mean, sensor_readings=SEQUENTIAL_READINGS).filter(
        "row_no < 3 OR row_no >= 60"
    )
    expected_sound = [
        ("SOUND", *pair)
        for pair in [(1, 1.0), (2, 1.5), (60, 30.5), (61, 31.5), (62, 32.5)]
    ]
    assert rows(result_df, "sensor_type", "row_no", "recent_mean") == [
        ("DISTANCE", 1, 8.0),
        *expected_sound,
    ]


def test_recent_sensor_means(run):
    expected = [("kerb", "DISTANCE", 1, 8.0), ("kerb", "SOUND", 60, 32.5)]
    assert (
        rows(run(traffic.recent_sensor_means, sensor_readings=SEQUENTIAL_READINGS))
        == expected
    )


def test_last_n_per_sensor(run):
    actual = rows(run(traffic.last_n_per_sensor, sensor_readings=SEQUENTIAL_READINGS))
    assert len(actual) == 61
    assert actual[:2] == [
        ("kerb", "DISTANCE", 1, at(0), 8.0),
        ("kerb", "SOUND", 1, at(-62), 62.0),
    ]
    assert actual[-1] == ("kerb", "SOUND", 60, at(-3), 3.0)


def test_volume_payload_audit(run):
    messages = make_message_records(
        ["1023", " -7\n", "1000.9", "1.001e3", "512.0", "nan", "", None, "3e9"]
    )
    audit_df = run(ingest.volume_payload_audit, volume_messages=messages)
    assert rows(audit_df) == [("board", 9, 2, 3, 4, 1)]


def test_live_minute_levels(run):
    samples = [("SOUND", 9, 100 * HOUR), ("SOUND", 1, 0), ("SOUND", 4, 59)]
    samples += [("SOUND", None, 60), ("x", 1, 0)]
    assert rows(
        run(live.live_minute_levels, sensor_readings=make_reading_records(samples))
    ) == [
        ("kerb", "SOUND", at(0), 2, 2.5, 1.0, 4.0),
        ("kerb", "SOUND", at(hours=100), 1, 9.0, 9.0, 9.0),
    ]


def test_fleet_traffic_report(run):
    # One device reports sound and another reports distance. The twelve joined pairs have
    # a perfect negative correlation.
    sound_samples = [
        ("SOUND", value, hour * HOUR) for hour, value in enumerate([60, 75, 90])
    ]
    distance_samples = [
        ("DISTANCE", value, hour * HOUR) for hour, value in enumerate([40, 25, 10])
    ] * 4
    readings = make_reading_records([*sound_samples, ("SOUND", 999, -1)], "ear")
    readings += make_reading_records(distance_samples, "eye")
    (report,) = run(traffic.fleet_traffic_report, sensor_readings=readings).collect()
    sound_stats = (3, 75.0, 75.0, 15.0, 60.0, 90.0)
    distance_stats = (12, 25.0, 25.0, (1800 / 11) ** 0.5, 10.0, 40.0)
    assert_rows_equal(
        [report], [(*sound_stats, *distance_stats, *[100 / 3] * 6, 2, 0, -1.0)]
    )
