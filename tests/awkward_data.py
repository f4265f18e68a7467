"""Small test datasets with as many edge cases as their schemas allow.

All data is synthetic, including the corrupted lines and payloads. It is deliberately skewed: one
device, one movie, one timestamp and one group of duplicate rows each make up much of their table.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tallyflow.sources.tables import SCHEMAS
from tests.support import make_arrow_table

TEXTS = [
    None,
    "",
    " \t\n",
    "---. !!",
    "Red fox, red hen.\nIt’s Größe? Fox… yes!! ---.",
    "\u00a0pi is 3.14\u2003. snake_case cafe\u0301 Москва かな 🙂",
    'a "quoted", line\r\nwith a \\ in it ',
    "𝒜 ｚ z Z. null NULL 007",
]
GENRES = [
    None,
    "",
    "Drama",
    "Drama|War",
    "Drama|Drama",
    "drama| War|",
    "(unclassified)",
]
CSV_LINES = {
    "ratings": [
        "userId,movieId,rating,timestamp",
        "1,1,4.0,1800000000",
        "1,1,4.5,1800000000",
        '"2","1","3.0",""',
        "77,-5,5e-1,+7",
        ",1,3.0,5",
        "3,1,,5",
        "3,1,5.5,5",
        "3, 1,3,5",
        "99999999999999999999,1,3,5",
        '3,1,"3,5",5',
        '3,1,"3,5',
        "3,1,3",
        "",
    ],
    "tags": [
        "userId,movieId,tag,timestamp",
        '1,1," say ""hi"", ",3',
        '1,1,a"b,3',
        '1,1,"""",',
    ],
    "movies": [
        "movieId,title,genres",
        "1,Alpha,",
        '1,"Al\\",War',
        "900,,",
        ",Lost,War",
        "x,y,z",
    ],
    "links": ["movieId,externalId", "1,0000042", "2,", "3,4,5"],
    "posters": ["movieId,,size", "1,a,1.5"],
    "trailers": ["movieId,length"],
}
VOLUME_PAYLOADS = [
    None,
    b"",
    b" 1001\r\n",
    b"+1023",
    b"1000.9",
    b"1.01E3",
    b"-7.9",
    b"nan",
    b"7d",
]
VOLUME_PAYLOADS += [
    b"\xff36",
    b"2147483648",
    b"2147483647.5",
    b"1e999",
    "\u00a024".encode(),
]
VOLUME_PAYLOADS += [b".5", b"1001."]
SERIAL_LINES = [
    None,
    b"\r\n",
    b"DISTANCE,ERROR",
    b"SOUND,4.5",
    b"SOUND,1,2",
    b",3",
    b"booting",
]
SERIAL_LINES += [
    b"\xffSOUND,4\xf80\r\n",
    b" sound , +07 ",
    'TILT"°\\,8'.encode(),
    b"A,9999999999",
]
JSON_FIELD_VALUES = {
    "type": ["SOUND"] * 6 + ["DISTANCE"] * 4 + ["sound", "LIGHT", "", None, 5],
    "sensor": ["SOUND", "DISTANCE", None],
    "value": [*range(40, 100, 6), 7.5, "68", "-1e2", "NaN", " 5", None, True, [1]],
    "ts": ["2025-04-15T10:00:00.75"] * 5
    + ["2025-09-07T00:30:00", "2025-04-15T00:10:00-05:30"],
    "sound_level": [55, "56.5", None],
    "SOUND": [57, "x"],
    "distance": [11, None],
    "DISTANCE": [12],
}
JSON_FIELD_VALUES["ts"] += [
    "2025-04-15T10:00:00Z",
    "2025-04-15T10:00:00.5+00:00+00:00",
    "",
    None,
    17,
]
JSON_FIELD_VALUES["ts"] += [
    "2025-02-30T10:00:00",
    "2025-04-15 10:00:00",
    "2025-04-15T10:00:00+25:00",
]
JSON_FIELD_VALUES["ts"] += ["2025-04-15T10:00:00.999999999Z"]
MALFORMED_JSON = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b'{"type"',
    b"\xff{}",
    b"{}{}",
    b"{'type': 'A'}",
]


def write_tables(output_dir, tables):
    """Write one Parquet file per dataset. Datasets missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {**_generate_movie_tables(rng), **_generate_sensor_tables(rng)}


def _generate_movie_tables(rng):
    choice = rng.choice
    titles = [
        None,
        "",
        "Alpha",
        "Alpha",
        "alpha",
        "Alpha ",
        "Lanterns of Quorvel (1996)",
        *TEXTS,
    ]
    movie_ids = [*range(1, 25), 2**40]

    def random_user_movie_ids():
        user_id = choice([None, 1, 1, 2**41, rng.randrange(30), rng.randrange(30)])
        return user_id, choice(
            [None, 1, 1, 1, 99, *rng.sample(movie_ids[:-3], 4), 2**40]
        )

    def random_epoch():
        return choice(
            [None, -1, 1_577_836_799, 1_577_836_800, rng.randrange(10**9, 175 * 10**7)]
        )

    def random_text():
        return " ".join(choice(TEXTS[1:]) for _ in range(rng.randrange(12)))

    ratings = [
        (
            *random_user_movie_ids(),
            choice([None, 0.5, 3.0, 4.5, 5.0, 9.0]),
            random_epoch(),
        )
        for _ in range(300)
    ]
    tags = [
        (*random_user_movie_ids(), choice(TEXTS), random_epoch()) for _ in range(60)
    ]
    return {
        "movies": [
            (movie_id, choice(titles), choice(GENRES)) for movie_id in movie_ids
        ],
        "movie_ratings": ratings
        + [(3, 2, 4.0, 1_600_000_000)] * 100
        + [(4, 23, None, 5)],
        "movie_tags": tags + [(3, 2, "again", 1)] * 30,
        "movie_links": [
            (movie_id, choice([None, "0000042"])) for movie_id in (1, 2, 3, 99)
        ],
        "csv_lines": [
            (f"{dataset}-{file_index}.csv", line_number, dataset, line)
            for dataset, lines in CSV_LINES.items()
            for file_index, file_lines in enumerate(
                [lines[:3], lines + lines, [""] + lines]
            )
            for line_number, line in enumerate(file_lines, 1)
        ],
        "film_quotes": list(
            enumerate(TEXTS + TEXTS + [random_text() for _ in range(10)])
        ),
        "documents": [
            (i, choice([None, random_text()]), choice([None, "en", "EN"]))
            for i in range(40)
        ],
    }


def _generate_sensor_tables(rng):
    choice = rng.choice

    def random_device():
        return choice(["busy"] * 5 + ["b", "b", "c", "", "ü '"])

    def random_time():
        day = datetime(2025, 4, choice([6, 7, 13, 14, 14, 15]))
        return day + timedelta(
            seconds=choice([0, 0, -0.000001, 60, rng.randrange(-40, 400) / 4])
        )

    def random_event():
        field_probabilities = {"type": 0.85, "value": 0.85, "ts": 0.9}
        fields = {
            k: choice(v)
            for k, v in JSON_FIELD_VALUES.items()
            if rng.random() < field_probabilities.get(k, 0.2)
        }
        return (
            choice(MALFORMED_JSON)
            if rng.random() < 0.05
            else json.dumps(fields).encode()
        )

    def random_volume():
        return choice(
            [choice(VOLUME_PAYLOADS), b"24", b"1000", b"1001", b"1023", b"1023"]
        )

    def random_line():
        if rng.random() < 0.5:
            return "noise", random_time(), random_volume()
        return (
            choice(["traffic", "traffic", "Noise"]),
            random_time(),
            choice([*SERIAL_LINES, b"SOUND,41\r\n"]),
        )

    def random_reading(offset):
        sensor_type = choice(["SOUND"] * 4 + ["DISTANCE"] * 4 + ["sound", "SOUND ", ""])
        value = choice(
            [None, -1.0, 10.0, 30.0, 50.0, 70.0, 85.0, rng.randrange(800) / 8, 1e9]
        )
        return (
            choice(["sensors", "old"]),
            offset % 3,
            offset,
            random_device(),
            sensor_type,
            value,
            random_time(),
            random_time(),
        )

    readings = [random_reading(offset) for offset in range(0, 1000, 2)]
    redelivered = [(*row[:-1], row[-1] + timedelta(hours=1)) for row in readings[:20]]
    duplicates = [
        ("sensors", 7, 5, "busy", "SOUND", 75.0, *[datetime(2025, 4, 14, 0, 0, 3)] * 2)
    ] * 250
    echo_durations = [None, -5, 0, 58, 59, 1000, 30_000, 235_352, 235_353, 2**62]
    sound_levels = [None, -7, 24, 600, 1000, 1001, 1023, 1023, 2424]
    return {
        "board_samples": [
            (
                i,
                random_device(),
                random_time(),
                choice(echo_durations),
                choice(sound_levels),
            )
            for i in range(-5, 95)
        ],
        "serial_lines": [(i, random_device(), *random_line()) for i in range(300)],
        "volume_messages": [
            ("volumes", i % 3, i, random_device(), random_time(), random_volume())
            for i in range(1400)
        ],
        "sensor_messages": [
            ("sensors", i % 4, i, random_device(), random_time(), random_event())
            for i in range(1200)
        ],
        "volume_readings": [
            (2**33 - 3 * i, random_device(), random_time(), choice(sound_levels))
            for i in range(500)
        ],
        "sensor_readings": readings + redelivered + duplicates,
    }
