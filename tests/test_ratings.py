from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tallyflow.operators import ratings as ops
from tallyflow.plans.ratings_report import combine_reports, run_ratings_report
from tests.support import assert_rows_equal, column, rows, table


def epoch(year):
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp())


MOVIES = [
    (1, "Alpha", "Drama|War"),
    (2, "Beta, The", "Drama"),
    (3, "Gamma", "(none)"),
    (4, "Delta", "War"),
]
RATINGS = [
    (1, 1, 5.0, epoch(2018)),
    (2, 1, 1.0, epoch(2008)),
    (3, 1, 3.0, epoch(2008) - 1),
    (1, 2, 4.0, epoch(2015)),
    (2, 3, 4.0, epoch(2020)),
    (9, 99, 2.0, epoch(2016)),
]
TAGS = [(1, 1, "a", 0), (1, 1, "b", None), (1, 1, "b", None), (2, 3, "c", 86_399)]


@pytest.fixture
def films(spark):
    records_by_table = {"movie_ratings": RATINGS, "movies": MOVIES, "movie_tags": TAGS}
    return [table(spark, name, records) for name, records in records_by_table.items()]


def test_enriched_ratings_repeat_once_per_tag(spark, films):
    enriched_df = ops.enrich_ratings(
        *films, table(spark, "movie_links", [(1, "0000007")])
    )
    assert enriched_df.count() == 7
    assert rows(
        enriched_df.filter("user_id = 2"), "external_id", "rating_time", "tag_time"
    ) == [
        (None, "2020-01-01 00:00:00", "1970-01-01 23:59:59"),
        ("0000007", "2008-01-01 00:00:00", None),
    ]


def test_means_are_weighted_by_tags_and_ties_break_by_lowest_id(films):
    totals = ops.compute_rating_totals(*films)
    assert rows(ops.movie_means(totals))[0] == (1, "Alpha", 3, 3.8, 3.0)
    assert column(ops.top_movies(totals), "movie_id", by="place") == [2, 3, 1]
    expected = [("(none)", 1, 4.0, 1), ("Drama", 6, 23 / 6, 2), ("War", 5, 3.8, 3)]
    assert_rows_equal(ops.rank_genres(totals).collect(), expected)


def test_trend_spans_eleven_calendar_years(films):
    trends = ops.compute_title_trends(ops.compute_rating_totals(*films, by_year=True))
    alpha = trends.filter("title = 'Alpha'")
    assert rows(alpha) == [("Alpha", 2008, 2018, 1.0), ("Alpha", 2018, 2018, 5.0)]


def test_null_user_ids_count_as_one_user(spark, films):
    ratings, movies, _ = films
    null_user_df = table(spark, "movie_ratings", [(None, 2, None, None)] * 2)
    assert rows(ops.unique_counts(ratings, movies)) == [(3, 3)]
    assert rows(ops.unique_counts(ratings.union(null_user_df), movies)) == [(3, 4)]
    assert rows(ops.unique_counts(ratings.limit(0), movies)) == [(0, 0)]


def test_approx_unique_counts_are_close_to_exact_counts(spark):
    movies = [(i, None, ["A|B|A", "B|", None][i % 3]) for i in range(9000)]
    ratings = [
        (i * 7 % 40_001, i % 9500, None, epoch(2000 + i % 2)) for i in range(90_000)
    ]
    ratings += [(None, 0, 1.0, 0), (1, 0, 1.0, None), (2**50, 0, 1.0, -1)]
    pairs_by_group = {}
    for user, movie, _, rating_epoch in ratings:
        if (
            None not in (user, rating_epoch)
            and movie < len(movies)
            and movies[movie][2]
        ):
            for genre in set(movies[movie][2].split("|")):
                for year in (None, datetime.fromtimestamp(rating_epoch, UTC).year):
                    pairs_by_group.setdefault((genre, year), []).append((user, movie))

    inputs = table(spark, "movie_ratings", ratings), table(spark, "movies", movies)
    estimates = ops.approx_unique_counts(*inputs).collect()
    assert len(estimates) == len(pairs_by_group)
    for genre, year, count, *approx_counts in estimates:
        assert count == len(pairs_by_group[genre, year])
        exact_counts = [len(set(ids)) for ids in zip(*pairs_by_group[genre, year])]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_ratings_report_from_csv_files(spark, tmp_path):
    movie_lines = ['1,"Al, ""the"" \\ one ",Drama|War', '2,"",Drama|', "3,,"]
    rating_lines = [",".join(map(str, rating)) for rating in RATINGS]
    files = {
        "movies": "\r\n".join(["movieId,title,genres", *movie_lines, ""]),
        "ratings": "\n".join(["userId,movieId,rating,timestamp", *rating_lines]),
        "tags": 'userId,movieId,tag,timestamp\n1,1,"two\nlines",0\n1,1,,\n1,1,x,1\n',
        "links": "movieId,first,second\n1,0000007,8\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    output_dir = tmp_path / "out"

    def read_lines(name):
        parts = sorted((output_dir / f"{name}.csv").glob("*.csv"))
        return [line for part in parts for line in part.read_text().splitlines()]

    reports = run_ratings_report(
        spark, str(tmp_path), str(output_dir), 'Al, "the" \\ one '
    )
    assert read_lines("unique_counts") == ["unique_movies,unique_users", "3,3"]
    assert read_lines("yearly_trend") == ["year,avg_rating", "2008,1.0", "2018,5.0"]
    assert read_lines("genre_means") == [
        "genre,avg_rating",
        '"",4.0',
        f"Drama,{23 / 6}",
        "War,3.8",
    ]
    assert read_lines("top_movies")[:3] == [
        "movieId,title,avg_rating",
        '2,"",4.0',
        "3,,4.0",
    ]
    means = combine_reports(reports).filter(col("report") == "movie_means")
    assert column(means, "label", by="movie_id") == ['Al, "the" \\ one ', "", None]

    run_ratings_report(spark, str(tmp_path), str(output_dir), "No such film")
    assert read_lines("yearly_trend") == ["year,avg_rating"]
