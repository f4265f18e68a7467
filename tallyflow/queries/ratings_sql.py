"""DuckDB SQL equivalents of the ratings queries, mostly run directly on the denormalized table."""

from tallyflow.queries.text_sql import tokenize_sql

_JOINED_RATINGS = """
    SELECT *, year(make_timestamp(rating_epoch * 1000000))::INT AS rating_year
    FROM movie_ratings
    JOIN movies USING (movie_id)
    LEFT JOIN movie_tags USING (user_id, movie_id)"""

_JOINED_RATINGS_BY_GENRE = (
    f"SELECT *, unnest(string_split(genres, '|')) AS genre FROM ({_JOINED_RATINGS})"
)

ENRICH_RATINGS = f"""
SELECT user_id, movie_id, rating, rating_epoch, title, genres, tag, tag_epoch, external_id,
    strftime(make_timestamp(rating_epoch * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_time,
    strftime(make_timestamp(tag_epoch * 1000000), '%Y-%m-%d %H:%M:%S') AS tag_time
FROM ({_JOINED_RATINGS}) LEFT JOIN movie_links USING (movie_id)
"""

RATINGS_JOIN_AUDIT = f"""
WITH kept AS (SELECT * FROM movie_ratings SEMI JOIN movies USING (movie_id))
SELECT 'ratings_kept' AS finding, count(*) AS row_count FROM kept
UNION ALL
SELECT 'ratings_dropped', count(*) FROM movie_ratings ANTI JOIN movies USING (movie_id)
UNION ALL
SELECT 'ratings_null_value', count(*) FROM kept WHERE rating IS NULL
UNION ALL
SELECT 'ratings_repeated', count(*) - count(DISTINCT (user_id, movie_id))
FROM kept WHERE user_id IS NOT NULL
UNION ALL
SELECT 'rows_added_by_tags', count(*) - (SELECT count(*) FROM kept) FROM ({_JOINED_RATINGS})
UNION ALL
SELECT 'tags_unmatched', count(*) FROM movie_tags ANTI JOIN kept USING (user_id, movie_id)
UNION ALL
SELECT 'movies_unrated', count(*) FROM movies ANTI JOIN kept USING (movie_id)
UNION ALL
SELECT 'ratings_without_link', count(*) FROM kept ANTI JOIN movie_links USING (movie_id)
"""

UNIQUE_COUNTS = f"""
WITH wide AS ({_JOINED_RATINGS})
SELECT (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM wide)) AS unique_movies,
    (SELECT count(*) FROM (SELECT DISTINCT user_id FROM wide)) AS unique_users
"""

MOVIE_AVG_RATINGS = f"""
SELECT movie_id, title, ratings, avg_rating, plain_avg_rating
FROM (SELECT movie_id, title, avg(rating) AS avg_rating FROM ({_JOINED_RATINGS}) GROUP BY ALL)
JOIN (
    SELECT movie_id, count(rating) AS ratings, avg(rating) AS plain_avg_rating
    FROM movie_ratings GROUP BY ALL
) USING (movie_id)
"""

TOP_MOVIES = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id)::INT AS place,
    movie_id, title, avg_rating
FROM ({MOVIE_AVG_RATINGS})
QUALIFY place <= 10
"""

_MOVIE_GENRES = (
    "SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"
)

TOP_MOVIES_PER_GENRE = f"""
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)::INT AS place,
    movie_id, title, avg_rating
FROM ({MOVIE_AVG_RATINGS}) JOIN ({_MOVIE_GENRES}) USING (movie_id)
WHERE avg_rating IS NOT NULL
QUALIFY place <= 10
"""

GENRE_AVG_RATINGS = f"""
SELECT genre, count(rating) AS weight, avg(rating) AS avg_rating,
    row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, genre)::INT AS place
FROM ({_JOINED_RATINGS_BY_GENRE})
GROUP BY genre
"""

YEARLY_RATING_TRENDS = f"""
SELECT title, rating_year, max(rating_year) OVER (PARTITION BY title) AS latest_year,
    avg(rating) AS avg_rating
FROM ({_JOINED_RATINGS})
WHERE title IS NOT NULL AND rating_year IS NOT NULL
GROUP BY title, rating_year
QUALIFY rating_year >= latest_year - 10
"""

GENRE_YEARLY_TRENDS = f"""
WITH years AS (
    SELECT genre, rating_year, count(*) AS weight, avg(rating) AS avg_rating
    FROM ({_JOINED_RATINGS_BY_GENRE})
    WHERE rating IS NOT NULL AND rating_year IS NOT NULL
    GROUP BY genre, rating_year
    QUALIFY rating_year >= max(rating_year) OVER (PARTITION BY genre) - 10
)
SELECT years.*, earlier.avg_rating AS previous_avg_rating
FROM years
LEFT JOIN years AS earlier
    ON earlier.genre = years.genre AND earlier.rating_year = years.rating_year - 1
"""

GENRE_TAG_WORDS = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS occurrences, count(DISTINCT movie_id) AS movies
FROM (SELECT movie_id, unnest({tokenize_sql("tag")}) AS word FROM movie_tags)
JOIN ({_MOVIE_GENRES}) USING (movie_id)
GROUP BY genre, word
QUALIFY place <= 20
"""

LIVE_MOVIE_MEANS = f"""
SELECT movie_id, title, count(*) AS weight, avg(rating) AS avg_rating
FROM ({_JOINED_RATINGS})
WHERE rating IS NOT NULL
GROUP BY ALL
"""

_BIAS_ITERATION_CTES = "".join(f""",
movies_{step} AS MATERIALIZED (
    SELECT movie_id, sum(rating - mean - bias) / (count(*) + 5) AS bias
    FROM kept JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
),
users_{step} AS MATERIALIZED (
    SELECT user_id, sum(rating - mean - bias) / (count(*) + 5) AS bias
    FROM kept JOIN movies_{step} USING (movie_id) GROUP BY user_id
)""" for step in range(1, 11))

ADJUSTED_MOVIE_RATINGS = f"""
WITH kept AS MATERIALIZED (
    SELECT *, avg(rating) OVER () AS mean
    FROM movie_ratings SEMI JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM kept){_BIAS_ITERATION_CTES}
SELECT movie_id, count(*) AS ratings, avg(rating) AS avg_rating,
    any_value(mean + bias) AS adjusted_rating
FROM kept JOIN movies_10 USING (movie_id)
GROUP BY movie_id
"""
