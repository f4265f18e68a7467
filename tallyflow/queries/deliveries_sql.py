"""DuckDB SQL equivalents of the delivery queries."""

INTEGER_PATTERN = "'[+-]?[0-9]+'"
DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_SPLIT_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1)
    ] END AS fields
    FROM csv_lines"""


def _is_invalid_integer(expr: str) -> str:
    return (
        f"({expr} IS NOT NULL AND "
        f"(NOT regexp_full_match({expr}, {INTEGER_PATTERN}) OR TRY_CAST({expr} AS BIGINT) IS NULL))"
    )


CSV_DELIVERY_LOAD = f"""
WITH named AS (
    SELECT file_name, line_no, dataset,
        len(fields) = CASE dataset
            WHEN 'ratings' THEN 4 WHEN 'tags' THEN 4 WHEN 'movies' THEN 3 WHEN 'links' THEN 2
        END AS fits,
        CASE WHEN dataset IN ('ratings', 'tags') THEN fields[1] END AS user_id,
        CASE WHEN dataset IN ('ratings', 'tags') THEN fields[2] ELSE fields[1] END AS movie_id,
        CASE WHEN dataset = 'ratings' THEN fields[3] END AS rating,
        fields[4] AS epoch,
        CASE WHEN dataset = 'tags' THEN fields[3] END AS tag,
        CASE WHEN dataset = 'movies' THEN fields[2] END AS title,
        CASE WHEN dataset = 'movies' THEN fields[3] END AS genres,
        CASE WHEN dataset = 'links' THEN fields[2] END AS external_id
    FROM ({_SPLIT_LINES})
    WHERE line_no > 1 AND line <> ''
),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN fits IS NOT TRUE THEN 'bad_shape'
        WHEN {_is_invalid_integer("user_id")} OR {_is_invalid_integer("movie_id")}
            OR {_is_invalid_integer("epoch")} OR NOT regexp_full_match(rating, {DECIMAL_PATTERN})
            THEN 'bad_type'
        WHEN TRY_CAST(rating AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'bad_range'
        ELSE 'ok'
    END AS status
    FROM named
)
SELECT file_name, line_no, dataset, status, TRY_CAST(user_id AS BIGINT) AS user_id,
    TRY_CAST(movie_id AS BIGINT) AS movie_id, TRY_CAST(rating AS DOUBLE) AS rating,
    TRY_CAST(epoch AS BIGINT) AS epoch, tag, title, genres, external_id
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, dataset, status FROM checked WHERE status <> 'ok'
"""

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS MATERIALIZED ({_SPLIT_LINES}),
headers AS (
    SELECT file_name, line, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS name
    FROM lines WHERE line_no = 1 AND line <> ''
),
cells AS (
    SELECT headers.file_name, column_no, name, lines.fields[column_no] AS field
    FROM headers LEFT JOIN lines
        ON lines.file_name = headers.file_name AND lines.line <> headers.line
        AND len(lines.fields) = width
)
SELECT file_name, column_no, coalesce(name, '') AS column_name, count(field) AS filled,
    CASE
        WHEN bool_and(regexp_full_match(field, {INTEGER_PATTERN})) THEN 'integer'
        WHEN bool_and(regexp_full_match(field, {DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY file_name, column_no, name
"""

RATINGS_UPSERT = f"""
WITH candidates AS MATERIALIZED (
    SELECT * FROM (
        SELECT user_id, movie_id, rating, rating_epoch, true AS is_stored FROM movie_ratings
        UNION ALL
        SELECT user_id, movie_id, rating, epoch, false FROM ({CSV_DELIVERY_LOAD})
        WHERE dataset = 'ratings'
    )
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
)
SELECT user_id, movie_id, rating, rating_epoch,
    CASE
        WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rating_epoch DESC NULLS LAST, rating DESC, is_stored DESC
) = 1
"""

MOVIES_UPSERT = f"""
WITH delivered AS (
    SELECT * FROM ({CSV_DELIVERY_LOAD})
    WHERE dataset = 'movies' AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT delivered.movie_id, delivered.title, delivered.genres,
    CASE
        WHEN movies.movie_id IS NULL THEN 'inserted'
        WHEN delivered.title IS DISTINCT FROM movies.title THEN 'updated'
        WHEN delivered.genres IS DISTINCT FROM movies.genres THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM delivered LEFT JOIN movies ON movies.movie_id = delivered.movie_id
UNION ALL
SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN delivered USING (movie_id)
"""

RATINGS_END_TO_END = f"""
WITH delivered AS MATERIALIZED (FROM ({CSV_DELIVERY_LOAD}) WHERE status = 'ok'),
links AS (
    SELECT movie_id, external_id
    FROM (FROM delivered WHERE dataset = 'links' UNION ALL BY NAME FROM movie_links)
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY file_name DESC NULLS LAST, line_no DESC
    ) = 1
),
tags AS (
    FROM movie_tags
    UNION ALL (
        SELECT user_id, movie_id, tag, epoch FROM delivered WHERE dataset = 'tags'
        EXCEPT FROM movie_tags
    )
),
means AS (
    SELECT movie_id, count(DISTINCT user_id) AS ratings, avg(rating) AS avg_rating
    FROM ({RATINGS_UPSERT}) LEFT JOIN tags USING (user_id, movie_id)
    GROUP BY movie_id
)
SELECT movie_id, title, external_id, coalesce(ratings, 0) AS ratings, avg_rating
FROM ({MOVIES_UPSERT}) LEFT JOIN links USING (movie_id) LEFT JOIN means USING (movie_id)
"""
