"""DuckDB SQL equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# The counts and base rules of ``quality_rules``, without the adaptive thresholds.
BASE_QUALITY_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
placed AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
),
windows AS (
    SELECT row_no, place,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS gram
    FROM placed
    WINDOW own AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS repeated
    FROM (
        SELECT row_no, place + unnest([0, 1, 2]) AS covered
        FROM windows
        WHERE gram IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY row_no, gram) > 1
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""
