"""DuckDB SQL equivalents of the text queries."""


def tokenize_sql(text_expr: str) -> str:
    """Return SQL that tokenizes ``text_expr`` into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_expr}), '[\pL\pN_]+')"


def trim_sql(text_expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text_expr``."""
    return (
        rf"regexp_replace({text_expr}, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')"
    )


def _split_sentences_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, generate_subscripts(pieces, 1)::INT AS sentence_no, unnest(pieces) AS sentence
    FROM (
        SELECT {key}, list_filter(
            [{trim_sql("piece")} FOR piece IN regexp_split_to_array(text, '[.!]+')],
            lambda piece: piece <> ''
        ) AS pieces
        FROM {table}
    )"""


_QUOTE_WORDS = f"""
    SELECT quote_id, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
    FROM (SELECT quote_id, {tokenize_sql("text")} AS words FROM film_quotes)"""

SPLIT_SENTENCES = _split_sentences_sql("film_quotes", "quote_id")

SENTENCE_WORDS = f"""
SELECT quote_id, sentence_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT *, {tokenize_sql("sentence")} AS words FROM ({SPLIT_SENTENCES}))
"""

SENTENCE_WORD_COUNTS = f"""
SELECT doc_id, sentence_no, word, count(*) AS occurrences
FROM (
    SELECT doc_id, sentence_no, unnest({tokenize_sql("sentence")}) AS word
    FROM ({_split_sentences_sql("documents", "doc_id")})
)
GROUP BY ALL
"""

TEXT_WORD_COUNTS = f"""
SELECT quote_id, word, count(*) AS occurrences, min(position) AS first_position
FROM ({_QUOTE_WORDS})
GROUP BY ALL
"""

TEXT_STAGE_REPORT = f"""
WITH counts AS ({TEXT_WORD_COUNTS}),
inputs AS (SELECT quote_id, 1::BIGINT AS row_no, text FROM film_quotes),
sentences AS (SELECT quote_id, sentence_no AS row_no, sentence FROM ({SPLIT_SENTENCES})),
sentence_counts AS (
    SELECT quote_id, sentence_no AS row_no,
        string_agg(word || ', ' || n, ', ' ORDER BY word) AS pairs
    FROM (SELECT quote_id, sentence_no, word, count(*) AS n FROM ({SENTENCE_WORDS}) GROUP BY ALL)
    GROUP BY ALL
),
occurrences AS (
    SELECT quote_id, word,
        row_number() OVER (PARTITION BY quote_id ORDER BY first_position) AS row_no
    FROM ({_QUOTE_WORDS}) JOIN counts USING (quote_id, word)
),
totals AS (
    SELECT quote_id, word || ', ' || occurrences AS total,
        row_number() OVER (PARTITION BY quote_id ORDER BY word) AS row_no
    FROM counts
)
SELECT quote_id, row_no, coalesce(text, '') AS input_text, coalesce(sentence, '') AS sentence,
    coalesce(pairs, '') AS sentence_counts, coalesce(word, '') AS occurrence,
    coalesce(total, '') AS word_total
FROM inputs
FULL JOIN sentences USING (quote_id, row_no)
FULL JOIN sentence_counts USING (quote_id, row_no)
FULL JOIN occurrences USING (quote_id, row_no)
FULL JOIN totals USING (quote_id, row_no)
"""

TOP_WORDS_PER_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share_pct
FROM (SELECT doc_id, lang, unnest({tokenize_sql("text")}) AS word FROM documents)
GROUP BY lang, word
QUALIFY place <= 100
"""

LIVE_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT quote_id) AS quotes
FROM ({_QUOTE_WORDS})
GROUP BY word
"""
