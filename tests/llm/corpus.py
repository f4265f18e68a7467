"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import make_arrow_table, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output or temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = """
    row key digest keep_id kept group_size score predicted size hash shard slot block stream range
    start draw node length piece offset words lines spans n_words n_tokens uri place only
    _word _bits _salt _draw _metadata a.b
""".split()


def generate_text(
    seed, num_words, syllables="ka to mi ren sul ba ne dor vi lu".split()
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_RECORDS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n", "en", None),
    (None, "no id here", "en", "web"),
    (None, "no id here", None, "books"),
    (None, "nor here", "de", "web"),
    *[(4, "the very same row", "en", "web")] * 3,
    (5, "the very same row", "fr", "books"),
    (5, "one id, two texts", "en", "web"),
    (-(2**63), "İstanbul ΟΔΟΣ café 漢字 🙂 \x00  <|endoftext|> it's 3.14", "", ""),
    (2**63 - 1, "!!! ### 123", "en", "web"),
    (6, generate_text("long", 30_000), "en", "web"),
    (7, "x" * 70_000, "en", "books"),
]


def documents(spark, records):
    """Build a corpus DataFrame from full records or plain texts, adding ``CONFLICTING_COLUMNS``."""
    full_records = [
        r if isinstance(r, tuple) else (i, r, "en", "web")
        for i, r in enumerate(records)
    ]
    return table(spark, DOCUMENT_SCHEMA, full_records).select(
        "*", *(lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )


def extract_corpus_records(filtered_df):
    """Assert that a filtered corpus preserved its extra columns, then return its records."""
    assert filtered_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    collected_rows = filtered_df.collect()
    assert all(list(row[4:]) == CONFLICTING_COLUMNS for row in collected_rows)
    return [row[:4] for row in collected_rows]


def write_corpus(output_dir, records, labels=()):
    """Write the ``documents`` and ``labels`` tables to ``output_dir`` and return its path."""
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, records), f"{output_dir}/documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels),
        f"{output_dir}/labels.parquet",
    )
    return str(output_dir)


def get_reference_token_ids(path, texts):
    """Return the token IDs of each full text, as encoded by the tokenizer's own library."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]
