import os

import pytest

from tallyflow.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir():
    """Return a data directory with enough labelled documents to evaluate a classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)
