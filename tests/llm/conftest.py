import random

import pytest
from tokenizers import Tokenizer

from starforge.llm.bpe import get_default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_sentences,
    read_texts,
    write_documents,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Write the sample documents, two copies of each edge case, and two 300 KB near-duplicates."""
    long_text = random_sentences(random.Random(1), 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *read_texts(data_root / "sf0.01").values(),
        *EDGE_CASE_TEXTS,
        f"{long_text} End.",
    ]
    return write_documents(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())
