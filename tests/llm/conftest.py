import pytest
from tokenizers import Tokenizer

from holdfast.llm.jobs import WORD_TOKENIZER
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.sources.tables import read_table


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(word_tokenizer):
    """Return a function that computes reference token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_texts(spark, small_data):
    return dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
