import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from tillscope.llm.queries import word_tokenizer_file


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to token ids directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark):
    return corpora.documents(spark, corpora.make_edge_case_rows())


@pytest.fixture
def no_docs(spark):
    return corpora.documents(spark, [])
