import pytest
from tokenizers import Tokenizer

from pairwright.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes text directly with the tokenizer and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
