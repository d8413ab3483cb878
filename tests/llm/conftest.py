import pytest

from filmsieve.llm.queries import read_corpus_table


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return read_corpus_table(spark, sample_dir).collect()
