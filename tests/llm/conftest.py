import pytest

from starloom.llm.tables import read_documents
from tests.llm.corpus import DOCUMENTS, BENCHMARK_ITEMS, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """A corpus with duplicate texts, rows and ids, shared passages, nulls, a very long text and conflicting column names."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        benchmark=BENCHMARK_ITEMS,
    )


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture
def docs(spark, corpus_dir):
    return read_documents(spark, corpus_dir)


@pytest.fixture
def results_of():
    """Return a helper that collects an operator's output and asserts that it only appended columns to its input."""

    def collect_and_check(input_df, result_df):
        rows = result_df.collect()
        num_input_columns = len(input_df.columns)
        assert result_df.columns[:num_input_columns] == input_df.columns
        assert sorted(repr(tuple(row[:num_input_columns])) for row in rows) == sorted(
            repr(tuple(row)) for row in input_df.collect()
        )
        return rows

    return collect_and_check
