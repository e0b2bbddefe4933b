import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) rows, with extra columns whose names clash with results."""

    def make(rows):
        rows = [(i, t, "en", "s", 0, 1.0, "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, count string")

    return make
