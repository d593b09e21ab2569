import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Documents from ``(doc_id, text)`` pairs, with columns whose names could clash."""

    def build(*rows, source="web"):
        full = [(i, text, "en", source, None, 1, "x") for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, row int, size string")

    return build
