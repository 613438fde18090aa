"""The shared session of the other tests, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id bigint, text string, id string, line string"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds documents from texts, numbered from 1, with extra columns whose names clash with internal ones."""
    return lambda *texts: spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, 1)], DOCUMENTS)
