"""Fixtures for testing the training-data operators on small corpora."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import create_df
from touchmark.llm.stages import TOKENIZER_NAME


@pytest.fixture
def docs_of(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: create_df(spark, rows, "doc_id bigint, text string")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
