"""Small corpus fixtures shared by the corpus operator tests."""

import os

import pytest

from modelyard.llm.corpus import BLOCK_BYTES_CONF
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_texts


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(small_dir):
    return read_texts(small_dir)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, enumerate(EDGE_CASE_TEXTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def tiny_blocks(spark):
    """Reduce the block size so that a small corpus spans many blocks and buckets, like a large one."""
    spark.conf.set(BLOCK_BYTES_CONF, "4096")
    yield
    spark.conf.unset(BLOCK_BYTES_CONF)
