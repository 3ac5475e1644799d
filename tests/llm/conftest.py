import os

import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs in every column and repeated rows."""
    return spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
