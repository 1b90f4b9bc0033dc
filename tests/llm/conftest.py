import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample corpus as a mapping from document id to text."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=["broadcasting", "shuffling"])
def any_spark(request, spark, shuffling_spark):
    """Run the test with each join strategy: broadcast and shuffle."""
    return spark if request.param == "broadcasting" else shuffling_spark
