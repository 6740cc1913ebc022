import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Documents from texts; ids count from 0."""
    def build(texts, **columns):
        rows = [(i, t, *[c[i] for c in columns.values()]) for i, t in enumerate(texts)]
        kinds = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")
    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
