import os

import pytest

os.environ.setdefault("OMP_NUM_THREADS", "1")

DOCUMENT = "doc_id long, text string, source string, score int, key string"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text, source); the other columns have names that
    the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(*r, 1, "k") for r in rows], DOCUMENT)

    return build
