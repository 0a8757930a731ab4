"""A helper for tables of documents made up for a test."""

import pytest


@pytest.fixture
def documents(spark):
    def make(texts, **more):
        """Rows with ids from 0, and columns whose names clash with those of the jobs."""
        rows = [(k, t, "en", "x", len(t or ""), 1.0, "y") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, label string")
    return make
