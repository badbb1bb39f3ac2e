"""Fixtures for the corpus operators: small tables that tests write down themselves."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, name string"


@pytest.fixture
def make_docs(spark):
    """A table of documents from texts or (doc_id, text) pairs, with more columns whose names operators use too."""

    def make(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, "made up", len(t or ""), 0.5, "x") for i, t in pairs], SCHEMA)

    return make
