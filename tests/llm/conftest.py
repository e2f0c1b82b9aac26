"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from texts (numbered from 0) or from a dict of ids, with columns whose names the operators use too."""

    def make(texts, source="a"):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        docs = spark.createDataFrame([(i, t, None, source, None) for i, t in rows], SCHEMA)
        return docs.selectExpr("*", "'x' AS component_id", "1 AS n", "'y' AS word", "2 AS size", "3 AS block")

    return make
