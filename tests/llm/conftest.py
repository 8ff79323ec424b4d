"""Small tables of documents for the training-data operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, extra string"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts, or from (doc_id, text, source); ``extra`` clashes with no operator."""

    def make(rows, columns=()):
        rows = [(i, r, "a") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        table = spark.createDataFrame([(i, t, "en", s, "x") for i, t, s in rows], SCHEMA)
        for name in columns:
            table = table.selectExpr("*", f"'clash' as `{name}`")
        return table

    return make
