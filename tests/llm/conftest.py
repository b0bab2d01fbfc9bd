"""Small document tables made up for these tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a ``documents`` table from texts, or from (doc_id, text, source) rows."""
    def make(rows):
        rows = [row if isinstance(row, tuple) else (i, row, "a") for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows],
                                     DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_documents(spark, odd):
    """Documents with nulls and repeated rows, and columns named like internal ones."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    return docs.withColumns({name: F.lit(1) for name in ("node", "component", "n", "mark", "part", "size")})
