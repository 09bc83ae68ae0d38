from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import edge_case_pairs, documents, with_clashing_columns


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """Return `edge_case_pairs` as a DataFrame, with some null metadata and extra columns to test name collisions."""
    docs_df = documents(spark, edge_case_pairs())
    columns_with_nulls = {
        name: when(col("doc_id") % 2 == 0, col(name))
        for name in ("lang", "source", "n_chars")
    }
    return with_clashing_columns(docs_df.withColumns(columns_with_nulls))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
