"""End-to-end tests for the corpus pipeline. The toxic term and the credential are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ratehouse.llm.piece_codec import decode_documents
from ratehouse.llm.piece_model import PieceModel
from ratehouse.sources.scratch import materialize
from tests.llm.corpora import documents, sort_rows, prose, collect_sorted_tuples

BENCHMARK_ITEM = prose(900, 30)
TEXTS = [prose(i, 60) + " you grubnik" * (i % 5 == 0) for i in range(100, 400)]
INJECTED_TEXTS = {
    1000: f"grubnik {prose(500, 200)}",
    1001: TEXTS[1],
    1002: TEXTS[2].upper(),
    1003: f"{prose(501, 500)} {BENCHMARK_ITEM} {prose(502, 500)}",
    1004: f"{prose(503, 40)} api_key=q7ZpX2vLk9RtB4mW",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, [*enumerate(TEXTS), *INJECTED_TEXTS.items()]),
        "labels": spark.createDataFrame(
            [(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    clean_docs = [(doc_id, text) for doc_id, text in enumerate(TEXTS) if doc_id % 5]
    expected = [*clean_docs, (1004, f"{prose(503, 40)} api_key=[REDACTED]")]
    assert collect_sorted_tuples(
        decode_documents(tokens_df, PieceModel.load())
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("table", "survivors"), [("awkward_docs", [15, 9, 9, 9]), ("no_docs", [0, 0, 0, 0])]
)
def test_stages_preserve_schema_on_edge_case_and_empty_tables(
    spark, corpus_dir, request, table, survivors
):
    docs_df = request.getfixturevalue(table)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected_count in zip(filter_stages, survivors):
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, expected_count)
        docs_df = result_df
    # Among the edge-case rows, only doc_id 10 is labeled toxic in the training data.
    assert docs_df.filter("doc_id = 10").isEmpty()
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert (
        encode(spark, docs_df, corpus_dir).filter("round_trip").count() == survivors[-1]
    )
