from __future__ import annotations

import random
import re

import pytest

from ratehouse.llm import decontamination, queries
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    prose,
    table_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_matches(docs, items, min_containment=0.8):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in docs]
    scored_pairs = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
    ]
    return [match for match in scored_pairs if match[2] >= min_containment]


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    matches = brute_force_matches(
        docs, [tuple(row.values()) for row in table_rows(sample_dir, "benchmark")]
    )
    expected = []
    for doc_id, _ in docs:
        doc_matches = {
            item_id: containment
            for matched_doc_id, item_id, containment in matches
            if matched_doc_id == doc_id
        }
        expected.append(
            (
                doc_id,
                bool(doc_matches),
                len(doc_matches),
                sorted(doc_matches),
                max(doc_matches.values(), default=0.0),
            )
        )
    assert matches
    assert collect_sorted_tuples(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("least", "block_bytes"), [(0.8, 1 << 20), (0.5, 8_000)])
def test_finds_edited_and_fragmented_items_of_any_length(spark, least, block_bytes):
    rng = random.Random(5)
    items = [
        (item_id, prose(item_id, n_words))
        for item_id, n_words in enumerate([5, 6, 9, 14, 19, 20, 36, 70, 140, 400] * 4)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(2 + len(words) // 15)):
            words[rng.randrange(len(words))] = rng.choice(
                ["changed", prose(rng.random(), 100)]
            )
        docs.append(
            (
                doc_id,
                f"{prose(1000 + doc_id, rng.choice([0, 30, 2000]))} {' '.join(words)} end",
            )
        )
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, docs),
        spark.createDataFrame(items, ITEM_SCHEMA),
        min_containment=least,
        block_bytes=block_bytes,
    )
    expected = brute_force_matches(docs, items, least)
    assert sum(containment < least + 0.1 for _, _, containment in expected) >= 5
    assert collect_sorted_tuples(
        matches_df, "key.doc_id", "item_id", "containment"
    ) == sort_rows(expected)


def test_handles_edge_case_documents_and_items(spark, awkward_docs):
    passage = prose(1, 60)
    reformatted = (
        "“" + passage[:200].rpartition(" ")[0].upper().replace(" ", ",\u00a0") + "”"
    )
    items = [
        (9, reformatted),
        (3, reformatted),
        (3, reformatted),
        (1, None),
        (2, " ?! "),
        (None, "one two"),
        (5, "the"),
    ]
    benchmark_df = with_clashing_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    expected_matches = [(doc_id, [3]) for doc_id in (4, 4, None, 8, 2**62)] + [(6, [])]
    result_df = decontamination.detect_contamination(awkward_docs, benchmark_df)
    assert result_df.count() == len(edge_case_pairs())
    assert collect_sorted_tuples(
        result_df.filter("contaminated AND n_items = 1"), "doc_id", "item_ids"
    ) == sort_rows(expected_matches)
    clean_df = decontamination.drop_contaminated(awkward_docs, benchmark_df)
    assert clean_df.columns == awkward_docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in [1, 2, 3, 4, None, None, -5, 7, 9, 10]
    )


def test_lists_all_matching_items_for_a_document(spark):
    items = [(item_id, prose(item_id, 10 + item_id)) for item_id in range(200)]
    docs_df = documents(spark, [" ".join(text for _, text in reversed(items))])
    result_df = decontamination.detect_contamination(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "item_ids") == [(list(range(200)),)]


def test_handles_empty_tables(spark, awkward_docs, no_docs):
    assert (
        decontamination.detect_contamination(
            no_docs, spark.createDataFrame([(1, prose(1, 20))], ITEM_SCHEMA)
        ).count()
        == 0
    )
    clean_df = decontamination.drop_contaminated(
        awkward_docs, spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert clean_df.count() == len(edge_case_pairs())
