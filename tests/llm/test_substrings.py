from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest

from ratehouse.llm import queries, substrings
from ratehouse.llm.substrings import DifferenceCover, remove_repeated_passages
from ratehouse.sql_text import load_sql
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, physical_plan, run_duckdb_query

COLUMNS = ("doc_id", "text", "n_words", "n_removed")


def brute_force_dedup_substrings(pairs, width):
    docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in pairs
    ]
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, words)
        for doc_id, words in docs
    ]
    min_ranks = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - width + 1):
            min_ranks.setdefault(tuple(words[start : start + width]), rank)
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if min_ranks[tuple(words[i : i + width])] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def test_difference_cover_generates_all_differences_modulo_period():
    for window in range(1, 130):
        cover = DifferenceCover.for_window(window)
        assert {
            (a - b) % cover.period for a in cover.residues for b in cover.residues
        } == set(range(cover.period))
    assert DifferenceCover.for_window(13).residues == (0, 1, 3)


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.substring_dedup(spark, sample_dir),
        run_duckdb_query(sample_dir, load_sql("substring_dedup")),
    )


def test_text_column_is_scanned_once(spark, sample_dir):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = remove_repeated_passages(
        queries.read_input(no_broadcast_session, sample_dir, "documents")
    )
    result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*text", final_plan)) == 1


def test_removes_window_length_passages_but_not_shorter_ones_at_every_alignment(spark):
    texts, expected = [], []
    for source_offset in range(7):
        for copy_offset in range(7):
            for length in (12, 13):
                passage = [f"w{len(texts)}-{i}" for i in range(length)]
                texts += [
                    " ".join(["x"] * source_offset + passage),
                    " ".join(["y"] * copy_offset + passage + ["z"]),
                ]
                expected += [[], [(copy_offset, copy_offset + 13)] * (length == 13)]
    for partitions in (1, 8):
        deduped_df = remove_repeated_passages(
            documents(spark, texts).repartition(partitions)
        ).orderBy("doc_id")
        assert [
            list(map(tuple, row.removed)) for row in deduped_df.collect()
        ] == expected


@pytest.mark.parametrize(
    ("width", "alphabet"), [(13, "ab"), (4, "abcdef"), (1, "abcdefgh"), (20, "aaaaaab")]
)
def test_repetitive_random_texts_match_brute_force(spark, width, alphabet):
    rng = random.Random(width)
    pairs = [
        (rng.randrange(150), " ".join(rng.choices(alphabet, k=rng.randrange(60))))
        for _ in range(200)
    ]
    deduped_df = remove_repeated_passages(documents(spark, pairs, 8), width)
    assert collect_sorted_tuples(deduped_df, *COLUMNS) == sort_rows(
        brute_force_dedup_substrings(pairs, width)
    )


def test_edge_case_rows_match_brute_force(awkward_docs, no_docs):
    assert collect_sorted_tuples(
        remove_repeated_passages(awkward_docs), *COLUMNS
    ) == sort_rows(brute_force_dedup_substrings(edge_case_pairs(), 13))
    assert remove_repeated_passages(no_docs).count() == 0


def test_handles_input_with_only_null_or_blank_text(spark):
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, [None, " "])), *COLUMNS
    ) == [(0, "", 0, 0), (1, "", 0, 0)]


@pytest.mark.parametrize("partitions", [1, 40])
def test_truncated_and_edited_copies_match_brute_force(spark, partitions):
    rng = random.Random(6)
    sources = [prose(seed, 80).split() for seed in range(12)]

    def sample_excerpt():
        start = rng.randrange(60)
        words = rng.choice(sources)[start : start + rng.randrange(5, 60)]
        return [rng.choice("xyz") if rng.random() < 0.03 else word for word in words]

    pairs = [
        (
            rng.randrange(400),
            " ".join(sample_excerpt() + sample_excerpt() * rng.randrange(3)),
        )
        for _ in range(300)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, pairs).repartition(partitions)
    )
    assert collect_sorted_tuples(deduped_df, *COLUMNS) == sort_rows(
        brute_force_dedup_substrings(pairs, 13)
    )


def test_batch_emits_one_row_per_anchor_for_shared_passage():
    texts = [f"{prose(1, 40)} {i}" for i in range(500)]
    batch = pa.RecordBatch.from_pydict(
        {"rank": range(500), "variant": [0] * 500, "text": texts}
    )
    anchors = substrings._extract_anchors(DifferenceCover.for_window(13), batch)
    assert (anchors["settled"] | anchors["contested"])[
        anchors["rank"].to_numpy() > 0
    ].all()
    assert len(set(anchors["anchor"])) == len(anchors["anchor"])
