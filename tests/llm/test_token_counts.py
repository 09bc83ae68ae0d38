from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ratehouse.llm import queries
from ratehouse.llm.piece_model import DEFAULT_MODEL_FILE, PieceType, PieceModel
from ratehouse.llm.token_counts import PrefixTrie, count_tokens
from ratehouse.llm.transducers import Symbols
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    table_rows,
    collect_sorted_tuples,
)
from tests.llm.piece_models import (
    VARIANTS,
    build_model_bytes,
    edge_case_texts,
    random_texts,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def reference_viterbi(text, scores, unknown_score):
    """Return the score (in millionths) and token count of the whole text's best segmentation, without prefix sharing."""
    symbols = (" " + text).replace(" ", "▁") if text else ""
    best = [(0, 0)]
    for end in range(1, len(symbols) + 1):
        candidates = [
            (start, symbols[start:end]) for start in range(max(end - 16, 0), end)
        ]
        candidates = [
            (best[start][0] + scores[piece], best[start][1] + 1)
            for start, piece in candidates
            if piece in scores
        ]
        if symbols[end - 1] not in scores:
            candidates.append(
                (
                    best[-1][0] + unknown_score,
                    best[-1][1] + len(symbols[end - 1].encode()),
                )
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


def test_token_counts_query_matches_sentencepiece(spark, sample_dir, library):
    expected = [
        (row["doc_id"], len(library.encode(row["text"])))
        for row in table_rows(sample_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == sort_rows(expected)


def test_forward_scores_match_reference_viterbi(spark, library):
    model = PieceModel.load()
    texts = edge_case_texts()
    log_probs = model.log_probabilities()
    scores = {
        piece: round(log_probs[piece_id] * 1e6)
        for piece, piece_id in model.ids(PieceType.NORMAL).items()
    }
    unknown_score = min(scores.values()) - 10**7
    for text, row in zip(
        texts, count_tokens(documents(spark, texts), model).orderBy("doc_id").collect()
    ):
        assert (
            round(row.unigram_score * 1e6),
            row.n_unigram_tokens,
        ) == reference_viterbi(text, scores, unknown_score)
        assert row.n_tokens == len(library.encode(text))


@pytest.mark.parametrize("variant", VARIANTS)
def test_model_variant_counts_match_sentencepiece(spark, variant):
    model_bytes = build_model_bytes(*variant)
    texts = random_texts("aabbcc   é😀")
    rows = (
        count_tokens(documents(spark, texts), PieceModel.parse(model_bytes))
        .orderBy("doc_id")
        .collect()
    )
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert [row.n_tokens for row in rows] == list(map(len, expected))


def test_handles_edge_case_rows_and_empty_input(spark, awkward_docs, no_docs, library):
    model = PieceModel.load()
    expected = [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in edge_case_pairs()
    ]
    assert collect_sorted_tuples(
        count_tokens(awkward_docs, model), "doc_id", "n_tokens"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(count_tokens(documents(spark, [None]), model)) == [
        (0, 0, 0, 0.0)
    ]
    assert count_tokens(no_docs, model).count() == 0


def test_trie_stores_shared_prefix_once():
    trie = PrefixTrie(
        Symbols(
            np.array(list(map(ord, "teatentex")), np.uint32), np.array([0, 3, 6, 8, 9])
        )
    )
    assert len(trie.codes) == len(["", "t", "x", "te", "tea", "ten"])
    assert trie.parents[trie.terminals[:2]].tolist() == [trie.terminals[2]] * 2
