from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratehouse.llm import quality, queries
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    prose,
    table_rows,
    collect_sorted_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_query_matches_reference_counts_and_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for document in table_rows(sample_dir, "documents"):
        row, counts = rows_by_id[document["doc_id"]], expected_counts(document["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in table_rows(sample_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row.kept) for label, row in labelled_rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_edge_case_counts_match_reference(awkward_docs, no_docs):
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in edge_case_pairs()]
    assert collect_sorted_tuples(
        quality.evaluate_quality(awkward_docs), "doc_id", *COUNT_COLUMNS
    ) == sort_rows(expected)
    assert quality.drop_low_quality(awkward_docs).columns == awkward_docs.columns
    assert quality.evaluate_quality(no_docs).count() == 0


def test_small_alphabet_counts_match_reference(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#", "\r\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    expected = [(doc_id, *expected_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_tuples(
        quality.evaluate_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    ) == sort_rows(expected)


def test_each_rule_flags_only_its_own_violation(spark):
    words = prose(5, 100).split()
    phrase = "one two three four five"
    lines = [prose(seed, 10) for seed in range(10)]
    cases = [
        (" ".join(words), []),
        (" ".join(words[:10]), []),
        (" ".join(words[:9]), ["too_short"]),
        (None, ["too_short"]),
        (" ".join([phrase, *words[:40], phrase]), []),
        (" ".join([phrase, *words[:39], phrase]), ["repetitive"]),
        (" ".join(word * 4 for word in words[:20]), ["odd_word_length"]),
        (" ".join([*words, "#" * 11]), ["many_symbols"]),
        (" ".join([*words, *map(str, range(100, 150))]), ["few_letters"]),
        (" ".join(words).upper(), ["shouting"]),
        (" ".join(word for word in words if len(word) == 6), ["few_stop_words"]),
        ("\nShare\n".join(lines), ["repeated_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["mostly_bullets"]),
        ("...\n".join(lines), ["cut_off_lines"]),
    ]
    docs = documents(spark, [text for text, _ in cases])
    rows = quality.evaluate_quality(docs).orderBy("doc_id").collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]
    assert collect_sorted_tuples(quality.drop_low_quality(docs), "doc_id") == [
        (0,),
        (1,),
        (4,),
    ]


def test_custom_rules_compile_to_projection_without_python_udfs(spark, sample_dir):
    docs = queries.read_input(spark, sample_dir, "documents")
    verdicts_df = quality.evaluate_quality(
        docs, [quality.QualityRule("too_long", "words", maximum=100)]
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"^[ +\-*()\d]*(\w+)", plan, re.MULTILINE)) <= {
        "Project",
        "ColumnarToRow",
        "FileScan",
    }
    assert verdicts_df.filter("kept <> (n_words <= 100)").isEmpty()
    with pytest.raises(ValueError, match="unknown measures"):
        quality.evaluate_quality(
            docs, [quality.QualityRule("odd", "beauty", minimum=1)]
        )
