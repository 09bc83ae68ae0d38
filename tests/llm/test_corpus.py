from __future__ import annotations

from ratehouse.llm.corpus import sample_texts
from tests.llm.corpora import documents, prose, collect_sorted_tuples
from tests.support import work_done

TEXTS = [prose(seed, 20) for seed in range(2_000)]


def test_sample_is_independent_of_partitioning_and_shuffles_few_rows(spark):
    with work_done(spark) as metrics:
        sample = collect_sorted_tuples(
            sample_texts(documents(spark, TEXTS, 8), 50, 10**6), "text"
        )
    assert len(set(sample)) == 50 and metrics["shuffled"] < 200
    assert (
        collect_sorted_tuples(
            sample_texts(documents(spark, TEXTS[::-1], 1), 50, 10**6), "text"
        )
        == sample
    )


def test_sample_returns_distinct_untruncated_texts_within_size_limit(spark):
    sample = [
        text
        for (text,) in collect_sorted_tuples(
            sample_texts(documents(spark, TEXTS[:30] * 2), 100, 1_000), "text"
        )
    ]
    assert len(set(sample)) == len(sample) and set(sample) < set(TEXTS)
    assert 800 < sum(map(len, sample)) <= 1_000
