from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ratehouse.llm import queries, toxicity
from ratehouse.llm.text_cnn import TextCnn, TrainingConfig, train
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    prose,
    table_rows,
    collect_sorted_tuples,
)

SMALL_TRAINING_CONFIG = TrainingConfig(table_bits=14, steps=300)
LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grubnik", "snarfle", "Zorblat!"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(prose if doc_id % 4 else insulting)(doc_id, 80) for doc_id in range(400)],
    )
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
    ]
    return toxicity.fit_toxicity(
        docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        settings=SMALL_TRAINING_CONFIG,
    )


def test_toxicity_query_is_accurate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(table_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    labelled_rows = [
        (label["toxic"], rows_by_id[label["doc_id"]])
        for label in table_rows(data_dir, "labels")
    ]
    for toxic, min_recall in ((1, 0.8), (0, 0.99)):
        assert (
            np.mean(
                [
                    row.rejected == toxic
                    for label, row in labelled_rows
                    if row.held_out and label == toxic
                ]
            )
            >= min_recall
        )
    assert not any(
        rows_by_id[row.doc_id].held_out
        for row in queries.training_labels(spark, data_dir).collect()
    )


def test_rejects_long_text_with_single_insult_at_either_end(spark, model):
    clean_text = prose(1000, 100_000)
    docs = documents(
        spark,
        [
            clean_text,
            f"{clean_text} GRUBNIK.",
            f"snarfle {clean_text}",
            prose(1001, 50),
            insulting(1002, 50),
        ],
    )
    assert collect_sorted_tuples(toxicity.drop_toxic(docs, model), "doc_id") == [
        (0,),
        (3,),
    ]


def test_edge_case_scores_depend_only_on_text(awkward_docs, no_docs, model):
    rows = toxicity.with_toxicity(awkward_docs, model).collect()
    assert len(rows) == len(edge_case_pairs())
    for row in rows:
        assert row.score == pytest.approx(
            model.network.probabilities(pa.array([row.text or ""]))[0], abs=1e-6
        )
        assert (row.threshold, row.rejected) == (0.5, False)
    assert toxicity.drop_toxic(awkward_docs, model).columns == awkward_docs.columns
    assert toxicity.with_toxicity(no_docs, model).count() == 0


@pytest.mark.parametrize("labels", [[], [(4, 0), (6, 0)]])
def test_rejects_nothing_when_trained_without_toxic_examples(
    spark, awkward_docs, labels
):
    model = toxicity.fit_toxicity(
        awkward_docs,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        settings=SMALL_TRAINING_CONFIG,
    )
    assert toxicity.drop_toxic(awkward_docs, model).count() == len(edge_case_pairs())


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.9),
        "de": (0.1, 0.3),
        "fr": (0.7, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    scored_df = spark.createDataFrame(
        [*rows, ("es", 0, 0.1), ("es", 1, 0.2)], "lang string, label int, score double"
    )
    assert toxicity.calibrate_thresholds(scored_df) == {
        "en": 0.5,
        "de": 0.3,
        "fr": 0.705,
    }


def test_applies_language_specific_threshold(spark, model):
    docs = documents(spark, [prose(7, 30)] * 2).withColumn(
        "lang", when(col("doc_id") == 0, "de")
    )
    assert collect_sorted_tuples(
        toxicity.drop_toxic(docs, toxicity.ToxicityModel(model.network, {"de": 0.0})),
        "doc_id",
    ) == [(1,)]


def test_wide_filters_learn_word_order():
    def make_dataset(seeds):
        phrases = ["lost get", "get lost"]
        texts = [
            f"{prose(seed, 4)} {phrases[seed % 2]} {prose(-seed - 10**6, 4)}"
            for seed in seeds
        ]
        return pa.array(texts), np.array(seeds) % 2

    network = train(*make_dataset(range(400)), 0.5, TrainingConfig(table_bits=14))
    texts, labels = make_dataset(range(400, 600))
    assert np.mean((network.probabilities(texts) >= 0.5) == labels) >= 0.95


def test_gradients_match_finite_differences():
    network = TextCnn(TrainingConfig(table_bits=8), np.random.default_rng(0))
    network.table *= 50
    texts = pa.array([prose(seed, 6) for seed in range(4)])
    labels = np.array([0, 1, 0, 1])

    def compute_loss():
        return -np.mean(np.log(np.abs(1 - labels - network.probabilities(texts))))

    dense_grads, row_indices, row_grads = network.gradients(
        np.split(network.table_rows(texts)[0], 4), labels, np.zeros((2, 256))
    )
    embedding_grad = np.zeros_like(network.table)
    np.add.at(embedding_grad, row_indices, row_grads)
    for weights, gradient in zip(
        [*network.dense_weights(), network.table], [*dense_grads, embedding_grad]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weights[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.05
        )
        weights[index] -= 1e-3
