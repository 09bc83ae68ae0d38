"""Toxicity filtering with a convolutional classifier and per-language decision thresholds.

The network is trained on a bounded sample of the labelled documents, and the thresholds are calibrated on all of
them. Scoring the corpus is map-only and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    from_json,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_element_at,
)

from ratehouse.llm.corpus import sample_texts, sanitize_text
from ratehouse.llm.text_cnn import TextCnn, TrainingConfig, train
from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.sources.scratch import materialize

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 24 << 20
DEFAULT_THRESHOLD = 0.5
# Minimum number of labelled documents per class for a language to get its own threshold.
MIN_EXAMPLES = 20
# Cardinality limit for `lang`. More distinct values mean that the column holds something other than languages.
MAX_LANGUAGES = 10_000

_THRESHOLD_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the rejection threshold for each calibrated language."""

    network: TextCnn
    thresholds: Mapping[str, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents (doc_id, text, lang) labelled 0 or 1 in `labels` (doc_id, toxic).

    The network trains on a hash-based sample of untruncated texts, capped at `sample_rows` and `sample_bytes`, with
    half of each budget per class. Other labels and null ids are ignored, and an id with conflicting labels is toxic.
    If a class has no examples, every text gets the same score, which is below 0.5 unless all labels are toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = broadcast_if_small(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), col("lang").cast("string")
    )
    examples = materialize(texts.join(valid_labels, "doc_id"))
    total_count, toxic_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    sample_dfs = (
        sample_texts(
            examples.filter(f"label = {n}"), sample_rows // 2, sample_bytes // 2
        )
        for n in (0, 1)
    )
    samples = [
        sample_df.toArrow().sort_by("draw")["text"].combine_chunks()
        for sample_df in sample_dfs
    ]
    sample_labels = np.repeat([0, 1], [len(sample) for sample in samples])
    network = train(
        pa.concat_arrays(samples),
        sample_labels,
        (toxic_count + 0.1) / (total_count + 1),
        settings,
    )
    scored = examples.select("lang", "label", toxicity_score(network).alias("score"))
    return ToxicityModel(network, calibrate_thresholds(scored))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1, the `threshold` for the row's `lang`, and a `rejected` flag.

    The score depends only on the text, and null is scored as empty. Null or uncalibrated languages use a threshold
    of 0.5. Rows scoring at or above the threshold are rejected. Rows are processed independently, regardless of id.
    """
    scored = docs.withColumns(
        {
            "score": toxicity_score(model.network),
            "threshold": _language_threshold(model),
        }
    )
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `with_toxicity` would reject."""
    return docs.filter(toxicity_score(model.network) < _language_threshold(model))


def toxicity_score(network: TextCnn, text: Column | str = "text") -> Column:
    """Return a column with the predicted probability that the text is toxic."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return score(sanitize_text(text))


def calibrate_thresholds(
    scored: DataFrame, min_examples: int = MIN_EXAMPLES
) -> dict[str, float]:
    """Return the `score` threshold that maximises F1 against `label` for each `lang`. Ties go to the closest to 0.5.

    Scores are binned first, which reduces each language to a few hundred rows regardless of its document count.
    """
    bin_id = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    bins = scored.groupBy("lang", bin_id.alias("step")).agg(
        F.sum("label").alias("toxic"), count("*").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    total_toxic = F.sum("toxic").over(lang_window)
    total_rows = F.sum("rows").over(lang_window)
    # Every threshold from just above the next lower non-empty bin up to this bin rejects the same documents.
    default_bin = lit(round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
    cutoff = greatest(
        least("step", default_bin), lead("step", 1, -1).over(desc_window) + 1
    )
    candidates = bins.select(
        "lang",
        cutoff.alias("cut"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + total_toxic)
        ).alias("f1"),
        least(total_toxic, total_rows - total_toxic).alias("examples"),
    ).filter(col("lang").isNotNull() & (col("examples") >= min_examples))
    best_threshold = (
        max_by("cut", struct("f1", -F.abs(col("cut") - default_bin), "cut"))
        / _THRESHOLD_STEPS
    )
    thresholds = dict(
        candidates.groupBy("lang").agg(best_threshold).take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    return thresholds


def _language_threshold(model: ToxicityModel) -> Column:
    threshold_map = from_json(
        lit(json.dumps(dict(model.thresholds))), "map<string, double>"
    )
    return coalesce(
        try_element_at(threshold_map, col("lang").cast("string")),
        lit(DEFAULT_THRESHOLD),
    )
