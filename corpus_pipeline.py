"""Training corpus pipeline: toxicity filtering, near-deduplication, decontamination, secret redaction, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with the `labels` and `benchmark` tables. All
stages except the last preserve the input columns, including extra ones. Every stage returns an empty DataFrame for
empty input and treats null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratehouse.llm import decontamination, piece_codec, secrets, simhash, toxicity
from ratehouse.llm.piece_model import PieceModel
from ratehouse.llm.queries import read_input, training_labels
from ratehouse.operators.execution import repartition_for_parallelism
from ratehouse.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on labelled documents and drop rows scoring at or above their language's threshold.

    Rows with a null language use the default threshold. If no document is labelled, all rows are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Duplicate rows collapse to one, as do all blank texts."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row whose text contains a benchmark item, even if its id is null or duplicated."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text and recompute `n_chars` (null for null text). No rows are dropped."""
    redacted_df = secrets.redact_secrets(
        docs, secrets.fit_secret_model(secrets.generate_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids (empty for empty text) and whether they round-trip to the text."""
    return piece_codec.encode_documents(docs, PieceModel.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = repartition_for_parallelism(read_input(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
