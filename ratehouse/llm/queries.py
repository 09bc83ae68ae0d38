"""Queries that run each corpus operator with its production settings on a directory of `<table>.parquet` inputs.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ratehouse.llm import (
    decontamination,
    main_text,
    quality,
    secrets,
    simhash,
    substrings,
    toxicity,
    urls,
)
from ratehouse.llm.piece_codec import encode_documents
from ratehouse.llm.piece_model import PieceModel
from ratehouse.llm.token_counts import count_tokens
from ratehouse.operators.execution import repartition_for_parallelism

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)

# Documents are hashed into this many folds, one of which is held out for classifier evaluation.
NUM_FOLDS = 5


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of documents outside the holdout set."""
    return read_input(spark, data_dir, "labels").filter(~_is_holdout())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its longest match in `URL_RULES`, and whether it is allowed."""
    rule_index = urls.build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    return urls.with_url_verdicts(pages, rule_index).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule, and whether it passes all prose rules."""
    evaluated = quality.evaluate_quality(_read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 (`predicted`) and at its language's threshold."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, how many, and the item with the highest coverage."""
    return decontamination.detect_contamination(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and the SHA-256 of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and unigram score under the default SentencePiece model."""
    return count_tokens(_read_documents(spark, data_dir), PieceModel.load())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a SHA-256 of the pattern-matched spans."""
    docs = read_input(spark, data_dir, "documents")
    scanned = secrets.with_secret_spans(
        docs, secrets.fit_secret_model(secrets.generate_training_samples(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids under the default SentencePiece model and whether they round-trip."""
    return encode_documents(_read_documents(spark, data_dir), PieceModel.load())


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the path it was extracted from."""
    extracted = main_text.extract_main_text(
        repartition_for_parallelism(read_input(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_input(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
