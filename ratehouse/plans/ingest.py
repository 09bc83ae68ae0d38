"""Ingestion: validate each publisher document as a whole and upsert the accepted quotes into the raw table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from ratehouse.functions.dates import run_timestamp
from ratehouse.functions.decimals import parse_decimal, parse_integer
from ratehouse.operators.execution import cached, run_concurrently
from ratehouse.operators.keyed import get_latest_per_key
from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES, TableSpec
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.datasets import read_table
from ratehouse.sources.documents import (
    FIELD_COLUMNS,
    parse_documents,
    is_successful_response,
)
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse

# Defaults for missing fields, and the maximum code lengths allowed in the raw table.
DEFAULT_NOMINAL = "1"
DEFAULT_NAME = ""
DEFAULT_VALUE = "0"
CHAR_CODE_LENGTH, NUM_CODE_LENGTH = 3, 10

# Verdicts that reject a document. The other verdicts are `ok` and `no_quotes`.
REJECTION_REASONS = ("http_error", "malformed", "bad_quote")

# Tracks which archived documents have been processed, regardless of verdict.
INGESTED_DOCUMENTS = TableSpec(
    "raw", "ingested_documents", {"fetch_id": "bigint"}, key=("fetch_id",)
)

REJECTED_DOCUMENTS = TableSpec(
    "quarantine",
    "rejected_documents",
    {
        "fetch_id": "bigint",
        "rate_date": "date",
        "verdict": "string",
        "quotes": "int",
        "bad_quotes": "int",
    },
    key=("fetch_id",),
)

REJECTED_FIELDS = TableSpec(
    "quarantine",
    "rejected_fields",
    {
        "fetch_id": "bigint",
        "position": "int",
        "field": "string",
        "rate_date": "date",
        "reason": "string",
        "field_text": "string",
    },
    key=("fetch_id", "position", "field"),
)


def extract_quotes(documents: DataFrame) -> DataFrame:
    """Return one row per quote in each parseable document, preserving the original field text."""
    return _explode_quotes(parse_documents(documents)).select(
        "fetch_id", "position", "rate_date", "quote.*"
    )


def classify_documents(documents: DataFrame) -> DataFrame:
    """Parse and validate documents, returning them with typed quotes, a `bad_quotes` count and a `verdict`.

    Validation runs on the quotes array before it is exploded, so the all-or-nothing rule needs no shuffle.
    """
    typed_df = parse_documents(documents).withColumn(
        "quotes", transform("quotes", _with_numeric_fields)
    )
    invalid_quotes = F.filter(
        "quotes", lambda quote: coalesce(*_field_errors(quote).values()).isNotNull()
    )
    verdict = (
        when(~is_successful_response(col("http_status")), "http_error")
        .when(col("quotes").isNull(), "malformed")
        .when(array_size("quotes") == 0, "no_quotes")
        .when(col("bad_quotes") > 0, "bad_quote")
        .otherwise("ok")
    )
    return typed_df.withColumn("bad_quotes", array_size(invalid_quotes)).withColumn(
        "verdict", verdict
    )


def summarize_verdicts(classified_df: DataFrame) -> DataFrame:
    """Return one row per classified document with its verdict and its total and invalid quote counts."""
    return classified_df.select(
        "fetch_id",
        "rate_date",
        "verdict",
        array_size("quotes").alias("quotes"),
        "bad_quotes",
    )


def build_quote_writes(classified_df: DataFrame, load_time: Column) -> DataFrame:
    """Convert each quote in the accepted documents to a raw table row with its `fetch_id` and `position`.

    Quotes use the requested date because the publisher returns an earlier day's rates for non-business days.
    """
    return _explode_quotes(classified_df.filter(col("verdict") == "ok")).select(
        "rate_date",
        "quote.num_code",
        "quote.char_code",
        "quote.nominal",
        coalesce("quote.name", lit(DEFAULT_NAME)).alias("name"),
        "quote.value",
        load_time.alias("load_dttm"),
        "fetch_id",
        "position",
    )


def get_latest_accepted_quotes(
    classified_df: DataFrame, load_time: Column
) -> DataFrame:
    """Return accepted quotes as raw rows deduplicated by key, keeping the highest `fetch_id`, then `position`."""
    writes = build_quote_writes(classified_df, load_time)
    return get_latest_per_key(
        writes, RAW_RATES.sort_key, ["fetch_id", "position"]
    ).drop("position")


def find_invalid_fields(documents: DataFrame) -> DataFrame:
    """Return one row per field that fails validation, with the reason and the original text."""
    quotes = _explode_quotes(parse_documents(documents))
    quote = col("quote")
    field_checks = [
        struct(
            lit(tag).alias("field"),
            reason.alias("reason"),
            quote[FIELD_COLUMNS[tag]].alias("field_text"),
        )
        for tag, reason in _field_errors(_with_numeric_fields(quote)).items()
    ]
    fields = quotes.select(
        "fetch_id", "position", "rate_date", inline(array(*field_checks))
    )
    return fields.filter(col("reason").isNotNull()).select(*REJECTED_FIELDS.columns)


def upsert_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    load_time: Column,
    newer_by: Sequence[str] = (),
) -> None:
    """Parse the documents once, quarantine the rejected ones, and upsert accepted quotes into the raw table."""
    with cached(classify_documents(documents)) as classified_df:
        upsert_classified_documents(warehouse, classified_df, load_time, newer_by)


def upsert_classified_documents(
    warehouse: Warehouse,
    classified_df: DataFrame,
    load_time: Column,
    newer_by: Sequence[str] = (),
) -> None:
    """Quarantine rejected documents and upsert accepted quotes, given the output of `classify_documents`."""
    verdicts = {
        verdict for (verdict,) in classified_df.select("verdict").distinct().collect()
    }
    write_tasks = []
    if verdicts.intersection(REJECTION_REASONS):
        rejected_df = summarize_verdicts(
            classified_df.filter(col("verdict").isin(*REJECTION_REASONS))
        ).distinct()
        write_tasks.append(
            lambda: warehouse.table(REJECTED_DOCUMENTS).upsert(rejected_df)
        )
    if "ok" in verdicts:
        write_tasks.append(
            lambda: warehouse.table(RAW_RATES).upsert(
                get_latest_accepted_quotes(classified_df, load_time), newer_by
            )
        )
    run_concurrently(warehouse.spark, *write_tasks)


def find_pending_fetches(warehouse: Warehouse) -> DataFrame:
    """Return (fetch_id, rate_date) for archived documents that have not been ingested yet."""
    archived_df = warehouse.read(RATE_DOCUMENTS).select("fetch_id", "rate_date")
    return archived_df.join(warehouse.read(INGESTED_DOCUMENTS), "fetch_id", "left_anti")


def read_archived_documents(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Read the documents for the given (fetch_id, rate_date) rows, scanning only the matching archive partitions."""
    archived_df = warehouse.table(RATE_DOCUMENTS).read(around=fetches)
    return archived_df.join(
        broadcast_if_small(fetches.select("fetch_id")), "fetch_id", "left_semi"
    )


def load_documents(
    warehouse: Warehouse, documents: DataFrame, clock: datetime | None = None
) -> None:
    """Run the daily ingestion. Every upserted row gets `clock` as its load time, even if its content is unchanged."""
    upsert_documents(warehouse, documents, run_timestamp(clock))


def load_pending(warehouse: Warehouse, clock: datetime | None = None) -> None:
    """Ingest pending archived documents. If a run is interrupted, the next one reloads the same documents."""
    pending_df = materialize(find_pending_fetches(warehouse))
    if not pending_df.isEmpty():
        load_documents(warehouse, read_archived_documents(warehouse, pending_df), clock)
        warehouse.table(INGESTED_DOCUMENTS).append(pending_df.select("fetch_id"))


def ingest_rates(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Ingest the archived documents and return the resulting raw table."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_RATES)
    load_documents(warehouse, read_table(spark, data_dir, RATE_DOCUMENTS), clock)
    return warehouse.read(RAW_RATES)


def shred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote in the archived documents as text, without applying defaults or validation."""
    return extract_quotes(read_table(spark, data_dir, RATE_DOCUMENTS))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived document passes validation, with the reason for any rejection."""
    return summarize_verdicts(
        classify_documents(read_table(spark, data_dir, RATE_DOCUMENTS))
    )


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived documents' quarantined fields so they can be fixed or reported to the publisher."""
    invalid_fields = find_invalid_fields(read_table(spark, data_dir, RATE_DOCUMENTS))
    return Warehouse.trial(spark, data_dir).store(REJECTED_FIELDS, invalid_fields)


def _explode_quotes(parsed_df: DataFrame) -> DataFrame:
    exploded_df = parsed_df.select(
        *parsed_df.drop("quotes").columns,
        posexplode("quotes").alias("position", "quote"),
    )
    return exploded_df.withColumn("position", col("position") + 1)


def _with_numeric_fields(quote: Column) -> Column:
    nominal = parse_integer(coalesce(quote["nominal_text"], lit(DEFAULT_NOMINAL)))
    value = parse_decimal(coalesce(quote["value_text"], lit(DEFAULT_VALUE)))
    return quote.withField("nominal", nominal).withField("value", value)


def _field_errors(quote: Column) -> dict[str, Column]:
    """Map each field tag to its validation error, or null if valid. `quote` must include the parsed numeric fields."""

    def validate_code(text: Column, max_length: int) -> Column:
        return (
            when(text.isNull(), "absent")
            .when(text == "", "empty")
            .when(length(text) > max_length, "too_long")
        )

    def validate_number(text: Column, parsed: Column) -> Column:
        return when(text == "", "empty").when(parsed.isNull(), "bad_number")

    return {
        "NumCode": validate_code(quote["num_code"], NUM_CODE_LENGTH),
        "CharCode": validate_code(quote["char_code"], CHAR_CODE_LENGTH),
        "Nominal": validate_number(quote["nominal_text"], quote["nominal"]),
        "Name": when(quote["name"] == "", "empty"),
        "Value": validate_number(quote["value_text"], quote["value"]),
    }
