"""Date and currency dimensions. Rows are never deleted, so foreign keys in existing facts stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from ratehouse.functions.dates import calendar_columns
from ratehouse.operators.constraints import require_unique
from ratehouse.operators.execution import cached, run_concurrently
from ratehouse.operators.numbering import assign_sequential_ids
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, STAGE_RATES
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

CURRENCY_ATTRIBUTES = ("num_code", "nominal", "name")


def build_new_date_rows(
    quotes: DataFrame, dim_date: DataFrame, locale: str = "en"
) -> DataFrame:
    """Build rows for quoted dates missing from the date dimension. Dates without quotes aren't filled in."""
    new_dates = (
        quotes.select(col("rate_date").alias("full_date"))
        .distinct()
        .join(dim_date, "full_date", "left_anti")
    )
    return new_dates.withColumns(calendar_columns(col("full_date"), locale)).select(
        *DIM_DATE.columns
    )


def summarize_currency_attributes(quotes: DataFrame) -> DataFrame:
    """Return the first date, last date and quote count for each combination of currency code and attributes."""
    return quotes.groupBy("char_code", *CURRENCY_ATTRIBUTES).agg(
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        count("*").alias("quotes"),
    )


def get_latest_currency_attributes(quotes: DataFrame) -> DataFrame:
    """Return one row per currency code, with its first quote date and its most recent attributes in `latest`."""
    # Pre-aggregate to a few rows per code with a hash aggregate; taking the max struct directly would sort all quotes.
    grouped_by_code = summarize_currency_attributes(quotes).groupBy("char_code")
    latest = F.max(struct("last_date", *CURRENCY_ATTRIBUTES))
    return grouped_by_code.agg(
        F.min("first_date").alias("first_date"), latest.alias("latest")
    )


def merge_currencies(dim_currency: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the dimension with each quoted code's latest attributes upserted. New codes have no surrogate key yet."""
    latest = col("latest")
    is_new = col("currency_key").isNull()
    # Null attributes also overwrite existing values, so check whether the code was quoted instead of coalescing.
    columns = {
        name: when(latest.isNotNull(), latest[name]).otherwise(col(name))
        for name in CURRENCY_ATTRIBUTES
    }
    columns["is_active"] = is_new | col("is_active")
    columns["valid_from"] = when(is_new, col("first_date")).otherwise(col("valid_from"))
    joined = dim_currency.join(
        get_latest_currency_attributes(quotes), "char_code", "full"
    )
    return joined.withColumns(columns).select(*DIM_CURRENCY.columns)


def assign_currency_keys(currencies: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to new currencies in code order. Existing keys never change."""
    is_new = col("currency_key").isNull()
    new_count, max_key = currencies.agg(count_if(is_new), F.max("currency_key")).first()
    existing_rows = currencies.filter(~is_new)
    new_rows = currencies.filter(is_new).drop("currency_key")
    return existing_rows.unionByName(
        assign_sequential_ids(
            new_rows, new_count, ["char_code"], "currency_key", max_key or 0
        )
    )


def extend_dim_date(
    warehouse: Warehouse, quotes: DataFrame, locale: str = "en"
) -> None:
    """Append newly quoted dates to the date dimension, with month and day names in the given locale."""
    table = warehouse.table(DIM_DATE)
    table.create()
    # There is only one row per day, so write a single small file.
    with cached(
        build_new_date_rows(quotes, table.read(), locale).repartition(1)
    ) as new_dates:
        if not new_dates.isEmpty():
            table.append(new_dates)


def update_dim_currency(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Upsert the quoted currencies into the stored dimension, validating key and code uniqueness before writing."""
    table = warehouse.table(DIM_CURRENCY)
    with cached(merge_currencies(table.read(), quotes)) as currencies:
        merged = assign_currency_keys(currencies)
        run_concurrently(
            warehouse.spark,
            lambda: require_unique(merged, ["currency_key"], DIM_CURRENCY.name),
            lambda: require_unique(merged, ["char_code"], DIM_CURRENCY.name),
        )
        table.replace(merged)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension extended with the dates in the staging table."""
    warehouse = Warehouse.trial(spark, data_dir, DIM_DATE)
    extend_dim_date(warehouse, read_table(spark, data_dir, STAGE_RATES))
    return warehouse.read(DIM_DATE)


def build_dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency dimension updated with the codes and attributes in the staging table."""
    warehouse = Warehouse.trial(spark, data_dir, DIM_CURRENCY)
    update_dim_currency(warehouse, read_table(spark, data_dir, STAGE_RATES))
    return warehouse.read(DIM_CURRENCY)
