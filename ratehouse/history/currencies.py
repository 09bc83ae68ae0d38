"""Change history of each currency's numeric code, nominal and name. The dimension keeps only the latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub

from ratehouse.operators.series import find_consecutive_runs
from ratehouse.plans.dimensions import (
    CURRENCY_ATTRIBUTES,
    summarize_currency_attributes,
)
from ratehouse.schemas import STAGE_RATES, TableSpec
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

CURRENCY_PERIODS = TableSpec(
    "warehouse",
    "currency_periods",
    {
        "char_code": "string",
        "version": "int",
        "num_code": "string",
        "nominal": "int",
        "name": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "quotes": "bigint",
    },
    key=("char_code", "version"),
)


def build_attribute_versions(quotes: DataFrame) -> DataFrame:
    """Return one row per currency code and distinct attribute combination, even if the combination recurs later."""
    currency_window = Window.partitionBy("char_code")
    return summarize_currency_attributes(quotes).select(
        "char_code",
        "first_date",
        *CURRENCY_ATTRIBUTES,
        "last_date",
        "quotes",
        F.min("first_date").over(currency_window).alias("code_first_date"),
        count("*").over(currency_window).cast("int").alias("versions"),
        (col("last_date") == F.max("last_date").over(currency_window)).alias(
            "is_current"
        ),
    )


def build_attribute_periods(quotes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period of unchanged attributes, valid until the day before the next."""
    return find_consecutive_runs(quotes, *CURRENCY_ATTRIBUTES).select(
        "char_code",
        col("run").alias("version"),
        *CURRENCY_ATTRIBUTES,
        col("first_date").alias("valid_from"),
        date_sub("next_date", 1).alias("valid_to"),
        col("next_date").isNull().alias("is_current"),
        "quotes",
    )


def currency_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute combination in stage, showing the conflicts that a dimension load must resolve."""
    return build_attribute_versions(read_table(spark, data_dir, STAGE_RATES))


def currency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the SCD Type 2 history of the currencies in stage."""
    periods = build_attribute_periods(read_table(spark, data_dir, STAGE_RATES))
    return Warehouse.trial(spark, data_dir).store(CURRENCY_PERIODS, periods)
