"""Daily fact tables: one with rates at four decimal places, and a precise one with six and each day's nominal.

The date dimension has one row per day and is always broadcast. The currency dimension grows with the data, so its
joins have no hint: Spark broadcasts it while it is small enough and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from ratehouse.functions.dates import date_key
from ratehouse.functions.decimals import to_decimal_scale4
from ratehouse.operators.constraints import (
    flag_missing_references,
    require_no_violations,
    require_unique,
)
from ratehouse.operators.execution import run_concurrently
from ratehouse.schemas import (
    DIM_CURRENCY,
    DIM_DATE,
    FACT_EXCHANGE_RATE,
    FACT_RATES,
    QUOTE_COLUMNS,
    STAGE_RATES,
    TableSpec,
)
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

ORPHAN_QUOTES = TableSpec(
    "quarantine",
    "orphan_quotes",
    {**QUOTE_COLUMNS, "missing_date": "boolean", "missing_currency": "boolean"},
)


def build_fact_rows(quotes: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Convert quotes to fact rows, dropping unknown currencies. Rates are not divided by that day's nominal."""
    return quotes.join(
        dim_currency.select("char_code", "currency_key"), "char_code"
    ).select(
        date_key(col("rate_date")).alias("date_key"),
        "currency_key",
        to_decimal_scale4(col("value")).alias("rate_value"),
        "load_dttm",
    )


def find_orphan_facts(
    fact: DataFrame, dim_date: DataFrame, dim_currency: DataFrame
) -> DataFrame:
    """The fact rows that miss a dimension, with `missing_date` and `missing_currency` saying which."""
    flagged = flag_missing_references(
        fact, broadcast(dim_date), "date_key", "missing_date"
    )
    flagged = flag_missing_references(
        flagged, dim_currency, "currency_key", "missing_currency"
    )
    return flagged.filter("missing_date OR missing_currency")


def reload_fact(
    warehouse: Warehouse, quotes: DataFrame, require_calendar: bool = False
) -> None:
    """Overwrite the fact table after validating key uniqueness and, if `require_calendar`, referential integrity.

    The rows are joined and written once. Validation reads only the written keys and runs before the commit.
    """
    dim_currency = warehouse.read(DIM_CURRENCY)

    def validate(written_rows: DataFrame) -> None:
        checks = [lambda: require_unique(written_rows, FACT_RATES.key, FACT_RATES.name)]
        if require_calendar:
            orphans = find_orphan_facts(
                written_rows.select(*FACT_RATES.key),
                warehouse.read(DIM_DATE),
                dim_currency,
            )
            checks.append(
                lambda: require_no_violations(
                    orphans, f"rows of {FACT_RATES.name} that miss a dimension"
                )
            )
        run_concurrently(warehouse.spark, *checks)

    warehouse.table(FACT_RATES).replace(build_fact_rows(quotes, dim_currency), validate)


def reload_precise_fact(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Overwrite the precise fact table with the quotes that match both dimensions, and quarantine the rest."""
    with_date_key = quotes.withColumn("date_key", date_key(col("rate_date")))
    joined = (
        flag_missing_references(
            with_date_key,
            broadcast(warehouse.read(DIM_DATE)),
            "date_key",
            "missing_date",
        )
        .join(
            warehouse.read(DIM_CURRENCY).select("char_code", "currency_key"),
            "char_code",
            "left",
        )
        .withColumns(
            {
                "missing_currency": col("currency_key").isNull(),
                "rate_value": col("value"),
            }
        )
    )
    is_orphan = col("missing_date") | col("missing_currency")
    fact = joined.filter(~is_orphan).select(*FACT_EXCHANGE_RATE.columns)
    orphans = joined.filter(is_orphan).select(*ORPHAN_QUOTES.columns)
    warehouse.replace_all((FACT_EXCHANGE_RATE, fact), (ORPHAN_QUOTES, orphans))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, reloaded from the staging table using the stored currency dimension."""
    warehouse = Warehouse.trial(spark, data_dir, DIM_CURRENCY)
    reload_fact(warehouse, read_table(spark, data_dir, STAGE_RATES))
    return warehouse.read(FACT_RATES)


def build_precise_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precise fact table, reloaded from the staging table using both stored dimensions."""
    warehouse = Warehouse.trial(spark, data_dir, DIM_DATE, DIM_CURRENCY)
    reload_precise_fact(warehouse, read_table(spark, data_dir, STAGE_RATES))
    return warehouse.read(FACT_EXCHANGE_RATE)
