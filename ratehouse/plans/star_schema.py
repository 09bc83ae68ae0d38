"""Star schema load: populate landing from stage, then both dimensions, then the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ratehouse.operators.execution import run_concurrently
from ratehouse.plans.dimensions import extend_dim_date, update_dim_currency
from ratehouse.plans.facts import reload_fact
from ratehouse.plans.landing import reload_landing
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, FACT_RATES, LANDING, STAGE_RATES
from ratehouse.sources.datasets import read_table
from ratehouse.sources.warehouse import Warehouse

STAR_TABLES = (FACT_RATES, DIM_DATE, DIM_CURRENCY)

# Maximum number of keys to push down to the fact table scan as an IN filter.
_MAX_LISTED_KEYS = 1_000


class StarSchema(NamedTuple):
    """The fact table with its two dimensions."""

    fact: DataFrame
    dim_date: DataFrame
    dim_currency: DataFrame

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> StarSchema:
        return cls(*[warehouse.read(spec) for spec in STAR_TABLES])

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        return cls(*[read_table(spark, data_dir, spec) for spec in STAR_TABLES])

    def quotes(self) -> DataFrame:
        """Inner join the fact table to both dimensions, adding `full_date` and `char_code`."""
        # Broadcast the date dimension (one row per day). Currencies grow with the data, so Spark plans that join by size.
        dated_facts = self.fact.join(
            broadcast(self.dim_date.select("date_key", "full_date")), "date_key"
        )
        return dated_facts.join(
            self.dim_currency.select("currency_key", "char_code"), "currency_key"
        )

    def latest_day(self) -> Column:
        """Return the latest `full_date` in `quotes`. Facts are pre-aggregated by currency before the shuffle."""
        dated_facts = self.fact.join(
            broadcast(self.dim_date.select("date_key", "full_date")), "date_key"
        )
        latest_dates = dated_facts.groupBy("currency_key").agg(
            F.max("full_date").alias("full_date")
        )
        return (
            latest_dates.join(self.dim_currency, "currency_key", "left_semi")
            .select(F.max("full_date"))
            .scalar()
        )

    def of_currencies(self, codes: Sequence[str]) -> StarSchema:
        """Filter to the given currencies, pushing their keys down to the fact scan if within `_MAX_LISTED_KEYS`."""
        currencies = self.dim_currency.filter(col("char_code").isin(list(codes)))
        keys = [
            key
            for (key,) in currencies.select("currency_key").take(_MAX_LISTED_KEYS + 1)
        ]
        fact = (
            self.fact.filter(col("currency_key").isin(keys))
            if len(keys) <= _MAX_LISTED_KEYS
            else self.fact
        )
        return StarSchema(fact, self.dim_date, currencies)


def load_star_schema(warehouse: Warehouse, locale: str = "en") -> None:
    """Load the star schema from stage. Each step is idempotent, so an interrupted load can be rerun."""
    reload_landing(warehouse, warehouse.read(STAGE_RATES))
    landing_df = warehouse.read(LANDING)
    run_concurrently(
        warehouse.spark,
        lambda: extend_dim_date(warehouse, landing_df, locale),
        lambda: update_dim_currency(warehouse, landing_df),
    )
    reload_fact(warehouse, landing_df, require_calendar=True)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse load from stage and return the new fact rows with their dimension attributes."""
    warehouse = Warehouse.trial(spark, data_dir, STAGE_RATES, DIM_DATE, DIM_CURRENCY)
    load_star_schema(warehouse)
    star = StarSchema.in_warehouse(warehouse)
    joined_df = star.fact.join(broadcast(star.dim_date), "date_key").join(
        star.dim_currency, "currency_key"
    )
    attributes = [
        "full_date",
        "day_of_week",
        "char_code",
        "num_code",
        "nominal",
        "name",
        "valid_from",
    ]
    return joined_df.select(*FACT_RATES.key, *attributes, "rate_value", "load_dttm")
