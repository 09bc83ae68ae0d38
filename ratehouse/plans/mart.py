"""Full and incremental loads of the rouble mart: each currency's rate and its change since the previous quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lit,
    max_by,
    sequence,
    trunc,
    when,
)

from ratehouse.functions.decimals import to_decimal_scale4
from ratehouse.operators.execution import cached, run_concurrently
from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.operators.series import currency_date_window, with_rate_changes
from ratehouse.plans.star_schema import STAR_TABLES, StarSchema
from ratehouse.schemas import MART, MOVE_COLUMNS, RAW_RATES, STAGE_RATES, TableSpec
from ratehouse.sources.datasets import read_table
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse

# The mart without its dimension attributes, so it can be refreshed directly from quotes.
RATE_MOVES = TableSpec(
    "warehouse",
    "rate_moves",
    {"full_date": "date", "char_code": "string", **MOVE_COLUMNS},
    key=("full_date", "char_code"),
    dated_by="full_date",
    bookkeeping={"seq": "bigint"},
)

# Index of the months with rate moves per currency. Locates a new rate's previous and next quotes across any gap.
MOVE_MONTHS = TableSpec(
    "warehouse",
    "move_months",
    {"char_code": "string", "month": "date"},
    key=("char_code", "month"),
)


def build_mart_rows(star: StarSchema) -> DataFrame:
    """Build the mart from a star schema. Rates aren't divided by nominal, so a nominal change shows as a rate move."""
    # Including `char_code` in the partition keys lets Spark push filters on it below the shuffle.
    currency_window = Window.partitionBy("currency_key", "char_code").orderBy(
        "full_date"
    )
    # Currency names account for most of the row size, so join them after the shuffle.
    attributes_df = star.dim_currency.select(
        "currency_key", col("name").alias("currency_name"), "nominal"
    )
    return (
        with_rate_changes(star.quotes(), currency_window)
        .join(attributes_df, "currency_key")
        .select(*MART.columns)
    )


def rebuild_mart(warehouse: Warehouse) -> None:
    """Rebuild the mart table from the warehouse's star schema."""
    warehouse.table(MART).replace(build_mart_rows(StarSchema.in_warehouse(warehouse)))


def quotes_to_rates(quotes: DataFrame) -> DataFrame:
    """Quotes in the mart's terms: (full_date, char_code, rate_value)."""
    rate = to_decimal_scale4(col("value"))
    return quotes.select(
        col("rate_date").alias("full_date"), "char_code", rate.alias("rate_value")
    )


def compute_move_upserts(existing_df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the upserts needed to apply new or corrected `rates` to the rate moves in `existing_df`.

    A new rate also affects the next quote's move, so `existing_df` only needs each rate's date and the previous and
    next quoted dates. Both inputs have a nullable `seq` column. For each key, the incoming rate with the highest `seq`
    is used, unless the existing row has an equal or higher `seq`.
    """
    old_columns = {
        f"old_{name}": col(name) for name in ("rate_value", "rate_prev", "seq")
    }
    priority = when(col("rate_value").isNotNull(), coalesce("seq", lit(0)))
    merged_df = (
        existing_df.withColumns(old_columns)
        .select(*RATE_MOVES.key, *old_columns)
        .unionByName(rates, allowMissingColumns=True)
        .groupBy(*RATE_MOVES.key)
        .agg(
            *[F.max(name).alias(name) for name in (*old_columns, "seq")],
            max_by("rate_value", priority).alias("given"),
        )
    )
    keep_existing = col("given").isNull() | (col("old_seq") >= col("seq"))
    updated_columns = {
        "rate_value": when(keep_existing, col("old_rate_value")).otherwise(
            col("given")
        ),
        "seq": greatest("seq", "old_seq"),
        "is_reached": coalesce(
            "given", lag("given").over(currency_date_window("full_date"))
        ).isNotNull(),
    }
    moves = with_rate_changes(
        merged_df.withColumns(updated_columns), currency_date_window("full_date")
    )
    is_unchanged = expr(
        "rate_value <=> old_rate_value AND rate_prev <=> old_rate_prev AND seq <=> old_seq"
    )
    action = (
        when(col("old_rate_value").isNull(), "insert")
        .otherwise("update")
        .alias("action")
    )
    return moves.filter(col("is_reached") & ~is_unchanged).select(
        *RATE_MOVES.key, action, *MOVE_COLUMNS, "seq"
    )


def rebuild_moves(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Rebuild the rate moves table and its month index from `quotes`."""
    rates = quotes_to_rates(quotes)
    warehouse.replace_all(
        (RATE_MOVES, with_rate_changes(rates, currency_date_window("full_date"))),
        (MOVE_MONTHS, _distinct_currency_months(rates)),
    )


def merge_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Merge (full_date, char_code, rate_value, seq) into the stored moves, and return the rows that were written.

    Of the stored moves it reads, for each rate, only that currency's same month and its quoted months on either side.
    """
    moves_table = warehouse.table(RATE_MOVES)
    months_table = warehouse.table(MOVE_MONTHS)
    with cached(
        _expand_to_adjacent_months(
            months_table.read(), _distinct_currency_months(rates)
        )
    ) as required_months:
        required_dates = (
            required_months.select("month")
            .distinct()
            .select(explode(sequence("month", last_day("month"))))
        )
        existing_df = moves_table.read(
            bookkeeping=True, around=required_dates.toDF("full_date")
        ).withColumn("month", _month_start())
        candidates_df = existing_df.join(
            broadcast_if_small(required_months), list(MOVE_MONTHS.key), "left_semi"
        )
        upserts_df = materialize(compute_move_upserts(candidates_df, rates))
        new_months = required_months.filter("NOT is_stored").drop("is_stored")
        write_tasks = [lambda: moves_table.upsert(upserts_df.drop("action"))]
        if not new_months.isEmpty():
            write_tasks.append(lambda: months_table.append(new_months))
        run_concurrently(warehouse.spark, *write_tasks)
    return upserts_df.drop("seq")


def refresh_moves(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Merge late-arriving and corrected quotes into the rate moves table and return the upserted rows."""
    return merge_rates(
        warehouse, quotes_to_rates(quotes).withColumn("seq", lit(None).cast("bigint"))
    )


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the stored star schema and return it."""
    warehouse = Warehouse.trial(spark, data_dir, *STAR_TABLES)
    rebuild_mart(warehouse)
    return warehouse.read(MART)


def refresh_mart_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rate moves from stage, merge in the raw table's quotes, and return the changed rows."""
    warehouse = Warehouse.trial(spark, data_dir)
    rebuild_moves(warehouse, read_table(spark, data_dir, STAGE_RATES))
    return refresh_moves(warehouse, read_table(spark, data_dir, RAW_RATES))


def _month_start() -> Column:
    return trunc("full_date", "month").alias("month")


def _distinct_currency_months(rates: DataFrame) -> DataFrame:
    return rates.select("char_code", _month_start()).distinct()


def _expand_to_adjacent_months(
    existing_months: DataFrame, affected_months: DataFrame
) -> DataFrame:
    """Return (char_code, month, is_stored) for each affected month and its currency's adjacent months with quotes."""
    candidate_months = existing_months.join(
        broadcast_if_small(affected_months.select("char_code")),
        "char_code",
        "left_semi",
    )
    combined_months = candidate_months.withColumn("old", lit(True)).unionByName(
        affected_months.withColumn("old", lit(False))
    )
    months = combined_months.groupBy(*MOVE_MONTHS.key).agg(
        F.max("old").alias("is_stored"), F.min("old").alias("is_untouched")
    )
    is_affected_or_adjacent = ~F.min("is_untouched").over(
        currency_date_window("month").rowsBetween(-1, 1)
    )
    return (
        months.withColumn("is_near", is_affected_or_adjacent)
        .filter("is_near")
        .select(*MOVE_MONTHS.key, "is_stored")
    )
