"""Live price tables: a board of the latest quotes, and USD cross rates for every currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lead, row_number, try_divide

from ratehouse.operators.changes import is_write, filter_rate_changes
from ratehouse.operators.keyed import get_latest_by_seq
from ratehouse.operators.series import currency_date_window
from ratehouse.schemas import QUOTE_KEY, RATE_CHANGES, TableSpec
from ratehouse.sources.datasets import stream_table
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.batches import for_each_batch

DOLLAR = "USD"

QUOTE_BOARD = TableSpec(
    "live",
    "quote_board",
    {
        "char_code": "string",
        "rate_date": "date",
        "value": "double",
        "seq": "bigint",
        "prev_date": "date",
        "prev_value": "double",
    },
    key=("char_code",),
    bookkeeping={"prev_seq": "bigint"},
)

# Also stores the USD quotes themselves, and unpriced rows whose date has no USD quote yet.
DOLLAR_PRICES = TableSpec(
    "live",
    "dollar_prices",
    {
        "rate_date": "date",
        "char_code": "string",
        "usd_rate": "double",
        "seq": "bigint",
        "usd_seq": "bigint",
    },
    key=QUOTE_KEY,
    dated_by="rate_date",
    bookkeeping={"unit_rate": "double"},
)


def update_quote_board(board: DataFrame, quotes: DataFrame) -> DataFrame:
    """Merge (char_code, rate_date, value, seq) rows into the quote board.

    Only the latest two dates per currency are needed as state, since older dates can never re-enter the board.
    """
    current = board.select(*quotes.columns)
    previous = board.selectExpr(
        "char_code", "prev_date AS rate_date", "prev_value AS value", "prev_seq AS seq"
    )
    daily_quotes = get_latest_by_seq(
        quotes.unionByName(current).unionByName(previous.dropna(subset="seq")),
        QUOTE_KEY,
    )
    window = currency_date_window(desc("rate_date"))
    latest_two = daily_quotes.withColumn("recency", row_number().over(window)).filter(
        "recency <= 2"
    )
    prev_columns = {"prev_date": "rate_date", "prev_value": "value", "prev_seq": "seq"}
    with_previous = latest_two.withColumns(
        {name: lead(source).over(window) for name, source in prev_columns.items()}
    )
    return with_previous.filter("recency = 1").drop("recency")


def feed_board(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain the latest and previous quote for each currency. Corrections to older dates have no effect."""
    writes = filter_rate_changes(changes).filter(
        is_write() & col("after_row.value").isNotNull()
    )

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        warehouse.table(QUOTE_BOARD).rewrite(
            batch, lambda board: update_quote_board(board, batch)
        )

    for_each_batch(
        writes.select(*QUOTE_KEY, "after_row.value", "seq"),
        warehouse,
        "feed_board",
        process_batch,
        every,
    )


def recompute_dollar_prices(existing: DataFrame, rates: DataFrame) -> DataFrame:
    """Merge in (rate_date, char_code, unit_rate, seq) rows and recompute all USD cross rates for each date."""
    latest = get_latest_by_seq(
        existing.select(*rates.columns).unionByName(rates), QUOTE_KEY
    )
    usd_quotes = latest.filter(col("char_code") == DOLLAR).select(
        "rate_date", col("unit_rate").alias("dollar"), col("seq").alias("usd_seq")
    )
    # Safe to broadcast: there is only one USD quote per day.
    joined = latest.join(broadcast(usd_quotes), "rate_date", "left")
    return joined.withColumn("usd_rate", try_divide("unit_rate", "dollar")).drop(
        "dollar"
    )


def feed_dollar_prices(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain the USD cross rate for every quote. A revised USD quote reprices all quotes for its date."""
    value = col("after_row.value")
    nominal = col("after_row.nominal")
    valid_writes = filter_rate_changes(changes).filter(
        is_write() & (value > 0) & (value < float("inf")) & (nominal > 0)
    )
    rates = valid_writes.select(*QUOTE_KEY, (value / nominal).alias("unit_rate"), "seq")

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        warehouse.table(DOLLAR_PRICES).rewrite(
            batch, lambda existing: recompute_dollar_prices(existing, batch)
        )

    for_each_batch(rates, warehouse, "feed_dollar_prices", process_batch, every)


def read_dollar_prices(warehouse: Warehouse) -> DataFrame:
    """Read the non-USD quotes that have a USD cross rate."""
    return warehouse.read(DOLLAR_PRICES).filter(
        col("usd_seq").isNotNull() & (col("char_code") != DOLLAR)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change log and return the quote board."""
    warehouse = Warehouse.trial(spark, data_dir)
    feed_board(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return warehouse.read(QUOTE_BOARD)


def stream_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change log and return the USD cross rates."""
    warehouse = Warehouse.trial(spark, data_dir)
    feed_dollar_prices(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return read_dollar_prices(warehouse)
