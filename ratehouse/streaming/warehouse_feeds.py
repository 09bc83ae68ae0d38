"""Streaming updates to warehouse tables directly from the change log, without waiting for the daily load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ratehouse.functions.dates import date_key
from ratehouse.functions.decimals import to_decimal_scale4, to_decimal_scale6
from ratehouse.operators.changes import (
    is_delete,
    is_storable_write,
    filter_rate_changes,
)
from ratehouse.operators.execution import cached
from ratehouse.operators.keyed import get_latest_by_seq
from ratehouse.plans.dimensions import update_dim_currency
from ratehouse.plans.mart import RATE_MOVES, merge_rates
from ratehouse.schemas import (
    DIM_CURRENCY,
    FACT_RATES,
    DECIMAL_18_4,
    QUOTE_KEY,
    RATE_CHANGES,
    DECIMAL_18_6,
    STAGE_RATES,
    TableSpec,
)
from ratehouse.sources.datasets import read_table, stream_table, table_path
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.batches import for_each_batch

# A deleted quote is kept as a tombstone (a row with a null value), so a late-arriving older write cannot restore it.
STAGE_MIRROR = TableSpec(
    "stage",
    "stage_mirror",
    {
        "rate_date": "date",
        "char_code": "string",
        "nominal": "int",
        "value": DECIMAL_18_6,
        "last_seq": "bigint",
    },
    key=QUOTE_KEY,
    dated_by="rate_date",
)

PARKED_RATES = TableSpec(
    "quarantine",
    "parked_rates",
    {
        "rate_date": "date",
        "char_code": "string",
        "rate_value": DECIMAL_18_4,
        "load_dttm": "timestamp",
        "seq": "bigint",
    },
    key=QUOTE_KEY,
    dated_by="rate_date",
)


def mirror_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain a mirror of the source values. It is seeded from the stage table but, unlike stage, applies deletes."""
    mirror = warehouse.table(STAGE_MIRROR)
    if not mirror.exists():
        mirror.replace(
            warehouse.read(STAGE_RATES)
            .withColumn("last_seq", lit(None))
            .select(*STAGE_MIRROR.columns)
        )
    events = filter_rate_changes(changes).filter(is_storable_write() | is_delete())
    value_columns = [
        when(~is_delete(), col(f"after_row.{name}")).alias(name)
        for name in ("nominal", "value")
    ]

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        latest = get_latest_by_seq(batch, QUOTE_KEY).withColumn(
            "value", to_decimal_scale6(col("value"))
        )
        mirror.upsert(latest.withColumnRenamed("seq", "last_seq"), ["last_seq"])

    for_each_batch(
        events.select(*QUOTE_KEY, *value_columns, "seq"),
        warehouse,
        "mirror_changes",
        process_batch,
        every,
    )


def read_mirror(warehouse: Warehouse) -> DataFrame:
    """Read the mirrored quotes, excluding those deleted at the source."""
    return warehouse.read(STAGE_MIRROR).filter(col("value").isNotNull())


def feed_fact(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Upsert changes into the fact table. Unmatched rates are quarantined until their currency is in the dimension."""
    writes = filter_rate_changes(changes).filter(is_storable_write())
    quotes = writes.select(
        *QUOTE_KEY, "after_row.value", col("committed_at").alias("load_dttm"), "seq"
    )

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        rates = batch.withColumn("rate_value", _to_stored_rate(col("value"))).drop(
            "value"
        )
        release_parked(warehouse)
        with cached(
            get_latest_by_seq(rates, QUOTE_KEY).join(
                _read_currency_keys(warehouse), "char_code", "left"
            )
        ) as joined:
            _upsert_facts(warehouse, joined.filter("currency_key IS NOT NULL"))
            unmatched = joined.filter("currency_key IS NULL").drop("currency_key")
            if not unmatched.isEmpty():
                warehouse.table(PARKED_RATES).upsert(unmatched, ["seq"])

    for_each_batch(quotes, warehouse, "feed_fact", process_batch, every)


def release_parked(warehouse: Warehouse) -> None:
    """Move quarantined rates whose currency is now in the dimension to the fact table.

    No rates are read if the dimension has not changed since the last release.
    """
    quarantine_table = warehouse.table(PARKED_RATES)
    idempotency_key = IdempotencyKey(
        "release_parked", str(warehouse.table(DIM_CURRENCY).version())
    )
    if quarantine_table.exists() and not quarantine_table.has(idempotency_key):
        currency_keys = _read_currency_keys(warehouse)
        with cached(
            quarantine_table.read().join(currency_keys, "char_code")
        ) as matched:
            # Upsert first, so a failure between the two writes leaves a rate in both tables rather than in neither.
            if not matched.isEmpty():
                _upsert_facts(warehouse, matched)
            quarantine_table.rewrite(
                matched,
                lambda existing: existing.join(currency_keys, "char_code", "left_anti"),
                idempotency_key,
            )


def feed_moves(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> None:
    """Maintain the rate moves table. A late or corrected quote also recomputes the next quote's move."""
    writes = filter_rate_changes(changes).filter(is_storable_write())
    rate = _to_stored_rate(col("after_row.value")).alias("rate_value")
    rates = writes.select(col("rate_date").alias("full_date"), "char_code", rate, "seq")

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        merge_rates(warehouse, batch)

    for_each_batch(rates, warehouse, "feed_moves", process_batch, every)


def stream_mirror_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log, including deletes, into a mirror seeded from the stage table and return the result."""
    warehouse = Warehouse.trial(spark, data_dir)
    # The data directory is immutable, so the mirror can reference its files instead of copying them.
    warehouse.table(STAGE_MIRROR).create(
        starting_from=table_path(data_dir, STAGE_RATES)
    )
    mirror_changes(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return read_mirror(warehouse)


def stream_fact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the fact table and return the result."""
    warehouse = Warehouse.trial(spark, data_dir, FACT_RATES, DIM_CURRENCY)
    feed_fact(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return warehouse.read(FACT_RATES)


def replay_parked_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed fact table after updating the dimension from stage and replaying the quarantined rates."""
    warehouse = Warehouse.trial(spark, data_dir, FACT_RATES, DIM_CURRENCY)
    feed_fact(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    update_dim_currency(warehouse, read_table(spark, data_dir, STAGE_RATES))
    release_parked(warehouse)
    return warehouse.read(FACT_RATES)


def stream_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change log and return the resulting rates and moves."""
    warehouse = Warehouse.trial(spark, data_dir)
    feed_moves(warehouse, stream_table(spark, data_dir, RATE_CHANGES))
    return warehouse.read(RATE_MOVES)


def _read_currency_keys(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DIM_CURRENCY).select("char_code", "currency_key")


def _upsert_facts(warehouse: Warehouse, rates: DataFrame) -> None:
    facts = rates.withColumn("date_key", date_key(col("rate_date")))
    warehouse.table(FACT_RATES).upsert(
        facts.select(*FACT_RATES.stored_columns), ["seq"]
    )


def _to_stored_rate(wire_value: Column) -> Column:
    """Round to 6 and then 4 decimal places, as loading through stage does, so streaming and daily loads agree."""
    return to_decimal_scale4(to_decimal_scale6(wire_value))
