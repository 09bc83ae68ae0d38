"""Backfill gaps in stage caused by quarantined topic records by rereading their keys from the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, struct, when

from ratehouse.functions.dates import from_epoch_days
from ratehouse.functions.json_values import json_integer, json_string, parse_object
from ratehouse.operators.execution import with_computed
from ratehouse.operators.lookups import broadcast_if_small, lookup_join
from ratehouse.plans.landing import STAGE_CODE_LENGTH
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
)
from ratehouse.sources.datasets import stream_table
from ratehouse.sources.scratch import materialize
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.replicate import (
    REJECTED_RECORDS,
    replicate_topic,
    upsert_from_source,
)


def repair_stage(warehouse: Warehouse) -> DataFrame:
    """Look up each quarantined key in the raw table and upsert the rows that are missing or stale in stage.

    Returns each key with its `records` count, the final value and load time in stage, and the `action` taken:
    `no_source` (missing from raw), `current` (stage is at least as new), `unfit` (`num_code` is too long for stage)
    or `repaired`. Records for `current` and `repaired` keys are removed from quarantine. All others remain,
    including those without a parseable key.
    """
    quarantine_table = warehouse.table(REJECTED_RECORDS)
    join_keys = list(QUOTE_KEY)
    keys_df = materialize(
        _with_parsed_keys(quarantine_table.read())
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(count("*").alias("records"))
    )
    lookup_keys_df = broadcast_if_small(keys_df.select(join_keys))
    for spec, name in ((RAW_RATES, "source"), (STAGE_RATES, "replica")):
        matched_df = (
            warehouse.table(spec)
            .read(around=lookup_keys_df)
            .join(lookup_keys_df, join_keys, "left_semi")
        )
        keys_df = keys_df.join(
            matched_df.select(*join_keys, struct(*QUOTE_COLUMNS).alias(name)),
            join_keys,
            "left",
        )
    source = col("source")
    replica = col("replica")
    is_repaired = col("action") == "repaired"
    action = (
        when(source.isNull(), "no_source")
        .when(replica["load_dttm"] >= source["load_dttm"], "current")
        .when(length(source["num_code"]) > STAGE_CODE_LENGTH, "unfit")
        .otherwise("repaired")
    )
    actions_df = materialize(keys_df.withColumn("action", action))
    resolved_df = actions_df.filter(col("action").isin("current", "repaired")).select(
        *join_keys, "action"
    )

    def with_actions(records: DataFrame) -> DataFrame:
        return lookup_join(
            _with_parsed_keys(records), resolved_df, join_keys, "record_offset"
        )

    # Write stage first: a failure between the writes only leaves records that the next repair resolves as `current`.
    if not actions_df.filter(is_repaired).isEmpty():
        upsert_from_source(warehouse, actions_df.filter(is_repaired).select("source.*"))
    quarantine_table.rewrite(
        with_actions(quarantine_table.read()).filter("action IS NOT NULL"),
        lambda existing_df: with_actions(existing_df)
        .filter("action IS NULL")
        .select(*REJECTED_RECORDS.columns),
    )
    final_row = when(is_repaired, source).otherwise(replica)
    return actions_df.select(
        *join_keys,
        "records",
        "action",
        *[final_row[name].alias(name) for name in ("value", "load_dttm")],
    )


def repair_quarantined_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the topic into stage, run the repair, and return the outcome for each quarantined key."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_RATES, STAGE_RATES)
    replicate_topic(warehouse, stream_table(spark, data_dir, TOPIC_RECORDS))
    return repair_stage(warehouse)


def _with_parsed_keys(records: DataFrame) -> DataFrame:
    """Add `rate_date` and `char_code` from each record's key, using null where parsing fails."""
    parsed_df = records.withColumn("key", parse_object(col("record_key"), QUOTE_KEY))
    epoch_days = json_integer(col("key.rate_date"), "int")
    char_code = json_string(col("key.char_code"))
    return with_computed(
        parsed_df, {"rate_date": from_epoch_days(epoch_days), "char_code": char_code}
    ).drop("key")
