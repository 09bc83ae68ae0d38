"""Replication checks: source-to-replica reconciliation, missing CDC events, and topic schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from ratehouse.functions.json_values import (
    parse_json_object,
    json_type,
    get_last_member,
    get_member_names,
    parse_object,
)
from ratehouse.operators.changes import filter_rate_changes
from ratehouse.operators.execution import repartition_for_parallelism
from ratehouse.operators.keyed import join_snapshots
from ratehouse.operators.ordered_groups import HOT_KEY_ROWS, OrderedGroups
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RATE_CHANGES,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
)
from ratehouse.sources.datasets import read_table


def compare_replica(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Count the replica's missing, extra and outdated quotes per day."""
    source, replica = col("new"), col("old")
    status = (
        when(replica.isNull(), "only_raw")
        .when(source.isNull(), "only_stage")
        .when(
            ~source.dropFields("load_dttm").eqNullSafe(replica.dropFields("load_dttm")),
            "content_differs",
        )
        .when(source["load_dttm"] != replica["load_dttm"], "only_time_differs")
    )
    mismatch_statuses = (
        "only_raw",
        "only_stage",
        "content_differs",
        "only_time_differs",
    )
    is_pending = col("status").isin("only_raw", "content_differs")
    return (
        join_snapshots(stage, raw, QUOTE_KEY)
        .withColumn("status", status)
        .groupBy("rate_date")
        .agg(
            count(source).alias("raw_rows"),
            count(replica).alias("stage_rows"),
            *[
                count_if(col("status") == name).alias(name)
                for name in mismatch_statuses
            ],
            F.min(when(is_pending, source["load_dttm"])).alias("oldest_pending"),
            (count("status") == 0).alias("in_sync"),
        )
    )


def broken_links(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Find change events inconsistent with the previous event for the same quote, with the reason in `problem`."""
    image_cols = [
        col(f"{image}_row.{name}").alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in ("value", "nominal")
    ]
    events = changes.select(
        *QUOTE_KEY,
        "seq",
        "op",
        col("before_row").isNotNull().alias("has_before"),
        *image_cols,
    )
    event_groups = OrderedGroups.of(events, QUOTE_KEY, "seq", hot_rows)
    lagged = event_groups.with_previous("op", "after_value", "after_nominal").rows

    previous = col("previous")
    row_exists = previous.isNotNull() & (previous["op"] != "d")
    requires_row = col("op").isin("u", "d")
    before_matches = expr(
        "before_value <=> previous.after_value AND before_nominal <=> previous.after_nominal"
    )
    problem = (
        when(requires_row & ~row_exists, "missing_insert")
        .when((col("op") == "c") & row_exists, "missing_delete")
        .when(requires_row & col("has_before") & ~before_matches, "before_mismatch")
    )
    checked = lagged.select(
        "seq",
        *QUOTE_KEY,
        "op",
        previous["seq"].alias("previous_seq"),
        problem.alias("problem"),
    )
    return checked.filter(col("problem").isNotNull())


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times for each after-image field and JSON type."""
    known_fields = lit(list(QUOTE_COLUMNS))
    projected = repartition_for_parallelism(
        records.select("appended_at", "record_value")
    )
    parsed = projected.withColumn("body", parse_object(col("record_value"), ["after"]))
    after_images = parsed.select(
        "appended_at", parse_json_object(col("body.after")).alias("after")
    )
    after, field = col("after"), col("field")
    with_field_names = after_images.withColumn("names", get_member_names(after))
    fields = with_field_names.withColumn(
        "field", explode(array_union("names", known_fields))
    )
    field_type = when(
        array_contains("names", field), json_type(get_last_member(after, field))
    ).otherwise("missing")
    return fields.groupBy("field", field_type.alias("json_type")).agg(
        array_contains(known_fields, field).alias("is_known"),
        count("*").alias("records"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stage replica against the raw table for each day."""
    return compare_replica(
        read_table(spark, data_dir, RAW_RATES), read_table(spark, data_dir, STAGE_RATES)
    )


def check_change_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies in the change log that indicate a missing event."""
    return broken_links(filter_rate_changes(read_table(spark, data_dir, RATE_CHANGES)))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's fields and types to detect drift from the stage table's fixed schema."""
    return profile_fields(read_table(spark, data_dir, TOPIC_RECORDS))
