"""Sink side of replication: decode topic records and upsert them into the stage table. Rows are never deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, when

from ratehouse.functions.dates import from_epoch_days, parse_timestamp
from ratehouse.functions.json_values import (
    SIMPLE_VALUE_PATTERN,
    json_integer,
    parse_json_object,
    json_number,
    json_string,
    json_type,
    get_last_member,
    get_member_names,
    parse_object,
    simple_object_pattern,
    extract_simple_values,
)
from ratehouse.functions.wire import typed_columns
from ratehouse.operators.changes import WRITE_OPS, is_delete
from ratehouse.operators.constraints import violation_labels
from ratehouse.operators.execution import (
    cached,
    run_concurrently,
    repartition_for_parallelism,
    with_computed,
)
from ratehouse.operators.keyed import get_latest_per_key
from ratehouse.plans.landing import stage_rules
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    DECIMAL_18_6,
    STAGE_RATES,
    TOPIC_RECORDS,
    WIRE_COLUMNS,
    TableSpec,
)
from ratehouse.sources.datasets import read_table, stream_table
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.batches import for_each_batch

REJECTED_RECORDS = TableSpec(
    "quarantine",
    "rejected_records",
    {**TOPIC_RECORDS.columns, "outcome": "string"},
    key=TOPIC_RECORDS.key,
    dated_by="appended_at",
)

REJECTION_REASONS = ("malformed", "unknown_field", "bad_row")

# Ordering columns, stored in the stage table. For a given quote, the record with the highest values is the latest.
RECORD_ORDER = tuple(STAGE_RATES.bookkeeping)
_MAX_PARTITION_SENTINEL = 2**31 - 1

# The publisher's layout for write events, and the JSON types of the fields extracted from it.
_PUBLISHED_ROW_PATTERN = (
    r"\{" + ",".join(f'"{name}":%s' for name in WIRE_COLUMNS) + r"\}"
)
# Fields that are validated but not extracted. Common forms come first, as they match faster than the general pattern.
_IGNORED_FIELD_PATTERN = "|".join(
    [
        ',"source":' + simple_object_pattern({"schema": "string", "table": "string"}),
        ',"before":' + simple_object_pattern(WIRE_COLUMNS),
        ',"(?:ts_ms|source|before)":' + SIMPLE_VALUE_PATTERN,
    ]
)
_PUBLISHED_ENVELOPE_PATTERN = rf'\{{"seq":%s,"op":%s(?:{_IGNORED_FIELD_PATTERN})*+,"after":{_PUBLISHED_ROW_PATTERN}\}}'
_PUBLISHED_TYPES = {
    "seq": "number",
    "op": "string",
    **{
        name: "string" if data_type == "string" else "number"
        for name, data_type in WIRE_COLUMNS.items()
    },
}


def decode_records(records: DataFrame) -> DataFrame:
    """Add each record's `outcome`, its `seq` and `op` if it is a change, and its typed stage columns if it is `ok`.

    The other outcomes are `tombstone`, `delete`, and those in `REJECTION_REASONS`.
    """
    parsed = _with_envelope_fields(repartition_for_parallelism(records))
    is_change = (
        col("seq").isNotNull() & col("op").isNotNull() & col("op").isin(*WRITE_OPS, "d")
    )
    outcome = (
        when(col("record_value").isNull(), "tombstone")
        .when(~is_change, "malformed")
        .when(is_delete(), "delete")
        .when(col("has_unknown_field"), "unknown_field")
        .when(
            col("has_mistyped_num_code")
            | (violation_labels(stage_rules(typed_columns(parsed))) != ""),
            "bad_row",
        )
        .otherwise("ok")
    )
    return parsed.withColumns(
        {"outcome": outcome, "rate_date": from_epoch_days(col("rate_date"))}
    ).select(
        *records.columns,
        "outcome",
        *[when(is_change, col(name)).alias(name) for name in ("seq", "op")],
        *[
            when(col("outcome") == "ok", col(name)).alias(name)
            for name in QUOTE_COLUMNS
        ],
    )


def replicate_topic(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> None:
    """Upsert a stream of topic records into the stage table, quarantining those that fail decoding or validation."""

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        is_rejected = col("outcome").isin(*REJECTION_REASONS)
        # Only the quarantine table needs the raw key and value, so cache them only for rejected records.
        raw_columns = {
            name: when(is_rejected, col(name))
            for name in ("record_key", "record_value")
        }
        with cached(decode_records(batch).withColumns(raw_columns)) as decoded:
            outcomes = {
                outcome for (outcome,) in decoded.select("outcome").distinct().collect()
            }
            write_tasks = []
            if outcomes.intersection(REJECTION_REASONS):
                rejected = (
                    decoded.filter(is_rejected)
                    .select(*REJECTED_RECORDS.columns)
                    .distinct()
                )
                write_tasks.append(
                    lambda: warehouse.table(REJECTED_RECORDS).upsert(rejected)
                )
            if "ok" in outcomes:
                quotes = decoded.filter(col("outcome") == "ok").select(
                    *STAGE_RATES.stored_columns
                )
                latest = get_latest_per_key(quotes, STAGE_RATES.sort_key, RECORD_ORDER)
                write_tasks.append(
                    lambda: warehouse.table(STAGE_RATES).upsert(latest, RECORD_ORDER)
                )
            run_concurrently(warehouse.spark, *write_tasks)

    for_each_batch(records, warehouse, "replicate_topic", process_batch, every)


def upsert_from_source(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Upsert quotes read directly from the raw table into the stage table so that replays cannot overwrite them.

    Each row keeps the `seq` of its last applied change, and the sentinel partition gives it precedence over any
    redelivery of that change.
    """
    warehouse.table(STAGE_RATES).upsert(
        quotes.withColumn("topic_partition", lit(_MAX_PARTITION_SENTINEL))
    )


def replicate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic records into the stage table and return the result."""
    warehouse = Warehouse.trial(spark, data_dir, STAGE_RATES)
    replicate_topic(warehouse, stream_table(spark, data_dir, TOPIC_RECORDS))
    return warehouse.read(STAGE_RATES)


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a typed stage row, or report why it cannot be applied."""
    records = read_table(spark, data_dir, TOPIC_RECORDS).select(
        *TOPIC_RECORDS.key, "record_value"
    )
    return decode_records(records).drop("record_value")


def _with_envelope_fields(records: DataFrame) -> DataFrame:
    """Add the envelope's `seq`, `op` and after-image fields, each null if missing or of the wrong JSON type.

    Since `num_code` is nullable, a separate flag marks a type mismatch. Another flag marks unknown fields.
    Records in the publisher's layout take a single-regex fast path; the rest fall back to the general JSON parser.
    """
    payload = col("record_value")
    regex_values = col("plain")
    after = col("after")
    is_fast_path = regex_values[0] != ":"
    envelopes = (
        with_computed(
            records,
            {
                "plain": extract_simple_values(
                    payload,
                    _PUBLISHED_ENVELOPE_PATTERN,
                    list(_PUBLISHED_TYPES.values()),
                )
            },
        )
        .withColumn(
            "body", when(~is_fast_path, parse_object(payload, ["seq", "op", "after"]))
        )
        .withColumn("after", parse_json_object(col("body.after")))
        .withColumn(
            "has_unknown_field",
            exists(get_member_names(after), lambda name: ~name.isin(*QUOTE_COLUMNS)),
        )
    )
    parsed_fields = {name: col(f"body.{name}") for name in ("seq", "op")}
    parsed_fields |= {name: get_last_member(after, name) for name in QUOTE_COLUMNS}
    json_exprs = {
        f"json_{name}": when(is_fast_path, regex_values[index]).otherwise(
            parsed_fields[name]
        )
        for index, name in enumerate(_PUBLISHED_TYPES)
    }
    fields = {name: col(f"json_{name}") for name in parsed_fields}
    string_exprs = {
        "op": json_string(fields["op"]),
        **{
            name: json_string(fields[name])
            for name in ("num_code", "char_code", "name")
        },
        "load_dttm": parse_timestamp(json_string(fields["load_dttm"])),
        "has_mistyped_num_code": ~json_type(fields["num_code"]).isin("string", "null"),
    }
    numeric_exprs = {
        "seq": json_integer(fields["seq"], "bigint"),
        "rate_date": json_integer(fields["rate_date"], "int"),
        "nominal": json_integer(fields["nominal"], "int"),
        "value": json_number(fields["value"], DECIMAL_18_6),
    }
    # In a single projection, codegen would produce one method that is too large for the JVM to JIT-compile.
    return reduce(with_computed, (json_exprs, string_exprs, numeric_exprs), envelopes)
