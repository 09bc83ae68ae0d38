"""Source side of replication: publish the change log to a topic as keyed JSON records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    unix_millis,
)

from ratehouse.operators.constraints import find_duplicate_keys
from ratehouse.operators.lookups import broadcast_if_small
from ratehouse.schemas import RATE_CHANGES, TOPIC_RECORDS, ddl
from ratehouse.settings import SOURCE_SCHEMA, SOURCE_TABLE, TOPIC_PREFIX
from ratehouse.sources.datasets import stream_table
from ratehouse.sources.scratch import materialize, create_scratch_folder
from ratehouse.streaming.batches import run_writer

TOPIC_PARTITIONS = 3
CAPTURED_TABLES = ((SOURCE_SCHEMA, SOURCE_TABLE),)
RATES_TOPIC = f"{TOPIC_PREFIX}.{SOURCE_SCHEMA}.{SOURCE_TABLE}"


def encode_changes(
    changes: DataFrame,
    tables: Sequence[tuple[str, str]] = CAPTURED_TABLES,
    prefix: str = TOPIC_PREFIX,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Serialize changes to the captured (schema, table) pairs as topic records with a `topic` column.

    Records with the same key go to the same partition. Each change's `seq` is used as its offset to preserve log order.
    """
    table_filters = [
        (col("source_schema") == schema) & (col("source_table") == table)
        for schema, table in tables
    ]
    key = struct(unix_date("rate_date").alias("rate_date"), "char_code")
    value = struct(
        "seq",
        "op",
        unix_millis("committed_at").alias("ts_ms"),
        struct(
            col("source_schema").alias("schema"), col("source_table").alias("table")
        ).alias("source"),
        col("before_row").alias("before"),
        col("after_row").alias("after"),
    )
    return changes.filter(reduce(or_, table_filters, lit(False))).select(
        concat_ws(".", lit(prefix), "source_schema", "source_table").alias("topic"),
        col("seq").alias("record_offset"),
        pmod(F.hash(key), lit(num_partitions)).alias("topic_partition"),
        current_timestamp().alias("appended_at"),
        to_json(key).alias("record_key"),
        to_json(value).alias("record_value"),
    )


def publish_to_folder(
    records: DataFrame, topic_path: str, checkpoint_path: str, every: str | None = None
) -> None:
    """Append a stream of records to a directory that simulates the topic. Duplicate changes are not removed."""
    run_writer(
        records.writeStream.format("parquet").option("path", topic_path),
        checkpoint_path,
        every,
    )


def publish_changes(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[tuple[str, str]] = CAPTURED_TABLES,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Stream the change log to the topic and return the deduplicated records with selected JSON fields parsed."""
    scratch_dir = create_scratch_folder(spark)
    records = encode_changes(
        stream_table(spark, data_dir, RATE_CHANGES), tables, prefix
    )
    publish_to_folder(records, f"{scratch_dir}/topic", f"{scratch_dir}/progress")

    topic = spark.read.schema(
        ddl({"topic": "string", **TOPIC_RECORDS.columns})
    ).parquet(f"{scratch_dir}/topic")
    published = topic.select(
        col("record_offset").alias("seq"),
        "topic",
        "topic_partition",
        "record_key",
        "record_value",
    )
    payload = from_json(
        "record_value", "op string, ts_ms bigint, after struct<value: double>"
    )
    # Duplicates are rare, so deduplicate only those records to avoid shuffling every payload.
    duplicate_seqs = broadcast_if_small(
        materialize(find_duplicate_keys(published, ["seq"]).select("seq"))
    )
    deduplicated = published.join(duplicate_seqs, "seq", "left_anti").union(
        published.join(duplicate_seqs, "seq", "left_semi").distinct()
    )
    parsed = deduplicated.withColumn("body", payload)
    return parsed.select(
        *published.columns,
        "body.op",
        "body.ts_ms",
        col("body.after.value").alias("after_value"),
    )
