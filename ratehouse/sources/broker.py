"""Kafka source and sink, as an alternative to file-based topics. Requires Spark's `spark-sql-kafka` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

BATCH_RECORDS = 100_000_000


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return messages.select(
        col("offset").alias("record_offset"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink."""
    key_value_columns = [
        col(f"record_{name}").cast("binary").alias(name) for name in ("key", "value")
    ]
    return records.select(
        "topic", col("topic_partition").alias("partition"), *key_value_columns
    )


def stream_topic(
    spark: SparkSession, servers: str, topic: str, batch_records: int = BATCH_RECORDS
) -> DataFrame:
    """Subscribe to a topic from the earliest offsets. A restarted stream resumes from its checkpointed offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    reader = spark.readStream.format("kafka").options(
        **options, maxOffsetsPerTrigger=batch_records
    )
    return from_kafka_columns(reader.load())


def topic_writer(records: DataFrame, servers: str) -> DataStreamWriter:
    """Return a stream writer that sends each record to the topic and partition given in its columns."""
    return (
        to_kafka_columns(records)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
    )
