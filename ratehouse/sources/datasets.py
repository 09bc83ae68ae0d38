"""Plain Parquet sources: a data directory with one `<table>.parquet` per table, and directories read as streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import TableSpec, ddl
from ratehouse.sources.files import HadoopFileSystem

BATCH_BYTES = 16 << 30


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path in `data_dir`, which may be a single file or a directory of files."""
    return posixpath.join(data_dir, f"{spec.name}.parquet")


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(ddl(spec.columns)).parquet(table_path(data_dir, spec))


def stream_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files that arrive in `path` or its subdirectories as a stream with the declared schema.

    A backlog is processed in micro-batches of about `batch_bytes`, or of `files_per_batch` files if that is set.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    reader = spark.readStream.schema(ddl(spec.columns)).options(
        **rate_limit, recursiveFileLookup=True
    )
    if HadoopFileSystem(spark).is_file(path):
        # The file source accepts only directories and globs, so match a single file with a glob pattern.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    return stream_files(spark, table_path(data_dir, spec), spec)
