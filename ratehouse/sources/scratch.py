"""Scratch space on storage shared across the cluster."""

from __future__ import annotations

import tempfile
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.execution import enabled
from ratehouse.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under `spark.checkpoint.dir` that is deleted on application exit.

    The setting is optional only in local mode, which falls back to the system temporary directory.
    """
    return HadoopFileSystem(spark).session_folder(_get_scratch_root(spark))


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates its lineage and freezes its contents, so executor loss can't trigger recomputation or change results.
    With `free_shuffles`, Spark deletes this write's shuffle files immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with enabled(spark, _SHUFFLE_CLEANUP_CONF) if free_shuffles else nullcontext():
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
