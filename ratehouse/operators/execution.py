"""Execution helpers for caching, repartitioning and running independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

# Without this, a cached DataFrame keeps every shuffle partition, so even a small write produces hundreds of files.
_COALESCE_CACHED_PARTITIONS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS_LOCK = Lock()


@contextmanager
def enabled(spark: SparkSession, conf_key: str) -> Iterator[None]:
    """Enable a session config within the context and restore its previous value on exit."""
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Lineage is kept, so partitions are recomputed after executor loss."""
    with _SETTINGS_LOCK, enabled(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumns`, predicate pushdown would duplicate the expressions in every filter that references them.
    Producing the columns with a generator blocks that pushdown.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, an upper bound on the tasks in a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(
    rows: DataFrame, splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a batch scan across all cores before expensive per-row work, unless it exceeds `splits_per_core`."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > splits_per_core * num_cores:
        return rows
    return rows.repartition(num_cores)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results. All finish before any exception is raised."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
