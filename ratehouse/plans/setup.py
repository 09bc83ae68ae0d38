"""Warehouse setup: create missing tables as empty tables and leave existing ones unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ratehouse.schemas import CORE_TABLES, DIM_CURRENCY, RAW_RATES, TableSpec
from ratehouse.sources.datasets import table_path
from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.warehouse import Warehouse


def ensure_tables(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = CORE_TABLES,
    data_dir: str | None = None,
) -> dict[str, bool]:
    """Create missing tables and their layer directories, and return whether each table was created, keyed by name.

    A new table is empty unless `data_dir` has a table of the same name, which is then read in place as seed data.
    """
    fs = HadoopFileSystem(warehouse.spark)
    created = {}
    for spec in specs:
        has_seed_data = data_dir is not None and fs.exists(table_path(data_dir, spec))
        created[spec.name] = warehouse.table(spec).create(
            table_path(data_dir, spec) if has_seed_data else None
        )
    return created


def describe_tables(warehouse: Warehouse, created: Mapping[str, bool]) -> DataFrame:
    """Read each existing table and return its name, whether it was just created, and its column and row counts."""
    summaries = []
    for table in warehouse.existing_tables():
        df = table.read()
        summaries.append(
            df.agg(
                lit(table.spec.name).alias("table_name"),
                lit(created.get(table.spec.name, False)).alias("created"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse seeded with only raw rates and the currency dimension, and return a summary of its tables."""
    warehouse = Warehouse.trial(spark, data_dir, RAW_RATES, DIM_CURRENCY)
    return describe_tables(warehouse, ensure_tables(warehouse))
