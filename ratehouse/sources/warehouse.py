"""Warehouse storage: a root directory containing the tables of every layer and the streaming checkpoints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.execution import run_concurrently
from ratehouse.schemas import TableSpec
from ratehouse.sources.datasets import table_path
from ratehouse.sources.files import HadoopFileSystem
from ratehouse.sources.scratch import create_scratch_folder
from ratehouse.sources.tables import Table


class Warehouse:
    """A collection of tables, each stored at `<root>/<layer>/<name>`.

    `partition_by` is day, month or year. An upsert rewrites the affected partitions, so choose day once a single
    day has enough data to fill whole files. An existing table keeps its partitioning until its next full overwrite.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str = "month"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str, *specs: TableSpec) -> Warehouse:
        """Create a temporary warehouse with the given tables seeded from `data_dir`, which is never modified."""
        warehouse = cls(spark, create_scratch_folder(spark))
        for spec in specs:
            warehouse.table(spec).create(starting_from=table_path(data_dir, spec))
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec, self.partition_by
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def replace_all(self, *replacements: tuple[TableSpec, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.table(spec).replace, df) for spec, df in replacements],
        )

    def existing_tables(self) -> list[Table]:
        """Return all tables found under the root, opened for reading."""
        fs = HadoopFileSystem(self.spark)
        tables = [
            self.table(TableSpec(layer, name, columns={}))
            for layer in fs.subfolders(self.root)
            if not layer.startswith("_")
            for name in fs.subfolders(f"{self.root}/{layer}")
        ]
        return [table for table in tables if table.exists()]

    def progress_path(self, job_name: str) -> str:
        """Return the checkpoint location for a restartable job."""
        return f"{self.root}/_progress/{job_name}"
