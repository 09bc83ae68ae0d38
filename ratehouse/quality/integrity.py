"""Column, unique key and foreign key constraint reports, and pre-write validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.constraints import (
    ColumnConstraint,
    find_column_violations,
    find_key_conflicts,
    require_no_violations,
    require_unique,
)
from ratehouse.plans.facts import find_orphan_facts
from ratehouse.plans.landing import unfit_rows
from ratehouse.plans.star_schema import StarSchema
from ratehouse.schemas import (
    FACT_RATES,
    QUOTE_KEY,
    STAGE_EXPORT,
    WIRE_COLUMNS,
    TableSpec,
)
from ratehouse.sources.datasets import read_table
from ratehouse.sources.tables import Table
from ratehouse.sources.warehouse import Warehouse

EXPORT_VIOLATIONS = TableSpec(
    "quarantine", "export_violations", {**WIRE_COLUMNS, "reasons": "string"}
)


def validate_and_replace(
    table: Table, df: DataFrame, rules: Sequence[ColumnConstraint]
) -> None:
    """Overwrite the table with `df`. Raise without writing if there is a constraint violation or duplicate key."""
    require_no_violations(
        find_column_violations(df, rules),
        f"rows that break the constraints of {table.spec.name}",
    )
    if table.spec.key:
        require_unique(df, table.spec.key, table.spec.name)
    table.replace(df)


def check_columns(
    spark: SparkSession, data_dir: str, rules: Sequence[ColumnConstraint] | None = None
) -> DataFrame:
    """Report stage export rows that violate `rules` (default: the stage table's constraints), with all reasons."""
    export = read_table(spark, data_dir, STAGE_EXPORT)
    violations = (
        unfit_rows(export) if rules is None else find_column_violations(export, rules)
    )
    stored = Warehouse.trial(spark, data_dir).store(EXPORT_VIOLATIONS, violations)
    return stored.select(*QUOTE_KEY, "load_dttm", "reasons")


def check_unique_keys(
    spark: SparkSession, data_dir: str, key: Sequence[str] = QUOTE_KEY
) -> DataFrame:
    """Report duplicate keys in the stage export, distinguishing harmless duplicates from conflicting rows."""
    return find_key_conflicts(read_table(spark, data_dir, STAGE_EXPORT), key)


def check_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan facts, which the mart omits because their date or currency has no matching dimension row."""
    orphans = find_orphan_facts(*StarSchema.in_folder(spark, data_dir))
    return orphans.select(
        *FACT_RATES.key, "rate_value", "missing_date", "missing_currency"
    )
