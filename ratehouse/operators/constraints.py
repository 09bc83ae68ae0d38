"""Column, unique key, foreign key and schema constraints that a database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    struct,
    to_json,
    when,
)

from ratehouse.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. No data has been written."""


@dataclass(frozen=True)
class ColumnConstraint:
    """A single-column constraint. `is_broken` takes the column and returns a predicate matching violating rows."""

    column: str
    name: str
    is_broken: Callable[[Column], Column]

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"


def not_null(column: str) -> ColumnConstraint:
    return ColumnConstraint(column, "null", lambda value: value.isNull())


def max_length(column: str, max_chars: int) -> ColumnConstraint:
    return ColumnConstraint(column, "too_long", lambda value: length(value) > max_chars)


def convertible(column: str, converted: Column, name: str) -> ColumnConstraint:
    """Build a constraint that is violated when the value is non-null but `converted` is null."""
    return ColumnConstraint(
        column, name, lambda value: value.isNotNull() & converted.isNull()
    )


def violation_labels(rules: Sequence[ColumnConstraint]) -> Column:
    """Return the sorted, comma-separated labels of the rules each row violates, or '' if there are none."""
    sorted_rules = sorted(rules, key=lambda rule: rule.label)
    return concat_ws(
        ",",
        *[when(rule.is_broken(col(rule.column)), rule.label) for rule in sorted_rules],
    )


def find_column_violations(
    df: DataFrame, rules: Sequence[ColumnConstraint]
) -> DataFrame:
    """Return the full rows that violate any rule, with all violations listed in `reasons`."""
    return df.withColumn("reasons", violation_labels(rules)).filter(
        col("reasons") != ""
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Only the key columns are read."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def find_key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of distinct `versions`. As in SQL, keys with a null never conflict."""
    # Both steps aggregate map-side, and the first distributes a hot key's distinct rows across all partitions.
    return (
        df.dropna(subset=list(key))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("is_conflict", col("versions") > 1)
    )


def flag_missing_references(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true where `join_key` has no match in `dimension`, which must be unique on that key."""
    dimension_keys = dimension.select(join_key, lit(False).alias(flag_column))
    return df.join(dimension_keys, join_key, "left").select(
        *df.columns, col(flag_column).isNull().alias(flag_column)
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintError` with up to three example rows if there are any violations."""
    examples = (
        violations.select(to_json(struct("*")).alias("row")).orderBy("row").take(3)
    )
    if examples:
        raise ConstraintError(
            f"{message}, such as {', '.join(row for (row,) in examples)}"
        )


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    require_no_violations(
        find_duplicate_keys(df, key), f"repeated ({', '.join(key)}) in {table_name}"
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Reorder and cast columns by name to match the table schema. Reject unknown or missing columns."""
    input_columns = set(df.columns)
    unknown = input_columns - set(spec.stored_columns)
    missing = set(spec.columns) - input_columns
    if unknown or missing:
        raise ConstraintError(
            f"rows don't fit {spec.name}: unknown {sorted(unknown)}, missing {sorted(missing)}"
        )
    # Metadata columns missing from the input default to null.
    source_exprs = dict.fromkeys(spec.bookkeeping, "NULL") | {
        name: f"`{name}`" for name in input_columns
    }
    casts = [
        f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
        for name, dtype in spec.stored_columns.items()
    ]
    return df.selectExpr(*casts)
