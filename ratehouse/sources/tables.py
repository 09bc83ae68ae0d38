"""Partitioned Parquet tables with a commit log for atomic writes.

Overwriting Parquet in place loses data if the job fails midway. Instead, Spark writes to `write=<id>/period=<number>`,
and a numbered commit file then lists the partitions that make up the table. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, raise_error

from ratehouse.functions.dates import date_key, utc_date
from ratehouse.operators.constraints import conform_to_schema
from ratehouse.operators.execution import cached
from ratehouse.operators.keyed import upsert_rows
from ratehouse.operators.lookups import fits_broadcast
from ratehouse.schemas import TableSpec, ddl
from ratehouse.sources.files import HadoopFileSystem

# Divisor that converts a yyyymmdd number to its `period` value, by partition granularity.
PERIOD_DIVISORS = {"day": 1, "month": 100, "year": 10_000}


class IdempotencyKey(NamedTuple):
    """Identifies one unit of work by one writer. A table skips a write that repeats its writer's last committed key."""

    writer: str
    work: str


class _Commit(NamedTuple):
    number: int
    columns: dict[str, str]
    dated_by: str | None
    partition_by: str
    # Path of the external Parquet data that seeded the table, if the table still includes it.
    origin: str | None
    partitions: list[str]
    receipts: dict[str, str]

    def has(self, idempotency_key: IdempotencyKey | None) -> bool:
        return (
            idempotency_key is not None
            and self.receipts.get(idempotency_key.writer) == idempotency_key.work
        )

    def period(self) -> Column:
        date_col = col(self.dated_by)
        data_type = self.columns[self.dated_by]
        yyyymmdd = (
            date_col
            if data_type == "bigint"
            else date_key(utc_date(date_col) if data_type == "timestamp" else date_col)
        )
        return floor(yyyymmdd / PERIOD_DIVISORS[self.partition_by])


class Table:
    """A table stored under `path`. A missing table reads as empty and is created by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        partition_by: str = "month",
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        return self._files.exists(self._commit_path(1))

    def version(self) -> int:
        """Return the latest commit number. Numbers are consecutive, so a binary search avoids a directory listing."""

        def is_commit_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_commit_missing
            )
            - 1
        )

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether `idempotency_key` is the last key that its writer committed to the table."""
        return self._current().has(idempotency_key)

    def create(self, starting_from: str | None = None) -> bool:
        """Create the table if it doesn't exist, and return whether it was created.

        `starting_from` is a Parquet file or unpartitioned directory that seeds the table. It is read in place.
        """
        if self.exists():
            return False
        self._commit(
            self._current(),
            origin=starting_from and self._files.absolute(starting_from),
        )
        return True

    def read(
        self, bookkeeping: bool = False, around: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot isolated from later writes. If `around` is given, prune to the partitions for its dates."""
        current = self._current()
        partitions = (
            current.partitions
            if around is None
            else self._partitions_around(current, around)
        )
        return self._scan(current._replace(partitions=partitions), bookkeeping)

    def replace(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with `rows`. `validate` receives the written data and can raise to abort the commit."""
        base_commit = self._writable()._replace(
            origin=None, partition_by=self._partition_by
        )
        pending_commit = base_commit._replace(
            partitions=self._write(self._gathered(base_commit, rows))
        )
        if validate:
            validate(self._scan(pending_commit))
        self._commit(pending_commit)

    def append(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append `rows` without modifying existing rows."""
        current = self._writable()
        if not current.has(idempotency_key):
            self._commit(
                current,
                idempotency_key,
                partitions=current.partitions
                + self._write(self._gathered(current, rows)),
            )

    def upsert(self, rows: DataFrame, version_columns: Sequence[str] = ()) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`.

        With `version_columns`, an existing row is kept if its version is equal or higher. An incoming row with no value
        for a bookkeeping column inherits the existing value.
        """
        updates = conform_to_schema(rows, self.spec)
        key_columns = self.spec.sort_key

        def merge(existing: DataFrame) -> DataFrame:
            return upsert_rows(
                existing,
                updates,
                key_columns,
                version_columns,
                inherited=self.spec.bookkeeping,
            )

        with cached(updates) if self._current().partitions else nullcontext():
            self.rewrite(updates, merge, matching=key_columns)

    def rewrite(
        self,
        around: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
        matching: Sequence[str] = (),
    ) -> None:
        """Rewrite the partitions covering the dates in `around` by applying `transform`. Other partitions aren't read.

        Pass `matching` if only the rows that join to `around` on those columns can change. When `around` is small
        enough to broadcast, the other rows in the affected partitions are then copied without a shuffle.
        """
        current = self._writable()
        if current.has(idempotency_key):
            return
        affected_partitions = self._partitions_around(current, around)
        existing = self._scan(
            current._replace(partitions=affected_partitions), bookkeeping=True
        )
        if (
            matching
            and affected_partitions
            and not current.origin
            and fits_broadcast(around.select(*matching))
        ):
            keys = broadcast(around.select(*matching))
            updated = self._gathered(
                current, transform(existing.join(keys, list(matching), "left_semi"))
            )
            rows = self._dated(
                current, existing.join(keys, list(matching), "left_anti")
            ).union(updated)
        else:
            rows = self._gathered(current, transform(existing))
        unchanged_partitions = sorted(
            set(current.partitions).difference(affected_partitions)
        )
        self._commit(
            current,
            idempotency_key,
            origin=None,
            partitions=unchanged_partitions + self._write(rows),
        )

    def unused_folders(self) -> list[str]:
        """List partition directories the current commit doesn't reference. They can be deleted while no job runs."""
        active_partitions = set(self._current().partitions)
        write_dirs = [
            name
            for name in self._files.subfolders(self.path)
            if name.startswith("write=")
        ]
        all_partitions = [
            partition
            for write_dir in write_dirs
            for partition in self._partitions_of(write_dir) or [write_dir]
        ]
        return [
            f"{self.path}/{partition}"
            for partition in all_partitions
            if partition not in active_partitions
        ]

    def _partitions_around(self, commit: _Commit, rows: DataFrame) -> list[str]:
        if not (commit.dated_by and commit.partitions):
            return commit.partitions
        # Safe to collect: there is at most one value per calendar day, regardless of the row count.
        period_dirs = {
            f"period={period}"
            for (period,) in rows.select(commit.period()).distinct().collect()
        }
        return [
            partition
            for partition in commit.partitions
            if partition.partition("/")[2] in period_dirs
        ]

    def _scan(self, commit: _Commit, bookkeeping: bool = False) -> DataFrame:
        columns = {**commit.columns, **(self.spec.bookkeeping if bookkeeping else {})}
        scans = (
            [self.spark.read.schema(ddl(columns)).parquet(commit.origin)]
            if commit.origin
            else []
        )
        if commit.partitions:
            reader = self.spark.read.schema(
                f"{ddl(columns)}, write string, period bigint"
            )
            rows = reader.option("basePath", self.path).parquet(
                *[f"{self.path}/{name}" for name in commit.partitions]
            )
            # This predicate is always true, but it lets Spark prune partitions when a reader filters on a single date.
            in_period = (
                col("period") == commit.period() if commit.dated_by else lit(True)
            )
            scans.append(rows.filter(in_period).select(*columns))
        if not scans:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            ]
            return self.spark.range(0).filter(lit(False)).selectExpr(*null_exprs)
        return reduce(DataFrame.union, scans)

    def _dated(self, commit: _Commit, rows: DataFrame) -> DataFrame:
        rows = conform_to_schema(rows, self.spec)
        if not commit.dated_by:
            return rows
        missing_date_error = raise_error(
            f"{self.spec.name} takes no row without {commit.dated_by}"
        )
        return rows.withColumn("period", coalesce(commit.period(), missing_date_error))

    def _gathered(self, commit: _Commit, rows: DataFrame) -> DataFrame:
        """Rebalance by period to avoid one file per task in every period. Large periods still span multiple tasks."""
        with_period = self._dated(commit, rows)
        return (
            with_period.hint("rebalance", "period") if commit.dated_by else with_period
        )

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"write={uuid.uuid4().hex}"
        if not self.spec.dated_by:
            rows.write.parquet(f"{self.path}/{write_dir}")
            return [write_dir]
        # Partition pruning covers the date, so sort each file to let Parquet statistics skip data by currency.
        sorted_rows = rows.sortWithinPartitions("period", *self.spec.sort_key)
        sorted_rows.write.partitionBy("period").parquet(f"{self.path}/{write_dir}")
        return self._partitions_of(write_dir)

    def _partitions_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._files.subfolders(f"{self.path}/{write_dir}")
            if "=" in name
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _current(self) -> _Commit:
        if version := self.version():
            return _Commit(
                **json.loads(self._files.read_text(self._commit_path(version)))
            )
        return _Commit(
            0,
            dict(self.spec.columns),
            self.spec.dated_by,
            self._partition_by,
            None,
            [],
            {},
        )

    def _writable(self) -> _Commit:
        current = self._current()
        if (current.columns, current.dated_by) != (
            self.spec.columns,
            self.spec.dated_by,
        ):
            raise ValueError(
                f"{self.path} was created with another schema: {ddl(current.columns)}"
            )
        return current

    def _commit(
        self,
        base: _Commit,
        idempotency_key: IdempotencyKey | None = None,
        **changes: object,
    ) -> None:
        committed_keys = (
            {**base.receipts, idempotency_key.writer: idempotency_key.work}
            if idempotency_key
            else base.receipts
        )
        commit = base._replace(
            number=base.number + 1, receipts=committed_keys, **changes
        )
        self._files.create_text(
            self._commit_path(commit.number), json.dumps(commit._asdict())
        )
