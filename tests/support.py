"""Helpers for building test tables and comparing actual and expected results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratehouse.schemas import TableSpec, ddl
from ratehouse.sources.files import HadoopFileSystem

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def day(number: int) -> date:
    """Return the date `number` days after Thursday, 2025-11-20."""
    return date(2025, 11, 20) + timedelta(days=number)


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return datetime(2025, 11, 20, tzinfo=timezone.utc) + timedelta(
        days=days, **timedelta_kwargs
    )


def quote(
    code: str, number: int, value: str | int | Decimal, **overrides: object
) -> dict:
    """Build a raw or stage table row for `day(number)`."""
    defaults = {
        "num_code": "001",
        "nominal": 1,
        "name": f"Валюта {code}",
        "load_dttm": make_timestamp(number),
    }
    return {
        "rate_date": day(number),
        "char_code": code,
        "value": Decimal(value),
        **defaults,
        **overrides,
    }


def make_wire_quote(
    code: str | None, number: int, value: float | None, **overrides: object
) -> dict:
    """Build a quote in wire format."""
    defaults = {
        "num_code": "001",
        "nominal": 1,
        "name": "Валюта",
        "load_dttm": "2025-11-20T06:00:00.123456Z",
    }
    return {
        "rate_date": (day(number) - EPOCH.date()).days,
        "char_code": code,
        "value": value,
        **defaults,
        **overrides,
    }


def make_change(
    seq: int,
    op: str,
    code: str,
    number: int,
    value: float | None = None,
    **overrides: object,
) -> dict:
    """Build a change log row."""
    return {
        "seq": seq,
        "op": op,
        "source_schema": "fx",
        "source_table": "daily_rates_raw",
        "rate_date": day(number),
        "char_code": code,
        "committed_at": make_timestamp(seconds=seq),
        "after_row": None if op == "d" else make_wire_quote(code, number, value),
        **overrides,
    }


def make_topic_record(offset: int, value: str | None, key: str = "{}") -> dict:
    """Build a replication topic record."""
    metadata = {
        "record_offset": offset,
        "topic_partition": 0,
        "appended_at": make_timestamp(seconds=offset),
    }
    return {**metadata, "record_key": key, "record_value": value}


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(ddl(columns)))
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec.columns, rows))


def write_table(
    directory: Path, spec: TableSpec, rows: Iterable[dict], name: str | None = None
) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(spec.columns, rows), directory / f"{name or spec.name}.parquet"
    )


def read_input_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    rows = zip(
        *[column.to_pylist() for column in df.select(*columns).toArrow().columns]
    )
    return sorted(rows, key=lambda row: [_rank(value) for value in row])


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"found {left}\nwanted {right}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at(path_substring: str) -> Iterator[None]:
    """Fail the enclosed job just before it creates a commit or progress file whose path contains `path_substring`."""
    original_create_text = HadoopFileSystem.create_text

    def create_text_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path_substring in path:
            raise RuntimeError("stopped by the test")
        original_create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "create_text", create_text_or_fail)
        yield


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows `read`, `shuffled` and `written` by the enclosed Spark jobs, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long session Spark soon evicts skipped stages from the status store. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    assert stages
    for stage in stages:
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def _rank(value: object) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{round(value, 9):.6g}"))
    return (
        (0, 0)
        if value is None
        else (1, str(value) if isinstance(value, (dict, list)) else value)
    )


def _sort_key(row: dict) -> list:
    return [_rank(row[name]) for name in sorted(row)]
