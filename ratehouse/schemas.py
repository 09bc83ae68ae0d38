"""Schemas of the core warehouse tables. Auxiliary tables are declared next to the job that populates them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    `dated_by` names the date, timestamp or yyyymmdd column used for partitioning. Rows with the same key must have the
    same value in it. `bookkeeping` columns hold internal job metadata and are hidden from readers.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    bookkeeping: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.bookkeeping}

    @property
    def sort_key(self) -> tuple[str, ...]:
        """The key columns with the date last: the sort order within a file, and the cheapest for joins and ranking.

        Sorting is fast when the leading column has few ties, and faster still when rows arrive in sorted runs.
        """
        return tuple(
            sorted(self.key, key=lambda name: name in (self.dated_by, "date_key"))
        )


DECIMAL_18_6 = "decimal(18,6)"
DECIMAL_18_4 = "decimal(18,4)"

# A quote is the rate of one currency on one day: `value` is the price in roubles of `nominal` units.
QUOTE_KEY = ("rate_date", "char_code")
QUOTE_COLUMNS = {
    "rate_date": "date",
    "num_code": "string",
    "char_code": "string",
    "nominal": "int",
    "name": "string",
    "value": DECIMAL_18_6,
    "load_dttm": "timestamp",
}

# The wire format encodes the date as epoch days, the value as a double and the load time as an ISO 8601 string.
WIRE_COLUMNS = {
    **QUOTE_COLUMNS,
    "rate_date": "int",
    "value": "double",
    "load_dttm": "string",
}
WIRE_ROW_TYPE = f"struct<{ddl(WIRE_COLUMNS)}>"

# A rate and its change since the previous quote. Despite its name, rate_change_pct is a fraction.
MOVE_COLUMNS = {
    "rate_value": DECIMAL_18_4,
    "rate_prev": DECIMAL_18_4,
    "rate_change_abs": DECIMAL_18_4,
    "rate_change_pct": DECIMAL_18_6,
}

RATE_DOCUMENTS = TableSpec(
    "raw",
    "rate_documents",
    {
        "fetch_id": "bigint",
        "rate_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "content": "binary",
    },
    key=("fetch_id",),
    dated_by="rate_date",
)

RAW_RATES = TableSpec(
    "raw",
    "raw_rates",
    QUOTE_COLUMNS,
    key=QUOTE_KEY,
    dated_by="rate_date",
    bookkeeping={"fetch_id": "bigint"},
)

RATE_CHANGES = TableSpec(
    "replication",
    "rate_changes",
    {
        "seq": "bigint",
        "op": "string",
        "source_schema": "string",
        "source_table": "string",
        "rate_date": "date",
        "char_code": "string",
        "committed_at": "timestamp",
        "before_row": WIRE_ROW_TYPE,
        "after_row": WIRE_ROW_TYPE,
    },
)

TOPIC_RECORDS = TableSpec(
    "replication",
    "topic_records",
    {
        "record_offset": "bigint",
        "topic_partition": "int",
        "appended_at": "timestamp",
        "record_key": "string",
        "record_value": "string",
    },
    key=("topic_partition", "record_offset"),
)

STAGE_RATES = TableSpec(
    "stage",
    "stage_rates",
    QUOTE_COLUMNS,
    key=QUOTE_KEY,
    dated_by="rate_date",
    bookkeeping={"seq": "bigint", "topic_partition": "int", "record_offset": "bigint"},
)

STAGE_EXPORT = TableSpec("stage", "stage_export", WIRE_COLUMNS)

LANDING = TableSpec(
    "warehouse",
    "landing",
    {
        "rate_date": "date",
        "char_code": "string",
        "num_code": "string",
        "nominal": "int",
        "name": "string",
        "value": DECIMAL_18_6,
        "load_dttm": "timestamp",
    },
)

DIM_DATE = TableSpec(
    "warehouse",
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key=("date_key",),
)

DIM_CURRENCY = TableSpec(
    "warehouse",
    "dim_currency",
    {
        "currency_key": "bigint",
        "char_code": "string",
        "num_code": "string",
        "nominal": "int",
        "name": "string",
        "is_active": "boolean",
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("currency_key",),
)

FACT_RATES = TableSpec(
    "warehouse",
    "fact_rates",
    {
        "date_key": "bigint",
        "currency_key": "bigint",
        "rate_value": DECIMAL_18_4,
        "load_dttm": "timestamp",
    },
    key=("date_key", "currency_key"),
    dated_by="date_key",
    bookkeeping={"seq": "bigint"},
)

FACT_EXCHANGE_RATE = TableSpec(
    "warehouse",
    "fact_exchange_rate",
    {
        "date_key": "bigint",
        "currency_key": "bigint",
        "rate_value": DECIMAL_18_6,
        "nominal": "int",
        "load_dttm": "timestamp",
    },
    key=("date_key", "currency_key"),
    dated_by="date_key",
)

MART = TableSpec(
    "warehouse",
    "mart",
    {
        "date_key": "bigint",
        "full_date": "date",
        "char_code": "string",
        "currency_name": "string",
        "nominal": "int",
        **MOVE_COLUMNS,
        "load_dttm": "timestamp",
    },
    key=("date_key", "char_code"),
    dated_by="full_date",
)

ALERT_LOG = TableSpec(
    "alerts",
    "alert_log",
    {
        "alert_id": "bigint",
        "alert_dttm": "timestamp",
        "full_date": "date",
        "char_code": "string",
        **MOVE_COLUMNS,
        "rate_change_pct": DECIMAL_18_4,
        "rule_name": "string",
        "rule_details": "string",
        "source_system": "string",
        "load_dttm": "timestamp",
    },
    key=("alert_id",),
)

CORE_TABLES = (
    RAW_RATES,
    STAGE_RATES,
    LANDING,
    DIM_DATE,
    DIM_CURRENCY,
    FACT_RATES,
    FACT_EXCHANGE_RATE,
    MART,
    ALERT_LOG,
)
