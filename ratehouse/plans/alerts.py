"""Detect large rate changes and append them to the alert log."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from ratehouse.functions.dates import run_timestamp
from ratehouse.functions.decimals import to_decimal_scale4
from ratehouse.operators.execution import cached, run_concurrently
from ratehouse.operators.numbering import get_max_id, assign_sequential_ids
from ratehouse.operators.series import daily_moves, latest_day
from ratehouse.plans.mart import build_mart_rows
from ratehouse.plans.star_schema import StarSchema
from ratehouse.schemas import ALERT_LOG, MOVE_COLUMNS, STAGE_RATES
from ratehouse.settings import LARGE_MOVE, FIXED_CLOCK, WATCHLIST
from ratehouse.sources.datasets import read_table
from ratehouse.sources.tables import IdempotencyKey
from ratehouse.sources.warehouse import Warehouse

# Downstream consumers of the alert log depend on these labels and this message format.
RULE_NAME = "DAILY_FX_MOVE_2PCT"
SOURCE_SYSTEM = "greenplum"
MESSAGE_TEMPLATE = "Курс %s изменился на %s%% (%s руб.) за день %s"

ALERT_QUOTE_KEY = ("full_date", "char_code")


@dataclass(frozen=True)
class AlertRule:
    """Configuration for when a rate change triggers an alert and how the alert is logged.

    `threshold` is compared with the change as a fraction. The default of 2.0 is the established setting and, despite
    the rule's name, fires only when a rate triples. Use `TWO_PERCENT_RULE` for an actual 2% threshold.
    """

    threshold: Decimal = Decimal("2.0")
    # None monitors all currencies.
    watchlist: tuple[str, ...] | None = WATCHLIST
    # If True, the message shows the change times 100; otherwise it shows the raw fraction before the percent sign.
    true_percentage: bool = False
    # If True, skip quotes that are already logged under this rule's name.
    skip_logged: bool = False
    name: str = RULE_NAME
    source_system: str = SOURCE_SYSTEM

    def fires(self) -> Column:
        """Return a predicate for watchlisted mart rows that meet the threshold; null if their rate change is null."""
        meets_threshold = F.abs("rate_change_pct") >= lit(self.threshold)
        return (
            meets_threshold
            if self.watchlist is None
            else col("char_code").isin(list(self.watchlist)) & meets_threshold
        )

    def message(self) -> Column:
        ratio = col("rate_change_pct")
        display_value = (
            (ratio * 100).cast("decimal(20,4)") if self.true_percentage else ratio
        )
        format_args = [
            col("char_code"),
            display_value,
            col("rate_change_abs"),
            col("full_date"),
        ]
        return format_string(
            MESSAGE_TEMPLATE, *[arg.cast("string") for arg in format_args]
        )


DEFAULT_RULE = AlertRule()
TWO_PERCENT_RULE = AlertRule(
    threshold=LARGE_MOVE, true_percentage=True, skip_logged=True
)


def fires_on_latest_day(mart: DataFrame, rule: AlertRule) -> Column:
    """Return a predicate for rows that trigger the rule on the mart's latest date across all currencies."""
    return (col("full_date") == latest_day(mart, "full_date")) & rule.fires()


def find_latest_breaches(star: StarSchema, rule: AlertRule) -> DataFrame:
    """Return the mart rows that trigger the rule on the star schema's latest date, without building the full mart."""
    filtered_star = (
        star if rule.watchlist is None else star.of_currencies(rule.watchlist)
    )
    return build_mart_rows(filtered_star).filter(
        (col("full_date") == star.latest_day()) & rule.fires()
    )


def append_alerts(
    warehouse: Warehouse,
    breaches: DataFrame,
    rule: AlertRule,
    clock: datetime | None = None,
    idempotency_key: IdempotencyKey | None = None,
) -> DataFrame:
    """Append an alert for each mart row in `breaches`, with IDs in date and code order, and return the new alerts."""
    table = warehouse.table(ALERT_LOG)
    table.create()
    alert_log = table.read()
    if rule.skip_logged:
        logged_keys = (
            alert_log.filter(col("rule_name") == rule.name)
            .select(*ALERT_QUOTE_KEY)
            .distinct()
        )
        breaches = breaches.join(logged_keys, list(ALERT_QUOTE_KEY), "left_anti")

    now = run_timestamp(clock)
    alert_columns = {
        "alert_dttm": now,
        "rate_change_pct": to_decimal_scale4(col("rate_change_pct")),
        "rule_name": lit(rule.name),
        "rule_details": rule.message(),
        "source_system": lit(rule.source_system),
        "load_dttm": now,
    }
    with cached(breaches.select(*ALERT_QUOTE_KEY, *MOVE_COLUMNS)) as new_alerts:
        alert_count, max_id = run_concurrently(
            warehouse.spark, new_alerts.count, lambda: get_max_id(alert_log, "alert_id")
        )
        if alert_count:
            table.append(
                assign_sequential_ids(
                    new_alerts, alert_count, ALERT_QUOTE_KEY, "alert_id", max_id
                ).withColumns(alert_columns),
                idempotency_key,
            )
    return table.read().filter(col("alert_id") > max_id)


def alert_latest_day(
    warehouse: Warehouse,
    mart: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    clock: datetime | None = None,
    idempotency_key: IdempotencyKey | None = None,
) -> DataFrame:
    """Run the daily alert job: apply the rule to the mart's latest date and return the newly logged alerts."""
    return append_alerts(
        warehouse,
        mart.filter(fires_on_latest_day(mart, rule)),
        rule,
        clock,
        idempotency_key,
    )


def alert_day(
    warehouse: Warehouse,
    mart: DataFrame,
    day: date,
    rule: AlertRule = DEFAULT_RULE,
    clock: datetime | None = None,
) -> DataFrame:
    """Apply the rule to a single date in the mart, for example to backfill a missed run."""
    return append_alerts(
        warehouse, mart.filter((col("full_date") == day) & rule.fires()), rule, clock
    )


def alert_all_days(
    warehouse: Warehouse,
    quotes: DataFrame,
    rule: AlertRule,
    clock: datetime | None = None,
) -> DataFrame:
    """Apply the rule to the full history of `quotes`, then append and return the alerts not already logged."""
    breaches = (
        daily_moves(quotes)
        .withColumnRenamed("rate_date", "full_date")
        .filter(rule.fires())
    )
    return append_alerts(warehouse, breaches, replace(rule, skip_logged=True), clock)


def raise_alerts(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    clock: datetime = FIXED_CLOCK,
) -> DataFrame:
    """Run the daily alert job on the star schema's latest date and return the full alert log."""
    warehouse = Warehouse.trial(spark, data_dir, ALERT_LOG)
    append_alerts(
        warehouse,
        find_latest_breaches(StarSchema.in_folder(spark, data_dir), rule),
        rule,
        clock,
    )
    return warehouse.read(ALERT_LOG)


def raise_alerts_two_percent(
    spark: SparkSession,
    data_dir: str,
    rule: AlertRule = TWO_PERCENT_RULE,
    clock: datetime = FIXED_CLOCK,
) -> DataFrame:
    """Apply the 2% rule to the star schema's latest date and return the new alerts."""
    warehouse = Warehouse.trial(spark, data_dir, ALERT_LOG)
    return append_alerts(
        warehouse,
        find_latest_breaches(StarSchema.in_folder(spark, data_dir), rule),
        rule,
        clock,
    )


def backfill_alerts(
    spark: SparkSession, data_dir: str, clock: datetime = FIXED_CLOCK
) -> DataFrame:
    """Backfill missing 2% alerts for all dates and currencies in the staging table, and return the new alerts."""
    warehouse = Warehouse.trial(spark, data_dir, ALERT_LOG)
    staged_quotes = read_table(spark, data_dir, STAGE_RATES)
    new_alerts = alert_all_days(
        warehouse, staged_quotes, replace(TWO_PERCENT_RULE, watchlist=None), clock
    )
    return new_alerts.select("alert_id", *ALERT_QUOTE_KEY, *MOVE_COLUMNS)
