"""Command-line interface with one subcommand per job, for use from a scheduler or shell."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratehouse.plans import (
    alerts,
    capture,
    catch_up,
    daily_run,
    facts,
    ingest,
    landing,
    layers,
    live_capture,
    mart,
    refetch,
    repair,
    setup,
    star_schema,
)
from ratehouse.schemas import (
    LANDING,
    MART,
    RATE_CHANGES,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
)
from ratehouse.session import build_session
from ratehouse.settings import FIRST_DAY, WATCHLIST
from ratehouse.sources import broker
from ratehouse.sources.datasets import stream_files
from ratehouse.sources.documents import read_document_files
from ratehouse.sources.jdbc import DatabaseTable
from ratehouse.sources.publisher import http_publisher
from ratehouse.sources.tables import PERIOD_DIVISORS
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming import (
    live_prices,
    monitoring,
    publish,
    replicate,
    warehouse_feeds,
)
from ratehouse.streaming.batches import run_writer
from ratehouse.streaming.documents import ingest_arrivals

Options = argparse.Namespace

CHANGE_FEEDS = {
    "mirror": warehouse_feeds.mirror_changes,
    "fact": warehouse_feeds.feed_fact,
    "moves": warehouse_feeds.feed_moves,
    "board": live_prices.feed_board,
    "dollar-prices": live_prices.feed_dollar_prices,
    "correction-alerts": monitoring.alert_corrections,
    "hourly-counts": monitoring.count_changes,
    "bursts": monitoring.track_bursts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(options.master), options.folder, options.partition_by
    )
    result_df = options.run(warehouse, options)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)


def _run_init(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create the missing tables."""
    return setup.describe_tables(
        warehouse, setup.ensure_tables(warehouse, data_dir=options.starting_from)
    )


def _run_fetch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Fetch and archive documents for dates that have not been loaded."""
    publisher = http_publisher(options.url)
    end_date = options.through or options.clock.date()
    return catch_up.fetch_missing_days(
        warehouse,
        publisher,
        end_date,
        options.since,
        options.clock,
        retry_delay=options.retry_delay,
    )


def _run_refetch(warehouse: Warehouse, options: Options) -> DataFrame:
    """Refetch rejected dates and any specified dates, and load the valid responses. Reuse --clock to resume."""
    publisher = http_publisher(options.url)
    return refetch.refetch(
        warehouse,
        publisher,
        options.days,
        options.clock,
        retry_delay=options.retry_delay,
    )


def _run_ingest(warehouse: Warehouse, options: Options) -> None:
    """Upsert new documents into the raw table."""
    if options.xml:
        ingest.load_documents(
            warehouse, read_document_files(warehouse.spark, options.xml), options.clock
        )
    else:
        ingest.load_pending(warehouse, options.clock)


def _run_ingest_stream(warehouse: Warehouse, options: Options) -> None:
    """Upsert documents into the raw table as their Parquet files arrive."""
    documents = stream_files(
        warehouse.spark, options.documents, RATE_DOCUMENTS, options.batch_files
    )
    ingest_arrivals(warehouse, documents, options.every)


def _run_capture(warehouse: Warehouse, options: Options) -> None:
    """Ingest newly archived documents and replicate every write to stage via the change log and topic."""
    live_capture.run_capture(
        warehouse,
        options.changes,
        options.topic,
        options.clock,
        options.batch_documents,
    )


def _run_snapshot(warehouse: Warehouse, options: Options) -> None:
    """Add every raw row to a change log, or with --differences only the events by which raw differs from stage."""
    raw_df = warehouse.read(RAW_RATES)
    if options.differences:
        capture.log_events(
            capture.diff_events(warehouse.read(STAGE_RATES), raw_df),
            options.changes,
            options.clock,
        )
    else:
        capture.log_snapshot(raw_df, options.changes, options.clock)


def _run_publish(warehouse: Warehouse, options: Options) -> None:
    """Stream a change log to the topic."""
    records = publish.encode_changes(
        stream_files(
            warehouse.spark, options.changes, RATE_CHANGES, options.batch_files
        )
    )
    if options.brokers:
        run_writer(
            broker.topic_writer(records, options.brokers),
            warehouse.progress_path("publish"),
            options.every,
        )
    else:
        publish.publish_to_folder(
            records, options.topic, warehouse.progress_path("publish"), options.every
        )


def _run_replicate(warehouse: Warehouse, options: Options) -> None:
    """Stream the topic into stage."""
    if options.brokers:
        records = broker.stream_topic(
            warehouse.spark, options.brokers, publish.RATES_TOPIC
        )
    else:
        records = stream_files(
            warehouse.spark, options.topic, TOPIC_RECORDS, options.batch_files
        )
    replicate.replicate_topic(warehouse, records, options.every)


def _run_repair(warehouse: Warehouse, _: Options) -> DataFrame:
    """Resync the keys of quarantined topic records from the raw table."""
    return repair.repair_stage(warehouse)


def _run_feed(warehouse: Warehouse, options: Options) -> None:
    """Incrementally update a table from a change log."""
    changes = stream_files(
        warehouse.spark, options.changes, RATE_CHANGES, options.batch_files
    )
    CHANGE_FEEDS[options.table](warehouse, changes, options.every)


def _run_star_schema(warehouse: Warehouse, options: Options) -> None:
    """Load landing, both dimensions and the fact table from stage."""
    star_schema.load_star_schema(warehouse)
    if options.precise:
        facts.reload_precise_fact(warehouse, warehouse.read(LANDING))


def _run_mart(warehouse: Warehouse, _: Options) -> None:
    """Rebuild the mart from the star schema."""
    mart.rebuild_mart(warehouse)


def _run_alerts(warehouse: Warehouse, options: Options) -> DataFrame:
    """Log alerts for large rate moves on the mart's latest date, a given date, or all dates in stage."""
    if options.all_days:
        return alerts.alert_all_days(
            warehouse,
            warehouse.read(STAGE_RATES),
            _build_alert_rule(options),
            options.clock,
        )
    if options.day:
        return alerts.alert_day(
            warehouse,
            warehouse.read(MART),
            options.day,
            _build_alert_rule(options),
            options.clock,
        )
    return alerts.alert_latest_day(
        warehouse, warehouse.read(MART), _build_alert_rule(options), options.clock
    )


def _run_daily_pipeline(warehouse: Warehouse, options: Options) -> None:
    """Run the full pipeline from ingest to alerts. Pass the same --clock to resume an interrupted run."""
    documents = (
        read_document_files(warehouse.spark, options.xml) if options.xml else None
    )
    daily_run.run_day(warehouse, documents, options.clock, _build_alert_rule(options))


def _run_sql(warehouse: Warehouse, options: Options) -> DataFrame | None:
    """Run a Spark SQL statement over the warehouse tables and any database tables it references."""
    sql_tokens = set(re.findall(r"\w+", options.text.lower()))
    referenced_tables = {
        name: table
        for name, table in options.databases.items()
        if name.lower() in sql_tokens
    }
    result_df = layers.run_sql(warehouse, options.text, databases=referenced_tables)
    return (
        layers.load_into_database(result_df, options.databases[options.into])
        if options.into
        else result_df
    )


def _run_export(warehouse: Warehouse, options: Options) -> None:
    """Overwrite a named database table with the rows of a warehouse table."""
    tables_by_name = {table.spec.name: table for table in warehouse.existing_tables()}
    options.databases[options.target].replace(tables_by_name[options.source].read())


def _run_copy_stage(warehouse: Warehouse, options: Options) -> None:
    """Reload a landing table in one database from a stage table in another, validating the rows first."""
    landing.copy_to_database(
        warehouse.spark,
        options.databases[options.source],
        options.databases[options.target],
    )


def _run_list_unused(warehouse: Warehouse, _: Options) -> None:
    """List the data folders that are no longer referenced by any table."""
    for table in warehouse.existing_tables():
        for folder in table.unused_folders():
            print(folder)


def _run_query(folder: Warehouse, options: Options) -> DataFrame:
    """Run a query, such as reports.boards.latest_rate_board, on a folder of <table>.parquet inputs."""
    module_name, _, function_name = options.name.rpartition(".")
    return getattr(importlib.import_module(f"ratehouse.{module_name}"), function_name)(
        folder.spark, folder.root
    )


def _build_alert_rule(options: Options) -> alerts.AlertRule:
    rule = alerts.TWO_PERCENT_RULE if options.two_percent else alerts.DEFAULT_RULE
    threshold = rule.threshold if options.threshold is None else options.threshold
    return replace(
        rule, threshold=threshold, watchlist=tuple(options.watchlist) or None
    )


def _load_database_tables(path: str) -> dict[str, DatabaseTable]:
    return {
        name: DatabaseTable(**settings)
        for name, settings in json.loads(Path(path).read_text()).items()
    }


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    common, publisher, documents, rule, changes, topic, stream, databases = (
        parent_parsers
    )
    common.add_argument(
        "folder", help="the warehouse's root; for query, the data folder"
    )
    common.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    common.add_argument("--partition-by", choices=PERIOD_DIVISORS, default="month")
    common.add_argument(
        "--clock",
        type=_parse_timestamp,
        default=datetime.now(timezone.utc),
        help="the run's time, ISO 8601",
    )
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to show"
    )
    publisher.add_argument(
        "--url", required=True, help="the publisher's address for daily documents"
    )
    publisher.add_argument(
        "--retry-delay",
        type=float,
        default=catch_up.RETRY_DELAY_SECONDS,
        help="in seconds",
    )
    documents.add_argument(
        "--xml",
        help="a folder of XML files to load instead of the newly archived documents",
    )
    rule.add_argument(
        "--two-percent",
        action="store_true",
        help="alert from 2%%, and never twice on one quote",
    )
    rule.add_argument(
        "--threshold", type=Decimal, help="the smallest alerted move, as a fraction"
    )
    rule.add_argument(
        "--watchlist",
        nargs="*",
        default=WATCHLIST,
        help="the watched codes; give none to watch all",
    )
    changes.add_argument("--changes", required=True, help="the change log's folder")
    transport_group = topic.add_mutually_exclusive_group(required=True)
    transport_group.add_argument("--topic", help="the folder that stands for the topic")
    transport_group.add_argument(
        "--brokers", help="the Kafka servers that hold the topic"
    )
    stream.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--batch-files",
        type=int,
        help="bound a batch by this many input files instead of by size",
    )
    databases.add_argument(
        "--databases",
        type=_load_database_tables,
        default={},
        help="a JSON file of named JDBC tables",
    )

    parser = argparse.ArgumentParser(
        prog="ratehouse", description="A daily exchange-rate warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _run_init).add_argument(
        "--starting-from", help="a data folder whose tables the new ones start as"
    )
    fetch_parser = add_command("fetch", _run_fetch, publisher)
    fetch_parser.add_argument("--since", type=date.fromisoformat, default=FIRST_DAY)
    fetch_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last day; by default that of the clock",
    )
    add_command("refetch", _run_refetch, publisher).add_argument(
        "--days", type=date.fromisoformat, nargs="*", default=[]
    )
    add_command("ingest", _run_ingest, documents)
    add_command("ingest-stream", _run_ingest_stream, stream).add_argument(
        "--documents", required=True, help="their folder"
    )
    capture_parser = add_command("capture", _run_capture, changes)
    capture_parser.add_argument(
        "--topic", required=True, help="the folder that stands for the topic"
    )
    capture_parser.add_argument(
        "--batch-documents", type=int, default=live_capture.BATCH_DOCUMENTS
    )
    add_command("snapshot", _run_snapshot, changes).add_argument(
        "--differences", action="store_true"
    )
    add_command("publish", _run_publish, changes, topic, stream)
    add_command("replicate", _run_replicate, topic, stream)
    add_command("repair", _run_repair)
    add_command("feed", _run_feed, changes, stream).add_argument(
        "table", choices=CHANGE_FEEDS
    )
    add_command("star-schema", _run_star_schema).add_argument(
        "--precise", action="store_true", help="the precise fact too"
    )
    add_command("mart", _run_mart)
    date_group = add_command("alerts", _run_alerts, rule).add_mutually_exclusive_group()
    date_group.add_argument("--day", type=date.fromisoformat)
    date_group.add_argument("--all-days", action="store_true")
    add_command("daily-run", _run_daily_pipeline, documents, rule)
    sql_parser = add_command("sql", _run_sql, databases)
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--into", help="the named database table whose rows the answer replaces"
    )
    for copy_parser in (
        add_command("export", _run_export, databases),
        add_command("copy-stage", _run_copy_stage, databases),
    ):
        copy_parser.add_argument("source")
        copy_parser.add_argument("target")
    add_command("unused", _run_list_unused)
    add_command("query", _run_query).add_argument("name")
    return parser
