from __future__ import annotations

import json
from collections.abc import Callable

import pytest

from ratehouse.cli import main
from ratehouse.plans.capture import read_change_log
from ratehouse.schemas import RATE_DOCUMENTS
from ratehouse.sources.warehouse import Warehouse
from tests.awkward_tables import document, element, xml
from tests.support import collect_values, write_table

DAILY_DOCUMENTS = [xml(element("USD", Value="80")), xml(element("USD", Value="82"))]


@pytest.fixture
def run(spark, tmp_path, capsys) -> Callable[..., str]:
    """Provide a function that runs a CLI command against the test's warehouse and returns its stdout."""

    def run_command(command: str, *args: object) -> str:
        main([command, str(tmp_path / "warehouse"), *map(str, args)], spark)
        return capsys.readouterr().out

    return run_command


def test_daily_run_ingests_xml_and_generates_alert(run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "2025-11-20_1.xml").write_bytes(DAILY_DOCUMENTS[0])
    (input_dir / "2025-11-21_2.xml").write_bytes(DAILY_DOCUMENTS[1])

    assert "fact_exchange_rate" in run("init")
    run("daily-run", "--xml", input_dir, "--two-percent", "--clock", "2025-11-22T07:00")
    assert "Курс USD изменился на 2.5000% (2.0000 руб.)" in run(
        "sql", "SELECT rule_details FROM alert_log"
    )
    loaded_range_args = ("--since", "2025-11-20", "--through", "2025-11-21")
    assert "2025" not in run(
        "fetch", "--url", "https://publisher.invalid", *loaded_range_args
    )
    run("mart")
    assert "/warehouse/mart/write=" in run("unused")


def test_pipeline_steps_run_individually_via_topic(run, spark, tmp_path):
    input_dir, change_log_dir, topic_dir = (
        tmp_path / name for name in ("inbox", "log", "topic")
    )
    write_table(
        input_dir,
        RATE_DOCUMENTS,
        [document(1, 0, DAILY_DOCUMENTS[0]), document(2, 1, DAILY_DOCUMENTS[1])],
    )

    run("ingest-stream", "--documents", input_dir)
    run("snapshot", "--changes", change_log_dir)
    run("publish", "--changes", change_log_dir, "--topic", topic_dir)
    run("replicate", "--topic", topic_dir, "--partition-by", "day")
    run("star-schema", "--precise")
    run("mart")
    assert "USD" not in run("alerts")
    assert "изменился на 0.025000%" in run("alerts", "--threshold", "0.01")
    run("feed", "board", "--changes", change_log_dir)
    assert "82.000000" in run(
        "sql",
        "SELECT rate_value FROM quote_board JOIN fact_exchange_rate ON value = rate_value",
    )

    write_table(
        input_dir, RATE_DOCUMENTS, [document(3, 1, DAILY_DOCUMENTS[0])], "correction"
    )
    run("ingest-stream", "--documents", input_dir)
    run("snapshot", "--changes", change_log_dir, "--differences")
    assert collect_values(read_change_log(spark, str(change_log_dir)), "op") == [
        ("r",),
        ("r",),
        ("u",),
    ]


def test_captured_documents_can_be_queried_across_databases(run, spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_tables = {
        name: {"url": f"jdbc:derby:memory:{name};create=true", "name": name}
        for name in ("remote", "report")
    }
    (tmp_path / "databases.json").write_text(json.dumps(jdbc_tables))
    database_args = ("--databases", tmp_path / "databases.json")
    write_table(
        tmp_path / "given",
        RATE_DOCUMENTS,
        [document(1, 0, DAILY_DOCUMENTS[0]), document(2, 1, DAILY_DOCUMENTS[1])],
    )
    Warehouse(spark, str(tmp_path / "warehouse")).table(RATE_DOCUMENTS).create(
        str(tmp_path / "given")
    )

    run("capture", "--changes", tmp_path / "log", "--topic", tmp_path / "topic")
    assert "USD" not in run("repair") + run(
        "refetch", "--url", "https://publisher.invalid"
    )
    run("export", "raw_rates", "remote", *database_args)
    join_query = "SELECT remote.value + stage_rates.value AS total FROM remote JOIN stage_rates USING (rate_date)"
    run("sql", join_query, "--into", "report", *database_args)
    assert "324.000000" in run("sql", "SELECT sum(total) FROM report", *database_args)
    run(
        "sql",
        "SELECT * FROM report WHERE total < 0",
        "--into",
        "report",
        *database_args,
    )
    assert "NULL" in run("sql", "SELECT sum(total) FROM report", *database_args)


def test_query_command_runs_named_query_and_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            awkward_dir,
            "reports.boards.latest_rate_board",
            "--output",
            str(tmp_path / "board"),
        ],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "board")).filter("on_watchlist").count() == 3
    )
