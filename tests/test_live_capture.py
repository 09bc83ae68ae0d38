from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from ratehouse.plans import capture, ingest, live_capture, repair
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    RATE_DOCUMENTS,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
)
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.datasets import stream_files
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming import replicate
from tests import by_hand
from tests.awkward_tables import document, element, xml
from tests.support import (
    EPOCH,
    assert_same_rows,
    make_df,
    read_input_rows,
    make_timestamp,
    physical_plan,
    quote,
    stopped_at,
    make_topic_record,
    collect_values,
    make_wire_quote,
    work_done,
    write_table,
)


def test_capture_matches_applying_writes_sequentially(spark, data_dir):
    raw = by_hand.index_by_key(read_input_rows(data_dir, RAW_RATES))
    op_counts = Counter()
    stage = by_hand.index_by_key(
        [row | {"before_value": None} for row in read_input_rows(data_dir, STAGE_RATES)]
    )

    def round_trip_value(row: dict | None) -> Decimal | None:
        return row and by_hand.round_to_six_places(Decimal(repr(float(row["value"]))))

    for write in by_hand.writes(read_input_rows(data_dir, RATE_DOCUMENTS)):
        key, row = (write["rate_date"], write["char_code"]), {
            name: write[name] for name in QUOTE_COLUMNS
        }
        op_counts[key, key in raw] += 1
        if len(row["num_code"]) <= 3 and (value := round_trip_value(row)) is not None:
            stage[key] = row | {
                "value": value,
                "load_dttm": FIXED_CLOCK,
                "before_value": round_trip_value(raw.get(key)),
            }
        raw[key] = row
    expected = [
        row | {"inserts": op_counts[key, False], "updates": op_counts[key, True]}
        for key, row in stage.items()
    ]
    assert_same_rows(live_capture.live_capture_run(spark, data_dir), expected)


@pytest.mark.parametrize("table", ["raw_rates", "ingested_documents", "stage_rates"])
def test_interrupted_capture_resumes_without_lost_or_duplicate_changes(
    spark, warehouse, tmp_path, table
):
    log_dir = str(tmp_path / "log")
    topic_dir = str(tmp_path / "topic")

    def append_and_capture(*documents: dict) -> None:
        warehouse.table(RATE_DOCUMENTS).append(
            make_df(spark, RATE_DOCUMENTS, documents)
        )
        live_capture.run_capture(
            warehouse, log_dir, topic_dir, make_timestamp(9), batch_documents=2
        )

    def make_usd_document(fetch_id: int, *values: str) -> dict:
        return document(
            fetch_id, 0, xml(*[element("USD", Value=value) for value in values])
        )

    warehouse.table(RAW_RATES).replace(make_df(spark, RAW_RATES, [quote("EUR", 0, 90)]))
    with stopped_at(f"{table}/_commits"):
        # The truncated document is synthetic.
        append_and_capture(
            make_usd_document(3, "82"),
            make_usd_document(1, "80", "81"),
            document(2, 0, b"<cut"),
        )
    append_and_capture(make_usd_document(4, "83"))

    changes = collect_values(
        capture.read_change_log(spark, log_dir),
        "seq",
        "op",
        "before_row.value",
        "after_row",
    )
    assert [(*change, after["value"]) for *change, after in changes] == [
        (1, "c", None, 80),
        (2, "u", 80, 81),
        (3, "u", 81, 82),
        (4, "u", 82, 83),
    ]
    assert spark.read.parquet(topic_dir).count() == 4
    assert collect_values(warehouse.read(STAGE_RATES), "char_code", "value") == [
        ("USD", 83)
    ]
    assert collect_values(warehouse.read(RAW_RATES), "char_code", "value") == [
        ("EUR", 90),
        ("USD", 83),
    ]
    assert collect_values(
        warehouse.read(ingest.REJECTED_DOCUMENTS), "fetch_id", "verdict"
    ) == [(2, "malformed")]


def test_before_image_lookup_avoids_join_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(live_capture, "fits_broadcast", lambda keys: False)
    raw = make_df(
        spark,
        RAW_RATES,
        [quote("USD", 0, 79), quote("USD", 0, 79), quote("EUR", 0, 90)],
    )
    incoming = make_df(
        spark,
        RAW_RATES,
        [quote("USD", 0, 80), quote("CNY", 0, 81), quote("USD", 0, 82)],
    )
    writes = incoming.withColumns(
        {"fetch_id": lit(1), "position": col("value").cast("int")}
    )
    changes = live_capture.build_changes_from_writes(raw, writes, 5)
    assert "Join" not in physical_plan(changes)
    expected = [(6, "u", 79, 80), (7, "c", None, 81), (8, "u", 80, 82)]
    assert (
        collect_values(changes, "seq", "op", "before_row.value", "after_row.value")
        == expected
    )


def test_change_count_joins_do_not_reparse_topic_records(spark, warehouse):
    warehouse.table(STAGE_RATES).replace(
        make_df(spark, STAGE_RATES, [quote("USD", 0, 81)]).withColumn("seq", lit(2))
    )
    payloads = [
        {
            "seq": seq,
            "op": op,
            "before": make_wire_quote("USD", 0, 78.0 + seq),
            "after": make_wire_quote("USD", 0, 79.0 + seq),
        }
        for seq, op in enumerate("cuu", start=1)
    ]
    records = make_df(
        spark,
        TOPIC_RECORDS,
        [
            make_topic_record(payload["seq"], json.dumps(payload))
            for payload in payloads
        ],
    )
    report = live_capture.read_stage_with_change_counts(
        warehouse, records.repartition(2)
    )
    assert "from_json" not in physical_plan(report)
    assert collect_values(report, "inserts", "updates", "before_value") == [(1, 2, 80)]


def test_change_count_report_shuffles_full_stage_rows_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(session, str(tmp_path))
    stage = make_df(
        session, STAGE_RATES, [quote(f"{code}", 0, 81) for code in range(500)]
    )
    warehouse.table(STAGE_RATES).replace(
        stage.withColumn("seq", when(col("char_code") == "7", 1))
    )
    payloads = [
        {
            "seq": seq,
            "op": "u",
            "before": make_wire_quote("7", 0, 79.0 + seq),
            "after": make_wire_quote("7", 0, 80.0 + seq),
        }
        for seq in (1, 2)
    ]
    records = make_df(
        session,
        TOPIC_RECORDS,
        [
            make_topic_record(payload["seq"], json.dumps(payload))
            for payload in payloads
        ],
    )
    with work_done(session) as metrics:
        rows = collect_values(
            live_capture.read_stage_with_change_counts(warehouse, records),
            "updates",
            "before_value",
        )
    assert rows == [(0, None)] * 499 + [(2, 80)]
    assert metrics["shuffled"] < 550


def test_repair_matches_per_key_reference_lookup(spark, data_dir):
    records = read_input_rows(data_dir, TOPIC_RECORDS)
    raw = by_hand.index_by_key(read_input_rows(data_dir, RAW_RATES))
    stage = by_hand.index_by_key(
        by_hand.expected_stage_rows(read_input_rows(data_dir, STAGE_RATES), records)
    )
    rejected = [
        record
        for record in records
        if by_hand.decoded(record)["outcome"] in replicate.REJECTION_REASONS
    ]
    rejected_keys = [
        key
        for record in rejected
        if (key := by_hand.parse_json_object(record["record_key"]))
    ]
    expected = []
    for key, count in Counter(
        (EPOCH.date() + timedelta(key["rate_date"]), key["char_code"])
        for key in rejected_keys
    ).items():
        if key not in raw:
            action = "no_source"
        elif key in stage and stage[key]["load_dttm"] >= raw[key]["load_dttm"]:
            action = "current"
        else:
            action = "unfit" if len(raw[key]["num_code"]) > 3 else "repaired"
        final_row = raw[key] if action == "repaired" else stage.get(key, {})
        outcome = {
            "records": count,
            "action": action,
            "value": final_row.get("value"),
            "load_dttm": final_row.get("load_dttm"),
        }
        expected.append({"rate_date": key[0], "char_code": key[1], **outcome})
    assert_same_rows(repair.repair_quarantined_keys(spark, data_dir), expected)


def test_repair_persists_after_replay_and_keeps_only_unresolved_records_quarantined(
    spark, warehouse, tmp_path
):
    def publish_and_replicate(name: str, records: list[dict]) -> None:
        write_table(tmp_path / "topic", TOPIC_RECORDS, records, name)
        replicate.replicate_topic(
            warehouse, stream_files(spark, str(tmp_path / "topic"), TOPIC_RECORDS)
        )

    def make_valid_record(offset: int, code: str) -> dict:
        return make_topic_record(
            offset,
            json.dumps({"seq": 1, "op": "c", "after": make_wire_quote(code, 0, 1.0)}),
        )

    # The truncated records are synthetic.
    keys = [
        json.dumps({"rate_date": 20412, "char_code": code})
        for code in ("OLD", "OLD", "NEW", "FAT", "NON", None)
    ]
    truncated = [
        make_topic_record(offset, '{"seq', key) for offset, key in enumerate(keys)
    ]
    publish_and_replicate(
        "first",
        [*truncated, make_valid_record(10, "OLD"), make_valid_record(11, "NEW")],
    )
    raw = [
        quote("OLD", 0, 2, load_dttm=make_timestamp(1)),
        quote("NEW", 0, 3),
        quote("FAT", 0, 4, num_code="1234"),
    ]
    warehouse.table(RAW_RATES).replace(make_df(spark, RAW_RATES, raw))

    unresolved = [("FAT", 1, "unfit", None), ("NON", 1, "no_source", None)]
    resolved = [("NEW", 1, "current", 1), ("OLD", 2, "repaired", 2)]
    for expected in (sorted(unresolved + resolved), unresolved):
        assert (
            collect_values(
                repair.repair_stage(warehouse),
                "char_code",
                "records",
                "action",
                "value",
            )
            == expected
        )
    publish_and_replicate(
        "replay", [make_valid_record(10, "OLD"), make_valid_record(20, "OLD")]
    )
    assert collect_values(warehouse.read(STAGE_RATES), "char_code", "value") == [
        ("NEW", 1),
        ("OLD", 2),
    ]
    assert collect_values(
        warehouse.read(replicate.REJECTED_RECORDS), "record_offset"
    ) == [(3,), (4,), (5,)]
