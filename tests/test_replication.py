from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import lit, raise_error

from ratehouse.plans import capture, daily_run
from ratehouse.quality.replication import topic_schema_drift
from ratehouse.quality.traffic import approx_replication_lag
from ratehouse.schemas import (
    QUOTE_COLUMNS,
    RATE_CHANGES,
    RAW_RATES,
    STAGE_RATES,
    TOPIC_RECORDS,
)
from ratehouse.sources.broker import from_kafka_columns, to_kafka_columns
from ratehouse.sources.datasets import stream_files
from ratehouse.streaming import publish, replicate
from tests import by_hand
from tests.support import (
    EPOCH,
    assert_same_rows,
    make_change,
    make_df,
    read_input_rows,
    make_timestamp,
    quote,
    collect_rows,
    make_topic_record,
    collect_values,
    make_wire_quote,
    write_table,
)


def test_decoded_records_match_reference(spark, data_dir):
    expected = map(by_hand.decoded, read_input_rows(data_dir, TOPIC_RECORDS))
    assert_same_rows(replicate.decode_topic_records(spark, data_dir), expected)


def test_decoding_randomly_corrupted_records_matches_reference(spark, awkward_dir):
    # Synthetic corruption: delete a character or insert a JSON fragment.
    rng = random.Random(0)
    fragments = [*'",:{}[] \\0.e-\n', "null", '"x": {"a": 1, "a": 2},', ""]
    originals = [
        record
        for record in read_input_rows(awkward_dir, TOPIC_RECORDS)
        if record["record_value"]
    ]
    records = []
    for offset, record in enumerate(rng.choices(originals, k=5_000)):
        text = record["record_value"].replace("\\ud83d\\udcb1", "💱")
        index = rng.randrange(len(text))
        corrupted = (
            text[:index] + rng.choice(fragments) + text[index + rng.randrange(2) :]
        )
        records.append(record | {"record_offset": offset, "record_value": corrupted})
    decoded = replicate.decode_records(make_df(spark, TOPIC_RECORDS, records))
    assert_same_rows(
        decoded.drop("appended_at", "record_key", "record_value"),
        map(by_hand.decoded, records),
    )


def encode_to_records(spark, *changes: dict) -> list[dict]:
    return collect_rows(
        publish.encode_changes(make_df(spark, RATE_CHANGES, changes)).drop("topic")
    )


def assert_decoding_matches_reference(spark, records: list[dict]) -> None:
    decoded = replicate.decode_records(make_df(spark, TOPIC_RECORDS, records))
    assert_same_rows(
        decoded.drop("appended_at", "record_key", "record_value"),
        map(by_hand.decoded, records),
    )


def test_published_writes_are_decoded_without_fallback_parser(spark, monkeypatch):
    parse_object = replicate.parse_object
    monkeypatch.setattr(
        replicate,
        "parse_object",
        lambda text, names: parse_object(raise_error(text), names),
    )
    update = make_change(
        2,
        "u",
        "USD",
        0,
        before_row=make_wire_quote("USD", 0, 80.0),
        after_row=make_wire_quote("USD", 0, 1.5e7, name='"$1" 💱'),
    )
    assert_decoding_matches_reference(
        spark, encode_to_records(spark, make_change(1, "c", "USD", 0, 80.0), update)
    )


def test_decoding_published_write_corrupted_at_any_position_matches_reference(spark):
    # Synthetic corruption: insert a JSON fragment before, or in place of, each character.
    update = make_change(
        12,
        "u",
        "USD",
        0,
        before_row=make_wire_quote("USD", 0, 80.0),
        after_row=make_wire_quote("USD", 0, 81.5, name='a "b"'),
    )
    text = encode_to_records(spark, update)[0]["record_value"]
    fragments = [*'",:} \\0.e-\n', "\\\\", "null", ',"op":"d"', ""]
    splits = [
        (text[:index], text[index + dropped :])
        for index in range(len(text) + 1)
        for dropped in (0, 1)
    ]
    corrupted = [
        prefix + fragment + suffix
        for prefix, suffix in splits
        for fragment in fragments
    ]
    assert_decoding_matches_reference(
        spark,
        [make_topic_record(offset, value) for offset, value in enumerate(corrupted)],
    )


def test_only_well_formed_json_objects_are_parsed_regardless_of_session_config(
    spark, tmp_path
):
    # The malformed records are synthetic. Most contain an unmatched closing bracket.
    valid_json = json.dumps(
        {"seq": 1, "op": "c", "ts_ms": 5, "after": make_wire_quote("USD", 0, 80.0)}
    )
    malformed = [
        '%s],"x":[1',
        '1],"values":[%s',
        '%s],"complete":true} garbage',
        '%s,{"closes":true}]} garbage',
        "%s]}",
    ]
    texts = [
        template % valid_json
        for template in [*malformed, "%s,null", "null,%s", '%s,{"']
    ] + [valid_json.replace("{", "{1:2,", 1)]
    nested = valid_json.replace('"value"', '"x":{"a":1,"a":2},"value"')
    write_table(
        tmp_path,
        TOPIC_RECORDS,
        [
            make_topic_record(offset, text)
            for offset, text in enumerate([*texts, nested])
        ],
    )
    write_table(tmp_path, STAGE_RATES, [])
    session = spark.newSession()
    input_dir = str(tmp_path)
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")

    outcomes = collect_values(
        replicate.decode_topic_records(session, input_dir), "outcome"
    )
    assert outcomes == [("malformed",)] * len(texts) + [("unknown_field",)]
    assert replicate.replicate_rates(session, input_dir).count() == 0
    fields = collect_values(
        topic_schema_drift(session, input_dir).filter("field IN ('value', 'x')"),
        "json_type",
        "records",
    )
    assert fields == [("number", 1), ("object", 1)]
    assert collect_values(approx_replication_lag(session, input_dir), "records") == [
        (1,)
    ]


def test_replay_does_not_revert_daily_run_but_newer_change_applies(
    spark, warehouse, tmp_path
):
    def replicate_update(offset: int, seq: int, value: float) -> list[tuple]:
        text = json.dumps(
            {"seq": seq, "op": "u", "after": make_wire_quote("USD", 0, value)}
        )
        write_table(
            tmp_path / "topic",
            TOPIC_RECORDS,
            [make_topic_record(offset, text)],
            str(offset),
        )
        replicate.replicate_topic(
            warehouse, stream_files(spark, str(tmp_path / "topic"), TOPIC_RECORDS)
        )
        return collect_values(warehouse.read(STAGE_RATES), "value")

    assert replicate_update(0, 2, 81.0) == [(81,)]
    warehouse.table(RAW_RATES).replace(make_df(spark, RAW_RATES, [quote("USD", 0, 82)]))
    daily_run.sync_stage(warehouse)
    assert [
        replicate_update(1, 1, 80.0),
        replicate_update(2, 2, 81.0),
        replicate_update(3, 3, 83.0),
    ] == [[(82,)], [(82,)], [(83,)]]


def test_replication_matches_applying_records_sequentially(spark, data_dir):
    expected = by_hand.expected_stage_rows(
        read_input_rows(data_dir, STAGE_RATES), read_input_rows(data_dir, TOPIC_RECORDS)
    )
    assert_same_rows(replicate.replicate_rates(spark, data_dir), expected)


def test_schema_drift_counts_every_field_and_type(spark, data_dir):
    json_types = {
        str: "string",
        int: "number",
        Decimal: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    seen_at = defaultdict(list)
    for record in read_input_rows(data_dir, TOPIC_RECORDS):
        after = by_hand.parse_json_object(record["record_value"]).get("after")
        for field in after.keys() | QUOTE_COLUMNS if isinstance(after, dict) else ():
            json_type = (
                json_types.get(type(after[field]), "null")
                if field in after
                else "missing"
            )
            seen_at[field, json_type].append(record["appended_at"])
    expected = [
        {"field": field, "json_type": json_type, "is_known": field in QUOTE_COLUMNS}
        | {
            "records": len(timestamps),
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        for (field, json_type), timestamps in seen_at.items()
    ]
    assert_same_rows(topic_schema_drift(spark, data_dir), expected)


def test_published_records_match_captured_changes(spark, data_dir):
    def normalize_image(row: dict | None) -> dict | None:
        # JSON has no NaN or infinity, so those values are serialized as strings.
        return row and {
            name: str(float(v)) if name == "value" else v
            for name, v in row.items()
            if v is not None
        }

    changes = {
        row["seq"]: row
        for row in read_input_rows(data_dir, RATE_CHANGES)
        if (row["source_schema"], row["source_table"]) == ("fx", "daily_rates_raw")
    }
    records = collect_rows(publish.publish_changes(spark, data_dir))
    assert sorted(record["seq"] for record in records) == sorted(changes)
    partitions = {}
    for record in records:
        change, payload = changes[record["seq"]], json.loads(record["record_value"])
        key = {
            "rate_date": (change["rate_date"] - EPOCH.date()).days,
            "char_code": change["char_code"],
        }
        assert record["topic"] == "rawpg.fx.daily_rates_raw"
        assert record["record_key"] == json.dumps(
            key, ensure_ascii=False, separators=(",", ":")
        )
        assert (
            partitions.setdefault(record["record_key"], record["topic_partition"])
            == record["topic_partition"]
        )
        assert (payload["seq"], payload["source"]) == (
            change["seq"],
            {"schema": "fx", "table": "daily_rates_raw"},
        )
        assert record["op"] == payload["op"] == change["op"]
        assert (
            record["ts_ms"]
            == payload["ts_ms"]
            == (change["committed_at"] - EPOCH) // timedelta(milliseconds=1)
        )
        assert [
            normalize_image(payload.get(field)) for field in ("before", "after")
        ] == [normalize_image(change[field]) for field in ("before_row", "after_row")]
        assert str(record["after_value"]) == str(
            (change["after_row"] or {}).get("value")
        )
    assert set(partitions.values()) <= {0, 1, 2}


def test_snapshot_emits_one_wire_format_change_per_raw_row(spark, data_dir):
    changes = collect_rows(capture.snapshot_changes(spark, data_dir))
    seq_numbers = [row.pop("seq") for row in changes]
    assert len(set(seq_numbers)) == len(seq_numbers) and all(
        seq > 0 for seq in seq_numbers
    )
    expected = [
        row
        | {
            "op": "r",
            "source_schema": "fx",
            "source_table": "daily_rates_raw",
            "value": float(row["value"]),
        }
        | {"epoch_day": (row["rate_date"] - EPOCH.date()).days}
        | {"load_dttm": f"{row['load_dttm']:%Y-%m-%dT%H:%M:%S.%fZ}"}
        for row in read_input_rows(data_dir, RAW_RATES)
    ]
    assert_same_rows(changes, expected)


def test_rows_replicate_end_to_end_from_raw_to_stage(spark, warehouse, tmp_path):
    log_dir = str(tmp_path / "log")
    topic_dir = str(tmp_path / "topic")

    def publish_and_replicate() -> None:
        records = publish.encode_changes(stream_files(spark, log_dir, RATE_CHANGES))
        publish.publish_to_folder(
            records, topic_dir, warehouse.progress_path("publish")
        )
        replicate.replicate_topic(
            warehouse, stream_files(spark, topic_dir, TOPIC_RECORDS)
        )

    unchanged = quote(
        'Ё"\\', 40, "-0.000001", name=" 💱\n", load_dttm=make_timestamp(microseconds=7)
    )
    before = [quote("USD", 0, 80), quote("DEL", 0, 1), unchanged]
    after = [quote("USD", 0, "81.123456"), quote("NEW", 1, 2), unchanged]
    capture.log_snapshot(make_df(spark, RAW_RATES, before), log_dir)
    publish_and_replicate()
    assert_same_rows(warehouse.read(STAGE_RATES), before)

    capture.log_events(
        capture.diff_events(
            make_df(spark, RAW_RATES, before), make_df(spark, RAW_RATES, after)
        ),
        log_dir,
    )
    publish_and_replicate()
    assert_same_rows(warehouse.read(STAGE_RATES), [*after, quote("DEL", 0, 1)])
    assert spark.read.parquet(topic_dir).count() == 6


def test_changes_from_other_tables_round_trip_through_kafka_columns(spark):
    changes = [
        make_change(1, "c", "USD", 0, 80.0),
        make_change(2, "c", "Ёж", 0, 2.5, source_table="cash"),
    ]
    records = publish.encode_changes(
        make_df(spark, RATE_CHANGES, changes), [("fx", "cash")], "branch"
    )
    messages = to_kafka_columns(records).withColumns(
        {"offset": lit(0), "timestamp": lit(make_timestamp())}
    )
    assert collect_values(messages, "topic") == [("branch.fx.cash",)]
    decoded = replicate.decode_records(from_kafka_columns(messages))
    assert collect_values(decoded, "outcome", "char_code", "value") == [
        ("ok", "Ёж", Decimal("2.5"))
    ]
