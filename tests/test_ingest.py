from __future__ import annotations

import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from ratehouse.plans import ingest
from ratehouse.schemas import RATE_DOCUMENTS, RAW_RATES
from ratehouse.settings import FIXED_CLOCK
from ratehouse.sources.documents import (
    FIELD_COLUMNS,
    _parse_batches,
    read_document_files,
)
from ratehouse.streaming.documents import stream_ingest_documents
from tests import by_hand
from tests.awkward_tables import document, element, xml
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    read_input_rows,
    make_timestamp,
    quote,
    collect_values,
    write_table,
)


def expected_extracted_quotes(data_dir: str) -> list[tuple[dict, dict]]:
    return [
        (
            {
                "fetch_id": row["fetch_id"],
                "position": position,
                "rate_date": row["rate_date"],
            },
            fields,
        )
        for row in read_input_rows(data_dir, RATE_DOCUMENTS)
        for position, fields in enumerate(
            by_hand.parse_quote_fields(row) or [], start=1
        )
    ]


def test_shredding_lists_every_quote_as_written(spark, data_dir):
    expected = [
        quote_key | {column: fields[tag] for tag, column in FIELD_COLUMNS.items()}
        for quote_key, fields in expected_extracted_quotes(data_dir)
    ]
    assert_same_rows(ingest.shred_documents(spark, data_dir), expected)


def test_quarantines_every_invalid_field(spark, data_dir):
    expected = [
        quote_key | {"field": tag, "reason": reason, "field_text": fields[tag]}
        for quote_key, fields in expected_extracted_quotes(data_dir)
        for tag, reason in by_hand.problems(fields).items()
    ]
    assert_same_rows(ingest.rejected_quotes(spark, data_dir), expected)


def test_every_document_gets_a_verdict(spark, data_dir):
    def classify_document(row: dict) -> dict:
        quotes = by_hand.parse_quote_fields(row)
        if quotes is None:
            verdict = (
                "http_error" if (row["http_status"] or 400) >= 400 else "malformed"
            )
            return {"verdict": verdict, "quotes": None, "bad_quotes": None}
        invalid_count = sum(bool(by_hand.problems(fields)) for fields in quotes)
        verdict = "bad_quote" if invalid_count else "ok" if quotes else "no_quotes"
        return {"verdict": verdict, "quotes": len(quotes), "bad_quotes": invalid_count}

    documents = read_input_rows(data_dir, RATE_DOCUMENTS)
    expected = [
        {
            "fetch_id": row["fetch_id"],
            "rate_date": row["rate_date"],
            **classify_document(row),
        }
        for row in documents
    ]
    assert_same_rows(ingest.validate_documents(spark, data_dir), expected)


def test_batch_and_streaming_ingest_match_sequential_load(spark, data_dir):
    loaded_rows = by_hand.expected_raw_rows(read_input_rows(data_dir, RATE_DOCUMENTS))
    expected = by_hand.upsert_rows(
        read_input_rows(data_dir, RAW_RATES), loaded_rows, load_dttm=FIXED_CLOCK
    )
    assert_same_rows(ingest.ingest_rates(spark, data_dir), expected)
    assert_same_rows(stream_ingest_documents(spark, data_dir), loaded_rows)


def test_load_applies_defaults_uses_requested_date_and_rejects_invalid_documents(
    spark, warehouse
):
    rows = [
        document(
            1, 0, xml(element(), element("DEF", Nominal=None, Name=None, Value=None))
        ),
        document(2, 1, xml(element("USD"), element("EUR", Nominal="1,0"))),
    ]
    for load_time in (make_timestamp(5), make_timestamp(6)):
        ingest.load_documents(
            warehouse, make_df(spark, RATE_DOCUMENTS, rows), load_time
        )
        common_fields = {"num_code": "036", "load_dttm": load_time}
        expected = [
            quote("AUD", 0, "52.1", name="Доллар", **common_fields),
            quote("DEF", 0, 0, name="", **common_fields),
        ]
        assert_same_rows(warehouse.read(RAW_RATES), expected)
        assert collect_values(
            warehouse.read(ingest.REJECTED_DOCUMENTS), "fetch_id", "verdict"
        ) == [(2, "bad_quote")]


@pytest.mark.parametrize(("documents", "quotes"), [(1, 50_000), (2_500, 20)])
def test_parsing_memory_is_bounded_for_large_batches_and_documents(documents, quotes):
    batch = pa.record_batch(
        {
            "fetch_id": range(documents),
            "content": [xml(*[element()] * quotes)] * documents,
        }
    )
    tracemalloc.start()
    try:
        parsed = pa.Table.from_batches(_parse_batches(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
    assert parsed["fetch_id"].to_pylist() == list(range(documents))
    assert [len(document_quotes) for document_quotes in parsed["quotes"]] == [
        quotes
    ] * documents


def test_parsing_is_consistent_across_document_sizes(spark, tmp_path):
    elements = [
        element(f"{index % 1000}", Value=f"{index},5") for index in range(2_000)
    ]
    # The truncated document and the one with a second root element are synthetic test cases.
    contents = [
        xml(*elements),
        xml(element()),
        xml(*elements)[:-3],
        xml(*elements) + b"<more/>",
        xml(*elements, declared="UTF-8"),
    ]
    contents += [
        xml("<Group>", *elements, "</Group>", element(Name="я" * 100_000)),
        xml(" " * 100_000),
        b"",
        None,
    ]
    write_table(
        tmp_path,
        RATE_DOCUMENTS,
        [document(index, 0, content) for index, content in enumerate(contents)],
    )
    test_shredding_lists_every_quote_as_written(spark, str(tmp_path))
    test_every_document_gets_a_verdict(spark, str(tmp_path))


def test_document_without_quotes_writes_no_tables(spark, warehouse):
    ingest.load_documents(
        warehouse, make_df(spark, RATE_DOCUMENTS, [document(1, 0, xml())])
    )
    assert warehouse.existing_tables() == []


def test_loads_each_archived_document_once_regardless_of_external_fetch_ids(
    spark, warehouse
):
    ingest.load_documents(
        warehouse,
        make_df(spark, RATE_DOCUMENTS, [document(900, 0, xml(element()))]),
        make_timestamp(5),
    )
    for fetch_id, day_offset in ((7, 1), (2, 40)):
        archived_df = make_df(
            spark, RATE_DOCUMENTS, [document(fetch_id, day_offset, xml(element()))]
        )
        warehouse.table(RATE_DOCUMENTS).append(archived_df)
        assert collect_values(ingest.find_pending_fetches(warehouse), "fetch_id") == [
            (fetch_id,)
        ]
        ingest.load_pending(warehouse, make_timestamp(day_offset + 5))
    loaded_rows = collect_values(warehouse.read(RAW_RATES), "rate_date", "load_dttm")
    assert loaded_rows == [
        (day(day_offset), make_timestamp(day_offset + 5)) for day_offset in (0, 1, 40)
    ]


def test_ingests_xml_files_from_directory(spark, warehouse, tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "2025-11-20_10.xml").write_bytes(
        xml(element(Value="2"), declared="UTF-8")
    )
    (archive_dir / "2025-11-20_9.xml").write_bytes(xml(element(Value="1")))
    ingest.load_documents(warehouse, read_document_files(spark, str(archive_dir)))
    assert collect_values(warehouse.read(RAW_RATES), "rate_date", "name", "value") == [
        (day(0), "Доллар", Decimal(2))
    ]

    (archive_dir / "latest.xml").write_bytes(xml(element()))
    with pytest.raises(PySparkException, match="latest.xml"):
        ingest.extract_quotes(read_document_files(spark, str(archive_dir))).collect()
