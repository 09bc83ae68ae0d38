"""Pure-Python reference implementation of document and topic record processing, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from ratehouse.schemas import QUOTE_COLUMNS

TAGS = ("NumCode", "CharCode", "Nominal", "Name", "Value")


def round_to_six_places(value: Decimal) -> Decimal | None:
    if not value.is_finite() or abs(value) >= Decimal("999999999999.9999995"):
        return None
    return value.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def parse_quote_fields(document: dict) -> list[dict] | None:
    """Return a tag-to-text mapping for each quote, or None if the fetch failed or the XML can't be parsed."""

    def find_children(node: minidom.Node, tag: str) -> list[minidom.Node]:
        return [child for child in node.childNodes if child.nodeName == tag]

    def get_text(nodes: list[minidom.Node]) -> str | None:
        return (
            "".join(
                part.data
                for part in nodes[0].childNodes
                if isinstance(part, minidom.Text)
            )
            if nodes
            else None
        )

    if (document["http_status"] or 400) >= 400 or document["content"] is None:
        return None
    try:
        root = minidom.parseString(document["content"]).documentElement
    except (ExpatError, LookupError):
        return None
    return [
        {tag: get_text(find_children(node, tag)) for tag in TAGS}
        for node in find_children(root, "Valute")
    ]


def parse_numeric_field(tag: str, text: str | None) -> int | Decimal | None:
    if text is None:
        return 1 if tag == "Nominal" else Decimal(0)
    if "_" in text:
        return None
    try:
        if tag == "Nominal":
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        return round_to_six_places(Decimal(text.replace(",", ".")))
    except (ValueError, InvalidOperation):
        return None


def problems(fields: dict) -> dict[str, str]:
    errors = {}
    for tag, text in fields.items():
        max_length = {"NumCode": 10, "CharCode": 3}.get(tag)
        if text == "":
            errors[tag] = "empty"
        elif max_length and (text is None or len(text) > max_length):
            errors[tag] = "absent" if text is None else "too_long"
        elif tag in ("Nominal", "Value") and parse_numeric_field(tag, text) is None:
            errors[tag] = "bad_number"
    return errors


def verdict(document: dict) -> str:
    if document["http_status"] is None or document["http_status"] >= 400:
        return "http_error"
    quotes = parse_quote_fields(document)
    if not quotes:
        return "malformed" if quotes is None else "no_quotes"
    return "bad_quote" if any(map(problems, quotes)) else "ok"


def writes(documents: list[dict]) -> list[dict]:
    """Return every raw row written by loading the documents, in order, with its fetch ID and timestamp."""
    return [
        {
            "rate_date": document["rate_date"],
            "num_code": fields["NumCode"],
            "char_code": fields["CharCode"],
            "nominal": parse_numeric_field("Nominal", fields["Nominal"]),
            "name": fields["Name"] or "",
            "value": parse_numeric_field("Value", fields["Value"]),
            "load_dttm": document["fetched_at"],
            "fetch_id": document["fetch_id"],
        }
        for document in sorted(documents, key=lambda document: document["fetch_id"])
        if verdict(document) == "ok"
        for fields in parse_quote_fields(document)
    ]


def expected_raw_rows(documents: list[dict]) -> list[dict]:
    """Deduplicate the rows from `writes`, keeping the latest row for each key."""
    return list(index_by_key(writes(documents)).values())


def index_by_key(quotes: list[dict]) -> dict[tuple, dict]:
    return {(row["rate_date"], row["char_code"]): row for row in quotes}


def upsert_rows(
    existing_rows: list[dict], updates: list[dict], **overrides: object
) -> list[dict]:
    rows = existing_rows + [
        {name: row[name] for name in QUOTE_COLUMNS} | overrides for row in updates
    ]
    return list(index_by_key(rows).values())


def parse_json_object(text: str | None) -> dict:
    """Parse a JSON object, returning an empty dict for malformed or non-object input."""
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        parsed = json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def to_stage_row(after: object) -> dict | None:
    allowed_types = {
        "rate_date": [int],
        "nominal": [int],
        "value": [int, Decimal],
        "num_code": [str, type(None)],
    }
    if not isinstance(after, dict):
        return None
    if any(
        type(after.get(name)) not in allowed_types.get(name, [str])
        for name in QUOTE_COLUMNS
    ):
        return None
    value = round_to_six_places(Decimal(after["value"]))
    has_timezone = re.fullmatch(
        r"[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d:\d\d)", after["load_dttm"]
    )
    has_valid_codes = (
        len(after["char_code"]) <= 3 and len(after.get("num_code") or "") <= 3
    )
    if (
        value is None
        or not has_timezone
        or not has_valid_codes
        or not -(2**31) <= after["nominal"] < 2**31
    ):
        return None
    try:
        rate_date = date(1970, 1, 1) + timedelta(after["rate_date"])
        load_dttm = datetime.fromisoformat(after["load_dttm"])
    except (OverflowError, ValueError):
        return None
    return {
        "num_code": None,
        **after,
        "rate_date": rate_date,
        "value": value,
        "load_dttm": load_dttm,
    }


def decoded(record: dict) -> dict:
    payload = parse_json_object(record["record_value"])
    seq = payload.get("seq")
    op = payload.get("op")
    after = payload.get("after")
    null_fields = dict.fromkeys(["seq", "op", *QUOTE_COLUMNS])
    row = {
        "topic_partition": record["topic_partition"],
        "record_offset": record["record_offset"],
        **null_fields,
    }
    if type(seq) is not int or abs(seq) >= 2**63 or op not in ("r", "c", "u", "d"):
        return row | {
            "outcome": "tombstone" if record["record_value"] is None else "malformed"
        }
    row |= {"seq": seq, "op": op}
    if op == "d":
        return row | {"outcome": "delete"}
    if isinstance(after, dict) and after.keys() - QUOTE_COLUMNS:
        return row | {"outcome": "unknown_field"}
    stage_row = to_stage_row(after)
    return row | (stage_row or {}) | {"outcome": "ok" if stage_row else "bad_row"}


def expected_stage_rows(stage_rows: list[dict], records: list[dict]) -> list[dict]:
    updates = [row for row in map(decoded, records) if row["outcome"] == "ok"]
    return upsert_rows(
        stage_rows,
        sorted(
            updates,
            key=lambda row: (row["seq"], row["topic_partition"], row["record_offset"]),
        ),
    )
