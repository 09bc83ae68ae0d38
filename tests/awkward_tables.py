"""A small dataset of edge-case and malformed rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from ratehouse import schemas
from tests.support import (
    EPOCH,
    make_change,
    day,
    make_timestamp,
    quote,
    make_wire_quote,
    write_table,
)

LAST_DAY = 149
MAX_DECIMAL_VALUE = "999999999999.999999"

INPUT_TABLES = (
    schemas.RATE_DOCUMENTS,
    schemas.RAW_RATES,
    schemas.RATE_CHANGES,
    schemas.TOPIC_RECORDS,
    schemas.STAGE_RATES,
    schemas.STAGE_EXPORT,
    schemas.DIM_DATE,
    schemas.DIM_CURRENCY,
    schemas.FACT_RATES,
    schemas.ALERT_LOG,
)


def element(code: str | None = "AUD", **fields: str | None) -> str:
    """Build the XML element for a quote, omitting fields set to None."""
    texts = {
        "NumCode": "036",
        "CharCode": code,
        "Nominal": "1",
        "Name": "Доллар",
        "Value": "52,1",
        **fields,
    }
    children = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in texts.items() if text is not None
    )
    return f"<Valute>{children}</Valute>"


def xml(
    *elements: str, declared: str = "windows-1251", encoded: str | None = None
) -> bytes:
    text = f'<?xml version="1.0" encoding="{declared}"?><ValCurs Date="19.11.2025">{"".join(elements)}</ValCurs>'
    return text.encode(encoded or declared)


def document(
    fetch_id: int, day_offset: int, content: bytes | None, status: int | None = 200
) -> dict:
    request = {
        "fetch_id": fetch_id,
        "rate_date": day(day_offset),
        "fetched_at": make_timestamp(day_offset, seconds=fetch_id),
    }
    return {**request, "http_status": status, "content": content}


def documents() -> list[dict]:
    valid_values = [
        "1e3",
        "1,5E-2",
        ".5",
        "5.",
        "+7",
        "-0,0000005",
        "0e99",
        "1e-999999999",
        " 3,25\n",
        "\u00a04",
        MAX_DECIMAL_VALUE,
    ]
    invalid_values = [
        "",
        " ",
        "1 000,5",
        "1,2,3",
        "NaN",
        "Infinity",
        "1e",
        "1f",
        "0x10",
        "1_0",
        "1e12",
        MAX_DECIMAL_VALUE + "5",
    ]
    nominals = [
        "+10",
        "-1",
        " 007 ",
        "2147483647",
        "2147483648",
        "1,0",
        "1.0",
        "1e2",
        "",
    ]
    contents = [
        *[
            xml(element(f"V{i}", Value=text))
            for i, text in enumerate(valid_values + invalid_values)
        ],
        *[xml(element(f"N{i}", Nominal=text)) for i, text in enumerate(nominals)],
        *[
            xml(element("OK1"), element(code))
            for code in (None, "", "ABCD", " AB ", "Ёж", " ")
        ],
        *[
            xml(element(f"C{i}", NumCode=text))
            for i, text in enumerate((None, "", "0123456789", "01234567890"))
        ],
        *[
            xml(element(f"T{i}", Name=text))
            for i, text in enumerate(("", " ", "<![CDATA[<a>]]>", "a&amp;&#x1F4B1;"))
        ],
        xml(element("DEF", Nominal=None, Name=None, Value=None)),
        xml(element("TWO", Value="1"), element("TWO", Value="2")),
        xml(element("REP", Value="1</Value><Value>bad")),
        xml(f"<Earlier>{element('NES')}</Earlier><!-- {element('COM')} -->"),
        xml(element("LOW").replace("Valute", "valute")),
        xml(element("💱💱💱"), declared="UTF-8"),
        xml(element("U16"), declared="UTF-16"),
        xml(element("BOM"), declared="UTF-8", encoded="utf-8-sig"),
        xml(element("ENC"), declared="UTF-8", encoded="windows-1251"),
        xml(element("UNK"), declared="no-such-encoding", encoded="utf-8"),
        f"<Rates>{element('ROO')}</Rates>".encode(),
        xml("<Valute/>"),
        xml(element("CUT"))[:-4],
        xml(element("AFT")) + b"<more/>",
        xml(),
        b"",
        None,
    ]
    rows = [document(10 + i, i % 3, content) for i, content in enumerate(contents)]
    rows += [
        document(200 + i, 5, xml(element(f"S{i}")), status)
        for i, status in enumerate((None, 399, 400, 503))
    ]
    return rows + [
        document(
            302,
            LAST_DAY + 1,
            xml(element("USD", Value="900"), element("EUR", NumCode="12345")),
        ),
        document(
            301,
            LAST_DAY + 1,
            xml(element("USD", Value="1"), element("CNY", Value="11")),
        ),
        document(
            303, LAST_DAY + 1, xml(element("USD", Value="2"), element("BAD", Value="-"))
        ),
        document(304, 3, xml(element("USD", Value="77,7"))),
    ]


def stage() -> list[dict]:
    rng = random.Random(1)
    market_returns = [rng.gauss(0, 0.012) for _ in range(LAST_DAY + 1)]
    rows = []
    volatilities = {
        "USD": 0.002,
        "EUR": 0.01,
        "CNY": 0.008,
        "usd": 0.002,
        "Ёж": 0.02,
        "💱": 0.03,
        "ｚ": 0.01,
    }
    for code, volatility in volatilities.items():
        unit_rate = rng.uniform(10, 100)
        for day_offset, market_return in enumerate(market_returns):
            if day(day_offset).weekday() not in (0, 6):
                unit_rate *= math.exp(market_return + rng.gauss(0, volatility))
            nominal = 100 if code == "Ёж" and 40 <= day_offset < 60 else 1
            outlier_factor = 10 if (code, day_offset) == ("EUR", 70) else 1
            # Days 20 and 21 simulate an outage, and one currency has no data for January.
            if day_offset not in (20, 21) and not (
                code == "ｚ" and day(day_offset).month == 1
            ):
                rows.append(
                    quote(
                        code,
                        day_offset,
                        f"{unit_rate * nominal * outlier_factor:.6f}",
                        nominal=nominal,
                    )
                )
    extreme_values = [
        "0.0001",
        MAX_DECIMAL_VALUE,
        "-" + MAX_DECIMAL_VALUE,
        "0",
        "5",
        "11.00005",
        "-11.00005",
        "0.000001",
        "0.00005",
        "1",
    ]
    rows += [quote("EXT", 2 * i, value) for i, value in enumerate(extreme_values)]
    nominals = [1, 3, 0, -1, 2147483647, 7]
    rows += [
        quote("NOM", i, "0.1", nominal=nominal, num_code=None)
        for i, nominal in enumerate(nominals)
    ]
    # Equal unit rates quoted with different nominals, including two tied drawdowns.
    ties = [
        ("0.3", 3),
        ("0.1", 1),
        ("0.07", 1),
        ("1", 10),
        ("0.7", 1),
        ("4.9", 10),
        ("0.6", 1),
    ]
    rows += [
        quote("TIE", i, value, nominal=nominal)
        for i, (value, nominal) in enumerate(ties)
    ]
    # Peaks and drawdowns that are indistinguishable at double precision.
    rows += [
        quote("BIG", i, f"999999999999.99999{digit}")
        for i, digit in enumerate("8693189")
    ]
    rows += [
        quote("FIX", i, "2.5", name="é" if 50 < i < 55 else "e\u0301")
        for i in range(30, 140)
    ]
    return rows + [quote("", 3, 1, name=""), quote("ZER", LAST_DAY, 0)]


def raw() -> list[dict]:
    rows = []
    for i, row in enumerate(stage()):
        overrides = [
            {"value": Decimal(i)},
            {"load_dttm": make_timestamp(200)},
            {"name": "Другое"},
            {"num_code": "123456"},
            None,
        ]
        override = overrides[i % 37] if i % 37 < len(overrides) else {}
        if override is not None:
            rows.append({**row, "num_code": row["num_code"] or "000", **override})
    return rows + [quote("USD", 20, 70), quote("USD", -40, 60), quote("NEW", 5, 1)]


def changes() -> list[dict]:
    rng = random.Random(2)
    values = [
        80.0,
        80.0,
        80.0,
        81.6,
        81.599999,
        0.0,
        -3.0,
        1e-6,
        11.0000495,
        9.9e11,
        1e12,
        math.nan,
        math.inf,
        None,
    ]
    commit_gaps = [
        timedelta(0),
        timedelta(minutes=9),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
    ]

    def make_row_image(code: str, day_offset: int) -> dict | None:
        nominal = rng.choice([1, 1, 1, 1, 1, 10, 0, None])
        return (
            None
            if rng.random() < 0.1
            else make_wire_quote(code, day_offset, rng.choice(values), nominal=nominal)
        )

    rows, commit_time = [], make_timestamp(1, hours=7)
    for seq in range(5, 3000, 5):
        code = rng.choice(["USD"] * 4 + ["EUR", "usd", "Ёж", 'a"\\'])
        day_offset = rng.choice([0, 0, 1, 2, 15, 60, 75])
        row_images = {
            "before_row": make_row_image(code, day_offset),
            "after_row": make_row_image(code, day_offset),
        }
        source = rng.choice(
            [{}] * 18 + [{"source_schema": "FX"}, {"source_table": "cash_rates_raw"}]
        )
        rows.append(
            make_change(
                seq,
                rng.choice("rccuuuuuudt"),
                code,
                day_offset,
                committed_at=commit_time,
                **row_images,
                **source,
            )
        )
        commit_time += (
            timedelta(days=4) if rng.random() < 0.03 else rng.choice(commit_gaps)
        )
    rows += rng.choices(rows, k=150) + [
        make_change(4000, "c", "ONE", 99, 5.0),
        make_change(4001, "d", "EUR", 100),
    ]
    rng.shuffle(rows)
    return rows


def records() -> list[dict]:
    def make_payload(
        seq: object, op: object = "u", code: str = "USD", **overrides: object
    ) -> str:
        after = {
            name: value
            for name, value in {**make_wire_quote(code, 1, 80.5), **overrides}.items()
            if value is not ...
        }
        commit_ms = (make_timestamp(1) - EPOCH) // timedelta(milliseconds=1)
        return json.dumps(
            {
                "seq": seq,
                "op": op,
                "ts_ms": commit_ms - len(str(overrides)),
                "before": None,
                "after": after,
            }
        )

    values_by_field = {
        "rate_date": [
            ...,
            None,
            "20413",
            20413.0,
            -719162,
            -719163,
            2932896,
            2932897,
            2**31,
            True,
        ],
        "num_code": [..., None, "", "1234", 36, []],
        "nominal": [..., 0, -(2**31), 2**31, 1.0, "1", {"a": [1]}],
        "name": [..., None, "", ' "a"\n💱 ', 5, False],
        "value": [
            None,
            "80.5",
            80,
            5e-7,
            -11.0000005,
            1e12,
            999999999999.9,
            10**40,
            1e-300,
            True,
        ],
        "load_dttm": [
            "2025-11-20T09:00:00+03:00",
            "2025-11-20T09:00:00",
            "2025-02-30T00:00:00Z",
            "2025-11-20",
            1,
        ],
        "char_code": [None, "", "ABCD", "💱💱💱", 840],
        "Name": ["x", None],
    }
    cases = [
        (name, value) for name, values in values_by_field.items() for value in values
    ]
    missing_row_cases = (("null", -1), ("[]", 1.5), ("{}", 0))
    valid_json = make_payload(7)
    payloads = [
        *[
            make_payload(100 + i, code=f"K{i}", **{name: value})
            for i, (name, value) in enumerate(cases)
        ],
        *[make_payload(seq) for seq in (None, "5", 5.0, 2**63, True, -1)],
        *[make_payload(8, op) for op in ("r", "c", "d", "t", "U", None, 1)],
        make_payload(50, value=1.0),
        make_payload(50, value=2.0),
        make_payload(50, value=3.0),
        make_payload(50, value=4.0),
        make_payload(49, value=5.0),
        make_payload(60, code="DUP").replace(
            '"value": 80.5', '"value": "first", "v\\u0061lue": 3'
        ),
        make_payload(61, code="NAN").replace("80.5", "NaN"),
        *[
            f'{{"seq": 9, "op": "c", "after": {after}, "ts_ms": {ms}}}'
            for after, ms in missing_row_cases
        ],
        *[
            valid_json[:-1],
            valid_json[:60],
            valid_json + " x",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            f"[{valid_json}]",
            f"\n {valid_json} \t",
        ],
        *[
            valid_json.replace('"after": {', '"after": {{'),
            valid_json.replace("\\u0430", "\\u043", 2),
            f'{valid_json}, "more": 1',
        ],
        valid_json.replace('"op"', '"seq": "last", "op"'),
        *[
            valid_json.replace('"', "'"),
            "",
            "null",
            "5",
            '"text"',
            "{}",
            "heartbeat",
            None,
        ],
    ]
    return [
        {
            "record_offset": 3 * i,
            "topic_partition": i % 3,
            "appended_at": make_timestamp(1, microseconds=700 * (i - 20)),
            "record_key": "{}",
            "record_value": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def export() -> list[dict]:
    timestamps = [
        f"2025-11-20{time}"
        for time in ("T09:00:00.1234567-03:30", "T24:00:00Z", " 06:00:00Z", "T06:00Z")
    ]
    values_by_field = {
        "rate_date": [None, -719162, -719163, 2932896, 2932897, 2**31 - 1],
        "char_code": [None, "", " USD", "💱💱💱"],
        "num_code": [None, "", "1234"],
        "nominal": [None, 0, -1],
        "name": [None, ""],
        "value": [
            None,
            math.nan,
            math.nan,
            -math.inf,
            1e12,
            -999999999999.9999,
            0.0,
            5e-7,
            1.0000005,
            1e-300,
        ],
        "load_dttm": [
            None,
            "",
            "2025-02-29T00:00:00Z",
            "2025-11-20T06:00:00Z\n",
            "0000-01-01T00:00:00Z",
            *timestamps,
        ],
    }
    base_row = make_wire_quote("USD", 0, 80.0)
    rows = [
        {**base_row, name: value}
        for name, values in values_by_field.items()
        for value in values
    ]
    return rows + [
        base_row,
        base_row,
        make_wire_quote("EUR", 0, math.nan),
        make_wire_quote("EUR", 0, math.nan),
        {},
        {},
    ]


def make_star_schema_rows() -> tuple[list[dict], list[dict], list[dict]]:
    def to_date_key(day_offset: int) -> int:
        return int(f"{day(day_offset):%Y%m%d}")

    date_parts = {
        "year": 1,
        "quarter": 1,
        "month": 1,
        "day": 1,
        "day_of_week": 1,
        "is_weekend": False,
    }
    dates = [
        {"date_key": to_date_key(n), "full_date": day(n), **date_parts}
        for n in range(-3, 121)
        if n != 7
    ]
    currency_keys = {
        "USD": 4,
        "EUR": 9,
        "CNY": 2,
        "ｚ": 30,
        "EXT": 31,
        "NOM": 32,
        "OLD": 2**40,
    }
    currencies = [
        {
            "currency_key": key,
            "char_code": code,
            "num_code": "9",
            "name": code,
            "is_active": code != "EUR",
        }
        for code, key in currency_keys.items()
    ]
    rates = {
        (
            (row["rate_date"] - day(0)).days,
            currency_keys.get(row["char_code"], 77),
        ): f"{row['value']:.4f}"
        for row in stage()
        if row["char_code"] in (*currency_keys, "usd")
    }
    max_rate = "99999999999999.9999"
    rates |= {(119, 4): "81.6", (120, 4): "244.8", (119, 9): "100", (120, 9): "98"}
    rates |= {(119, 2): "11.0001", (120, 2): "10.7"}
    rates |= {
        (100, 31): max_rate,
        (101, 31): "-" + max_rate,
        (102, 31): max_rate,
        (103, 31): "-" + max_rate,
    }
    # A relative change just below 5e-7, which double rounding would incorrectly round up.
    rates |= {(104, 31): "20000000000000.0001", (105, 31): "20000010000000.0001"}
    facts = [
        {
            "date_key": to_date_key(day_offset),
            "currency_key": key,
            "rate_value": Decimal(rate),
            "load_dttm": make_timestamp(day_offset),
        }
        for (day_offset, key), rate in rates.items()
    ]
    return facts, dates, currencies


def alerts() -> list[dict]:
    def make_alert(
        alert_id: int,
        row: dict,
        previous_rate: Decimal | None,
        rule: str = "DAILY_FX_MOVE_2PCT",
    ) -> dict:
        return {
            "alert_id": alert_id,
            "alert_dttm": make_timestamp(alert_id % 2),
            "full_date": row["rate_date"],
            "char_code": row["char_code"],
            "rate_value": round(row["value"], 4),
            "rate_prev": previous_rate and round(previous_rate, 4),
            "rule_name": rule,
            "source_system": "desk",
            "load_dttm": make_timestamp(),
        }

    series = [row for row in stage() if row["char_code"] == "💱"][:40]
    rows = [
        make_alert(10 * i, row, series[i - 1]["value"] if i % 3 else None)
        for i, row in enumerate(series)
    ]
    rows += [
        make_alert(501 + i, {**series[4], "value": Decimal(i // 2)}, None)
        for i in range(3)
    ]
    extra_cases = [
        (quote("CNY", 120, 1), "DAILY_FX_MOVE_2PCT"),
        (quote("EUR", 120, 1), "MANUAL_REVIEW"),
    ]
    rows += [
        make_alert(600 + i, row, None, rule)
        for i, (row, rule) in enumerate(extra_cases)
    ]
    return rows + [make_alert(2**33, quote("GON", 1, 1), None)]


def write_edge_case_tables(data_dir: Path) -> None:
    facts, dates, currencies = make_star_schema_rows()
    table_rows = (
        documents(),
        raw(),
        changes(),
        records(),
        stage(),
        export(),
        dates,
        currencies,
        facts,
        alerts(),
    )
    for spec, rows in zip(INPUT_TABLES, table_rows):
        write_table(data_dir, spec, rows)
