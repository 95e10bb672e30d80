"""Synthetic edge-case rows for every input table: ties, extreme values and malformed text."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from surgecast.schemas import FEATURES
from tests.builders import (
    INF,
    NAN,
    NOON,
    URL,
    make_advisory,
    answer,
    feed,
    item,
    price,
    refinery,
    make_request_body,
    utc,
)

LATER_TIMESTAMP = utc("2026-08-20 00:00:00.25")
LANDED_AT = utc("2026-11-30 18:00")
BASE_ID = 10**12

ARCHIVE_TEXT = [
    "20260101, 0000,  , TS, 20.0N,  80.0W,  40",
    " \t",
    "AL772026,            ,     +4,",
    "20260804,  900,  , HU, 28.0N,  92.0W,  -99, 990",
    "20260804, 1500,  , HU, 28.1N,  92.5W,     , 990",
    "20260230, 0000,  , HU, 28.2N,  93.0W,   80",
    "20260805, 2400,  , HU, 28.3N,  93.5W,   85",
    "al782026, LOWER, 1,",
    "EP772026,EMPTY",
    "CP771851, OLD, many, , , , , ,",
    "18511231, 0,  , TS, 19.5N, 179.9E,  50",
    "18520101, 00600,  , TS, 19.5N, 179.9W,  50",
    "18520101, 0600,  , TS, 19.5S,       , -999",
]

EDGE_CASE_ROWS = {
    "bronze_storms": [
        make_advisory("AL772026", lat="28.5N", lon="93.0W", wind="100"),
        make_advisory(
            "AL772026", "Tue, 4 Aug 2026 05:00:00 EDT", "28.6N", "93.0W", wind="95"
        ),
        make_advisory(
            "AL772026",
            "Mon, 04 Aug 2026 09:00:00 CST",
            "",
            "93.0w",
            wind=" +70 ",
            at=LATER_TIMESTAMP,
        ),
        make_advisory(
            "AL772026",
            "Tue, 30 Feb 2026 09:00:00 GMT",
            "29.0N",
            "94.0W",
            wind="\t30",
            at=LATER_TIMESTAMP,
        ),
        make_advisory("AL772026", "Tue, 04 Aug 2026 09:00:00 PST", wind="2147483648"),
        make_advisory(
            "al772026 ", None, None, None, None, name=None, status="tab\tand é"
        ),
        make_advisory("CP772026", lat="19.4N", lon="179.9W", wind="-2147483648"),
        make_advisory("CP772026", "Tue, 04 Aug 2026 15:00:00 UTC", "90N", "0.0W"),
        make_advisory("CP772026", "Tue, 04 Aug 2026 21:00:00 UTC", "95.0S", "181.0E"),
        make_advisory("CP772026", "Wed, 31 Dec 2025 23:59:59 GMT", "0.0S", "-.5"),
        make_advisory("CP772026", "Wed, 31 Dec 2025 19:00:00 EST", "1.", "0.5E"),
        make_advisory(""),
        make_advisory(None),
    ],
    "bronze_prices": [
        price("2026-07-27", 3.0, series="ODD", region="ödland"),
        price("2026-07-27", 3.2, series="ODD", region="ödland", url="a"),
        price("2026-07-27", NAN, LATER_TIMESTAMP, series="ODD", region="ödland"),
        price("2026-08-03", 3.0, series="ODD", region="ödland"),
        price("2026-08-03", 3.5, LATER_TIMESTAMP, series="ODD", region="Zeta"),
        price("2026-08-04", 3.6, series="ODD", region="ödland"),
        price("2026-08-10", 3.9, series="ODD", region="ödland"),
        price("2026-08-10", INF, LATER_TIMESTAMP, series="ODD", region="ödland"),
        price("2026-08-10", 3.1, series="ODD2", region="ödland"),
        price("1969-12-31", 0.35, utc("2025-01-01"), series="ODD", region="ödland"),
        price("2026-02-30", 2.0, utc("2025-01-01"), series="ODD", region="ödland"),
        price(" 2026-08-17", 2.1, series="ODD", region="ödland"),
        price("2026-8-17", 2.2, series="ODD2", region="ödland"),
        price(None, 2.3, series="UNDATED", region="nowhere"),
        price("2026-08-10", 4.0, series="DIESEL", grade="diesel"),
        price("2026-08-10", 0.0, series="FREE"),
    ],
    "bronze_refineries": [
        refinery("POLE", 89.5, 120.0),
        refinery("ORIGIN", 0.0, 0.0),
        refinery("ORIGIN", 0.0, 0.0, NAN, LATER_TIMESTAMP),
        refinery("TIED", 29.0, -93.0),
        refinery("TIED", NAN, -93.0, name=None),
        refinery("OFF", 28.5, 267.0),
        refinery("NEVER", 29.0, -93.0, INF),
    ],
    "archive_lines": [
        ("odd.txt", 4090 + 3 * index, text, NOON)
        for index, text in enumerate(ARCHIVE_TEXT)
    ],
    "archive_listings": [
        (BASE_ID, "https://odd.example/", NOON, None),
        (
            BASE_ID + 1,
            "https://odd.example/",
            NOON,
            'href="besttrack-1851-2024-9.txt" href="besttrack-1851-2024-10.txt"',
        ),
        (
            BASE_ID + 2,
            "https://odd.example/",
            NOON,
            'HREF="besttrack-1851-2025-1.txt" href="besttrack-1851-25-1.txt"',
        ),
        (
            BASE_ID + 3,
            "https://odd.example/",
            LATER_TIMESTAMP,
            'href="besttrack-1851-2024-9.txt"',
        ),
    ],
    "price_series": [("ODD", "ödland", "regular"), ("SILENT", "ödland", "premium")],
    "price_responses": [
        (
            BASE_ID,
            "ODD",
            104,
            URL,
            LANDED_AT,
            answer(("2026-08-03", 3.3), ("2026-08-17", "4.1"), ("2026-08-17", 4.2)),
        ),
        (
            BASE_ID + 1,
            "ODD",
            104,
            URL,
            LANDED_AT,
            answer(("2026-08-17", 4.5), (None, "2"), ("1851-12-29", 1), ("x", "NaN")),
        ),
        (
            BASE_ID + 2,
            "ODD",
            104,
            URL,
            LANDED_AT,
            '{"response": {"data": [7, null, {"period": "2026-08-24", "value": true}]}}',
        ),
        (
            BASE_ID + 3,
            "ODD",
            104,
            URL,
            LANDED_AT,
            answer(("2026-08-31", 9.0)) + " trailing",
        ),
        (
            BASE_ID + 4,
            "ODD",
            104,
            URL,
            LANDED_AT,
            '{"response": {"data": {"period": "2026-08-31", "value": 1}}}',
        ),
        (BASE_ID + 5, "odd", 104, URL, LANDED_AT, answer(("2026-08-31", 9.0))),
    ],
    "feed_polls": [
        (
            BASE_ID,
            "odd",
            LANDED_AT,
            feed(item("AL772026", wind="20"), item("AL992026", day="11 Aug"), item("")),
        ),
        (
            BASE_ID + 1,
            "odd",
            utc("2026-12-01 00:00"),
            feed(item("AL992026", day="31 Nov")),
        ),
        (BASE_ID + 2, "odd", LANDED_AT, feed(item()) + "trailing"),
        (BASE_ID + 3, "odd", LANDED_AT, " \n"),
    ],
    "signal_requests": [
        (
            BASE_ID,
            LANDED_AT,
            make_request_body(active_storm_count="2.0", price_pct_change="1e-1"),
        ),
        (
            BASE_ID,
            LANDED_AT,
            make_request_body(active_storm_count="2.0", price_pct_change="1e-1"),
        ),
        (
            BASE_ID + 1,
            LANDED_AT,
            make_request_body(
                active_storm_count=1.5,
                max_wind_kt=True,
                refinery_capacity_at_risk_pct=None,
            ),
        ),
        (BASE_ID + 2, LANDED_AT, make_request_body() + "]"),
        (BASE_ID + 3, LANDED_AT, "{}"),
    ],
    "signal_log": [
        (BASE_ID, "ODD", "BUY", 0.65, 0.65, None, utc("2026-07-27 00:00")),
        (
            BASE_ID + 2,
            "ODD",
            "BUY",
            NAN,
            0.65,
            dict.fromkeys(FEATURES),
            utc("2026-08-09 23:59:59.999999"),
        ),
        (BASE_ID + 1, "ODD", "buy", 1.0, 0.6, None, utc("2026-08-09 23:59:59.999999")),
        (BASE_ID + 3, "UNPOLLED", "BUY", 1.5, 0.65, None, NOON),
    ],
    "weather_polls": [
        (
            BASE_ID,
            "Ödstadt",
            NOON,
            '{"current": {"weather_code": -1, "is_day": 2, "temperature_2m": -17.5}}',
        ),
        (
            BASE_ID + 1,
            "Ödstadt",
            NOON,
            '{"current": 5, "daily": {"sunrise": ["2026-08-04T08:00"], "sunset": ["soon"]}}',
        ),
        (BASE_ID + 2, "Ödstadt", LATER_TIMESTAMP, "[{}]"),
    ],
    "cities": [
        ("Ödstadt", 27.0, -81.0, "east"),
        ("aville", 27.0, -81.0, "east"),
        ("Zed", 27.0, -81.0, "east"),
    ],
}


def write_tables_with_edge_cases(source: Path, target: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target / f"{name}.parquet"
        )
