"""Edge-case rows for every column of every feed. All values are synthetic."""

import random
from datetime import datetime, timedelta

from ledgersift.sources.feeds import FEEDS, Feed
from tests.support.exports import Export

GENERIC_EDGE_CASES = [
    None,
    "",
    "  ",
    " padded ",
    "UNKNOWN",
    'a,b "c"\r\nd\\',
    "\rx",
    "😀 Zoë",
    "ann@example.test",
    "CUST-1",
]

NUMERIC_EDGE_CASES = [
    "0",
    "-0.001",
    "0.004",
    "0.005",
    "1",
    " +2.675 ",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "1\n",
    "٣",
    "9999999999.995",
]
EDGE_CASES_BY_TYPE = {
    "double": [*NUMERIC_EDGE_CASES, "1.0000001", "100000000000000000000"],
    "decimal(12,2)": [*NUMERIC_EDGE_CASES, "9999999999.994"],
    "decimal(18,2)": [*NUMERIC_EDGE_CASES, "9999999999999999.995"],
    "int": ["-0", " 7 ", "2147483647", "2147483648", "1.0", "\t1"],
    "boolean": ["true", "TRUE", " y ", "0", "No", "f", "maybe", "\ttrue"],
    "date": [
        "2026-07-06",
        "2026-07-07",
        " 2008-07-06 ",
        "2000-02-29",
        "2023-02-29",
        "0000-01-01",
        "1500-01-01",
        "2026-7-1",
    ],
    "month": ["2026-06", "2026-07", " 2026-08", "2026-13", "2026-07-01", "07/26"],
    "compact_date": [
        "20300229",
        "20320229",
        " 20300101",
        "2030-01-02",
        "00000101",
        "09990101",
    ],
    "timestamp": [
        "2026-07-06T23:59:59Z",
        "2026-07-07 00:00:00",
        " 2026-07-06 00:00:01Z ",
        "2026-06-06T00:00:00",
        "2026-01-07T00:00:00Z",
        "2026-01-06T23:59:59Z",
        "2026-03-08T02:30:00Z",
        "1969-12-31T23:59:59Z",
        "2026-02-30T00:00:00Z",
        "2026-05-01T24:00:00Z",
        "2026-05-01T10:00:00.5Z",
        "2025-05-01",
    ],
}

FREE_TEXT_EDGE_CASES = [
    "call +4930123456",
    "card 4000-0000 0000-0002.",
    "é4000000000000002é",
    "x4000000000000002",
    "12345678901234567890",
    "see ACC-1 and +12345",
]
EDGE_CASES_BY_COLUMN = {
    "email": ["a@b.c", "a@b.c1", "a@b.test\n", " a@b.test", "@b.test"],
    "phone": ["12", "+1 (555) 01-00"],
    "pan": ["123", "4000 0000 0000 0002 ", "XXXX-XXXX-XXXX-1234"],
    "ip": ["999.1.1.1", " 10.0.0.1", "10.0.0.1\n", "::1"],
    "status": [" Closed ", "ACTIVE", "Open"],
    "risk_rating": ["HIGH", " low"],
    "note_text": FREE_TEXT_EDGE_CASES,
    "note": FREE_TEXT_EDGE_CASES,
}

EDGE_CASE_FILES = {
    "empty_04.csv": "",
    "blank_lines_04.csv": "\ufeff\r\n\n",
    "only_header_04.csv": "transaction_id,novel",
    "UPPER_04.CSV": "transaction_id\nT1\n",
    "too_long_1234567890123456789.csv": "transaction_id\nT2\n",
    "hundredth_100.csv": '\ufeff\ufeff\n amount ,,amount,Amount,_batch_id,a.b`${c},"x,y"\r\n1,2,3,4,5,6,7\r\n\r\n',
    "quotes_05.csv": "transaction_id,status\n"
    '"a""b","x\r\ny"\na"b,"c"d"e\n"",\n \nT,s,more,""\nT,\\"\r\r\nT,"open\nT,x\n',
    "open_header_05.csv": 'transaction_id,"never\ncloses',
    "skipped_05.csv.tmp": "transaction_id\nT3\n",
}


def add_edge_case_rows(export: Export) -> Export:
    """Add copies of latest-batch rows with one edge-case value each, plus duplicate keys and edge-case files."""
    rng = random.Random(7)
    added_keys: dict[str, list[str]] = {}
    for name, feed in FEEDS.items():
        added_rows = _make_edge_case_copies(feed, export.current(name), added_keys, rng)
        added_keys[name] = [row[feed.key[0]] for row in added_rows]
        previous_batch_rows = [
            {**row, "batch_id": row["batch_id"] - 1}
            for row in rng.sample(added_rows, len(added_rows) // 3)
        ]
        for row in previous_batch_rows:
            column = rng.choice(feed.columns[feed.key_length :])
            row[column] = rng.choice(added_rows)[column]
        duplicate_rows = [
            dict(row)
            for row in rng.sample(
                added_rows + previous_batch_rows, len(added_rows) // 10
            )
        ]
        for row in duplicate_rows[::2]:
            row[feed.columns[-2]] = rng.choice(added_rows)[feed.columns[-2]]
        export.add(name, *added_rows, *previous_batch_rows, *duplicate_rows)
    _add_special_rows(export, added_keys, rng)
    base_modified_at = datetime(2026, 8, 1)
    for i, (file_name, content) in enumerate(EDGE_CASE_FILES.items()):
        for feed in ("transactions", "../unlisted feed"):
            file = {
                "file_name": f"{feed[-4:]}_{file_name}",
                "feed": feed,
                "content": content,
            }
            export.tables["landing_files"].append(
                {**file, "modified_at": base_modified_at + timedelta(days=20 * i)}
            )
    return export


def _make_edge_case_copies(
    feed: Feed,
    source_rows: list[dict],
    added_keys: dict[str, list[str]],
    rng: random.Random,
) -> list[dict]:
    copies = []
    for column in feed.columns:
        for value in [
            *GENERIC_EDGE_CASES,
            *EDGE_CASES_BY_TYPE.get(feed.types.get(column), []),
            *EDGE_CASES_BY_COLUMN.get(column, []),
        ]:
            row = dict(rng.choice(source_rows))
            unique_tag = f"odd{len(copies)}"
            row[feed.key[-1]] = f"{feed.name}-{unique_tag}"
            for unique_column in {"last_name", "full_name", "email"}.intersection(
                feed.columns
            ):
                row[unique_column] = f"{unique_tag}{row[unique_column]}"
            for foreign_key, parent_feed in feed.references.items():
                if parent_feed in added_keys and (
                    foreign_key == feed.key[-1] or rng.random() < 0.2
                ):
                    row[foreign_key] = rng.choice(added_keys[parent_feed])
            copies.append({**row, column: value})
    return copies


def _add_special_rows(
    export: Export, added_keys: dict[str, list[str]], rng: random.Random
) -> None:
    """Link transactions to cases so edge-case values reach the mart, and add some rare value combinations."""
    link, card, device = (
        export.current(feed)[0]
        for feed in ("case_transactions", "cards", "transaction_devices")
    )
    case_ids = [row["case_id"] for row in export.current("investigation_cases")]
    for transaction in export.current("transactions"):
        for case_id in rng.sample(case_ids, 2 if rng.random() < 0.03 else 1):
            export.add(
                "case_transactions",
                {
                    **link,
                    "case_id": case_id,
                    "transaction_id": transaction["transaction_id"],
                },
            )
    export.add(
        "employees",
        {
            **export.current("employees")[0],
            "employee_id": "namesake",
            "email": "other@b.test",
        },
    )
    export.add("cards", {**card, "card_id": "  ", "status": "closed"})
    export.add(
        "transaction_devices",
        {**device, "device_id": f" {device['device_id']}"},
        {**device, "feed": "unlisted"},
    )
    export.add(
        "channels",
        {
            **export.current("channels")[0],
            "code": "kiosk",
            "detail": "stray",
            "year": "x",
        },
    )
    for transaction, merchant_id in zip(
        rng.sample(export.current("transactions"), 200), added_keys["merchants"]
    ):
        transaction["merchant_id"] = merchant_id
