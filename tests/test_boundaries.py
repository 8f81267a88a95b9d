"""Hand-written boundary cases for each data quality rule and each mart join. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgersift.gold.build import read_or_derive_gold
from ledgersift.gold.models import MART, MODELS
from ledgersift.settings import DEFAULTS
from ledgersift.sources.feeds import CODE_LISTS, FEEDS
from tests.support.compare import to_row_multiset
from tests.support.exports import Export

NOON = "2026-07-01T12:00:00Z"

# One valid row per feed, with values in column order.
VALID_ROWS = {
    "customers": (
        "C",
        "Ann",
        "Lee",
        "1990-01-01",
        "ann@example.test",
        "1",
        "Main St",
        "1",
        NOON,
        NOON,
    ),
    "employees": ("E", "Bo Ek", "bo@example.test", "fraud", "analyst"),
    "accounts": ("A", "C", "Everyday", "2020-01-01", "active", "eur"),
    "cards": ("K", "A", "debit", "4000000000000002", "2030-01", "active", NOON),
    "merchants": ("M", "Shop", "1", "1", "low", "active", NOON),
    "transactions": ("T", "A", "K", "M", " POS", "10.005", "eur ", NOON, "Settled"),
    "auth_attempts": ("U", "T", "approved", None, NOON),
    "transaction_devices": ("V", "T", "phone", "10.0.0.1", "1"),
    "disputes": ("D", "T", "1", "4", "open", NOON),
    "chargebacks": ("B", "D", "scheme", "1.005", "won", NOON),
    "fraud_alerts": ("L", "T", "velocity", "0.5", NOON, "open"),
    "investigation_cases": ("I", "high", "open", "1", "E", NOON, None, "false"),
    "investigation_notes": ("N", "I", "E", "Called back.", NOON),
    "case_transactions": ("I", "T", NOON),
    "case_parties": ("I", "customer", "C", "subject"),
    "customer_contact_logs": (
        "O",
        "C",
        "outbound",
        "phone",
        "false",
        NOON,
        "E",
        "Fine.",
    ),
    **{feed: ("1", "One", "1")[: len(FEEDS[feed].columns)] for feed in CODE_LISTS},
    "date_dim": ("20260701", "2026", "7", "3", "false"),
}

# Each entry is (feed, overrides applied to its valid row, rules the resulting row fails).
VARIANTS = [
    ("transactions", {"amount": "0.001"}, ""),
    ("transactions", {"amount": "0"}, "TXN-AMT-POS"),
    ("transactions", {"amount": "none"}, ""),
    ("transactions", {"merchant_id": " "}, ""),
    ("transactions", {"merchant_id": ""}, "TXN-MERCH-REQ"),
    ("transactions", {"txn_ts": "2026-07-06 23:59:59"}, ""),
    ("transactions", {"txn_ts": "2026-07-07T00:00:00Z"}, "TXN-TS-FUTURE"),
    ("transactions", {"account_id": None}, "TXN-ACCT-FK"),
    ("transactions", {"account_id": "a"}, "TXN-ACCT-FK"),
    ("cards", {"card_id": "shut", "status": " Closed"}, ""),
    ("transactions", {"card_id": "shut"}, "TXN-CARD-ACTIVE"),
    *[("transactions", {"transaction_id": "twice"}, "TXN-ID-DUP")] * 2,
    *[("cards", {"card_id": "twice"}, "CARD-DUP")] * 2,
    ("cards", {"expiry": "2026-08"}, ""),
    ("cards", {"expiry": "2026-07"}, "CARD-EXPIRED-ACTIVE"),
    ("cards", {"expiry": "2020-07", "status": "expired"}, ""),
    ("accounts", {"open_date": "2026-07-06"}, ""),
    ("accounts", {"open_date": "2026-07-07"}, "ACC-OPENDATE-FUTURE"),
    ("accounts", {"customer_id": "C "}, "ACC-CUST-FK"),
    ("customers", {"tax_id": "2", "email": "a@b.cd"}, ""),
    ("customers", {"tax_id": "3", "email": "a@b.c"}, "CUST-EMAIL-FMT"),
    ("customers", {"tax_id": "4", "email": None}, "CUST-EMAIL-FMT"),
    ("customers", {"phone": "2"}, "CUST-NEAR-DUP"),
    ("customers", {"customer_id": "twice", "tax_id": "5"}, "CUST-ID-DUP"),
    ("customers", {"customer_id": "twice", "tax_id": "6"}, "CUST-ID-DUP"),
    ("employees", {"full_name": "bo ek"}, "EMP-EMAIL-UNIQ"),
    ("employees", {"email": "BO@example.test"}, "EMP-NAME-NEAR-DUP"),
    ("merchants", {"risk_rating": None}, ""),
    ("merchants", {"risk_rating": "Low"}, "MERCH-RISK-CASING"),
    ("auth_attempts", {"auth_ts": "2026-07-01T12:00:01Z"}, "AUTH-TS-ORDER"),
    (
        "auth_attempts",
        {"transaction_id": "lost", "auth_ts": "2026-07-06 00:00:00"},
        "AUTH-TXN-FK",
    ),
    (
        "auth_attempts",
        {"transaction_id": "lost", "auth_ts": "2026-07-06 00:00:01"},
        "AUTH-TXN-FK AUTH-TS-ORDER",
    ),
    ("transaction_devices", {"device_type": ""}, "DEV-TYPE-REQ"),
    ("transaction_devices", {"transaction_id": None}, "DEV-TXN-FK"),
    (
        "disputes",
        {"status": "Open", "reason_code": None},
        "DISP-STATUS-ENUM DISP-REASON-REQ",
    ),
    ("disputes", {"transaction_id": "twice"}, ""),
    ("disputes", {"transaction_id": "lost"}, "DISP-TXN-FK"),
    ("chargebacks", {"dispute_id": "lost"}, "CBK-DISP-FK"),
    ("fraud_alerts", {"score": "0"}, ""),
    ("fraud_alerts", {"score": "1.000"}, ""),
    ("fraud_alerts", {"score": "1.001"}, "ALT-SCORE-RANGE"),
    ("fraud_alerts", {"score": "-0.001"}, "ALT-SCORE-RANGE"),
    ("investigation_cases", {"opened_at": "2026-01-07T00:00:00Z"}, ""),
    ("investigation_cases", {"opened_at": "2026-01-06T23:59:59Z"}, "CASE-STALE"),
    (
        "investigation_cases",
        {"opened_at": "2020-01-06T00:00:00Z", "status_code": "paused"},
        "CASE-STATUS-ENUM",
    ),
    (
        "investigation_cases",
        {"case_id": "held", "legal_hold": "true"},
        "CASE-LEGALHOLD",
    ),
    ("investigation_notes", {"case_id": "held"}, "NOTE-LEGALHOLD"),
    ("investigation_notes", {"note_text": "Ticket 123456789012, code +12345"}, ""),
    ("investigation_notes", {"note_text": "Ticket 1234567890123"}, "NOTE-PII-LEAK"),
    ("case_transactions", {"transaction_id": "lost"}, "CASETXN-TXN-FK"),
    ("case_parties", {"party_type": "third_party"}, ""),
    ("case_parties", {"party_type": "bank"}, "CASEPARTY-TYPE-ENUM"),
    ("case_parties", {"party_type": "merchant", "party_id": "C"}, "CASEPARTY-RESOLVE"),
    ("customer_contact_logs", {"do_not_contact": "true", "direction": "inbound"}, ""),
    ("customer_contact_logs", {"do_not_contact": "true"}, "CTL-DNC-VIOLATION"),
    ("customer_contact_logs", {"note": "Ring +123456"}, "CTL-NOTE-PII"),
]


def make_row(feed: str, **overrides: str | None) -> dict:
    ingest_metadata = {
        "feed": feed,
        "batch_id": 1,
        "source_file": f"{feed}_01.csv",
        "ingest_ts": datetime(2026, 7, 7),
    }
    return {
        **dict(zip(FEEDS[feed].columns, VALID_ROWS[feed], strict=True)),
        **ingest_metadata,
        **overrides,
    }


@pytest.fixture
def sound_export(export: Export) -> Export:
    valid_export = Export(export.schemas, {table: [] for table in export.schemas})
    for feed in FEEDS:
        valid_export.add(feed, make_row(feed))
    return valid_export


def test_mart_joins_keep_drop_and_fan_out_expected_rows(spark, sound_export, tmp_path):
    for feed, overrides in [
        ("accounts", {"account_id": "A2"}),
        ("merchants", {"merchant_id": "M2", "mcc": "unlisted"}),
        ("transactions", {"transaction_id": "other's card", "account_id": "A2"}),
        (
            "transactions",
            {"transaction_id": "no card", "card_id": None, "merchant_id": "M2"},
        ),
        ("disputes", {"dispute_id": "hidden", "transaction_id": "other's card"}),
        (
            "disputes",
            {
                "dispute_id": "no case",
                "transaction_id": "no card",
                "reason_code": "unlisted",
            },
        ),
        ("investigation_cases", {"case_id": "J", "fraud_type_code": "unlisted"}),
        ("investigation_cases", {"case_id": "held", "legal_hold": "Yes"}),
        ("case_transactions", {"case_id": "J"}),
        ("case_transactions", {"case_id": "held"}),
        ("investigation_notes", {"note_id": "of held", "case_id": "held"}),
        ("case_parties", {"party_type": "third_party", "party_id": "TP-0001"}),
        ("case_parties", {"party_type": "third_party", "party_id": "TP-0002"}),
    ]:
        sound_export.add(feed, make_row(feed, **overrides))
    gold = read_or_derive_gold(
        spark, sound_export.write(tmp_path), DEFAULTS, MART, reread=MART
    )

    def collect_rows(model: str, *exprs: str) -> list[tuple]:
        return sorted(
            to_row_multiset(
                gold[model].selectExpr(*MODELS[model].key, *exprs)
            ).elements()
        )

    assert collect_rows("dim_merchant", "category_name") == [
        ("M", "One"),
        ("M2", None),
        ("UNKNOWN", None),
    ]
    assert collect_rows("dim_case", "fraud_type_severity", "closed_date_key") == [
        ("I", "1", 0),
        ("J", None, 0),
    ]
    assert collect_rows("dim_consumer_card", "customer_id", "card_reference") == [
        ("K", "C", "Card ••••0002")
    ]
    assert collect_rows(
        "fact_consumer_transaction", "card_reference", "quality_status"
    ) == [
        ("T", "Card ••••0002", "pass"),
        ("no card", None, "partial"),
    ]
    assert collect_rows(
        "fact_consumer_dispute", "reason_description", "currency_code"
    ) == [
        ("D", "One", "EUR"),
        ("no case", None, "EUR"),
    ]
    assert collect_rows("fact_case_transaction", "channel_code", "amount") == [
        (case_id, "T", "pos", Decimal("10.01")) for case_id in "IJ"
    ]
    assert collect_rows("fact_authorization_attempt", "authorization_date_key") == [
        (case_id, "U", 20260701) for case_id in "IJ"
    ]
    assert collect_rows("fact_dispute", "currency_code") == [
        (case_id, "D", "EUR") for case_id in "IJ"
    ]
    assert collect_rows("fact_chargeback", "transaction_id", "amount") == [
        (case_id, "B", "T", Decimal("1.01")) for case_id in "IJ"
    ]
    assert collect_rows("fact_fraud_alert", "score") == [
        (case_id, "L", 0.5) for case_id in "IJ"
    ]
    assert collect_rows("fact_investigation_note") == [("I", "N")]
    assert collect_rows("fact_case_party_summary", "party_count") == [
        ("I", "customer", "subject", 1),
        ("I", "third_party", "subject", 2),
    ]
    context_exprs = [
        "transactions.merchant_name",
        "disputes[0].chargebacks.chargeback_id",
        "size(safe_notes)",
    ]
    assert collect_rows("investigation_context", *context_exprs) == [
        ("I", 1, ("Shop",), ("B",), 1),
        ("J", 1, ("Shop",), ("B",), 0),
    ]
