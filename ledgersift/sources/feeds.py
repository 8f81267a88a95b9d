"""Definitions of the 25 source feeds: columns, primary keys, types, accepted values and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """A source feed, where each batch is a full snapshot with string columns.

    Attributes:
        columns: The source columns in order; the first ``key_length`` form the primary key.
        types: The declared type of each non-string column.
        references: The parent feed of each foreign key column.
        optional: The columns that may be blank in the source.
        accepted: The accepted values of each enumerated column.
        is_code_list: True for small lookup feeds that hold reference data rather than business records.
    """

    name: str
    columns: tuple[str, ...]
    key_length: int = 1
    types: Mapping[str, str] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    is_code_list: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns."""
        return self.columns[: self.key_length]

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The string columns stored for this feed. All code lists share ``code``, ``name`` and ``detail``."""
        shared_columns = ("code", "name", "detail") if self.is_code_list else ()
        return tuple(dict.fromkeys(shared_columns + self.columns))


_RECORD_FEED_DEFINITIONS = (
    Feed(
        "customers",
        (
            "customer_id",
            "first_name",
            "last_name",
            "dob",
            "email",
            "phone",
            "address",
            "tax_id",
            "created_at",
            "effective_at",
        ),
        types={"dob": "date", "created_at": "timestamp", "effective_at": "timestamp"},
        optional=("email", "phone", "address", "tax_id"),
    ),
    Feed("employees", ("employee_id", "full_name", "email", "team", "role")),
    Feed(
        "accounts",
        (
            "account_id",
            "customer_id",
            "product_type",
            "open_date",
            "status",
            "currency",
        ),
        types={"open_date": "date"},
        references={"customer_id": "customers", "currency": "currencies"},
        accepted={
            "product_type": ("Everyday", "Savings", "Credit", "Debit"),
            "status": ("active", "dormant", "closed", "frozen"),
        },
    ),
    Feed(
        "cards",
        (
            "card_id",
            "account_id",
            "card_type",
            "pan",
            "expiry",
            "status",
            "effective_at",
        ),
        types={"expiry": "month", "effective_at": "timestamp"},
        references={"account_id": "accounts"},
        accepted={
            "card_type": ("debit", "credit"),
            "status": ("active", "blocked", "expired", "closed"),
        },
    ),
    Feed(
        "merchants",
        (
            "merchant_id",
            "name",
            "mcc",
            "country",
            "risk_rating",
            "status",
            "effective_at",
        ),
        types={"effective_at": "timestamp"},
        references={"mcc": "merchant_categories", "country": "countries"},
        accepted={
            "risk_rating": ("low", "medium", "high"),
            "status": ("active", "suspended", "closed"),
        },
    ),
    Feed(
        "transactions",
        (
            "transaction_id",
            "account_id",
            "card_id",
            "merchant_id",
            "channel",
            "amount",
            "currency",
            "txn_ts",
            "status",
        ),
        types={"amount": "decimal(12,2)", "txn_ts": "timestamp"},
        references={
            "account_id": "accounts",
            "card_id": "cards",
            "merchant_id": "merchants",
            "channel": "channels",
            "currency": "currencies",
        },
        accepted={
            "status": ("authorized", "settled", "declined", "reversed", "refunded")
        },
    ),
    Feed(
        "auth_attempts",
        ("attempt_id", "transaction_id", "decision", "decline_reason", "auth_ts"),
        types={"auth_ts": "timestamp"},
        references={"transaction_id": "transactions"},
        optional=("decline_reason",),
        accepted={"decision": ("approved", "declined")},
    ),
    Feed(
        "transaction_devices",
        ("device_id", "transaction_id", "device_type", "ip", "geo_country"),
        references={"transaction_id": "transactions", "geo_country": "countries"},
    ),
    Feed(
        "disputes",
        (
            "dispute_id",
            "transaction_id",
            "reason_code",
            "amount",
            "status",
            "raised_at",
        ),
        types={"amount": "decimal(18,2)", "raised_at": "timestamp"},
        references={
            "transaction_id": "transactions",
            "reason_code": "dispute_reason_codes",
        },
        accepted={"status": ("open", "in_review", "resolved", "rejected", "withdrawn")},
    ),
    Feed(
        "chargebacks",
        ("chargeback_id", "dispute_id", "scheme", "amount", "stage", "processed_at"),
        types={"amount": "double", "processed_at": "timestamp"},
        references={"dispute_id": "disputes"},
    ),
    Feed(
        "fraud_alerts",
        (
            "alert_id",
            "transaction_id",
            "rule_name",
            "score",
            "triggered_at",
            "disposition",
        ),
        types={"score": "double", "triggered_at": "timestamp"},
        references={"transaction_id": "transactions"},
        accepted={
            "disposition": (
                "open",
                "escalated_to_case",
                "dismissed",
                "true_positive",
                "false_positive",
            )
        },
    ),
    Feed(
        "investigation_cases",
        (
            "case_id",
            "priority",
            "status_code",
            "fraud_type_code",
            "owner_employee_id",
            "opened_at",
            "closed_at",
            "legal_hold",
        ),
        types={
            "opened_at": "timestamp",
            "closed_at": "timestamp",
            "legal_hold": "boolean",
        },
        references={
            "status_code": "case_status_types",
            "fraud_type_code": "fraud_types",
            "owner_employee_id": "employees",
        },
        optional=("closed_at",),
        accepted={"priority": ("low", "medium", "high", "critical")},
    ),
    Feed(
        "investigation_notes",
        ("note_id", "case_id", "author_employee_id", "note_text", "created_at"),
        types={"created_at": "timestamp"},
        references={
            "case_id": "investigation_cases",
            "author_employee_id": "employees",
        },
    ),
    Feed(
        "case_transactions",
        ("case_id", "transaction_id", "linked_at"),
        key_length=2,
        types={"linked_at": "timestamp"},
        references={"case_id": "investigation_cases", "transaction_id": "transactions"},
    ),
    Feed(
        "case_parties",
        ("case_id", "party_type", "party_id", "role"),
        key_length=3,
        references={"case_id": "investigation_cases"},
        accepted={
            "party_type": ("customer", "merchant", "third_party"),
            "role": ("subject", "reporter", "witness", "merchant"),
        },
    ),
    Feed(
        "customer_contact_logs",
        (
            "contact_id",
            "customer_id",
            "direction",
            "contact_method",
            "do_not_contact",
            "contacted_at",
            "employee_id",
            "note",
        ),
        types={"do_not_contact": "boolean", "contacted_at": "timestamp"},
        references={"customer_id": "customers", "employee_id": "employees"},
        accepted={
            "direction": ("inbound", "outbound"),
            "contact_method": ("phone", "email", "sms", "post"),
        },
    ),
)

_CODE_LIST_DEFINITIONS = (
    Feed("channels", ("code", "name"), is_code_list=True),
    Feed("dispute_reason_codes", ("code", "name"), is_code_list=True),
    Feed("case_status_types", ("code", "name"), is_code_list=True),
    Feed("merchant_categories", ("code", "name", "detail"), is_code_list=True),
    Feed("fraud_types", ("code", "name", "detail"), is_code_list=True),
    Feed("countries", ("code", "name", "detail"), is_code_list=True),
    Feed(
        "currencies",
        ("code", "name", "detail"),
        types={"detail": "int"},
        is_code_list=True,
    ),
    Feed(
        "branches",
        ("code", "name", "detail"),
        references={"detail": "countries"},
        is_code_list=True,
    ),
    Feed(
        "date_dim",
        ("code", "year", "month", "quarter", "is_weekend"),
        types={
            "code": "compact_date",
            "year": "int",
            "month": "int",
            "quarter": "int",
            "is_weekend": "boolean",
        },
        is_code_list=True,
    ),
)

FEEDS = {feed.name: feed for feed in _RECORD_FEED_DEFINITIONS + _CODE_LIST_DEFINITIONS}
RECORD_FEEDS = tuple(feed.name for feed in _RECORD_FEED_DEFINITIONS)
CODE_LISTS = tuple(feed.name for feed in _CODE_LIST_DEFINITIONS)

# Optional manifest of known defects. It may land alongside the feeds, but no layer requires it.
MANIFEST = Feed(
    "defects_manifest",
    (
        "source_table",
        "record_key",
        "rule_id",
        "rule_name",
        "failure_reason",
        "severity",
    ),
    3,
)
LOADABLE_FEEDS = {**FEEDS, MANIFEST.name: MANIFEST}
