"""Registry of the 71 data quality rules, each with its description, target feed and disposition.

The registry holds metadata only and doesn't evaluate rules. Raw validation and cleaning each have
their own check for a rule, because cleaning validates against clean parent tables and typed values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.frames import constant_table
from ledgersift.sources.feeds import FEEDS

QUARANTINED = "quarantined"
WARNED = "allowed_with_warning"


@dataclass(frozen=True)
class Rule:
    """A constraint on the ``columns`` of a feed; ``layer`` is the first layer that checks it."""

    rule_id: str
    feed: str
    columns: tuple[str, ...]
    name: str
    kind: str
    layer: str

    @property
    def disposition(self) -> str:
        """How failures are handled. A legal hold is not a data defect, so it only produces a warning."""
        return WARNED if self.kind == "ai_exclusion" else QUARANTINED


# Maps the second segment of a rule id to the rule's target feed.
_FEED_BY_TAG = {
    "CUST": "customers",
    "EMP": "employees",
    "ACC": "accounts",
    "CARD": "cards",
    "MERCH": "merchants",
    "TXN": "transactions",
    "AUTH": "auth_attempts",
    "DEV": "transaction_devices",
    "DISP": "disputes",
    "CBK": "chargebacks",
    "ALT": "fraud_alerts",
    "CASE": "investigation_cases",
    "NOTE": "investigation_notes",
    "CASETXN": "case_transactions",
    "CASEPARTY": "case_parties",
    "CTL": "customer_contact_logs",
    "CURR": "currencies",
    "DATE": "date_dim",
}

# (rule id, space-separated target columns, description) entries, grouped by layer and kind.
_RULE_DEFINITIONS = {
    ("bronze", "single_row"): (
        ("DQ-CUST-EMAIL-FMT", "email", "A customer has a well-formed e-mail address"),
        (
            "DQ-ACC-OPENDATE-FUTURE",
            "open_date",
            "An account was opened by the run date",
        ),
        ("DQ-CARD-EXPIRED-ACTIVE", "status expiry", "An expired card isn't active"),
        ("DQ-MERCH-RISK-CASING", "risk_rating", "A risk rating is low, medium or high"),
        ("DQ-TXN-AMT-POS", "amount", "A payment's amount is above zero"),
        ("DQ-TXN-MERCH-REQ", "merchant_id", "A payment names its merchant"),
        ("DQ-TXN-TS-FUTURE", "txn_ts", "A payment was made by the run date"),
        ("DQ-DEV-TYPE-REQ", "device_type", "A device has a type"),
        ("DQ-DISP-STATUS-ENUM", "status", "A dispute has a known status"),
        ("DQ-DISP-REASON-REQ", "reason_code", "A dispute gives a reason"),
        ("DQ-ALT-SCORE-RANGE", "score", "An alert's score lies between 0 and 1"),
        ("DQ-CASE-STATUS-ENUM", "status_code", "A case has a known status"),
        (
            "DQ-CASE-STALE",
            "status_code opened_at",
            "A case stays open for at most 180 days",
        ),
        ("DQ-CASEPARTY-TYPE-ENUM", "party_type", "A party has a known type"),
        (
            "DQ-CTL-DNC-VIOLATION",
            "direction do_not_contact",
            "Nobody is contacted against their wish",
        ),
    ),
    ("bronze", "duplicate"): (
        ("DQ-CUST-ID-DUP", "customer_id", "A customer id occurs once"),
        (
            "DQ-CUST-NEAR-DUP",
            "first_name last_name dob address tax_id",
            "A person has one customer id",
        ),
        ("DQ-EMP-EMAIL-UNIQ", "email", "Employees don't share an e-mail address"),
        ("DQ-EMP-NAME-NEAR-DUP", "full_name", "Employees don't share a name"),
        ("DQ-CARD-DUP", "card_id", "A card id occurs once"),
        ("DQ-TXN-ID-DUP", "transaction_id", "A payment id occurs once"),
    ),
    ("bronze", "relationship"): (
        ("DQ-ACC-CUST-FK", "customer_id", "An account's customer exists"),
        ("DQ-TXN-ACCT-FK", "account_id", "A payment's account exists"),
        ("DQ-TXN-CARD-ACTIVE", "card_id", "A payment isn't made with a closed card"),
        ("DQ-AUTH-TXN-FK", "transaction_id", "An authorization's payment exists"),
        (
            "DQ-AUTH-TS-ORDER",
            "transaction_id auth_ts",
            "An authorization isn't later than its payment",
        ),
        ("DQ-DEV-TXN-FK", "transaction_id", "A device's payment exists"),
        ("DQ-DISP-TXN-FK", "transaction_id", "A dispute's payment exists"),
        ("DQ-CBK-DISP-FK", "dispute_id", "A chargeback's dispute exists"),
        ("DQ-CASETXN-TXN-FK", "transaction_id", "A linked payment exists"),
        (
            "DQ-CASEPARTY-RESOLVE",
            "party_type party_id",
            "A customer or merchant party exists",
        ),
    ),
    ("bronze", "text_pii"): (
        ("DQ-NOTE-PII-LEAK", "note_text", "A case note holds no personal data"),
        ("DQ-CTL-NOTE-PII", "note", "A contact note holds no personal data"),
    ),
    ("bronze", "ai_exclusion"): (
        (
            "DQ-CASE-LEGALHOLD",
            "legal_hold",
            "A case under legal hold is kept from assistants",
        ),
        (
            "DQ-NOTE-LEGALHOLD",
            "case_id",
            "A note on a held case is kept from assistants",
        ),
    ),
    ("silver", "relationship"): (
        ("DQ-CARD-ACCT-FK", "account_id", "A card's account is clean"),
        ("DQ-TXN-CARD-FK", "card_id", "A payment's card is clean"),
        ("DQ-TXN-MERCH-FK", "merchant_id", "A payment's merchant is clean"),
        ("DQ-ALT-TXN-FK", "transaction_id", "An alert's payment is clean"),
        ("DQ-NOTE-CASE-FK", "case_id", "A note's case is clean"),
        ("DQ-NOTE-EMP-FK", "author_employee_id", "A note's author is clean"),
        ("DQ-CASETXN-CASE-FK", "case_id", "A link's case is clean"),
        ("DQ-CASEPARTY-CASE-FK", "case_id", "A party's case is clean"),
        ("DQ-CTL-CUST-FK", "customer_id", "A contact's customer is clean"),
        ("DQ-CTL-EMP-FK", "employee_id", "A contact's employee is clean"),
    ),
}

# Maps each type rule to the column that must parse as its declared type.
_TYPED_COLUMNS = {
    "DQ-CUST-DOB-TYPE": "dob",
    "DQ-CUST-CREATED-TYPE": "created_at",
    "DQ-ACC-OPENDATE-TYPE": "open_date",
    "DQ-MERCH-EFFECTIVE-TYPE": "effective_at",
    "DQ-TXN-AMOUNT-TYPE": "amount",
    "DQ-TXN-TS-TYPE": "txn_ts",
    "DQ-AUTH-TS-TYPE": "auth_ts",
    "DQ-DISP-AMOUNT-TYPE": "amount",
    "DQ-DISP-RAISED-TYPE": "raised_at",
    "DQ-CBK-AMOUNT-TYPE": "amount",
    "DQ-CBK-PROCESSED-TYPE": "processed_at",
    "DQ-ALT-SCORE-TYPE": "score",
    "DQ-ALT-TRIGGERED-TYPE": "triggered_at",
    "DQ-CASE-OPENED-TYPE": "opened_at",
    "DQ-CASE-CLOSED-TYPE": "closed_at",
    "DQ-CASE-LEGALHOLD-TYPE": "legal_hold",
    "DQ-NOTE-CREATED-TYPE": "created_at",
    "DQ-CASETXN-LINKED-TYPE": "linked_at",
    "DQ-CTL-DNC-TYPE": "do_not_contact",
    "DQ-CTL-CONTACTED-TYPE": "contacted_at",
    "DQ-CURR-DECIMALS-TYPE": "detail",
    "DQ-DATE-ID-TYPE": "code",
    "DQ-DATE-YEAR-TYPE": "year",
    "DQ-DATE-MONTH-TYPE": "month",
    "DQ-DATE-QUARTER-TYPE": "quarter",
    "DQ-DATE-WEEKEND-TYPE": "is_weekend",
}


def _feed_of(rule_id: str) -> str:
    return _FEED_BY_TAG[rule_id.split("-")[1]]


def _type_rule(rule_id: str, column: str) -> Rule:
    feed = _feed_of(rule_id)
    name = f"{column} is readable as {FEEDS[feed].types[column]}"
    return Rule(rule_id, feed, (column,), name, "type_cast", "silver")


RULES: dict[str, Rule] = {
    rule_id: Rule(rule_id, _feed_of(rule_id), tuple(columns.split()), name, kind, layer)
    for (layer, kind), definitions in _RULE_DEFINITIONS.items()
    for rule_id, columns, name in definitions
} | {rule_id: _type_rule(rule_id, column) for rule_id, column in _TYPED_COLUMNS.items()}


def rule_ids(layer: str, kind: str | None = None) -> tuple[str, ...]:
    """Return the ids of a layer's rules, optionally filtered by kind."""
    return tuple(
        rule.rule_id
        for rule in RULES.values()
        if rule.layer == layer and kind in (None, rule.kind)
    )


def build_registry_table(spark: SparkSession) -> DataFrame:
    """Return the registry as a DataFrame with one row per rule."""
    return constant_table(
        spark,
        (
            "rule_id",
            "rule_name",
            "layer",
            "target_table",
            "target_columns",
            "kind",
            "disposition",
        ),
        (
            (
                rule.rule_id,
                rule.name,
                rule.layer,
                rule.feed,
                ", ".join(rule.columns),
                rule.kind,
                rule.disposition,
            )
            for rule in RULES.values()
        ),
    )
