"""Cleaning specs for each feed: the checks that drop rows and the columns of the clean table.

In every feed, a row is dropped if its key is blank or duplicated, or if a value with a type rule
fails to parse. The specs below add feed-specific checks and transformations.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from ledgersift.functions.dates import age_band, is_after_day, start_of_day
from ledgersift.functions.lineage import record_hash
from ledgersift.functions.sql import holds, alias_expressions, one_of
from ledgersift.functions.text import (
    LAX_EMAIL,
    blank,
    is_not_blank,
    lower_code,
    matches,
    upper_code,
)
from ledgersift.quality.checks import (
    TYPE_CHECKS,
    Check,
    CleanParent,
    RawParent,
    DuplicateGroup,
    duplicate_group_for_rule,
    foreign_key_check,
)
from ledgersift.quality.raw_rules import (
    CARD_IS_CLOSED,
    CASE_STATUSES,
    DISPUTE_STATUSES,
    STALE_CASE_CUTOFF,
    RAW_CHECKS,
    RISK_RATINGS,
    party_reference_check,
)
from ledgersift.quality.registry import RULES
from ledgersift.sources.feeds import CODE_LISTS, FEEDS


@dataclass(frozen=True)
class CleaningSpec:
    """The definition of one Silver table.

    Attributes:
        checks: Silver checks, in priority order.
        raw_verdicts: Raw snapshot checks that are stricter than their Silver versions. They also drop rows.
        required: Named conditions that a row must satisfy but that have no registered rule.
        columns: Expressions for changed or added columns, or ``None`` to drop a column. Any other
            column uses its typed value if it has a type rule, otherwise its raw string.
        latest_by: If set, rows with the same key are treated as versions. The row that sorts highest
            by these expressions is kept, provided that no version fails a rule.
    """

    feed: str
    checks: tuple[Check, ...] = ()
    raw_verdicts: tuple[Check, ...] = ()
    required: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str | None] = field(default_factory=dict)
    latest_by: tuple[str, ...] = ()

    @property
    def type_checks(self) -> tuple[Check, ...]:
        """The feed's type checks."""
        return tuple(check for check in TYPE_CHECKS if check.feed == self.feed)

    @property
    def all_checks(self) -> tuple[Check, ...]:
        """All checks that drop and quarantine failing rows."""
        return self.checks + self.raw_verdicts + self.type_checks

    @property
    def parents(self) -> tuple[CleanParent, ...]:
        """The clean parent tables that the checks look up, in priority order."""
        lookups = dict.fromkeys(
            lookup for check in self.checks for lookup in check.needs
        )
        return tuple(lookup for lookup in lookups if isinstance(lookup, CleanParent))

    @property
    def projection(self) -> dict[str, str]:
        """The SQL expression for each column of the clean table."""
        raw_exprs = {name: name for name in FEEDS[self.feed].stored_columns}
        typed_exprs = {
            name: f"typed_{name}"
            for check in self.type_checks
            for name in RULES[check.rule_id].columns
        }
        return {
            name: sql
            for name, sql in {**raw_exprs, **typed_exprs, **self.columns}.items()
            if sql
        }

    @property
    def clean_key(self) -> dict[str, str]:
        """The clean table's key expressions. A transformed column is aliased as ``clean_<column>``."""
        key_exprs = {column: self.projection[column] for column in FEEDS[self.feed].key}
        return {
            column if sql == column else f"clean_{column}": sql
            for column, sql in key_exprs.items()
        }

    @property
    def same_key(self) -> DuplicateGroup:
        """The duplicate group of rows that share a clean key."""
        return DuplicateGroup(
            "same_key", self.feed, tuple(alias_expressions(self.clean_key))
        )


def _duplicate_key_check(rule_id: str) -> Check:
    group = CleaningSpec(RULES[rule_id].feed).same_key
    return Check(rule_id, group.found, (group,))


def _later_duplicate_check(rule_id: str, alias: str) -> Check:
    group = duplicate_group_for_rule(alias, rule_id)
    return Check(rule_id, f"{group.value('first_id')} < _source_record_id", (group,))


def _strict_duplicate_check(rule_id: str, alias: str) -> Check:
    """Like :func:`_later_duplicate_check`, but the smallest id also fails if it is duplicated within the group."""
    rule = RULES[rule_id]
    base_check = _later_duplicate_check(rule_id, alias)
    key_group = DuplicateGroup(
        f"{alias}_and_key", rule.feed, FEEDS[rule.feed].key + rule.columns
    )
    return Check(
        rule_id,
        f"{base_check.fails} OR {key_group.found}",
        (*base_check.needs, key_group),
    )


def _required_condition_check(rule_id: str, condition: str) -> Check:
    """Build a check that fails when ``condition`` is false or null."""
    return Check(rule_id, f"NOT {holds(condition)}")


_CUSTOMER = CleanParent("customer", "customers", "customer_id")
_ACCOUNT = CleanParent("account", "accounts", "account_id")
_CARD = CleanParent("card", "cards", "card_id", ("status",))
_MERCHANT = CleanParent("merchant", "merchants", "merchant_id")
_PAYMENT = CleanParent("payment", "transactions", "transaction_id")
_PAYMENT_WITH_TS = CleanParent("payment", "transactions", "transaction_id", ("txn_ts",))
_CASE = CleanParent("case", "investigation_cases", "case_id")

# A card with a blank id never reaches Silver, but a payment may still reference that id.
_CLOSED_BLANK_CARD = RawParent(
    "blank_card", "cards", "card_id", f"{blank('card_id')} AND {CARD_IS_CLOSED}"
)

_RECORD_FEED_SPECS = (
    CleaningSpec(
        "customers",
        checks=(
            _duplicate_key_check("DQ-CUST-ID-DUP"),
            Check(
                "DQ-CUST-EMAIL-FMT",
                f"email != '' AND NOT {matches('email', LAX_EMAIL)}",
            ),
            _later_duplicate_check("DQ-CUST-NEAR-DUP", "same_person"),
        ),
        raw_verdicts=(RAW_CHECKS["DQ-CUST-EMAIL-FMT"],),
        columns={
            "first_name": "trim(first_name)",
            "last_name": "trim(last_name)",
            "effective_at": None,
            "age_band": age_band("typed_dob", "run_date"),
        },
    ),
    CleaningSpec(
        "employees",
        checks=(
            _strict_duplicate_check("DQ-EMP-EMAIL-UNIQ", "same_email"),
            _strict_duplicate_check("DQ-EMP-NAME-NEAR-DUP", "same_name"),
        ),
    ),
    CleaningSpec(
        "accounts",
        checks=(
            RAW_CHECKS["DQ-ACC-OPENDATE-FUTURE"],
            foreign_key_check(
                "DQ-ACC-CUST-FK", _CUSTOMER, when="customer_id IS NOT NULL"
            ),
        ),
        raw_verdicts=(Check("DQ-ACC-CUST-FK", "customer_id IS NULL"),),
    ),
    CleaningSpec(
        "cards",
        checks=(
            _duplicate_key_check("DQ-CARD-DUP"),
            Check(
                "DQ-CARD-EXPIRED-ACTIVE",
                "status = 'active' AND typed_expiry < trunc(run_date, 'month')",
            ),
            foreign_key_check("DQ-CARD-ACCT-FK", _ACCOUNT),
        ),
        raw_verdicts=(RAW_CHECKS["DQ-CARD-EXPIRED-ACTIVE"],),
        columns={"effective_at": None},
    ),
    CleaningSpec(
        "merchants",
        checks=(
            Check(
                "DQ-MERCH-RISK-CASING",
                f"NOT {one_of(lower_code('risk_rating'), RISK_RATINGS)}",
            ),
        ),
        raw_verdicts=(RAW_CHECKS["DQ-MERCH-RISK-CASING"],),
        required={"risk_rating": "risk_rating IS NOT NULL"},
        latest_by=("_ingest_ts", record_hash(FEEDS["merchants"].columns)),
    ),
    CleaningSpec(
        "transactions",
        checks=(
            _duplicate_key_check("DQ-TXN-ID-DUP"),
            _required_condition_check("DQ-TXN-AMT-POS", "typed_amount > 0"),
            _required_condition_check(
                "DQ-TXN-TS-FUTURE", f"NOT {is_after_day('typed_txn_ts', 'run_date')}"
            ),
            Check("DQ-TXN-MERCH-REQ", blank("merchant_id")),
            foreign_key_check("DQ-TXN-ACCT-FK", _ACCOUNT),
            foreign_key_check("DQ-TXN-CARD-FK", _CARD, when=is_not_blank("card_id")),
            foreign_key_check(
                "DQ-TXN-MERCH-FK", _MERCHANT, when=is_not_blank("merchant_id")
            ),
            Check(
                "DQ-TXN-CARD-ACTIVE",
                f"{lower_code(_CARD.value('status'))} = 'closed'",
                (_CARD,),
            ),
        ),
        raw_verdicts=(
            Check(
                "DQ-TXN-CARD-ACTIVE", _CLOSED_BLANK_CARD.found, (_CLOSED_BLANK_CARD,)
            ),
        ),
        columns={
            "channel": lower_code("channel"),
            "currency": upper_code("currency"),
            "status": lower_code("status"),
        },
    ),
    CleaningSpec(
        "auth_attempts",
        checks=(
            foreign_key_check("DQ-AUTH-TXN-FK", _PAYMENT_WITH_TS),
            Check(
                "DQ-AUTH-TS-ORDER",
                f"{_PAYMENT_WITH_TS.found} AND NOT {holds('typed_auth_ts <= ' + _PAYMENT_WITH_TS.value('txn_ts'))}",
                (_PAYMENT_WITH_TS,),
            ),
        ),
        columns={
            "decision": lower_code("decision"),
            "decline_reason": "nullif(trim(decline_reason), '')",
        },
    ),
    CleaningSpec(
        "transaction_devices",
        checks=(
            foreign_key_check("DQ-DEV-TXN-FK", _PAYMENT),
            Check("DQ-DEV-TYPE-REQ", blank("device_type")),
        ),
        columns={
            "device_id": "trim(device_id)",
            "device_type": lower_code("device_type"),
            "ip": "trim(ip)",
            "geo_country": upper_code("geo_country"),
        },
    ),
    CleaningSpec(
        "disputes",
        checks=(
            _required_condition_check(
                "DQ-DISP-STATUS-ENUM", one_of("status", DISPUTE_STATUSES)
            ),
            Check("DQ-DISP-REASON-REQ", blank("reason_code")),
            foreign_key_check("DQ-DISP-TXN-FK", _PAYMENT),
        ),
        columns={"reason_code": "trim(reason_code)"},
    ),
    CleaningSpec(
        "chargebacks",
        checks=(
            foreign_key_check(
                "DQ-CBK-DISP-FK", CleanParent("dispute", "disputes", "dispute_id")
            ),
        ),
    ),
    CleaningSpec(
        "fraud_alerts",
        checks=(
            RAW_CHECKS["DQ-ALT-SCORE-RANGE"],
            foreign_key_check("DQ-ALT-TXN-FK", _PAYMENT),
        ),
    ),
    CleaningSpec(
        "investigation_cases",
        checks=(
            _required_condition_check(
                "DQ-CASE-STATUS-ENUM", one_of("status_code", CASE_STATUSES)
            ),
            Check(
                "DQ-CASE-STALE",
                f"status_code = 'open' AND typed_opened_at < {start_of_day(STALE_CASE_CUTOFF)}",
            ),
            Check("DQ-CASE-LEGALHOLD", "typed_legal_hold"),
        ),
        required={
            "legal_hold": "typed_legal_hold IS NOT NULL",
            "opened_at": "status_code != 'open' OR typed_opened_at IS NOT NULL",
        },
    ),
    CleaningSpec(
        "investigation_notes",
        checks=(
            RAW_CHECKS["DQ-NOTE-PII-LEAK"],
            foreign_key_check("DQ-NOTE-CASE-FK", _CASE),
            foreign_key_check(
                "DQ-NOTE-EMP-FK",
                CleanParent("author", "employees", "author_employee_id"),
            ),
        ),
        required={"note_text": "note_text IS NOT NULL"},
    ),
    CleaningSpec(
        "case_transactions",
        checks=(
            foreign_key_check(
                "DQ-CASETXN-TXN-FK", _PAYMENT, when="transaction_id IS NOT NULL"
            ),
            foreign_key_check("DQ-CASETXN-CASE-FK", _CASE, when="case_id IS NOT NULL"),
        ),
        raw_verdicts=(Check("DQ-CASETXN-TXN-FK", "transaction_id IS NULL"),),
    ),
    CleaningSpec(
        "case_parties",
        checks=(
            RAW_CHECKS["DQ-CASEPARTY-TYPE-ENUM"],
            party_reference_check(
                CleanParent("customer", "customers", "party_id"),
                CleanParent("merchant", "merchants", "party_id"),
            ),
            foreign_key_check("DQ-CASEPARTY-CASE-FK", _CASE),
        ),
    ),
    CleaningSpec(
        "customer_contact_logs",
        checks=(
            RAW_CHECKS["DQ-CTL-DNC-VIOLATION"],
            RAW_CHECKS["DQ-CTL-NOTE-PII"],
            foreign_key_check("DQ-CTL-CUST-FK", _CUSTOMER),
            foreign_key_check(
                "DQ-CTL-EMP-FK", CleanParent("employee", "employees", "employee_id")
            ),
        ),
    ),
    CleaningSpec(
        "currencies", columns={"detail": "detail", "decimals": "typed_detail"}
    ),
    CleaningSpec("date_dim", columns={"code": "code", "date_id": "typed_code"}),
)

CLEANING_SPECS = {feed: CleaningSpec(feed) for feed in CODE_LISTS} | {
    spec.feed: spec for spec in _RECORD_FEED_SPECS
}
