"""The 35 data quality rules applied to a raw snapshot, grouped into six categories."""

from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from ledgersift.concurrency import run_in_parallel
from ledgersift.functions.dates import is_after_day, start_of_day
from ledgersift.functions.lineage import record_id
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import literal, one_of
from ledgersift.functions.text import (
    STRICT_EMAIL,
    empty,
    has_personal_data,
    lower_code,
    matches,
)
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import LookupJoin, enrich
from ledgersift.operators.staging import stage
from ledgersift.quality import checks
from ledgersift.quality.checks import (
    Check,
    RawParent,
    ValidationContext,
    foreign_key_check,
)
from ledgersift.quality.registry import RULES, rule_ids
from ledgersift.sources.feeds import FEEDS

# Accepted source values.
RISK_RATINGS = FEEDS["merchants"].accepted["risk_rating"]
DISPUTE_STATUSES = FEEDS["disputes"].accepted["status"]
PARTY_TYPES = FEEDS["case_parties"].accepted["party_type"]
CASE_STATUSES = ("open", "in_progress", "suspended", "closed")

STALE_CASE_CUTOFF = "date_sub(run_date, 180)"
CARD_IS_CLOSED = f"{lower_code('status')} = 'closed'"

_LATEST_TXN_TS = f"max({parse_as('txn_ts', 'timestamp')})"
_PAYMENT = RawParent(
    "payment",
    "transactions",
    "transaction_id",
    aggregates=(("latest_ts", _LATEST_TXN_TS),),
)
_DUPLICATE_PAYMENT_RULE = "DQ-TXN-ID-DUP"
_CLOSED_CARD = RawParent("closed_card", "cards", "card_id", where=CARD_IS_CLOSED)
_HELD_CASE = RawParent(
    "held_case", "investigation_cases", "case_id", where="legal_hold = 'true'"
)
_CUSTOMER_PARTY = RawParent("customer", "customers", "party_id")
_MERCHANT_PARTY = RawParent("merchant", "merchants", "party_id")


def party_reference_check(
    customer: checks.Fact, merchant: checks.Fact, when: str = "true"
) -> Check:
    """Build a check that a party exists in the table for its ``party_type``, for rows matching ``when``."""
    is_orphan = f"CASE party_type WHEN 'customer' THEN {customer.missing} WHEN 'merchant' THEN {merchant.missing} END"
    return Check(
        "DQ-CASEPARTY-RESOLVE", f"{when} AND {is_orphan}", (customer, merchant)
    )


_PAYMENT_VALUE_CHECKS = (
    Check("DQ-TXN-AMT-POS", f"{parse_as('amount', 'double')} <= 0"),
    Check("DQ-TXN-MERCH-REQ", empty("merchant_id")),
    Check("DQ-TXN-TS-FUTURE", is_after_day("typed_txn_ts", "run_date")),
    Check("DQ-DISP-STATUS-ENUM", f"NOT {one_of('status', DISPUTE_STATUSES)}"),
    Check("DQ-DISP-REASON-REQ", empty("reason_code")),
    Check("DQ-ALT-SCORE-RANGE", "typed_score < 0 OR typed_score > 1"),
    Check("DQ-DEV-TYPE-REQ", empty("device_type")),
)

_MASTER_VALUE_CHECKS = (
    Check(
        "DQ-CUST-EMAIL-FMT", f"email IS NULL OR NOT {matches('email', STRICT_EMAIL)}"
    ),
    Check("DQ-ACC-OPENDATE-FUTURE", "typed_open_date > run_date"),
    Check("DQ-CARD-EXPIRED-ACTIVE", "status = 'active' AND typed_expiry < run_date"),
    Check("DQ-MERCH-RISK-CASING", f"NOT {one_of('risk_rating', RISK_RATINGS)}"),
    Check("DQ-CASE-STATUS-ENUM", f"NOT {one_of('status_code', CASE_STATUSES)}"),
    Check(
        "DQ-CASE-STALE",
        f"status_code = 'open' AND {parse_as('left(opened_at, 10)', 'date')} < {STALE_CASE_CUTOFF}",
    ),
    Check("DQ-CASEPARTY-TYPE-ENUM", f"NOT {one_of('party_type', PARTY_TYPES)}"),
    Check("DQ-CTL-DNC-VIOLATION", "direction = 'outbound' AND do_not_contact = 'true'"),
)

_ORPHAN_CHECKS = (
    foreign_key_check(
        "DQ-ACC-CUST-FK", RawParent("customer", "customers", "customer_id")
    ),
    foreign_key_check("DQ-TXN-ACCT-FK", RawParent("account", "accounts", "account_id")),
    foreign_key_check("DQ-AUTH-TXN-FK", _PAYMENT),
    foreign_key_check("DQ-DEV-TXN-FK", _PAYMENT),
    foreign_key_check("DQ-DISP-TXN-FK", _PAYMENT),
    foreign_key_check("DQ-CASETXN-TXN-FK", _PAYMENT),
    foreign_key_check("DQ-CBK-DISP-FK", RawParent("dispute", "disputes", "dispute_id")),
    party_reference_check(
        _CUSTOMER_PARTY, _MERCHANT_PARTY, when="party_id IS NOT NULL"
    ),
)

_CROSS_TABLE_CHECKS = (
    Check("DQ-TXN-CARD-ACTIVE", _CLOSED_CARD.found, (_CLOSED_CARD,)),
    Check(
        "DQ-AUTH-TS-ORDER",
        f"typed_auth_ts > coalesce({_PAYMENT.value('latest_ts')}, {start_of_day('run_date')})",
        (_PAYMENT,),
    ),
)

_SENSITIVE_DATA_CHECKS = (
    Check("DQ-NOTE-PII-LEAK", has_personal_data("note_text")),
    Check("DQ-CTL-NOTE-PII", has_personal_data("note")),
    Check("DQ-CASE-LEGALHOLD", "legal_hold = 'true'"),
    Check("DQ-NOTE-LEGALHOLD", _HELD_CASE.found, (_HELD_CASE,)),
)

RAW_CHECKS = {
    check.rule_id: check
    for category in (
        _PAYMENT_VALUE_CHECKS,
        _MASTER_VALUE_CHECKS,
        _ORPHAN_CHECKS,
        _CROSS_TABLE_CHECKS,
        _SENSITIVE_DATA_CHECKS,
        checks.TYPE_CHECKS,
    )
    for check in category
}

PAYMENT_VALUE_RULES = tuple(check.rule_id for check in _PAYMENT_VALUE_CHECKS)
MASTER_VALUE_RULES = tuple(check.rule_id for check in _MASTER_VALUE_CHECKS)
DUPLICATE_RULES = rule_ids("bronze", "duplicate")
ORPHAN_RULES = tuple(check.rule_id for check in _ORPHAN_CHECKS)
CROSS_TABLE_RULES = tuple(check.rule_id for check in _CROSS_TABLE_CHECKS)
SENSITIVE_DATA_RULES = tuple(check.rule_id for check in _SENSITIVE_DATA_CHECKS)
BRONZE_RULES = rule_ids("bronze")
TYPE_RULES = rule_ids("silver", "type_cast")


def get_required_feeds(rules: Iterable[str]) -> list[str]:
    """Return the feeds that the rules validate or use as lookups."""
    feeds = []
    for rule_id in rules:
        feeds.append(RULES[rule_id].feed)
        if rule_id in RAW_CHECKS:
            feeds.extend(parent.feed for parent in RAW_CHECKS[rule_id].needs)
    return list(dict.fromkeys(feeds))


def evaluate_raw_rules(context: ValidationContext, rules: Collection[str]) -> DataFrame:
    """Validate raw rows against the given rules; see :func:`checks.deduplicate_failures` for the output."""
    row_checks = checks.group_checks_by_feed(
        RAW_CHECKS[rule_id] for rule_id in rules if rule_id not in DUPLICATE_RULES
    )
    duplicate_tasks = {
        rule_id: partial(surplus_rows, context, rule_id)
        for rule_id in rules
        if rule_id in DUPLICATE_RULES
    }

    # Payments are by far the largest feed, so all rules that need them by id share one aggregation.
    child_feeds = {
        check.feed
        for feed_checks in row_checks.values()
        for check in feed_checks
        if _PAYMENT in check.needs
    }
    if len(child_feeds) + (_DUPLICATE_PAYMENT_RULE in duplicate_tasks) > 1:
        found_col = _PAYMENT.value("found")
        latest_ts_col = _PAYMENT.value("latest_ts")
        aggregates = {"_copies": "count(*)", latest_ts_col: _LATEST_TXN_TS}
        payments_df = stage(
            summarise(
                context.raw("transactions"),
                ["transaction_id", "_batch_id"],
                **aggregates,
            )
        )
        join_keys = ["transaction_id", *context.within]
        context = replace(
            context,
            prepared={
                _PAYMENT: LookupJoin(
                    payments_df.selectExpr(
                        *join_keys, f"true AS {found_col}", latest_ts_col
                    ),
                    join_keys,
                )
            },
        )
        if _DUPLICATE_PAYMENT_RULE in duplicate_tasks:
            counts_df = payments_df.selectExpr(
                "*",
                f"{record_id(join_keys[:1])} AS _source_record_id",
                "true AS _is_first",
            )
            duplicate_tasks[_DUPLICATE_PAYMENT_RULE] = partial(
                _duplicate_failures, counts_df, _DUPLICATE_PAYMENT_RULE
            )

    def get_failures(feed: str) -> DataFrame:
        return checks.failures(
            feed,
            checks.apply_checks(feed, context.raw(feed), row_checks[feed], context),
            row_checks[feed],
        )

    tasks = [
        *(partial(get_failures, feed) for feed in row_checks),
        *duplicate_tasks.values(),
    ]
    spark = context.raw(get_required_feeds(rules)[0]).sparkSession
    return checks.deduplicate_failures(run_in_parallel(spark, tasks))


def surplus_rows(context: ValidationContext, rule_id: str) -> DataFrame:
    """Return a duplicate rule's failures: every row in a group except one with the smallest record id.

    Rows are counted instead of ranked, so no task has to sort an entire group.
    """
    rule = RULES[rule_id]
    key = FEEDS[rule.feed].key
    df = context.raw(rule.feed)
    is_first = "true"
    if rule.columns != key:
        group = checks.duplicate_group_for_rule("group", rule_id)
        df = enrich(df, [group.lookup(context)]).where(group.found)
        is_first = f"_source_record_id = {group.value('first_id')}"
    counts_df = summarise(
        df,
        [
            *dict.fromkeys(key + rule.columns),
            "_source_record_id",
            "_batch_id",
            f"{is_first} AS _is_first",
        ],
        _copies="count(*)",
    )
    return _duplicate_failures(counts_df, rule_id)


def _duplicate_failures(copies: DataFrame, rule_id: str) -> DataFrame:
    rule = RULES[rule_id]
    columns = checks.failure_columns(
        rule.feed,
        literal(rule_id),
        rule.columns[-1],
        checks.evidence(rule_id),
        "_copies - int(_is_first)",
    )
    return copies.where("_copies > int(_is_first)").selectExpr(*columns)
