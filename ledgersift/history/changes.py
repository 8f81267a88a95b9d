"""Detect changes between consecutive batches of a feed.

Each row is used in up to two comparisons: as the new side against the previous batch and as the
old side against the next. This allows one aggregation per batch pair instead of a self-join.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ledgersift.functions.dates import to_date
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import any_of, holds, literal, alias_expressions, one_of
from ledgersift.functions.text import is_not_blank, lower_code
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage_if_costly
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.raw import RawFeeds

# The attribute whose changes are logged, per feed.
TRACKED_ATTRIBUTES = {
    "customers": "address",
    "cards": "status",
    "merchants": "risk_rating",
}

# Valid next statuses, by feed and current status.
ALLOWED_TRANSITIONS = {
    "transactions": {
        "authorized": ("settled", "declined"),
        "settled": ("reversed", "refunded"),
    },
    "accounts": {
        "active": ("dormant", "frozen", "closed"),
        "dormant": ("active", "closed"),
        "frozen": ("active", "closed"),
    },
    "cards": {
        "active": ("blocked", "expired", "closed"),
        "blocked": ("active", "closed"),
    },
    "merchants": {"active": ("suspended", "closed"), "suspended": ("active", "closed")},
    "disputes": {
        "open": ("in_review",),
        "in_review": ("resolved", "rejected", "withdrawn"),
    },
    "investigation_cases": {
        "open": ("in_progress",),
        "suspended": ("in_progress",),
        "in_progress": ("suspended", "closed"),
    },
    "chargebacks": {
        "representment": ("pre_arbitration",),
        "pre_arbitration": ("won", "lost"),
    },
    "fraud_alerts": {
        "open": ("escalated_to_case", "dismissed"),
        "dismissed": ("open",),
    },
}

_STATUS_COLUMNS = {
    "investigation_cases": "status_code",
    "chargebacks": "stage",
    "fraud_alerts": "disposition",
}

# Conditions on the new row that make a transition valid from any status.
_ALWAYS_ALLOWED_CONDITIONS = {
    "investigation_cases": f"{lower_code('status_code')} = 'suspended' AND {parse_as('legal_hold', 'boolean')}",
    "chargebacks": f"{lower_code('stage')} = 'reversed'",
}


def detect_attribute_changes(raw: RawFeeds) -> DataFrame:
    """Return changes to the tracked attributes, with the old and new effective timestamps."""
    exprs_by_feed = {
        feed: {"value": column, "effective_at": "effective_at"}
        for feed, column in TRACKED_ATTRIBUTES.items()
    }
    when_clauses = " ".join(
        f"WHEN {literal(feed)} THEN {literal(column)}"
        for feed, column in TRACKED_ATTRIBUTES.items()
    )
    return (
        _pair_old_and_new_values(raw, exprs_by_feed)
        .where("NOT (old_value <=> new_value)")
        .selectExpr(
            "feed AS source_table",
            "record_id AS natural_key",
            "batch_id",
            f"CASE feed {when_clauses} END AS changed_attribute",
            "old_value",
            "new_value",
            f"{parse_as('old_effective_at', 'timestamp')} AS prior_effective_at",
            f"{parse_as('new_effective_at', 'timestamp')} AS effective_at",
        )
    )


def find_invalid_transitions(raw: RawFeeds) -> DataFrame:
    """Return status changes that aren't a valid single-step transition in their feed's lifecycle."""
    exprs_by_feed = {
        feed: {
            "status": f"nullif({lower_code(_STATUS_COLUMNS.get(feed, 'status'))}, '')",
            "is_reachable": holds(_ALWAYS_ALLOWED_CONDITIONS.get(feed, "false")),
        }
        for feed in ALLOWED_TRANSITIONS
    }
    is_allowed = any_of(
        f"feed = {literal(feed)} AND old_status = {literal(status)} AND {one_of('new_status', next_statuses)}"
        for feed, transitions in ALLOWED_TRANSITIONS.items()
        for status, next_statuses in transitions.items()
    )
    invalid_df = _pair_old_and_new_values(raw, exprs_by_feed).where(
        f"old_status != new_status AND NOT new_is_reachable AND NOT {is_allowed}"
    )
    return invalid_df.select(
        "feed", "record_id", "batch_id", "old_status", "new_status"
    )


def detect_payment_changes(raw: RawFeeds) -> DataFrame:
    """Return the payments inserted, changed or deleted in each batch.

    ``is_late`` flags inserts whose transaction date is before the previous batch's ingest date.
    """
    columns = FEEDS["transactions"].columns
    raw_df = raw.rows("transactions")
    payments = raw_df.where(is_not_blank("transaction_id")).selectExpr(
        "'transactions' AS feed", "_batch_id", *columns
    )
    batches = summarise(
        raw_df, ["_batch_id"], feed="'transactions'", loaded_on="date(min(_ingest_ts))"
    )
    row_versions = summarise(
        _expand_to_batch_pairs(payments, batches, earlier_batch=["loaded_on"]),
        ["batch_id", "earlier_loaded_on", *columns],
        is_old="bool_or(NOT is_later)",
        is_new="bool_or(is_later)",
    )
    diff_df = summarise(
        row_versions,
        ["batch_id", "transaction_id"],
        has_old="bool_or(is_old)",
        has_new="bool_or(is_new)",
        differs="bool_or(is_old != is_new)",
        is_overdue=f"bool_or(NOT is_old AND {to_date(parse_as('txn_ts', 'timestamp'))} < earlier_loaded_on)",
    )
    return diff_df.where("differs").selectExpr(
        "batch_id",
        "transaction_id",
        "CASE WHEN NOT has_old THEN 'inserted' WHEN NOT has_new THEN 'deleted' ELSE 'changed' END AS change_type",
        f"NOT has_old AND {holds('is_overdue')} AS is_late",
    )


def _pair_old_and_new_values(
    raw: RawFeeds, exprs_by_feed: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return ``old_<name>`` and ``new_<name>`` per expression, for keys with exactly one row in each batch of a pair."""
    records = union_all(
        raw.rows(feed).selectExpr(
            f"{literal(feed)} AS feed",
            f"{FEEDS[feed].key[0]} AS record_id",
            "_batch_id",
            *alias_expressions(exprs),
        )
        for feed, exprs in exprs_by_feed.items()
    )
    batches = (
        raw.deliveries(exprs_by_feed)
        .selectExpr("feed", "batch_id AS _batch_id")
        .distinct()
    )
    aggregations = {
        f"{prefix}_{name}": f"max({name}) FILTER (WHERE {condition})"
        for prefix, condition in (("old", "NOT is_later"), ("new", "is_later"))
        for name in next(iter(exprs_by_feed.values()))
    }
    pairs = summarise(
        _expand_to_batch_pairs(records.where(is_not_blank("record_id")), batches),
        ["record_id", "feed", "batch_id"],
        is_unambiguous="count(*) = 2 AND count_if(is_later) = 1",
        **aggregations,
    )
    return pairs.where("is_unambiguous")


def _expand_to_batch_pairs(
    df: DataFrame, batches: DataFrame, earlier_batch: Iterable[str] = ()
) -> DataFrame:
    """Emit each row once per consecutive batch pair it belongs to, with the later ``batch_id`` and ``is_later``.

    ``batches`` has one row per ``feed`` and ``_batch_id``. Its columns listed in ``earlier_batch`` are
    added as ``earlier_<name>``, with values from the earlier batch of the pair.
    """
    window = "OVER (PARTITION BY feed ORDER BY _batch_id)"
    later_fields = [
        f"IF(lag(_batch_id) {window} IS NULL, NULL, _batch_id) AS batch_id",
        "true AS is_later",
    ]
    earlier_fields = [f"lead(_batch_id) {window} AS batch_id", "false AS is_later"]
    for name in earlier_batch:
        later_fields.append(f"lag({name}) {window} AS earlier_{name}")
        earlier_fields.append(f"{name} AS earlier_{name}")
    pairs_expr = f"array(struct({', '.join(later_fields)}), struct({', '.join(earlier_fields)})) AS roles"
    batch_pairs = stage_if_costly(batches.selectExpr("feed", "_batch_id", pairs_expr))
    expanded_df = lookup(df, batch_pairs, ["feed", "_batch_id"], "inner").selectExpr(
        *df.columns, "inline(roles)"
    )
    return expanded_df.where("batch_id IS NOT NULL")
