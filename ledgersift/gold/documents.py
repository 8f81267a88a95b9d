"""Build one nested document per case for use by an AI assistant.

A document must fit in one row, but a case can have any number of transactions. Cases that exceed
the page size are therefore paginated, with one row per page. Items are assigned to pages in list
order, then key order. No items are dropped, and no task holds more than one page of any case.
Nearly all cases fit on a single page.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgersift.functions.sql import literal
from ledgersift.operators.frames import empty_table, summarise, union_all
from ledgersift.operators.joins import LookupJoin, enrich, lookup
from ledgersift.operators.ranking import running_total
from ledgersift.operators.staging import stage

CONTEXT_VERSION = "2.0.0"
PAGE_BYTES = 8 * 1024 * 1024
ITEM_BYTES = 200

CASE_DETAIL_COLUMNS = (
    "priority",
    "status_code",
    "status_description",
    "fraud_type_code",
    "fraud_type_severity",
    "opened_at",
    "closed_at",
)

# Struct fields of the items in each of a document's list fields.
ITEM_FIELDS = {
    "transactions": (
        "transaction_id, amount, currency_code, txn_ts, transaction_status, "
        "merchant_name, category_name, category_group, channel_name"
    ),
    "disputes": "dispute_id, transaction_id, amount, currency_code, dispute_status, raised_at, chargebacks",
    "fraud_alerts": "alert_id, transaction_id, rule_name, score, disposition, triggered_at",
    "authorization_attempts": "attempt_id, transaction_id, decision, decline_reason, auth_ts",
    "safe_notes": "note_id, safe_note_text, created_at",
    "party_summaries": "party_type, role, party_count",
}
_CHARGEBACK_FIELDS = "chargeback_id, scheme, amount, chargeback_stage, processed_at"

# Source fact table for each list field. Chargebacks are nested in their disputes.
FACT_BY_LIST_FIELD = {
    "transactions": "fact_case_transaction",
    "disputes": "fact_dispute",
    "fraud_alerts": "fact_fraud_alert",
    "authorization_attempts": "fact_authorization_attempt",
    "safe_notes": "fact_investigation_note",
    "party_summaries": "fact_case_party_summary",
}
_LIST_FIELD_BY_FACT = {fact: name for name, fact in FACT_BY_LIST_FIELD.items()} | {
    "fact_chargeback": "disputes"
}

# Key columns that identify an item within its case and define its sort order within its list.
_ITEM_KEYS = {
    "fact_case_transaction": "transaction_id",
    "fact_dispute": "dispute_id",
    "fact_chargeback": "dispute_id, chargeback_id",
    "fact_fraud_alert": "alert_id",
    "fact_authorization_attempt": "attempt_id",
    "fact_investigation_note": "note_id",
    "fact_case_party_summary": "party_type, role",
}
_PAGE_ASSIGNMENT_SCHEMA = (
    "case_id STRING, fact STRING, item_key ARRAY<STRING>, page_no INT"
)

_SUMMARY_EXPR = (
    "concat_ws(' ', 'Case', case_id, 'is', cover.detail.status_code, 'with priority', "
    "cover.detail.priority, 'and fraud type', cover.detail.fraud_type_code)"
)


def investigation_context(
    dim_case: DataFrame,
    dim_merchant: DataFrame,
    dim_channel: DataFrame,
    fact_case_transaction: DataFrame,
    fact_dispute: DataFrame,
    fact_chargeback: DataFrame,
    fact_fraud_alert: DataFrame,
    fact_authorization_attempt: DataFrame,
    fact_investigation_note: DataFrame,
    fact_case_party_summary: DataFrame,
    *,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Build each case's document pages, numbered from 1, aggregating all item types in a single shuffle.

    A dispute is repeated on every page that contains any of its chargebacks.
    """
    facts = {
        "fact_case_transaction": fact_case_transaction,
        "fact_dispute": fact_dispute,
        "fact_chargeback": fact_chargeback,
        "fact_fraud_alert": fact_fraud_alert,
        "fact_authorization_attempt": fact_authorization_attempt,
        "fact_investigation_note": fact_investigation_note,
        "fact_case_party_summary": fact_case_party_summary,
    }
    multipage_cases, page_assignments = _paginate(facts, page_bytes)

    def assign_pages(fact: str, *lookups: LookupJoin) -> DataFrame:
        fact_assignments = page_assignments.where(f"fact = {literal(fact)}").drop(
            "fact"
        )
        items = enrich(facts[fact], lookups).selectExpr("*", item_key(fact))
        return items.join(fact_assignments, ["case_id", "item_key"], "left").fillna(
            {"page_no": 1}
        )

    merchants = dim_merchant.select(
        "merchant_id", "merchant_name", "category_name", "category_group"
    )
    channels = dim_channel.select("channel_code", "channel_name")
    lookups = {
        "transactions": [
            LookupJoin(merchants, ["merchant_id"]),
            LookupJoin(channels, ["channel_code"]),
        ]
    }
    items = {
        name: assign_pages(fact, *lookups.get(name, ()))
        for name, fact in FACT_BY_LIST_FIELD.items()
    }
    items["disputes"] = _with_chargebacks(
        items["disputes"], assign_pages("fact_chargeback")
    )
    item_dfs = [
        df.selectExpr("case_id", "page_no", f"struct({ITEM_FIELDS[name]}) AS {name}")
        for name, df in items.items()
    ]
    pages = summarise(
        union_all(
            [_build_page_headers(dim_case, multipage_cases), *item_dfs],
            fill_missing=True,
        ),
        ["case_id", "page_no"],
        cover="any_value(cover, true)",
        **{name: f"sort_array(collect_list({name}))" for name in ITEM_FIELDS},
    )
    return pages.where("cover IS NOT NULL").selectExpr(
        "case_id",
        "page_no",
        "cover.page_count",
        "'investigation_case' AS context_category",
        "cover.detail AS case_detail",
        f"{_SUMMARY_EXPR} AS case_summary",
        *ITEM_FIELDS,
        "'masked' AS masking_status",
        f"'{CONTEXT_VERSION}' AS context_version",
        "cover.warning_flags",
        "case_id AS _source_record_id",
    )


def item_key(fact: str) -> str:
    """Return the ``item_key`` SQL expression, valid for both a fact's rows and its document items."""
    return f"array({_ITEM_KEYS[fact]}) AS item_key"


def explode_fact_items(pages: DataFrame, fact: str) -> DataFrame:
    """Explode a fact's nested items into one row per item, keeping ``case_id``."""
    items = pages.selectExpr("case_id", f"explode({_LIST_FIELD_BY_FACT[fact]}) AS item")
    if fact == "fact_chargeback":
        items = items.selectExpr(
            "case_id", "item.dispute_id", "explode(item.chargebacks) AS item"
        )
    return items.selectExpr("* EXCEPT (item)", "item.*")


def _paginate(
    facts: Mapping[str, DataFrame], page_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``page_count`` of each multi-page case and the ``page_no`` of each of its items."""

    def estimate_item_sizes(fact: str) -> DataFrame:
        text_bytes_expr = (
            "coalesce(octet_length(safe_note_text), 0)"
            if fact == "fact_investigation_note"
            else "0"
        )
        position_exprs = [
            f"{literal(fact)} AS fact",
            f"{list(FACT_BY_LIST_FIELD).index(_LIST_FIELD_BY_FACT[fact])} AS list_no",
            item_key(fact),
        ]
        # Cap each item's estimated size at one page to avoid empty pages.
        return facts[fact].selectExpr(
            "case_id",
            *position_exprs,
            f"least({ITEM_BYTES} + {text_bytes_expr}, {page_bytes}) AS bytes",
        )

    items = union_all(map(estimate_item_sizes, facts))
    page_counts = summarise(
        items, ["case_id"], page_count=f"int(ceil(sum(bytes) / {page_bytes}))"
    )
    multipage_cases = stage(page_counts.where("page_count > 1"))
    if multipage_cases.isEmpty():
        # Return explicitly empty relations so the optimizer can eliminate every join against them.
        return multipage_cases.limit(0), empty_table(
            items.sparkSession, _PAGE_ASSIGNMENT_SCHEMA
        )
    multipage_case_items = lookup(items, multipage_cases, ["case_id"], "semi")
    cumulative_sizes = running_total(
        multipage_case_items, ["case_id"], ["list_no", "item_key"], "bytes", "total"
    )
    page_no_expr = f"int(ceil(total / {page_bytes})) AS page_no"
    return multipage_cases, stage(
        cumulative_sizes.selectExpr("case_id", "fact", "item_key", page_no_expr)
    )


def _build_page_headers(cases: DataFrame, multipage_cases: DataFrame) -> DataFrame:
    """Build the case header repeated on every page. This also gives cases with no items a page."""
    page_count_expr = "coalesce(page_count, 1)"
    return lookup(cases, multipage_cases, ["case_id"]).selectExpr(
        "case_id",
        f"explode(sequence(1, {page_count_expr})) AS page_no",
        f"struct({page_count_expr} AS page_count, struct({', '.join(CASE_DETAIL_COLUMNS)}) AS detail, warning_flags) AS cover",
    )


def _with_chargebacks(disputes: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return one row per dispute and page, nesting the chargebacks assigned to that page."""
    join_keys = ["case_id", "dispute_id"]
    dispute_columns = [
        *join_keys,
        "transaction_id",
        "amount",
        "currency_code",
        "dispute_status",
        "raised_at",
    ]
    chargeback_structs = chargebacks.selectExpr(
        *join_keys, "page_no", f"struct({_CHARGEBACK_FIELDS}) AS chargeback"
    )
    combined_df = lookup(
        chargeback_structs, disputes.select(*dispute_columns), join_keys, "inner"
    ).unionByName(
        disputes.select(*dispute_columns, "page_no"), allowMissingColumns=True
    )
    return summarise(
        combined_df,
        [*dispute_columns, "page_no"],
        chargebacks="sort_array(collect_list(chargeback))",
    )
