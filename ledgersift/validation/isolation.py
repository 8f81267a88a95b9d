"""Row-level isolation checks that verify customers see all of their own rows and no others.

Every visibility metric is computed from the rows that the published views return.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.errors import ValidationError
from ledgersift.functions.sql import any_of, holds, literal
from ledgersift.functions.text import matches
from ledgersift.gold.models import PROVENANCE_COLUMNS
from ledgersift.metrics.consumer import (
    ACCOUNTS,
    CARDS,
    CONSUMER_VIEWS,
    DISPUTES,
    TRANSACTIONS,
    ConsumerView,
)
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage
from ledgersift.validation.inspection import Inspection

_OWNERSHIP_CHECKS = {
    "own_cards": CARDS,
    "own_transactions": TRANSACTIONS,
    "own_disputes": DISPUTES,
}

# Metrics that must reconcile per currency: name -> (view, aggregate expression).
_METRICS = {
    "own_transactions": (TRANSACTIONS, "count(*)"),
    "own_disputes": (DISPUTES, "count(*)"),
    "transaction_amount": (TRANSACTIONS, "sum(amount)"),
    "disputed_amount": (DISPUTES, "sum(amount)"),
}


def require_safe_views(spark: SparkSession) -> None:
    """Raise :class:`ValidationError` if a consumer view exposes internal columns or doesn't require a customer."""
    for view in CONSUMER_VIEWS:
        columns = spark.sql(f"SELECT * FROM {view.name}(customer => '')").columns
        if internal_columns := [name for name in columns if _is_internal_column(name)]:
            raise ValidationError(f"{view.name} shows {', '.join(internal_columns)}")
        if _is_valid_query(spark, f"SELECT * FROM {view.name}()"):
            raise ValidationError(f"{view.name} can be read without naming a customer")


def check_account_isolation(gold: Mapping[str, DataFrame]) -> DataFrame:
    """For each account, count the rows visible to its owner and those leaked to a non-owner who queries it."""
    scopes_df = stage(_pair_accounts_with_non_owner(gold))
    visible_df = union_all(
        view.shown_to(scopes_df, "customer_id", account="account_id").selectExpr(
            "account_id", f"'{name}' AS figure"
        )
        for name, view in _OWNERSHIP_CHECKS.items()
    )
    owner_counts_df = summarise(
        visible_df,
        ["account_id"],
        **{name: f"count_if(figure = '{name}')" for name in _OWNERSHIP_CHECKS},
    )
    results_df = scopes_df.join(owner_counts_df, "account_id", "left").join(
        _count_leaked_rows(scopes_df, "account"), "account_id", "left"
    )
    return results_df.fillna(0).select(
        "account_id",
        "customer_id",
        *_OWNERSHIP_CHECKS,
        "other_customer_id",
        "foreign_rows",
    )


def check_card_isolation(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Report owner-visible metrics, mart reconciliation, leaked rows and masking by card and payment currency."""
    is_exposed = holds(
        "card_reference = card_id OR NOT " + matches("card_last_four", r"\d{4}")
    )
    non_owners_df = _pair_accounts_with_non_owner(gold).drop("customer_id")
    cards_df = lookup(gold[CARDS.model], non_owners_df, ["account_id"]).selectExpr(
        "*", f"NOT {is_exposed} AS is_safely_masked"
    )
    scopes_df = stage(
        cards_df.select(
            "card_id", "customer_id", "other_customer_id", "is_safely_masked"
        )
    )
    owner_metrics_df = _reconcile_metrics_by_currency(
        gold, scopes_df, "card_id", card="card_id"
    )
    results_df = scopes_df.join(owner_metrics_df, "card_id", "left").join(
        _count_leaked_rows(scopes_df, "card"), "card_id", "left"
    )
    return (
        results_df.fillna(0)
        .fillna({"reconciled": True})
        .select(
            "card_id",
            "currency_code",
            "customer_id",
            *_METRICS,
            "reconciled",
            "foreign_rows",
            "is_safely_masked",
        )
    )


def inspect_isolation(
    gold: Mapping[str, DataFrame], per_card_df: DataFrame
) -> list[Inspection]:
    """Build inspections for the :func:`check_card_isolation` results and for each customer's totals.

    Customer totals also cover payments made without a card.
    """
    customers_df = stage(gold[ACCOUNTS.model].select("customer_id").distinct())
    totals_df = _reconcile_metrics_by_currency(gold, customers_df, "customer_id")
    violations = {
        "card_totals": "NOT reconciled",
        "no_foreign_rows": "foreign_rows > 0",
        "masked": "NOT is_safely_masked",
    }
    return [
        Inspection([CARDS.name], per_card_df, violations, ["card_id", "currency_code"]),
        Inspection(
            [ACCOUNTS.name],
            totals_df,
            {"customer_totals": "NOT reconciled"},
            ["customer_id", "currency_code"],
        ),
    ]


def _pair_accounts_with_non_owner(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return each account with its owner and the smallest customer ID other than the owner's."""
    accounts_df = gold[ACCOUNTS.model].select("account_id", "customer_id")
    candidates_df = (
        accounts_df.select("customer_id").distinct().orderBy("customer_id").limit(2)
    )
    candidate_ids = F.lit([row.customer_id for row in candidates_df.collect()]).cast(
        "array<string>"
    )
    return accounts_df.withColumn(
        "other_customer_id",
        F.array_min(F.array_remove(candidate_ids, F.col("customer_id"))),
    )


def _count_leaked_rows(scopes_df: DataFrame, entity: str) -> DataFrame:
    """Count the rows returned when a non-owner queries each account or card."""
    key = f"{entity}_id"
    leaked_df = union_all(
        view.shown_to(scopes_df, "other_customer_id", **{entity: key}).select(key)
        for view in _OWNERSHIP_CHECKS.values()
    )
    return summarise(leaked_df, [key], foreign_rows="count(*)")


def _reconcile_metrics_by_currency(
    gold: Mapping[str, DataFrame], scopes_df: DataFrame, key: str, **filters: str
) -> DataFrame:
    """Aggregate owner-visible metrics by ``key`` and currency, and flag whether they match the fact tables."""

    def tag_origin(df: DataFrame, view: ConsumerView, side: str) -> DataFrame:
        return df.selectExpr(
            key,
            "currency_code",
            "amount",
            f"{literal(f'{side} {view.name}')} AS origin",
        )

    def build_metric_exprs(side: str) -> Sequence[str]:
        return [
            f"coalesce({sql} FILTER (WHERE origin = '{side} {view.name}'), 0)"
            for view, sql in _METRICS.values()
        ]

    views = (TRANSACTIONS, DISPUTES)
    visible_dfs = [
        tag_origin(view.shown_to(scopes_df, "customer_id", **filters), view, "shown")
        for view in views
    ]
    stored_dfs = [
        tag_origin(gold[view.model].where(f"{key} IS NOT NULL"), view, "stored")
        for view in views
    ]
    has_mismatch = any_of(
        f"{actual} != {expected}"
        for actual, expected in zip(
            build_metric_exprs("shown"), build_metric_exprs("stored")
        )
    )
    agg_exprs = dict(zip(_METRICS, build_metric_exprs("shown")))
    return summarise(
        union_all(visible_dfs + stored_dfs),
        [key, "currency_code"],
        **agg_exprs,
        reconciled=f"NOT {has_mismatch}",
    )


def _is_internal_column(column: str) -> bool:
    return (
        column.endswith("_id") or column.startswith("_") or column in PROVENANCE_COLUMNS
    )


def _is_valid_query(spark: SparkSession, query: str) -> bool:
    try:
        spark.sql(query)
    except AnalysisException:
        return False
    return True
