"""Metric jobs. Each reads the stored mart from a warehouse, or derives the Gold rows it needs from an export.

Case facts are stored per case, so a payment linked to two cases is counted in both.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.sql import literal
from ledgersift.gold.build import read_or_derive_gold, ensure_mart_published
from ledgersift.metrics import consumer
from ledgersift.metrics.consumer import ALL_CUSTOMERS, SearchFilters
from ledgersift.metrics.query import Filter, Query
from ledgersift.metrics.routes import MetricRequest, answer
from ledgersift.metrics.views import VIEWS, definitions, view_name
from ledgersift.operators.frames import summarise, union_all
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.sources.views import deploy_views
from ledgersift.sources.warehouse import Warehouse

REMOTE_EURO_PAYMENTS_PER_CASE = MetricRequest(
    "transaction_activity",
    measures=(
        "transaction_count",
        "transaction_amount_total",
        "transaction_amount_average",
    ),
    by=("case_id",),
    where=(
        Filter.equals("currency_code", "EUR"),
        Filter.one_of("channel_code", "online", "mobile"),
        Filter.between("transaction_date_key", 20260501, 20260630),
    ),
)
SETTLED_IN_LATE_SPRING = SearchFilters(
    date_from=date(2026, 5, 1), date_to=date(2026, 6, 15), status="settled"
)


def metric_case_overview(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count cases by priority, status, fraud type, date opened and year closed."""
    query = _all_measures_query(
        "dim_case",
        "priority",
        "status_code",
        "fraud_type_code",
        "opened_date",
        "closed_year",
    )
    return _run_query(spark, source_dir, settings, query)


def metric_case_closure_trend(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count closed cases by closure month, priority and fraud type."""
    group_cols = ["closed_year", "closed_month", "priority", "fraud_type_code"]
    query = Query(
        VIEWS["dim_case"],
        ["case_count"],
        group_cols,
        [Filter.equals("status_code", "closed")],
    )
    return _run_query(spark, source_dir, settings, query)


def metric_transaction_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, sum and average investigated payments by day, channel, currency and status."""
    group_cols = [
        "transaction_date_key",
        "channel_code",
        "currency_code",
        "transaction_status",
        "channel_name",
    ]
    return _run_query(
        spark,
        source_dir,
        settings,
        _all_measures_query("fact_case_transaction", *group_cols),
    )


def metric_merchant_risk_exposure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate investigated payments by merchant and currency, including each merchant's risk rating."""
    merchant_cols = [
        "category_name",
        "category_group",
        "country",
        "risk_rating",
        "merchant_status",
    ]
    query = _all_measures_query(
        "fact_case_transaction", "merchant_id", "currency_code", *merchant_cols
    )
    return _run_query(spark, source_dir, settings, query)


def metric_authorization_outcomes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute authorization approval and decline rates by day and case priority."""
    query = _all_measures_query(
        "fact_authorization_attempt", "authorization_date_key", "case_priority"
    )
    return _run_query(spark, source_dir, settings, query)


def metric_dispute_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum investigated disputes by day, reason, status and currency."""
    group_cols = [
        "raised_date_key",
        "reason_code",
        "dispute_status",
        "currency_code",
        "reason_description",
    ]
    return _run_query(
        spark, source_dir, settings, _all_measures_query("fact_dispute", *group_cols)
    )


def metric_chargeback_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum investigated chargebacks by scheme, stage, dispute status and currency."""
    query = _all_measures_query(
        "fact_chargeback",
        "scheme",
        "chargeback_stage",
        "dispute_status",
        "currency_code",
    )
    return _run_query(spark, source_dir, settings, query)


def metric_fraud_alert_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count investigated alerts and average their scores by day, rule and disposition."""
    query = _all_measures_query(
        "fact_fraud_alert", "triggered_date_key", "rule_name", "disposition"
    )
    return _run_query(spark, source_dir, settings, query)


def metric_safe_note_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count screened notes by day and case priority, to see where investigators spend their time."""
    query = _all_measures_query(
        "fact_investigation_note", "created_date_key", "case_priority"
    )
    return _run_query(spark, source_dir, settings, query)


def metric_party_composition(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count case parties by party type, role and case status."""
    query = _all_measures_query(
        "fact_case_party_summary", "party_type", "role", "case_status_code"
    )
    return _run_query(spark, source_dir, settings, query)


def metric_case_notes_and_parties(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count documents, notes and parties by case priority, status and fraud severity.

    Each fact table is aggregated separately to avoid join fan-out between notes and parties.
    """
    group_cols = ["priority", "status_code", "fraud_type_severity"]
    case_cols = [f"case_{name}" for name in group_cols]
    queries = {
        "investigation_context_count": _all_measures_query("dim_case", *group_cols),
        "safe_note_count": _all_measures_query("fact_investigation_note", *case_cols),
        "party_count": _all_measures_query("fact_case_party_summary", *case_cols),
    }
    gold = read_or_derive_gold(
        spark,
        source_dir,
        settings,
        [model for query in queries.values() for model in query.models],
    )
    counts = union_all(
        (query.run(gold).toDF(*group_cols, name) for name, query in queries.items()),
        fill_missing=True,
    )
    return summarise(
        counts, group_cols, **{name: f"coalesce(sum({name}), 0)" for name in queries}
    )


def metric_routed_request(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    request: MetricRequest = REMOTE_EURO_PAYMENTS_PER_CASE,
) -> DataFrame:
    """Run a metric request against a declared route. Defaults to online and mobile euro payments per case."""
    return answer(
        request, read_or_derive_gold(spark, source_dir, settings, request.models)
    )


def metric_views_publish(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the 14 metric views and return their row counts, to check that the joins preserve cardinality."""
    warehouse = Warehouse.for_run(spark, settings)
    deploy_views(
        warehouse,
        definitions(ensure_mart_published(source_dir, settings, VIEWS, warehouse)),
    )
    counts = []
    for model, view in VIEWS.items():
        count_measure = next(
            (measure.sql for measure in view.measures.values()), "NULL"
        )
        columns = [
            f"{literal(model)} AS model",
            "count(*) AS view_rows",
            f"bigint({count_measure}) AS count_measure",
        ]
        counts.append(spark.table(view_name(model)).selectExpr(*columns))
    return union_all(counts)


def consumer_holdings(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each customer's total and active accounts and cards."""
    gold = read_or_derive_gold(
        spark, source_dir, settings, [consumer.ACCOUNTS.model, consumer.CARDS.model]
    )
    return consumer.holdings(gold, ALL_CUSTOMERS)


def consumer_transaction_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each customer's spending by currency and merchant category."""
    gold = read_or_derive_gold(
        spark, source_dir, settings, [consumer.TRANSACTIONS.model]
    )
    return consumer.TRANSACTIONS.measure(
        gold, ALL_CUSTOMERS, by=["currency_code", "merchant_category"]
    )


def consumer_dispute_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each customer's disputes by currency and status."""
    gold = read_or_derive_gold(spark, source_dir, settings, [consumer.DISPUTES.model])
    return consumer.DISPUTES.measure(
        gold, ALL_CUSTOMERS, by=["currency_code", "dispute_status"]
    )


def consumer_recent_transactions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each customer's latest 100 payments from the last 30 days, with the account statement columns."""
    gold = read_or_derive_gold(
        spark, source_dir, settings, [consumer.TRANSACTIONS.model]
    )
    return consumer.get_recent_transactions(gold, ALL_CUSTOMERS, settings.run_date)


def consumer_account_listing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List up to 100 accounts per customer, most recently opened first."""
    return consumer.ACCOUNTS.listing(
        read_or_derive_gold(spark, source_dir, settings, [consumer.ACCOUNTS.model]),
        ALL_CUSTOMERS,
    )


def consumer_card_listing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List up to 100 cards per customer and account reference, latest expiry first."""
    gold = read_or_derive_gold(spark, source_dir, settings, [consumer.CARDS.model])
    return consumer.CARDS.listing(gold, ALL_CUSTOMERS, per=["account_reference"])


def consumer_payment_search(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    search: SearchFilters = SETTLED_IN_LATE_SPRING,
) -> DataFrame:
    """Search payments per customer and card reference. Defaults to settled payments from 2026-05-01 to 2026-06-15."""
    gold = read_or_derive_gold(
        spark, source_dir, settings, [consumer.TRANSACTIONS.model]
    )
    card_payments = {
        name: payments.where("card_reference IS NOT NULL")
        for name, payments in gold.items()
    }
    return consumer.search_payments(
        card_payments, ALL_CUSTOMERS, settings.run_date, search, per=["card_reference"]
    )


def consumer_dispute_listing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the latest 100 disputes per customer, with no date or status filter."""
    return consumer.DISPUTES.listing(
        read_or_derive_gold(spark, source_dir, settings, [consumer.DISPUTES.model]),
        ALL_CUSTOMERS,
    )


def _all_measures_query(model: str, *group_cols: str) -> Query:
    return Query(VIEWS[model], list(VIEWS[model].measures), group_cols)


def _run_query(
    spark: SparkSession, source_dir: str, settings: Settings, query: Query
) -> DataFrame:
    return query.run(read_or_derive_gold(spark, source_dir, settings, query.models))
