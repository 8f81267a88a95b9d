"""The 14 metric views for investigators, one per non-consumer model."""

from ledgersift.gold.documents import CASE_DETAIL_COLUMNS
from ledgersift.gold.models import CODE_DIMENSIONS
from ledgersift.metrics.query import (
    AMOUNT_AVERAGE,
    AMOUNT_TOTAL,
    ROW_COUNT,
    Measure,
    MetricView,
    ModelReference,
)
from ledgersift.sources.views import ViewDefinition
from ledgersift.sources.warehouse import Warehouse


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _date_reference(role: str) -> ModelReference:
    """Build a reference to the role-playing date dimension, for a role such as ``opened`` or ``closed``."""
    date_parts = {
        f"{role}_{part}": part for part in ("year", "month", "quarter", "is_weekend")
    }
    return ModelReference(
        "dim_date",
        {f"{role}_date_key": "date_key"},
        {f"{role}_date": "date_id", **date_parts},
    )


def _rate_measure(condition: str) -> Measure:
    return Measure(f"try_divide(count_if({condition}), count(*))")


_CASE_COUNT = Measure("count(DISTINCT case_id)")

_CASE = ModelReference(
    "dim_case",
    _identity_mapping("case_id"),
    {f"case_{column}": column for column in CASE_DETAIL_COLUMNS},
)
_MERCHANT = ModelReference(
    "dim_merchant",
    _identity_mapping("merchant_id"),
    _identity_mapping(
        "merchant_name",
        "mcc",
        "category_name",
        "category_group",
        "country",
        "risk_rating",
        "merchant_status",
    ),
)
_CHANNEL = ModelReference(
    "dim_channel", _identity_mapping("channel_code"), _identity_mapping("channel_name")
)
_CURRENCY = ModelReference(
    "dim_currency",
    _identity_mapping("currency_code"),
    {**_identity_mapping("currency_name"), "currency_decimals": "decimals"},
)
_REASON = ModelReference(
    "dim_dispute_reason",
    _identity_mapping("reason_code"),
    {"reason_description": "description"},
)
_DISPUTE = ModelReference(
    "fact_dispute",
    _identity_mapping("case_id", "dispute_id"),
    _identity_mapping("dispute_status"),
)

_METRIC_VIEWS = (
    MetricView(
        "dim_case",
        (_date_reference("opened"), _date_reference("closed")),
        {"case_count": _CASE_COUNT},
    ),
    MetricView(
        "fact_case_transaction",
        (_CASE, _MERCHANT, _CHANNEL, _CURRENCY, _date_reference("transaction")),
        {
            "transaction_count": Measure("count(DISTINCT case_id, transaction_id)"),
            "transaction_amount_total": AMOUNT_TOTAL,
            "transaction_amount_average": AMOUNT_AVERAGE,
        },
    ),
    MetricView(
        "fact_authorization_attempt",
        (_CASE, _date_reference("authorization")),
        {
            "authorization_attempt_count": ROW_COUNT,
            "authorization_approval_rate": _rate_measure("decision = 'approved'"),
            "authorization_decline_rate": _rate_measure("decision = 'declined'"),
        },
    ),
    MetricView(
        "fact_dispute",
        (_CASE, _REASON, _CURRENCY, _date_reference("raised")),
        {"dispute_count": ROW_COUNT, "dispute_amount_total": AMOUNT_TOTAL},
    ),
    MetricView(
        "fact_chargeback",
        (_CASE, _DISPUTE, _CURRENCY, _date_reference("processed")),
        {"chargeback_count": ROW_COUNT, "chargeback_amount_total": AMOUNT_TOTAL},
    ),
    MetricView(
        "fact_fraud_alert",
        (_CASE, _date_reference("triggered")),
        {
            "fraud_alert_count": ROW_COUNT,
            "fraud_alert_score_average": Measure("avg(score)"),
        },
    ),
    MetricView(
        "fact_investigation_note",
        (_CASE, _date_reference("created")),
        {"safe_note_count": ROW_COUNT},
    ),
    MetricView(
        "fact_case_party_summary",
        (_CASE,),
        {"party_count": Measure("coalesce(sum(party_count), 0)")},
    ),
    MetricView(
        "investigation_context",
        measures={"investigation_context_count": _CASE_COUNT},
        computed={column: f"case_detail.{column}" for column in CASE_DETAIL_COLUMNS},
    ),
    *(MetricView(model) for model in CODE_DIMENSIONS),
)

VIEWS = {view.model: view for view in _METRIC_VIEWS}


def view_name(model: str) -> str:
    """Return the SQL name of a model's metric view."""
    return f"metrics_{model}"


def definitions(mart: Warehouse) -> list[ViewDefinition]:
    """Build deployable view definitions over the models stored in ``mart``."""
    ddl_prefix = "CREATE OR REPLACE TEMPORARY VIEW"
    return [
        ViewDefinition(
            "metric",
            model,
            view_name(model),
            f"{ddl_prefix} {view_name(model)} AS {view.query(mart)}",
        )
        for model, view in VIEWS.items()
    ]
