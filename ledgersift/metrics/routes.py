"""Allowlist of queries that an assistant can run against the mart, and their single entry point."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.errors import PolicyError
from ledgersift.gold.models import DOCUMENT_MODEL
from ledgersift.metrics.query import Filter, Query, validate_measures, apply_filters
from ledgersift.metrics.views import VIEWS

CASE_DETAIL_LOOKUP = "case_detail_lookup"


@dataclass(frozen=True)
class Route:
    """An allowed query type. It exposes all measures of the metric view for ``model``.

    Attributes:
        fields: Allowed grouping fields, in addition to ``time_field``.
        filters: Fields that can be filtered with ``equals`` or ``in``.
        time_field: The date key that can be grouped by, and filtered with ``equals`` or ``between``.
    """

    model: str
    fields: tuple[str, ...]
    filters: tuple[str, ...]
    time_field: str | None = None

    def operators(self, field: str) -> tuple[str, ...]:
        """Return the filter operators allowed on ``field``."""
        if field == self.time_field:
            return ("equals", "between")
        return ("equals", "in") if field in self.filters else ()


_CASE_FIELDS = ("priority", "status_code", "fraud_type_code")
_MERCHANT_FIELDS = (
    "merchant_id",
    "mcc",
    "category_name",
    "category_group",
    "country",
    "risk_rating",
    "merchant_status",
)

ROUTES = {
    "case_overview": Route(
        "dim_case", _CASE_FIELDS, ("priority", "status_code"), "opened_date_key"
    ),
    "case_closure_trends": Route(
        "dim_case", _CASE_FIELDS, ("priority", "status_code"), "closed_date_key"
    ),
    "transaction_activity": Route(
        "fact_case_transaction",
        ("case_id", "channel_code", "currency_code", "transaction_status"),
        ("currency_code", "channel_code"),
        "transaction_date_key",
    ),
    "merchant_risk_exposure": Route(
        "fact_case_transaction",
        (*_MERCHANT_FIELDS, "currency_code"),
        ("risk_rating", "category_group", "country", "currency_code"),
        "transaction_date_key",
    ),
    "authorization_outcomes": Route(
        "fact_authorization_attempt",
        ("case_id", "decision", "decline_reason"),
        ("decision",),
        "authorization_date_key",
    ),
    "dispute_activity": Route(
        "fact_dispute",
        ("case_id", "reason_code", "currency_code", "dispute_status"),
        ("currency_code", "reason_code"),
        "raised_date_key",
    ),
    "chargeback_activity": Route(
        "fact_chargeback",
        ("case_id", "currency_code", "scheme", "chargeback_stage"),
        ("currency_code", "chargeback_stage"),
        "processed_date_key",
    ),
    "fraud_alert_activity": Route(
        "fact_fraud_alert",
        ("case_id", "rule_name", "disposition"),
        ("rule_name", "disposition"),
        "triggered_date_key",
    ),
    "safe_notes": Route(
        "fact_investigation_note", ("case_id",), ("case_id",), "created_date_key"
    ),
    "party_composition": Route(
        "fact_case_party_summary",
        ("case_id", "party_type", "role"),
        ("party_type", "role"),
    ),
}


@dataclass(frozen=True)
class MetricRequest:
    """A query request for a route. Raises ``PolicyError`` on construction if the route doesn't allow it."""

    route: str
    measures: Sequence[str] = ()
    by: Sequence[str] = ()
    where: Sequence[Filter] = ()

    def __post_init__(self) -> None:
        if self.route == CASE_DETAIL_LOOKUP:
            filters = [
                (predicate.field, predicate.operator) for predicate in self.where
            ]
            if self.measures or self.by or filters != [("case_id", "equals")]:
                raise PolicyError(
                    "A case is looked up by one 'equals' filter on case_id, and nothing else."
                )
            return
        if self.route not in ROUTES:
            raise PolicyError(f"Unknown route: {self.route}")
        route = ROUTES[self.route]
        violations = [
            f"grouping by {name}"
            for name in self.by
            if name not in (*route.fields, route.time_field)
        ]
        violations += [
            f"filter {predicate.field} {predicate.operator}"
            for predicate in self.where
            if predicate.operator not in route.operators(predicate.field)
        ]
        if violations:
            raise PolicyError(
                f"Route {self.route} doesn't offer: {', '.join(violations)}"
            )
        validate_measures(
            VIEWS[route.model].measures, self.measures, self.by, self.where
        )

    @property
    def models(self) -> list[str]:
        """The Gold tables that this request reads."""
        return (
            [DOCUMENT_MODEL]
            if self.route == CASE_DETAIL_LOOKUP
            else _build_query(self).models
        )


def answer(request: MetricRequest, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return the requested measures per group or, for a case detail lookup, all pages of the case document."""
    if request.route == CASE_DETAIL_LOOKUP:
        return apply_filters(gold[DOCUMENT_MODEL], request.where)
    return _build_query(request).run(gold)


def _build_query(request: MetricRequest) -> Query:
    return Query(
        VIEWS[ROUTES[request.route].model], request.measures, request.by, request.where
    )
