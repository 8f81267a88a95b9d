"""Customer-scoped views and queries for accounts, cards, payments and disputes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.errors import PolicyError
from ledgersift.functions.dates import start_of_day
from ledgersift.functions.sql import literal
from ledgersift.gold.build import table_name
from ledgersift.gold.models import MODELS
from ledgersift.metrics.query import (
    AMOUNT_AVERAGE,
    AMOUNT_TOTAL,
    ROW_COUNT,
    Filter,
    Measure,
    aggregate,
)
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.sources.views import ViewDefinition
from ledgersift.sources.warehouse import Warehouse

RECENT_DAYS = 30
MAX_LISTING_ROWS = 100


@dataclass(frozen=True)
class CustomerScope:
    """Row-level access scope for one customer, optionally restricted to one account or card."""

    customer_id: str
    account_id: str | None = None
    card_id: str | None = None

    def __post_init__(self) -> None:
        if not (self.customer_id or "").strip():
            raise PolicyError("A consumer request must name its customer.")


class AllCustomersScope:
    """Scope for batch jobs: results are computed per customer and include ``customer_id``."""


ALL_CUSTOMERS = AllCustomersScope()


@dataclass(frozen=True)
class SearchFilters:
    """Listing filters on customer-facing fields.

    References are not unique, so a reference matches all of the customer's accounts or cards that
    share it. Both date bounds are inclusive and cover whole days in UTC.
    """

    account_reference: str | None = None
    card_reference: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    status: str | None = None


@dataclass(frozen=True)
class ConsumerView:
    """The customer-facing fields and measures of a consumer model. Internal ids are never exposed.

    Listings are sorted by ``time_field``. Date filters apply to it, and status filters to ``status_field``.
    """

    name: str
    model: str
    fields: tuple[str, ...]
    measures: Mapping[str, Measure]
    time_field: str
    status_field: str

    @property
    def shown(self) -> list[str]:
        """SQL expressions for the columns that the view exposes."""
        return [*self.fields, "quality_status", "last_refreshed_at AS data_as_of"]

    def rows(
        self, gold: Mapping[str, DataFrame], scope: CustomerScope | AllCustomersScope
    ) -> DataFrame:
        """Return the view's rows within ``scope``."""
        return _filter_to_scope(gold, self.model, scope).selectExpr(
            *_customer_key_columns(scope), *self.shown
        )

    def measure(
        self,
        gold: Mapping[str, DataFrame],
        scope: CustomerScope | AllCustomersScope,
        measures: Sequence[str] | None = None,
        by: Sequence[str] = (),
        where: Sequence[Filter] = (),
    ) -> DataFrame:
        """Compute the given measures (default: all) within ``scope``. Cross-currency amounts are rejected."""
        measure_names = list(self.measures) if measures is None else measures
        return aggregate(
            self.rows(gold, scope),
            self.measures,
            measure_names,
            [*_customer_key_columns(scope), *by],
            where,
        )

    def listing(
        self,
        gold: Mapping[str, DataFrame],
        scope: CustomerScope | AllCustomersScope,
        search: SearchFilters = SearchFilters(),
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest 100 matching rows for each customer and ``per`` group, numbered by ``row_no``."""
        df = _filter_to_scope(gold, self.model, scope)
        equality_filters = {
            "account_reference": search.account_reference,
            "card_reference": search.card_reference,
            self.status_field: search.status,
        }
        for field, value in equality_filters.items():
            if value is not None and field not in self.fields:
                raise PolicyError(f"{self.name} can't be searched by {field}.")
            df = df if value is None else df.where(F.col(field) == value)
        is_date_type = dict(df.dtypes)[self.time_field] == "date"
        for operator, day, offset_days in (
            (">=", search.date_from, 0),
            ("<", search.date_to, 1),
        ):
            if day is not None:
                bound = f"date_add({literal(day)}, {offset_days})"
                df = df.where(
                    f"{self.time_field} {operator} {bound if is_date_type else start_of_day(bound)}"
                )
        order_by = [
            f"{column} DESC" for column in (self.time_field, *MODELS[self.model].key)
        ]
        latest = top_n_per_group(
            df, ["customer_id", *per], order_by, MAX_LISTING_ROWS, "row_no"
        )
        return latest.selectExpr(
            *dict.fromkeys([*_customer_key_columns(scope), *per, "row_no", *self.shown])
        )

    def shown_to(
        self, requests: DataFrame, customer: str, **narrowed: str
    ) -> DataFrame:
        """Lateral-join ``requests`` to the published view. The other arguments name columns of ``requests``."""
        param_columns = {"customer": customer, **narrowed}
        # Non-nullable arguments let Spark evaluate all requests with a single equi-join.
        arguments = (
            f"{name} => coalesce(asked.{column}, '')"
            for name, column in param_columns.items()
        )
        query = f"SELECT * FROM {{requests}} AS asked, LATERAL (SELECT * FROM {self.name}({', '.join(arguments)}))"
        return requests.sparkSession.sql(query, requests=requests)


ACCOUNTS = ConsumerView(
    "consumer_accounts",
    "dim_consumer_account",
    (
        "account_reference",
        "product_type",
        "account_status",
        "currency_code",
        "open_date",
    ),
    {
        "account_count": ROW_COUNT,
        "active_account_count": Measure("count_if(account_status = 'active')"),
    },
    "open_date",
    "account_status",
)
CARDS = ConsumerView(
    "consumer_cards",
    "dim_consumer_card",
    (
        "account_reference",
        "card_reference",
        "card_last_four",
        "card_type",
        "expiry_month",
        "card_status",
    ),
    {
        "card_count": ROW_COUNT,
        "active_card_count": Measure("count_if(card_status = 'active')"),
    },
    "expiry_month",
    "card_status",
)
TRANSACTIONS = ConsumerView(
    "consumer_transactions",
    "fact_consumer_transaction",
    (
        "transaction_reference",
        "account_reference",
        "card_reference",
        "merchant_name",
        "merchant_category",
        "merchant_country",
        "channel",
        "currency_code",
        "transaction_at",
        "transaction_status",
        "amount",
    ),
    {
        "transaction_count": ROW_COUNT,
        "total_transaction_amount": AMOUNT_TOTAL,
        "average_transaction_amount": AMOUNT_AVERAGE,
    },
    "transaction_at",
    "transaction_status",
)
DISPUTES = ConsumerView(
    "consumer_disputes",
    "fact_consumer_dispute",
    (
        "dispute_reference",
        "transaction_reference",
        "account_reference",
        "card_reference",
        "reason_description",
        "currency_code",
        "raised_at",
        "dispute_status",
        "amount",
    ),
    {"dispute_count": ROW_COUNT, "total_disputed_amount": AMOUNT_TOTAL},
    "raised_at",
    "dispute_status",
)
CONSUMER_VIEWS = (ACCOUNTS, CARDS, TRANSACTIONS, DISPUTES)


def holdings(
    gold: Mapping[str, DataFrame], scope: CustomerScope | AllCustomersScope
) -> DataFrame:
    """Combine the account and card measures, aggregating each separately to avoid join fan-out."""
    counts = union_all(
        [ACCOUNTS.measure(gold, scope), CARDS.measure(gold, scope)], fill_missing=True
    )
    totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*ACCOUNTS.measures, *CARDS.measures)
    }
    return summarise(counts, _customer_key_columns(scope), **totals)


def search_payments(
    gold: Mapping[str, DataFrame],
    scope: CustomerScope | AllCustomersScope,
    run_date: date,
    search: SearchFilters = SearchFilters(),
    per: Sequence[str] = (),
) -> DataFrame:
    """List matching payments. If neither date bound is set, the range starts 30 days before the run date."""
    if search.date_from is None and search.date_to is None:
        search = replace(search, date_from=run_date - timedelta(days=RECENT_DAYS))
    return TRANSACTIONS.listing(gold, scope, search, per)


def get_recent_transactions(
    gold: Mapping[str, DataFrame],
    scope: CustomerScope | AllCustomersScope,
    run_date: date,
) -> DataFrame:
    """Return a customer's latest 100 payments from the last 30 days, with the account statement columns."""
    return search_payments(gold, scope, run_date).select(
        *_customer_key_columns(scope),
        "row_no",
        "transaction_reference",
        "account_reference",
        "card_reference",
        "merchant_name",
        "currency_code",
        "amount",
        "transaction_at",
        "transaction_status",
        "quality_status",
    )


def build_view_definitions(mart: Warehouse) -> list[ViewDefinition]:
    """Define the four consumer views over the stored models as table functions that require a customer.

    For example: ``SELECT * FROM consumer_cards(customer => 'CUST-1', account => 'ACC-7')``.
    """

    def build_ddl(view: ConsumerView) -> str:
        optional_params = [
            name for name in ("account", "card") if f"{name}_reference" in view.fields
        ]
        parameters = [
            "customer STRING",
            *(f"{name} STRING DEFAULT NULL" for name in optional_params),
        ]
        conditions = [
            "customer_id = customer",
            *(f"({name} IS NULL OR {name}_id = {name})" for name in optional_params),
        ]
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {view.name}({', '.join(parameters)}) RETURNS TABLE RETURN "
            f"SELECT {', '.join(view.shown)} FROM {mart.relation(table_name(view.model))} "
            f"WHERE {' AND '.join(conditions)}"
        )

    return [
        ViewDefinition("consumer", view.model, view.name, build_ddl(view))
        for view in CONSUMER_VIEWS
    ]


def _customer_key_columns(scope: CustomerScope | AllCustomersScope) -> list[str]:
    return ["customer_id"] if scope is ALL_CUSTOMERS else []


def _filter_to_scope(
    gold: Mapping[str, DataFrame], model: str, scope: CustomerScope | AllCustomersScope
) -> DataFrame:
    df = gold[model]
    if scope is ALL_CUSTOMERS:
        return df
    if not isinstance(scope, CustomerScope):
        raise PolicyError("A consumer request must name its customer.")
    df = df.where(F.col("customer_id") == scope.customer_id)
    if scope.account_id is not None:
        df = df.where(F.col("account_id") == scope.account_id)
    if scope.card_id is None:
        return df
    if "card_id" in df.columns:
        return df.where(F.col("card_id") == scope.card_id)
    return df.join(
        _filter_to_scope(gold, CARDS.model, scope).select("account_id"),
        "account_id",
        "semi",
    )
