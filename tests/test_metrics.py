"""Tests for metric request routing and customer-scoped access."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgersift.errors import PolicyError, ValidationError
from ledgersift.metrics import consumer
from ledgersift.metrics.consumer import ALL_CUSTOMERS, CustomerScope, SearchFilters
from ledgersift.metrics.jobs import metric_views_publish
from ledgersift.metrics.query import Filter, Query
from ledgersift.metrics.routes import CASE_DETAIL_LOOKUP, ROUTES, MetricRequest, answer
from ledgersift.metrics.views import VIEWS, definitions, view_name
from ledgersift.operators.staging import stage
from ledgersift.settings import DEFAULTS
from ledgersift.sources.views import attach_views, deploy_views
from ledgersift.validation.isolation import require_safe_views
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_executed_plan,
    to_row_multiset,
    session_conf,
)

TOTAL = ["transaction_amount_total"]


@pytest.fixture(scope="module")
def owner(gold):
    """Return (customer_id, account_id, card_id) for the card with the most transactions."""
    transactions = gold["fact_consumer_transaction"].where("card_id IS NOT NULL")
    return Counter(
        to_row_multiset(transactions, ["customer_id", "account_id", "card_id"])
    ).most_common(1)[0][0]


@pytest.mark.parametrize("name", ROUTES)
def test_route_groups_by_all_fields_and_preserves_total_count(gold, name):
    route = ROUTES[name]
    measures = list(VIEWS[route.model].measures)
    group_by = [field for field in (*route.fields, route.time_field) if field]
    assert set(route.filters) <= set(group_by)
    grouped = answer(MetricRequest(name, measures, group_by), gold)
    assert grouped.columns == group_by + measures
    assert (
        grouped.agg(F.sum(measures[0])).first()[0]
        == answer(MetricRequest(name, measures[:1]), gold).first()[0]
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("no_such_route", ["case_count"]),
        ("case_overview", []),
        ("case_overview", ["transaction_count"]),
        ("case_overview", ["case_count"], ["closed_date_key"]),
        ("case_overview", ["case_count"], [], [Filter.equals("fraud_type_code", "x")]),
        ("case_overview", ["case_count"], [], [Filter.between("priority", "a", "z")]),
        ("transaction_activity", TOTAL, ["case_id"]),
        (
            "transaction_activity",
            TOTAL,
            [],
            [Filter.one_of("currency_code", "EUR", "CHF")],
        ),
        (CASE_DETAIL_LOOKUP,),
        (CASE_DETAIL_LOOKUP, [], [], [Filter.one_of("case_id", "a", "b")]),
    ],
)
def test_undeclared_or_unsafe_requests_are_rejected(arguments):
    with pytest.raises(PolicyError):
        MetricRequest(*arguments)


def test_unknown_filter_operator_is_rejected():
    with pytest.raises(PolicyError):
        Filter("priority", "like", ("h%",))


def test_filter_values_are_safe_from_sql_injection(gold):
    request = MetricRequest(
        "transaction_activity",
        TOTAL,
        ["case_id"],
        [Filter.equals("currency_code", "x' OR '1' = '1")],
    )
    assert answer(request, gold).isEmpty()


def test_case_detail_lookup_returns_the_document(gold):
    case_id = gold["dim_case"].select("case_id").first().case_id
    result = answer(
        MetricRequest(CASE_DETAIL_LOOKUP, where=[Filter.equals("case_id", case_id)]),
        gold,
    )
    assert to_row_multiset(result, ["case_id", "page_no"]) == {(case_id, 1): 1}


def test_query_reads_only_referenced_dimensions():
    query = Query(
        VIEWS["fact_case_transaction"],
        TOTAL,
        ["currency_code"],
        [Filter.equals("risk_rating", "high")],
    )
    assert query.models == ["fact_case_transaction", "dim_merchant"]


def test_filters_are_pushed_down_with_salted_join(spark, gold):
    transactions = stage(
        gold["fact_case_transaction"].withColumn("merchant_id", F.lit("UNKNOWN"))
    )
    filters = [
        Filter.equals("currency_code", "EUR"),
        Filter.between("transaction_date_key", 20260501, 20260630),
    ]
    with session_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        request = MetricRequest(
            "merchant_risk_exposure", TOTAL, ["risk_rating"], filters
        )
        plan = get_executed_plan(
            answer(request, {**gold, "fact_case_transaction": transactions})
        )
    assert "_salt" in plan and "EqualTo(currency_code,EUR)" in plan
    assert "GreaterThanOrEqual(transaction_date_key,20260501)" in plan


def test_duplicate_dimension_key_makes_view_rows_exceed_count_measure(
    spark, gold, mart_copy
):
    mart_copy.write("gold/dim_channel", gold["dim_channel"].union(gold["dim_channel"]))
    counts = (
        metric_views_publish(spark, mart_copy.root)
        .where("model = 'fact_case_transaction'")
        .first()
    )
    assert (
        counts.view_rows > counts.count_measure == gold["fact_case_transaction"].count()
    )


def test_deployed_views_work_in_new_session_and_reflect_table_updates(
    spark, gold, mart_copy, owner
):
    for _ in range(2):
        deploy_views(
            mart_copy,
            definitions(mart_copy) + consumer.build_view_definitions(mart_copy),
        )
    new_session = spark.newSession()
    assert len(attach_views(new_session, mart_copy.root)) == 18
    assert {table.name for table in new_session.catalog.listTables()} == set(
        map(view_name, VIEWS)
    )
    require_safe_views(new_session)
    assert not new_session.sql(
        "SELECT * FROM consumer_cards(customer => ?)", [owner[0]]
    ).isEmpty()
    for model in ("dim_consumer_card", "fact_dispute"):
        mart_copy.write(f"gold/{model}", gold[model].limit(0))
    assert new_session.sql(
        "SELECT * FROM consumer_cards(customer => ?)", [owner[0]]
    ).isEmpty()
    assert new_session.table(view_name("fact_dispute")).isEmpty()


def test_deployed_views_match_query_rows_and_expose_document_fields(
    spark, gold, published, warehouse
):
    deploy_views(warehouse, definitions(published))
    for model in ("fact_case_transaction", "fact_chargeback"):
        assert_rows_equal(spark.table(view_name(model)), VIEWS[model].rows(gold))
    by_priority = (
        spark.table(view_name("investigation_context")).groupBy("priority").count()
    )
    assert_rows_equal(by_priority, gold["dim_case"].groupBy("priority").count())


@pytest.mark.parametrize(
    "ask",
    [
        consumer.holdings,
        consumer.ACCOUNTS.listing,
        consumer.CARDS.listing,
        consumer.DISPUTES.listing,
        lambda gold, scope: consumer.TRANSACTIONS.measure(
            gold, scope, by=["currency_code"]
        ),
        lambda gold, scope: consumer.DISPUTES.measure(
            gold, scope, by=["currency_code"]
        ),
        lambda gold, scope: consumer.get_recent_transactions(
            gold, scope, DEFAULTS.run_date
        ),
    ],
)
def test_customer_scope_matches_filtered_all_customers_result(gold, owner, ask):
    expected = (
        ask(gold, ALL_CUSTOMERS)
        .where(F.col("customer_id") == owner[0])
        .drop("customer_id")
    )
    assert ask(gold, CustomerScope(owner[0])).columns == expected.columns
    assert_rows_equal(ask(gold, CustomerScope(owner[0])), expected)
    with pytest.raises(PolicyError):
        ask(gold, None)


def test_scope_filters_by_card_and_isolates_customers(gold, owner):
    customer_id, account_id, card_id = owner
    card_holdings = consumer.holdings(
        gold, CustomerScope(customer_id, card_id=card_id)
    ).first()
    assert (card_holdings.account_count, card_holdings.card_count) == (1, 1)
    assert set(
        consumer.holdings(gold, CustomerScope("someone else", account_id)).first()
    ) == {0}


def test_colliding_card_reference_matches_only_scoped_customer(gold, owner):
    transactions = gold["fact_consumer_transaction"].withColumn(
        "card_reference", F.lit("Card ••••0001")
    )
    colliding_gold = {**gold, "fact_consumer_transaction": transactions}
    scope = CustomerScope(owner[0])
    result = consumer.TRANSACTIONS.listing(
        colliding_gold, scope, SearchFilters(card_reference="Card ••••0001")
    )
    assert_rows_equal(
        result, consumer.TRANSACTIONS.listing(gold, scope).drop("card_reference")
    )
    assert (
        0
        < result.count()
        == min(transactions.where(F.col("customer_id") == owner[0]).count(), 100)
    )
    assert consumer.CARDS.listing(
        gold, scope, SearchFilters(account_reference="Account ••••none")
    ).isEmpty()
    with pytest.raises(PolicyError, match="card_reference"):
        consumer.ACCOUNTS.listing(
            gold, scope, SearchFilters(card_reference="Card ••••0001")
        )


def test_date_filters_include_full_days_and_apply_before_limit(spark, gold):
    hourly = (
        gold["fact_consumer_dispute"]
        .limit(1)
        .selectExpr("*", "explode(sequence(0, 479)) AS hour")
    )
    raised_at = F.expr("timestampadd(HOUR, hour, TIMESTAMP'2026-03-01 00:00:00Z')")
    disputes = {
        "fact_consumer_dispute": hourly.withColumns(
            {"raised_at": raised_at, "customer_id": F.lit("C")}
        )
    }
    filters = SearchFilters(date_from=date(2026, 3, 2), date_to=date(2026, 3, 3))
    rows = (
        consumer.DISPUTES.listing(disputes, CustomerScope("C"), filters)
        .selectExpr("row_no", "string(raised_at)")
        .collect()
    )
    assert (len(rows), min(rows)[1], max(rows)[1]) == (
        48,
        "2026-03-03 23:00:00",
        "2026-03-02 00:00:00",
    )
    assert consumer.DISPUTES.listing(disputes, CustomerScope("C")).count() == 100


@pytest.mark.parametrize("customer", [None, "", " "])
def test_scope_requires_customer_id(customer):
    with pytest.raises(PolicyError):
        CustomerScope(customer, account_id="any")


@pytest.mark.parametrize("by", [["channel"], ["currency_code", "account_id"]])
def test_consumer_measures_reject_mixed_currencies_and_grouping_by_id(gold, owner, by):
    with pytest.raises(PolicyError):
        consumer.TRANSACTIONS.measure(gold, CustomerScope(owner[0]), by=by)


def test_sql_functions_match_scoped_dataframes(spark, gold, owner, consumer_views):
    require_safe_views(spark)
    actual = spark.sql(
        "SELECT * FROM consumer_transactions(customer => ?, card => ?)",
        [owner[0], owner[2]],
    )
    assert not actual.isEmpty()
    assert_rows_equal(
        actual,
        consumer.TRANSACTIONS.rows(gold, CustomerScope(owner[0], card_id=owner[2])),
    )
    assert spark.sql("SELECT * FROM consumer_transactions(customer => NULL)").isEmpty()


@pytest.mark.parametrize(
    ("parameter", "column"), [("DEFAULT NULL", "card_type"), ("", "card_id")]
)
def test_view_with_optional_scope_or_id_columns_fails_validation(
    spark, consumer_views, parameter, column
):
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION consumer_cards(customer STRING {parameter}) "
        f"RETURNS TABLE RETURN SELECT 'x' AS {column}"
    )
    with pytest.raises(ValidationError, match="consumer_cards"):
        require_safe_views(spark)
