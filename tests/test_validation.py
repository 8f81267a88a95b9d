"""Tests that validation checks pass on valid tables and detect injected defects."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgersift.errors import SnapshotError
from ledgersift.metrics import consumer
from ledgersift.validation import isolation, jobs
from ledgersift.validation.stored_mart import audit_mart
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_executed_plan,
    to_row_multiset,
    session_conf,
)


def failures(report):
    """Return the failed checks, excluding referential integrity checks, which always fail on dirty code values."""
    return {
        (row.table_name, row.check_name)
        for row in report.failed
        if not row.check_name.endswith("_resolves")
    }


def test_isolation_check_detects_rows_with_wrong_customer_id(spark, gold, mart_copy):
    first_customer_id = (
        gold["dim_consumer_account"].agg(F.min("customer_id")).first()[0]
    )
    cards = gold["dim_consumer_card"]
    mart_copy.write(
        "gold/dim_consumer_card",
        cards.withColumn("customer_id", F.lit(first_customer_id)),
    )
    foreign_row_count = (
        jobs.validate_consumer_isolation(spark, mart_copy.root)
        .agg(F.sum("foreign_rows"))
        .first()[0]
    )
    assert (
        foreign_row_count
        == cards.where(F.col("customer_id") != first_customer_id).count()
        > 0
    )


def patch_payment_view(published, old_sql, new_sql):
    (view,) = (
        v
        for v in consumer.build_view_definitions(published)
        if v.name == consumer.TRANSACTIONS.name
    )
    assert old_sql in view.statement
    published.spark.sql(view.statement.replace(old_sql, new_sql))


def test_isolation_check_detects_view_without_customer_filter(
    gold, published, consumer_views
):
    patch_payment_view(published, "customer_id = customer", "true")
    transactions = gold["fact_consumer_transaction"]
    assert (
        isolation.check_account_isolation(gold).agg(F.sum("foreign_rows")).first()[0]
        == transactions.count()
    )
    assert (
        isolation.check_card_isolation(gold)
        .where("own_transactions > foreign_rows")
        .isEmpty()
    )


def test_view_uses_single_equi_join_for_all_scopes(spark, gold, consumer_views):
    scopes = gold["dim_consumer_card"].select("customer_id", "card_id")
    with session_conf(spark, LARGE_DATA_CONF):
        plan = get_executed_plan(
            consumer.DISPUTES.shown_to(scopes, "customer_id", card="card_id")
        )
    (join_line,) = (line for line in plan.splitlines() if "Join" in line)
    assert re.search(r"Join \[[^]]*customer_id[^]]*card_id", join_line)


def test_jobs_validate_published_tables_without_raw_feeds(
    spark, silver, gold, mart_copy, odd_dir
):
    for job in (
        jobs.validate_gold_layer,
        jobs.validate_gold_totals,
        jobs.validate_silver_rules,
    ):
        assert_matches_sql(job(spark, mart_copy.root), job.__name__, odd_dir)
    mart_copy.write("gold/dim_case", gold["dim_case"].limit(0))
    mart_copy.write("silver/customers", silver["customers"].limit(0))
    for result in (
        jobs.validate_gold_layer(spark, mart_copy.root)
        .where("dimension = 'dim_case'")
        .collect()
    ):
        assert result.unresolved_rows == result.checked_rows > 0
    for result in (
        jobs.validate_silver_references(spark, mart_copy.root)
        .where("parent_feed = 'customers'")
        .collect()
    ):
        assert result.violations == result.checked_rows > 0
    Path(mart_copy.path("gold/fact_dispute/_SUCCESS")).unlink()
    with pytest.raises(SnapshotError, match="fact_dispute"):
        jobs.validate_gold_layer(spark, mart_copy.root)


def test_audit_reports_stale_batches_schema_drift_and_incomplete_writes(
    gold, mart_copy
):
    alert = gold["fact_fraud_alert"].first()
    alerts = gold["fact_fraud_alert"].where(
        (F.col("alert_id") != alert.alert_id) | (F.col("case_id") != alert.case_id)
    )
    mart_copy.write("gold/fact_fraud_alert", alerts)
    mart_copy.write(
        "gold/dim_channel",
        gold["dim_channel"].withColumn("batch_id", F.lit(2).cast("long")),
    )
    mart_copy.write(
        "gold/dim_currency", gold["dim_currency"].withColumn("decimals", F.lit("two"))
    )
    mart_copy.write(
        "gold/dim_case",
        gold["dim_case"].union(gold["dim_case"].withColumn("case_id", F.lit("new"))),
    )
    Path(mart_copy.path("gold/dim_date/_SUCCESS")).unlink()

    audit_df = audit_mart(mart_copy)
    assert audit_df.count() == 32
    assert set(
        to_row_multiset(
            audit_df.where("NOT passed"), ["model", "check_name", "violations"]
        )
    ) == {
        ("dim_channel", "stale_batch", gold["dim_channel"].count()),
        ("investigation_context", "fact_fraud_alert", 1),
    }
    saved_failures = to_row_multiset(
        mart_copy.read("validation/stored_mart/results").where("NOT passed"),
        ["table_name", "check_name"],
    )
    assert (
        len(saved_failures) == 5
        and ("investigation_context", "same_cases") in saved_failures
    )
    assert {
        ("dim_date", "declared_columns"),
        ("dim_currency", "declared_columns"),
    } <= saved_failures.keys()
