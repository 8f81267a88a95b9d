"""Validation jobs. They check a warehouse's stored tables, deriving them only when the source is an export.

Failed checks are reported rather than raised. All check results, including those not in the
returned DataFrame, are saved under ``validation/`` with samples of the failing rows.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze.tables import open_feeds
from ledgersift.gold.build import (
    derive_gold,
    read_or_derive_gold,
    read_gold,
    load_silver_inputs,
    read_gold_if_exists,
    ensure_mart_published,
)
from ledgersift.gold.models import CONSUMER_MODELS, MART
from ledgersift.metrics import consumer
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import read_or_derive_silver
from ledgersift.sources.feeds import FEEDS, RECORD_FEEDS
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.views import deploy_views
from ledgersift.sources.warehouse import Warehouse
from ledgersift.validation import bronze_checks, gold_checks, isolation, silver_checks
from ledgersift.validation.conformance import compute_conformance
from ledgersift.validation.inspection import save_report
from ledgersift.validation.references import reference_results


def snapshot_identity_check(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which feeds have reached the latest batch, before a downstream layer relies on it."""
    return bronze_checks.snapshot_identity(open_feeds(spark, source_dir))


def validate_bronze_layer(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the raw feeds are non-empty, have source file lineage and agree on card ownership."""
    snapshot = Snapshot.latest(open_feeds(spark, source_dir), ["cards", "transactions"])
    report = save_report(
        Warehouse.for_run(spark, settings),
        "bronze",
        bronze_checks.inspect_bronze(snapshot),
    )
    row_checks_df = report.results.where(
        f"check_name != '{bronze_checks.COLUMNS_CHECK}'"
    )
    return row_checks_df.selectExpr(
        "table_name AS feed", "check_name", "severity", "violations", "passed"
    )


def source_contract_conformance(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing and unaccepted values in every source column, before and after cleaning."""
    snapshot = Snapshot.latest(open_feeds(spark, source_dir), RECORD_FEEDS)
    layers = {
        "bronze": {feed: snapshot.rows(feed) for feed in RECORD_FEEDS},
        "silver": read_or_derive_silver(spark, source_dir, settings, RECORD_FEEDS),
    }
    return Warehouse.for_run(spark, settings).publish(
        "validation/conformance", compute_conformance(layers).repartition(1)
    )


def validate_silver_references(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check referential integrity in Silver, including lookup table foreign keys that cleaning doesn't enforce."""
    silver = read_or_derive_silver(spark, source_dir, settings, FEEDS, reread=FEEDS)
    inspections = [
        silver_checks.inspect_silver_keys(silver),
        *silver_checks.inspect_consistency(silver),
    ]
    report = save_report(
        Warehouse.for_run(spark, settings), "silver_structure", inspections
    )
    results_df = reference_results(report.results, silver_checks.FOREIGN_KEYS)
    return results_df.withColumnsRenamed(
        {"table_name": "feed", "parent": "parent_feed"}
    )


def validate_silver_rules(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the Silver tables for business rule violations that remain after cleaning."""
    feeds = silver_checks.BUSINESS_RULE_INPUTS
    silver = read_or_derive_silver(
        spark, source_dir, settings, feeds, reread=["transactions"]
    )
    inspections = silver_checks.inspect_business_rules(silver, settings.run_date)
    report = save_report(
        Warehouse.for_run(spark, settings), "silver_rules", inspections
    )
    return report.results.select("check_name", "checked_rows", "violations", "passed")


def validate_gold_layer(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the mart's structure and return the results of its dimension foreign key checks."""
    gold = read_or_derive_gold(spark, source_dir, settings, MART, reread=MART)
    report = save_report(
        Warehouse.for_run(spark, settings),
        "gold_structure",
        gold_checks.inspect_structure(gold),
    )
    results_df = reference_results(report.results, gold_checks.FOREIGN_KEYS)
    return results_df.withColumnsRenamed(
        {"table_name": "model", "parent": "dimension", "violations": "unresolved_rows"}
    )


def validate_gold_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile customer-facing row counts and amounts against Silver, by currency."""
    models = [*CONSUMER_MODELS, "fact_chargeback"]
    feeds_to_reconcile = [
        "accounts",
        "cards",
        "transactions",
        "disputes",
        "chargebacks",
        "case_transactions",
    ]
    silver, batches = load_silver_inputs(
        spark, source_dir, settings, models, also=feeds_to_reconcile
    )
    gold = read_gold_if_exists(spark, source_dir, models) or derive_gold(
        silver, batches, models, reread=CONSUMER_MODELS
    )
    return gold_checks.save_totals(Warehouse.for_run(spark, settings), silver, gold)


def validate_consumer_isolation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the consumer views and check that each account's rows are visible only to its owner."""
    return isolation.check_account_isolation(
        _publish_views_and_load_models(
            source_dir, settings, Warehouse.for_run(spark, settings)
        )
    )


def validate_card_isolation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the consumer views and check that each card's number is masked and only its owner sees its amounts."""
    warehouse = Warehouse.for_run(spark, settings)
    gold = _publish_views_and_load_models(source_dir, settings, warehouse)
    per_card_df = warehouse.publish(
        "validation/card_isolation/per_card", isolation.check_card_isolation(gold)
    )
    save_report(
        warehouse, "card_isolation", isolation.inspect_isolation(gold, per_card_df)
    )
    return per_card_df


def _publish_views_and_load_models(
    source_dir: str, settings: Settings, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish the consumer views and return their underlying stored models."""
    mart = ensure_mart_published(source_dir, settings, CONSUMER_MODELS, warehouse)
    deploy_views(warehouse, consumer.build_view_definitions(mart))
    isolation.require_safe_views(warehouse.spark)
    return read_gold(mart, CONSUMER_MODELS)
