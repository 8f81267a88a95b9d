"""Analytical jobs on the raw feeds in an export or a warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze.tables import open_feeds
from ledgersift.insights import linkage, profiles, triage
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import (
    derive_silver,
    read_or_derive_silver,
    snapshot_for,
    read_silver_if_exists,
)
from ledgersift.sources.feeds import RECORD_FEEDS
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse

# Length of the scoring window, up to and including the run date. Earlier alerts are used for training.
TRIAGE_WINDOW_DAYS = 30


def null_rate_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each raw column's null rate across batches to detect fields that stop being populated."""
    return profiles.compute_null_rates(open_feeds(spark, source_dir).rows, RECORD_FEEDS)


def approx_column_profile(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each raw column in the latest snapshot: blank count, max length and approximate distinct count."""
    return profiles.profile_columns(
        Snapshot.latest(open_feeds(spark, source_dir), RECORD_FEEDS).rows, RECORD_FEEDS
    )


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate payment amount quantiles per batch and currency to detect changes in scale."""
    return profiles.estimate_amount_quantiles(
        open_feeds(spark, source_dir).rows("transactions")
    )


def customer_fuzzy_duplicates(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find likely duplicate customers with different IDs, by birth date and name edit distance."""
    return linkage.find_fuzzy_duplicates(_read_latest_customers(spark, source_dir))


def customer_identity_clusters(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by shared contact details or tax IDs."""
    return linkage.cluster_customer_identities(
        _read_latest_customers(spark, source_dir)
    )


def linked_case_groups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group cases that share payments so they can be investigated together."""
    feeds = ["investigation_cases", "case_transactions"]
    silver = read_or_derive_silver(
        spark, source_dir, settings, feeds, reread=["case_transactions"]
    )
    return linkage.group_linked_cases(
        silver["investigation_cases"], silver["case_transactions"]
    )


def alert_outcome_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the true-positive probability of each alert from the last 30 days, training on older outcomes."""
    feeds = ["fraud_alerts", "transactions", "merchants"]
    if not (silver := read_silver_if_exists(spark, source_dir, feeds)):
        silver = derive_silver(
            snapshot_for(spark, source_dir, ["fraud_alerts"], looked_up=feeds),
            settings,
            feeds,
        )
    features = triage.build_alert_features(*(silver[feed] for feed in feeds))
    cutoff = settings.run_date - timedelta(days=TRIAGE_WINDOW_DAYS - 1)
    return triage.triage_alerts(features, cutoff, Warehouse.for_run(spark, settings))


def _read_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Snapshot.latest(open_feeds(spark, source_dir), ["customers"]).rows(
        "customers"
    )
