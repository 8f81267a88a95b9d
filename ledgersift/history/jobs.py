"""History jobs on the raw feeds in an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze.tables import open_feeds
from ledgersift.history import changes, repair, versions
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import read_or_derive_silver
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse


def customer_current_version(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest row per customer, for consumers who want repeated IDs deduplicated rather than rejected."""
    customers = Snapshot.latest(open_feeds(spark, source_dir), ["customers"]).rows(
        "customers"
    )
    pii_columns = [
        "first_name",
        "last_name",
        "dob",
        "email",
        "phone",
        "address",
        "tax_id",
    ]
    return versions.deduplicate_per_batch(customers, "customers").selectExpr(
        "customer_id",
        *pii_columns,
        "typed_effective_at AS effective_at",
        "copies - 1 AS superseded_rows"
    )


def customer_version_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge all customer snapshots into an SCD Type 2 table with one row per customer version."""
    customers = open_feeds(spark, source_dir).rows("customers")
    return versions.update_history(
        Warehouse.for_run(spark, settings), customers, "customers"
    ).selectExpr(
        "customer_id",
        "version_no",
        "address",
        "email",
        "phone",
        "typed_effective_at AS effective_at",
        "valid_from_batch",
        "valid_to_batch",
        "is_current",
    )


def dimension_change_log(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-batch changes to customer addresses, card statuses and merchant risk ratings."""
    return changes.detect_attribute_changes(open_feeds(spark, source_dir))


def status_transition_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find records with an invalid status transition between consecutive batches."""
    return changes.find_invalid_transitions(open_feeds(spark, source_dir))


def transaction_snapshot_diff(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert full payment snapshots into a change feed that flags late-arriving records."""
    return changes.detect_payment_changes(open_feeds(spark, source_dir))


def card_owner_repair(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the latest payments with account IDs corrected from their cards, and return the repair outcomes."""
    snapshot = Snapshot.latest(open_feeds(spark, source_dir), ["transactions", "cards"])
    warehouse = Warehouse.for_run(spark, settings)
    repaired_df = repair.save_repair(
        warehouse, snapshot.rows("transactions"), snapshot.rows("cards")
    )
    return repaired_df.select(
        "transaction_id", "card_id", "old_account_id", "account_id", "outcome"
    )


def merchant_risk_as_of(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the point-in-time and current merchant risk ratings for each Silver payment."""
    feeds = ["transactions", "merchants"]
    silver = read_or_derive_silver(
        spark, source_dir, settings, feeds, reread=["transactions"]
    )
    raw_merchants = open_feeds(spark, source_dir).rows("merchants")
    return versions.join_merchant_risk_as_of(
        silver["transactions"], silver["merchants"], raw_merchants
    )
