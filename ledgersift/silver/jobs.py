"""Silver jobs that read raw feeds from an export or a warehouse.

A single-table job overwrites that table and its quarantine rows for the run. It derives the cleaned
parent tables it needs from the same snapshot, so it doesn't depend on the output of other jobs.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgersift.concurrency import map_in_parallel
from ledgersift.functions.lineage import LINEAGE_COLUMNS, format_run_id
from ledgersift.functions.sql import literal
from ledgersift.operators.frames import summarise, union_all
from ledgersift.quality.checks import Check
from ledgersift.quality.quarantine import Quarantine
from ledgersift.quality.registry import rule_ids
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver import build, lineage
from ledgersift.silver.cleaning import CLEANING_SPECS
from ledgersift.silver.verdicts import Verdicts
from ledgersift.sources.feeds import CODE_LISTS, FEEDS
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse

_MASTER_FEEDS = ("customers", "accounts", "cards", "merchants")
_CASEWORK_FEEDS = (
    "customer_contact_logs",
    "case_parties",
    "case_transactions",
    "employees",
)


def silver_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish customers with a valid email address, deduplicated to one ID per person, with their age band."""
    pii_columns = [
        "first_name",
        "last_name",
        "dob",
        "age_band",
        "email",
        "phone",
        "address",
        "tax_id",
    ]
    return _table(spark, source_dir, settings, "customers").select(
        "customer_id", *pii_columns, "created_at"
    )


def silver_employees(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish employees with no duplicate names or email addresses."""
    return _table(spark, source_dir, settings, "employees")


def silver_accounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish accounts that belong to a valid customer and were opened on or before the run date."""
    return _table(spark, source_dir, settings, "accounts")


def silver_cards(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish cards for valid accounts, excluding expired cards that are still marked active."""
    return _table(spark, source_dir, settings, "cards")


def silver_cards_keep_latest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish cards under ``keep_latest/``, deduplicating by keeping the latest row per key."""
    output_dir = Warehouse.for_run(spark, settings).path("keep_latest")
    return _table(
        spark,
        source_dir,
        replace(settings, keep_latest_copy=True, output_dir=output_dir),
        "cards",
    )


def silver_merchants(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the most recently loaded version of each merchant whose versions all pass validation."""
    return _table(spark, source_dir, settings, "merchants")


def silver_transactions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish transactions with a valid account, card and merchant, casting types and normalising codes."""
    return _table(spark, source_dir, settings, "transactions")


def silver_auth_attempts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the authorization attempts leading up to valid transactions."""
    return _table(spark, source_dir, settings, "auth_attempts")


def silver_transaction_devices(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish devices linked to valid transactions, with normalised codes."""
    return _table(spark, source_dir, settings, "transaction_devices")


def silver_disputes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish disputes that have a valid transaction, a known status and a reason code."""
    return _table(spark, source_dir, settings, "disputes")


def silver_chargebacks(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish chargebacks whose upstream records, from dispute to customer, are all valid."""
    return _table(spark, source_dir, settings, "chargebacks")


def silver_fraud_alerts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish fraud alerts for valid transactions, with scores between 0 and 1."""
    return _table(spark, source_dir, settings, "fraud_alerts")


def silver_investigation_cases(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish cases that have a known status, aren't stale and are explicitly not on legal hold."""
    return _table(spark, source_dir, settings, "investigation_cases")


def silver_investigation_notes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish notes that have a known author, belong to a valid case and contain no PII."""
    return _table(spark, source_dir, settings, "investigation_notes")


def silver_case_transactions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish links between valid cases and valid transactions."""
    return _table(spark, source_dir, settings, "case_transactions")


def silver_case_parties(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the parties to valid cases; any referenced customer or merchant must also be valid."""
    return _table(spark, source_dir, settings, "case_parties")


def silver_customer_contact_logs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish permitted customer contacts whose notes contain no PII."""
    return _table(spark, source_dir, settings, "customer_contact_logs")


def silver_lookups(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the code lists and the date dimension as separate tables, and return their union."""
    tables = _tables(spark, source_dir, settings, CODE_LISTS)
    labelled_dfs = (
        df.selectExpr(f"{literal(feed)} AS feed", "*") for feed, df in tables.items()
    )
    date_cols = ["date_id", "year", "month", "quarter", "is_weekend"]
    return union_all(labelled_dfs, fill_missing=True).select(
        "feed", "code", "name", "detail", "decimals", *date_cols
    )


def silver_build_all(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all 25 Silver tables from one batch, and reconcile input and output row counts."""
    snapshot = build.snapshot_for(spark, source_dir, FEEDS)
    return _reconcile_row_counts(
        snapshot,
        build.publish_layer(snapshot, settings, Warehouse.for_run(spark, settings)),
    )


def silver_quarantine_table(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the validation failures of all feeds to quarantine, with the rule, reason and raw row."""
    checked_feeds = [feed for feed, spec in CLEANING_SPECS.items() if spec.all_checks]
    snapshot = build.snapshot_for(spark, source_dir, checked_feeds)
    quarantine = Quarantine(Warehouse.for_run(spark, settings))
    checks = [
        check for feed in checked_feeds for check in CLEANING_SPECS[feed].all_checks
    ]
    run_id = format_run_id(snapshot.common_batch())
    quarantine.replace_run(
        run_id, build.evaluate_silver_checks(snapshot, settings, checks)
    )
    return quarantine.read_run(run_id)


def silver_removal_reasons(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each feed's rows by outcome: kept, or the first removal reason (a failed rule or another cause)."""
    snapshot = build.snapshot_for(spark, source_dir, FEEDS)
    parent_feeds = [
        parent.feed for spec in CLEANING_SPECS.values() for parent in spec.parents
    ]
    context = build.build_validation_context(
        snapshot, settings, build.derive_silver(snapshot, settings, parent_feeds)
    )

    def get_outcomes(feed: str) -> DataFrame:
        outcomes_df = Verdicts.of(CLEANING_SPECS[feed], context).outcomes()
        if settings.keep_latest_copy:
            dupes_df = summarise(
                snapshot.rows(feed), FEEDS[feed].key, row_count="count(*) - 1"
            ).where("row_count > 0")
            outcomes_df = outcomes_df.unionByName(
                dupes_df.selectExpr("'superseded_version' AS outcome", "row_count")
            )
        return outcomes_df.selectExpr(f"{literal(feed)} AS feed", "*")

    all_outcomes_df = union_all(map_in_parallel(spark, get_outcomes, FEEDS).values())
    return summarise(all_outcomes_df, ["feed", "outcome"], row_count="sum(row_count)")


def quarantine_master_first_match(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-priority failed rule for each invalid customer, account, card and merchant."""
    return _first_failed_rules(spark, source_dir, settings, _MASTER_FEEDS)


def quarantine_casework_first_match(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-priority failed rule for each invalid contact log, case party, case link and employee."""
    return _first_failed_rules(spark, source_dir, settings, _CASEWORK_FEEDS)


def quarantine_transactions_all_match(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every cleaning rule each transaction fails, including failures caused by a rejected parent."""
    spec = CLEANING_SPECS["transactions"]
    failures_df = _run_checks(
        spark, source_dir, settings, [*spec.checks, *spec.type_checks]
    )
    return failures_df.select("source_record_id", "rule_id", "raw_record")


def quarantine_cascade_rules(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return referential integrity failures, where the parent record is missing or was rejected."""
    cascade_rule_ids = rule_ids("silver", "relationship")
    checks = [
        check
        for spec in CLEANING_SPECS.values()
        for check in spec.checks
        if check.rule_id in cascade_rule_ids
    ]
    failures_df = _run_checks(spark, source_dir, settings, checks)
    return failures_df.select(
        "source_table", "source_record_id", "rule_id", "failing_rows"
    )


def cascade_root_causes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each rejected record to its upstream root cause, to show which fix recovers the most records."""
    snapshot = build.snapshot_for(spark, source_dir, lineage.PAYMENT_CHAIN)
    return lineage.root_causes(
        snapshot, build.derive_silver(snapshot, settings, lineage.PAYMENT_CHAIN)
    )


def _tables(
    spark: SparkSession, source_dir: str, settings: Settings, feeds: Collection[str]
) -> dict[str, DataFrame]:
    snapshot = build.snapshot_for(spark, source_dir, feeds)
    tables = build.publish_silver(
        snapshot, settings, feeds, Warehouse.for_run(spark, settings)
    )
    return {feed: df.drop(*LINEAGE_COLUMNS) for feed, df in tables.items()}


def _table(
    spark: SparkSession, source_dir: str, settings: Settings, feed: str
) -> DataFrame:
    return _tables(spark, source_dir, settings, [feed])[feed]


def _run_checks(
    spark: SparkSession, source_dir: str, settings: Settings, checks: list[Check]
) -> DataFrame:
    snapshot = build.snapshot_for(spark, source_dir, {check.feed for check in checks})
    return build.evaluate_silver_checks(snapshot, settings, checks)


def _first_failed_rules(
    spark: SparkSession, source_dir: str, settings: Settings, feeds: Collection[str]
) -> DataFrame:
    checks = [check for feed in feeds for check in CLEANING_SPECS[feed].checks]
    rules_by_priority = (
        f"array({', '.join(literal(check.rule_id) for check in checks)})"
    )
    return summarise(
        _run_checks(spark, source_dir, settings, checks),
        ["source_table", "source_record_id"],
        rule_id=f"element_at({rules_by_priority}, int(min(array_position({rules_by_priority}, rule_id))))",
    )


def _reconcile_row_counts(
    snapshot: Snapshot, silver: Mapping[str, DataFrame]
) -> DataFrame:
    batch_id = snapshot.common_batch()
    input_df = (
        snapshot.raw.deliveries(silver)
        .where(f"batch_id = {batch_id}")
        .selectExpr("feed", "false AS is_clean")
    )
    clean_dfs = [
        df.selectExpr(f"{literal(feed)} AS feed", "true AS is_clean")
        for feed, df in silver.items()
    ]
    return summarise(
        union_all([input_df, *clean_dfs]),
        ["feed"],
        batch_id=f"{batch_id}L",
        input_rows="count_if(NOT is_clean)",
        clean_rows="count_if(is_clean)",
        removed_rows="count_if(NOT is_clean) - count_if(is_clean)",
    )
