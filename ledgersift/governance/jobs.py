"""Governance jobs on the raw feeds in an export or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze.tables import open_feeds
from ledgersift.concurrency import map_in_parallel
from ledgersift.gold.build import (
    read_or_derive_gold,
    publish_gold,
    get_silver_inputs,
    read_gold_if_exists,
)
from ledgersift.gold.models import DOCUMENT_MODEL, PROVENANCE_COLUMNS
from ledgersift.governance import leaks, masking, provenance, tokens
from ledgersift.governance.classification import (
    DEFAULT_ROLE,
    PRIVILEGED_ROLE,
    classified_columns,
)
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import (
    publish_silver,
    read_or_derive_silver,
    snapshot_for,
    read_silver_if_exists,
)
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.views import deploy_views
from ledgersift.sources.warehouse import Warehouse
from ledgersift.validation.inspection import save_report


def masked_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all raw customer rows, masked for the configured role."""
    masked_df = masking.apply_masks(
        open_feeds(spark, source_dir).rows("customers"), "customers", settings.role
    )
    pii_columns = [entry.column for entry in classified_columns("customers")]
    return masked_df.selectExpr("customer_id", "_batch_id AS batch_id", *pii_columns)


def masked_payment_identifiers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all raw card numbers and IP addresses, masked for the configured role."""
    raw = open_feeds(spark, source_dir)

    def select_masked(feed: str, id_column: str, value_column: str) -> DataFrame:
        return masking.apply_masks(raw.rows(feed), feed, settings.role).selectExpr(
            f"'{feed}' AS feed",
            "_batch_id AS batch_id",
            f"{id_column} AS reference_id",
            f"{value_column} AS masked_value",
        )

    return select_masked("cards", "card_id", "pan").unionByName(
        select_masked("transaction_devices", "transaction_id", "ip")
    )


def masked_views_publish(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a masked view per role and classified feed, and return data exposure metrics."""
    raw = open_feeds(spark, source_dir)
    roles = list(dict.fromkeys([PRIVILEGED_ROLE, DEFAULT_ROLE, settings.role]))
    deploy_views(
        Warehouse.for_run(spark, settings), masking.build_view_definitions(raw, roles)
    )
    return masking.measure_exposure(
        {feed: raw.rows(feed) for feed in masking.CLASSIFIED_FEEDS}, roles
    )


def tokenized_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish tokenized customers, employees, cards and devices, and return the customers.

    Raises:
        ValidationError: If a written value doesn't match its expected token, hash or mask format.
    """
    feeds = list(tokens.TOKENIZATION_RULES)
    silver = read_or_derive_silver(spark, source_dir, settings, feeds)
    warehouse = Warehouse.for_run(spark, settings)

    def publish(feed: str) -> DataFrame:
        return warehouse.publish(
            f"tokenized/{feed}", tokens.tokenize(silver[feed], feed, settings.salt)
        )

    tokenized_tables = map_in_parallel(spark, publish, feeds)
    save_report(
        warehouse, "tokenized", tokens.validate_token_formats(tokenized_tables)
    ).require()
    return tokenized_tables["customers"]


def context_leak_scan(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scan all text in the case documents for PII and internal IDs before the documents are shared.

    Raises:
        PolicyError: If a document has an identifying field or belongs to a case under legal hold.
    """
    pages = read_or_derive_gold(
        spark, source_dir, settings, [DOCUMENT_MODEL], reread=[DOCUMENT_MODEL]
    )[DOCUMENT_MODEL]
    leaks.check_no_identifying_fields(DOCUMENT_MODEL, pages.schema)
    cases = Snapshot.latest(
        open_feeds(spark, source_dir), ["investigation_cases"]
    ).rows("investigation_cases")
    leaks.check_no_legal_holds(pages, cases)
    return leaks.scan_for_leaks(
        pages.drop(*PROVENANCE_COLUMNS), "case_id", is_first_page="page_no = 1"
    )


def context_lineage_trace(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    case_id: str | None = None,
) -> DataFrame:
    """Trace case documents and their items to the source record, file and batch, optionally for one case."""
    warehouse = Warehouse.for_run(spark, settings)
    models = provenance.TRACED_MODELS
    silver = read_silver_if_exists(spark, source_dir, provenance.TRACED_FEEDS)
    gold = read_gold_if_exists(spark, source_dir, models)
    if not (silver and gold):
        feeds = set(get_silver_inputs(models))
        snapshot = snapshot_for(spark, source_dir, feeds)
        silver = publish_silver(snapshot, settings, feeds, warehouse)
        gold = publish_gold(silver, snapshot.batches, models, warehouse)
    lineage_df = warehouse.publish(
        "governance/context_lineage",
        provenance.trace_document_lineage(gold, silver, case_id),
    )
    save_report(warehouse, "context_lineage", [provenance.validate_lineage(lineage_df)])
    return lineage_df.where("batch_id IS NOT NULL").drop("fact", "item_key")
