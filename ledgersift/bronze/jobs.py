"""Bronze ingestion and audit jobs for the landed files of an export."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze import audit
from ledgersift.bronze.records import FeedLayout
from ledgersift.bronze.tables import BronzeTables, open_feeds
from ledgersift.functions.lineage import run_id
from ledgersift.operators.frames import summarise
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.sources import landing
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.ingest import ingest


def bronze_ingest_all_feeds(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new CSV files into each feed's Bronze table and return row counts per file."""
    return audit.count_rows_per_file(_ingest_all(spark, source_dir, settings))


def bronze_schema_evolution(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new CSV files and report per-batch completeness for each declared or added column."""
    return audit.compute_column_completeness(_ingest_all(spark, source_dir, settings))


def bronze_ingest_transactions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new transaction files and return all records, including malformed ones, with lineage columns."""
    layout = FeedLayout("transactions")
    files = landing.stream_exported_files(
        spark, source_dir, settings.files_per_batch
    ).where(f"feed = '{layout.feed}'")
    tables = ingest(
        files, Warehouse.for_run(spark, settings), stream_name=f"landing_{layout.feed}"
    )
    return tables.table(layout).selectExpr(
        *layout.declared,
        "CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' "
        "WHEN _rescued_data IS NOT NULL THEN 'rescued' ELSE 'ok' END AS record_state",
        "_corrupt_record AS corrupt_record",
        "_rescued_data AS rescued_data",
        "_source_file AS source_file",
        "_batch_id AS batch_id",
        "_source_record_id AS source_record_id",
        "_record_hash AS record_hash",
    )


def bronze_pending_files(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the landed files pending ingestion, with their load order."""
    return audit.get_pending_files(
        landing.read_exported_files(spark, source_dir), open_feeds(spark, source_dir)
    )


def bronze_header_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report added, missing or reordered columns for each landed file."""
    return audit.detect_header_drift(landing.read_exported_files(spark, source_dir))


def batch_layout_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag feeds with missing or unexpected batches relative to the other feeds."""
    return audit.compare_feed_batches(landing.read_exported_files(spark, source_dir))


def landing_batch_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which batches have landed for every feed and are therefore eligible for a refresh."""
    return audit.compute_batch_coverage(landing.read_exported_files(spark, source_dir))


def bronze_batch_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count files and rows per feed and loaded batch, with the row count change from the previous batch."""
    deliveries = open_feeds(spark, source_dir).deliveries(FEEDS)
    rows_per_file = summarise(
        deliveries, ["feed", "batch_id", "source_file"], rows="count(*)"
    )
    return summarise(
        rows_per_file,
        ["feed", "batch_id"],
        file_count="count(*)",
        row_count="sum(rows)",
    ).selectExpr(
        "feed",
        "batch_id",
        f"{run_id('batch_id')} AS run_id",
        "file_count",
        "row_count",
        "row_count - lag(row_count) OVER (PARTITION BY feed ORDER BY batch_id) AS row_change",
    )


def _ingest_all(
    spark: SparkSession, source_dir: str, settings: Settings
) -> BronzeTables:
    files = landing.stream_exported_files(spark, source_dir, settings.files_per_batch)
    return ingest(files, Warehouse.for_run(spark, settings))
