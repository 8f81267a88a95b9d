"""Streaming jobs that incrementally process the tables of an export.

When rerun with the same output directory, they process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.settings import DEFAULTS, Settings
from ledgersift.sources.raw import FeedExport
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.cards import upsert_cards
from ledgersift.streaming.rules import quarantine_invalid_payments
from ledgersift.streaming.totals import maintain_daily_totals


def stream_transaction_rules(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid payments as they arrive, without waiting for their snapshot to be complete."""
    raw_feeds = FeedExport(spark, source_dir)
    stream_df = raw_feeds.stream("transactions", settings.files_per_batch)
    return quarantine_invalid_payments(
        stream_df, raw_feeds, Warehouse.for_run(spark, settings), settings.run_date
    )


def stream_card_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table with the latest version of every card ever ingested."""
    stream_df = FeedExport(spark, source_dir).stream("cards", settings.files_per_batch)
    return upsert_cards(
        stream_df, Warehouse.for_run(spark, settings), settings.stream_buckets
    )


def stream_daily_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain payment totals by day and currency, counting only the latest version of each payment."""
    stream_df = FeedExport(spark, source_dir).stream(
        "transactions", settings.files_per_batch
    )
    warehouse = Warehouse.for_run(spark, settings)
    return maintain_daily_totals(
        stream_df, warehouse, settings.run_date, settings.stream_buckets
    )
