"""Storage-independent access to raw feed data."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgersift.concurrency import map_in_parallel
from ledgersift.functions.lineage import record_id, run_id
from ledgersift.functions.sql import literal, alias_expressions, one_of
from ledgersift.operators.frames import summarise, union_all
from ledgersift.sources.feeds import CODE_LISTS, FEEDS
from ledgersift.sources.streams import create_file_stream_reader, to_streaming_path
from ledgersift.sources.warehouse import Warehouse


class RawFeeds(ABC):
    """Interface for reading all batches of each feed as string columns plus lineage columns."""

    spark: SparkSession

    @abstractmethod
    def rows(self, feed: str) -> DataFrame:
        """Return the feed's stored and lineage columns for all batches, with ``_record_hash`` only if stored."""

    @abstractmethod
    def query(self, feed: str) -> str:
        """Return session-independent SQL for :meth:`rows` that also picks up batches loaded later."""

    @abstractmethod
    def stored_types(self, feeds: Collection[str]) -> dict[str, dict[str, str]]:
        """Return each feed's physical schema as a mapping of column name to type."""

    def deliveries(self, feeds: Iterable[str]) -> DataFrame:
        """Return ``feed``, ``batch_id`` and ``source_file`` for every row of the given feeds."""
        return union_all(
            self.rows(feed).selectExpr(
                f"{literal(feed)} AS feed",
                "_batch_id AS batch_id",
                "_source_file AS source_file",
            )
            for feed in feeds
        )

    def batches(self, feeds: Iterable[str]) -> DataFrame:
        """Return the ``row_count`` per ``feed`` and ``batch_id``."""
        return summarise(
            self.deliveries(feeds), ["feed", "batch_id"], row_count="count(*)"
        )


# Maps each Parquet table in an export to the feeds it contains.
_EXPORT_TABLES = {
    "card_transactions": ("transactions",),
    "customers": ("customers",),
    "accounts": ("accounts",),
    "cards": ("cards",),
    "merchants": ("merchants",),
    "auth_attempts": ("auth_attempts",),
    "disputes": ("disputes",),
    "investigation_cases": ("investigation_cases",),
    "case_transactions": ("case_transactions",),
    "side_feeds": (
        "chargebacks",
        "fraud_alerts",
        "transaction_devices",
        "investigation_notes",
        "case_parties",
        "customer_contact_logs",
        "employees",
    ),
    "lookup_feeds": CODE_LISTS,
}
EXPORT_TABLE_BY_FEED = {
    feed: table for table, feeds in _EXPORT_TABLES.items() for feed in feeds
}


def is_multi_feed_table(table: str) -> bool:
    """Return True if the export table contains multiple feeds, distinguished by its ``feed`` column."""
    return len(_EXPORT_TABLES[table]) > 1


def export_text_columns(table: str) -> list[str]:
    """Return the string columns that precede an export table's three ingestion metadata columns."""
    columns = dict.fromkeys(
        name for feed in _EXPORT_TABLES[table] for name in FEEDS[feed].stored_columns
    )
    return ["feed", *columns] if is_multi_feed_table(table) else list(columns)


class FeedExport(RawFeeds):
    """Raw feeds ingested externally and exported as a directory of Parquet tables.

    Each large feed has its own table; the others are unioned into ``side_feeds`` and ``lookup_feeds``.
    Every table ends with the ingestion metadata columns ``batch_id``, ``source_file`` and ``ingest_ts``.
    """

    def __init__(self, spark: SparkSession, export_dir: str):
        self.spark = spark
        self._folder = export_dir.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._opening = {table: Lock() for table in _EXPORT_TABLES}

    def rows(self, feed: str) -> DataFrame:
        return self._feed_of(self._table(EXPORT_TABLE_BY_FEED[feed]), feed)

    def query(self, feed: str) -> str:
        relation = Warehouse(self.spark, self._folder).relation(
            f"{EXPORT_TABLE_BY_FEED[feed]}.parquet"
        )
        return f"SELECT {', '.join(self._columns(feed))} FROM {relation} WHERE {self._is_own_row(feed)}"

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Return the streaming equivalent of :meth:`rows`, using the feed's table as a file source."""
        table = EXPORT_TABLE_BY_FEED[feed]
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self._schema(table)
        )
        return self._feed_of(
            reader.parquet(to_streaming_path(self.spark, self._path(table))), feed
        )

    def stored_types(self, feeds: Collection[str]) -> dict[str, dict[str, str]]:
        tables = {EXPORT_TABLE_BY_FEED[feed] for feed in feeds}
        dfs_by_table = map_in_parallel(
            self.spark, lambda table: self.spark.read.parquet(self._path(table)), tables
        )
        return {
            feed: dict(dfs_by_table[EXPORT_TABLE_BY_FEED[feed]].dtypes)
            for feed in feeds
        }

    def deliveries(self, feeds: Iterable[str]) -> DataFrame:
        requested_feeds = set(feeds)

        def scan_table(table: str) -> DataFrame:
            feed_names = [
                feed for feed in _EXPORT_TABLES[table] if feed in requested_feeds
            ]
            if is_multi_feed_table(table):
                return (
                    self._table(table)
                    .where(one_of("feed", feed_names))
                    .select("feed", "batch_id", "source_file")
                )
            return self._table(table).selectExpr(
                f"{literal(feed_names[0])} AS feed", "batch_id", "source_file"
            )

        tables = [
            table
            for table, table_feeds in _EXPORT_TABLES.items()
            if requested_feeds.intersection(table_feeds)
        ]
        return union_all(map_in_parallel(self.spark, scan_table, tables).values())

    def _path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def _table(self, table: str) -> DataFrame:
        """Return the table's memoized DataFrame, so all steps of a job share the same file listing."""
        with self._opening[table]:
            if table not in self._tables:
                self._tables[table] = self.spark.read.schema(
                    self._schema(table)
                ).parquet(self._path(table))
            return self._tables[table]

    @staticmethod
    def _schema(table: str) -> str:
        string_columns_ddl = ", ".join(
            f"{name} STRING" for name in export_text_columns(table)
        )
        return f"{string_columns_ddl}, batch_id BIGINT, source_file STRING, ingest_ts TIMESTAMP_NTZ"

    def _feed_of(self, table_df: DataFrame, feed: str) -> DataFrame:
        return table_df.where(self._is_own_row(feed)).selectExpr(*self._columns(feed))

    @staticmethod
    def _is_own_row(feed: str) -> str:
        return (
            f"feed = {literal(feed)}"
            if is_multi_feed_table(EXPORT_TABLE_BY_FEED[feed])
            else "true"
        )

    @staticmethod
    def _columns(feed_name: str) -> list[str]:
        feed = FEEDS[feed_name]
        lineage_exprs = {
            "_source_file": "source_file",
            "_source_file_modified_at": "CAST(NULL AS TIMESTAMP_NTZ)",
            "_ingest_ts": "ingest_ts",
            "_run_id": run_id("batch_id"),
            "_batch_id": "batch_id",
            "_source_record_id": record_id(feed.key),
        }
        return [*feed.stored_columns, *alias_expressions(lineage_exprs)]
