"""Append-only Bronze tables and the ledger that tracks their ingested files.

A load ingests the new files of one feed. It writes their rows to its own partition of the feed's
table and then commits by recording the files in the ledger, so feeds load independently. Readers
see only committed loads: an interrupted load stays invisible, and a later load retries its files.
Files recorded in the ledger are never reloaded.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.bronze.records import (
    METADATA_SCHEMA,
    METADATA_TYPES,
    FeedLayout,
    parse_records,
    with_header,
)
from ledgersift.concurrency import map_in_parallel
from ledgersift.functions.csv_text import column_names
from ledgersift.functions.lineage import LINEAGE_COLUMNS
from ledgersift.functions.sql import one_of
from ledgersift.operators.frames import empty_table, summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage, staged
from ledgersift.sources import filesystem
from ledgersift.sources.feeds import LOADABLE_FEEDS
from ledgersift.sources.landing import filter_csv_files
from ledgersift.sources.raw import FeedExport, RawFeeds
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LEDGER = "control/loaded_files"
_LEDGER_SCHEMA = "feed STRING, file_name STRING, modified_at TIMESTAMP_NTZ, header ARRAY<STRING>, _load_id INT"


class BronzeTables(RawFeeds):
    """One string-typed table per feed, partitioned by load ID and batch ID."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        success_markers = filesystem.glob(
            self.spark, warehouse.path(f"{_LEDGER}/_load_id=*/_SUCCESS")
        )
        self._loads = {
            int(marker.split("/")[-2].partition("=")[2]) for marker in success_markers
        }
        self._opened: dict[str, DataFrame] = {}

    @property
    def last_load(self) -> int:
        """The highest committed load ID, or 0 if there is none."""
        return max(self._loads, default=0)

    def load(self, files: DataFrame) -> None:
        """Append records from the landed CSV files that have not been ingested yet."""
        # Sort the staged data by feed so each feed's write can skip the other feeds' file contents.
        with staged(
            with_header(filter_csv_files(files)).sortWithinPartitions("feed"),
            bulky=True,
        ) as landed:
            pending = self._unseen(landed)
            ledger = self.ledger()
            file_counts = sorted(
                pending.groupBy("feed").count().collect(),
                key=lambda row: (-row["count"], row.feed),
            )
            load_ids = {
                row.feed: load_id
                for load_id, row in enumerate(file_counts, self._unused_load_number())
            }
            self._opened.clear()
            map_in_parallel(
                files.sparkSession,
                lambda feed: self._append(pending, ledger, feed, load_ids[feed]),
                load_ids,
            )
        if load_ids:
            self._warn_of_malformed_records(load_ids)

    def ledger(self) -> DataFrame:
        """Return one row per ingested file, including its header."""
        return self._committed(_LEDGER, _LEDGER_SCHEMA)

    def layouts(self) -> dict[str, FeedLayout]:
        """Return the current layout of each loaded feed, including added columns."""
        return _build_layouts(_collect_header_names(self.ledger(), self.last_load))

    def table(self, layout: FeedLayout) -> DataFrame:
        """Read a feed's table with its full schema. Added columns are null in rows that predate them."""
        return self._committed(_table_name(layout.feed), layout.schema)

    def metadata(self, feeds: Iterable[str]) -> DataFrame:
        """Return ``feed`` and the metadata columns for all rows of the given feeds."""
        tables = map_in_parallel(self.spark, self._open, feeds)
        metadata_dfs = [
            df.selectExpr(*METADATA_TYPES).withColumn("feed", F.lit(feed))
            for feed, df in tables.items()
        ]
        return union_all(
            metadata_dfs or [empty_table(self.spark, f"{METADATA_SCHEMA}, feed STRING")]
        )

    def rows(self, feed: str) -> DataFrame:
        return self._open(feed).selectExpr(
            *LOADABLE_FEEDS[feed].stored_columns, *LINEAGE_COLUMNS
        )

    def query(self, feed: str) -> str:
        columns = ", ".join([*LOADABLE_FEEDS[feed].stored_columns, *LINEAGE_COLUMNS])
        committed = f"SELECT DISTINCT _load_id FROM {self.warehouse.relation(_LEDGER)}"
        return f"SELECT {columns} FROM {self.warehouse.relation(_table_name(feed))} WHERE _load_id IN ({committed})"

    def stored_types(self, feeds: Collection[str]) -> dict[str, dict[str, str]]:
        column_stats = _collect_header_names(
            self.ledger().where(one_of("feed", feeds)), self.last_load
        )
        return {
            feed: {
                row.name: "string"
                for row in column_stats
                if row.feed == feed and row.name
            }
            for feed in feeds
        }

    def _unused_load_number(self) -> int:
        """Return the next unused load ID. Reusing an interrupted load's ID would expose its uncommitted data."""
        load_paths = filesystem.glob(
            self.spark, self.warehouse.path("bronze/*/_load_id=*")
        )
        return (
            max(
                [self.last_load, *(int(path.rpartition("=")[2]) for path in load_paths)]
            )
            + 1
        )

    def _unseen(self, files: DataFrame) -> DataFrame:
        """Exclude ingested files. Only the keys are joined to the ledger, to avoid shuffling file contents."""
        if not self.last_load:
            return files
        join_keys = ["feed", "file_name"]
        already_loaded = (
            self.ledger()
            .select(*join_keys)
            .join(files.select(*join_keys), join_keys, "semi")
        )
        return lookup(files, stage(already_loaded), join_keys, "anti")

    def _append(
        self, files: DataFrame, ledger: DataFrame, feed: str, load_id: int
    ) -> None:
        files, ledger = (df.where(F.col("feed") == feed) for df in (files, ledger))
        entries = files.select("feed", "file_name", "modified_at", "header")
        column_stats = _collect_header_names(
            ledger.unionByName(entries.withColumn("_load_id", F.lit(load_id))), load_id
        )
        layout = _build_layouts(column_stats)[feed]
        self.warehouse.write(
            f"{_table_name(feed)}/_load_id={load_id}",
            parse_records(files, layout),
            ["_batch_id"],
        )
        self.warehouse.write(f"{_LEDGER}/_load_id={load_id}", entries.distinct())
        self._loads.add(load_id)
        _warn_on_schema_drift(layout, column_stats, load_id)

    def _warn_of_malformed_records(self, load_ids: Mapping[str, int]) -> None:
        is_malformed = "_rescued_data IS NOT NULL OR _corrupt_record IS NOT NULL"
        malformed = self.metadata(load_ids).where(
            f"{one_of('_load_id', load_ids.values())} AND ({is_malformed})"
        )
        counts = summarise(
            malformed,
            ["feed"],
            rescued="count(_rescued_data)",
            corrupt="count(_corrupt_record)",
        )
        for feed, rescued, corrupt in counts.collect():
            log.warning(
                "Load %d of %s has %d rescued and %d corrupt rows",
                load_ids[feed],
                feed,
                rescued,
                corrupt,
            )

    def _open(self, feed: str) -> DataFrame:
        """Read a feed's declared and metadata columns. Memoized so files are listed only once per load."""
        if feed not in self._opened:
            declared = (
                [f"{name} STRING" for name in LOADABLE_FEEDS[feed].stored_columns]
                if feed in LOADABLE_FEEDS
                else []
            )
            self._opened[feed] = self._committed(
                _table_name(feed), ", ".join([*declared, METADATA_SCHEMA])
            )
        return self._opened[feed]

    def _committed(self, table: str, schema: StructType | str) -> DataFrame:
        is_uncommitted = one_of(
            "_load_id", sorted(set(range(1, self.last_load)) - self._loads)
        )
        df = self.warehouse.read_or_empty(table, schema)
        return df.where(f"_load_id <= {self.last_load} AND NOT {is_uncommitted}")


def open_feeds(spark: SparkSession, source_dir: str) -> RawFeeds:
    """Open ``source_dir`` as Bronze tables if it contains a ledger, otherwise as a feed export."""
    warehouse = Warehouse(spark, source_dir)
    return (
        BronzeTables(warehouse)
        if warehouse.exists(_LEDGER)
        else FeedExport(spark, source_dir)
    )


def _table_name(feed: str) -> str:
    """Build the table path, escaping the untrusted feed name to prevent path traversal and hidden directories."""
    dir_name = quote(feed, safe="").replace(".", "%2E")
    return f"bronze/{dir_name}" if dir_name[:1].isalnum() else f"bronze/+{dir_name}"


def _collect_header_names(ledger: DataFrame, load_id: int) -> list[Row]:
    """Collect each feed's header names, ordered by first load and name, with their file counts in ``load_id``.

    Every file is also counted under an empty-string sentinel, so feeds with no header are included.
    """
    header_names = ledger.selectExpr(
        "feed",
        "_load_id",
        f"explode(array_append(coalesce({column_names('header')}, array()), '')) AS name",
    )
    stats = summarise(
        header_names,
        ["feed", "name"],
        first_load="min(_load_id)",
        new_files=f"count_if(_load_id = {load_id})",
    )
    return sorted(stats.collect(), key=lambda row: (row.first_load, row.name))


def _build_layouts(column_stats: list[Row]) -> dict[str, FeedLayout]:
    added_by_feed: dict[str, list[str]] = {row.feed: [] for row in column_stats}
    for row in column_stats:
        if row.name and row.name not in FeedLayout(row.feed).declared:
            added_by_feed[row.feed].append(row.name)
    return {feed: FeedLayout(feed, columns) for feed, columns in added_by_feed.items()}


def _warn_on_schema_drift(
    layout: FeedLayout, column_stats: list[Row], load_id: int
) -> None:
    file_counts = {row.name: row.new_files for row in column_stats}
    if added := [
        row.name
        for row in column_stats
        if row.first_load == load_id and row.name not in ("", *layout.declared)
    ]:
        log.warning("Load %d of %s adds columns: %s", load_id, layout.feed, added)
    if missing := [
        name
        for name in layout.stored_names
        if file_counts.get(name, 0) < file_counts[""]
    ]:
        log.warning(
            "Load %d of %s has files that lack columns: %s",
            load_id,
            layout.feed,
            missing,
        )
