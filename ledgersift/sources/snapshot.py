"""Pin one batch per feed so that every step of a job reads the same data."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from ledgersift.errors import SnapshotError
from ledgersift.functions.sql import any_of, literal
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage_if_costly
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.raw import RawFeeds


@dataclass(frozen=True)
class Snapshot:
    """The pinned batch ID of each feed, or ``None`` for a feed with no batches.

    Batch IDs become literals in downstream query plans, so scans skip the files of other batches.
    ``narrowed`` holds filtered DataFrames for feeds where a job needs only a subset of the rows.
    """

    raw: RawFeeds
    batches: Mapping[str, int | None]
    narrowed: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def latest(cls, raw: RawFeeds, feeds: Iterable[str]) -> "Snapshot":
        """Create a snapshot of each feed's highest batch ID, found in a single pass over all feeds."""
        feeds = list(feeds)
        return cls(raw, _get_latest_batch_ids(raw.deliveries(feeds), feeds))

    @classmethod
    def at(cls, raw: RawFeeds, feeds: Iterable[str], batch_id: int) -> "Snapshot":
        """Create a snapshot with every feed pinned to ``batch_id``."""
        return cls(raw, dict.fromkeys(feeds, batch_id))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the feeds."""
        return self.raw.spark

    def only(self, feeds: Iterable[str]) -> "Snapshot":
        """Return a snapshot restricted to the given feeds."""
        return replace(self, batches={feed: self.batches[feed] for feed in feeds})

    def previous(self) -> "Snapshot":
        """Return a snapshot of each feed's latest batch before the pinned one."""
        is_earlier_batch = any_of(
            f"feed = {literal(feed)} AND batch_id < {literal(batch_id)}"
            for feed, batch_id in self.batches.items()
        )
        deliveries_df = self.raw.deliveries(self.batches).where(is_earlier_batch)
        return Snapshot(self.raw, _get_latest_batch_ids(deliveries_df, self.batches))

    def rows(self, feed: str) -> DataFrame:
        """Return the feed's raw rows for the pinned batch."""
        if feed in self.narrowed:
            return self.narrowed[feed]
        return self.raw.rows(feed).where(f"_batch_id = {literal(self.batches[feed])}")

    def referring_columns(self, parent: str) -> list[tuple[str, str]]:
        """Return ``(feed, column)`` for each foreign key in the snapshot that references ``parent``."""
        references = (
            (feed, *reference)
            for feed in self.batches
            for reference in FEEDS[feed].references.items()
        )
        return [
            (feed, column) for feed, column, target in references if target == parent
        ]

    def narrowed_to_referenced(self, parent: str) -> "Snapshot":
        """Filter ``parent`` to the rows referenced by other feeds in the snapshot, preserving duplicates."""
        (key,) = FEEDS[parent].key
        fk_dfs = (
            self.rows(feed).selectExpr(f"{column} AS {key}")
            for feed, column in self.referring_columns(parent)
        )
        referenced_df = lookup(
            self.rows(parent),
            stage_if_costly(union_all(fk_dfs).distinct()),
            [key],
            "semi",
        )
        return replace(
            self, narrowed={**self.narrowed, parent: stage_if_costly(referenced_df)}
        )

    def require_aligned(self) -> None:
        """Raise :class:`SnapshotError` if the non-empty feeds are pinned to different batches.

        Validating child rows against parents from another batch would quarantine valid rows.
        """
        batch_ids = {
            feed: batch_id
            for feed, batch_id in sorted(self.batches.items())
            if batch_id is not None
        }
        latest_batch_id = max(batch_ids.values(), default=None)
        if lagging_feeds := {
            feed: batch_id
            for feed, batch_id in batch_ids.items()
            if batch_id != latest_batch_id
        }:
            raise SnapshotError(
                f"These feeds haven't reached batch {latest_batch_id}: {lagging_feeds}"
            )

    def common_batch(self) -> int:
        """Return the batch ID shared by all feeds; raise :class:`SnapshotError` if any is empty or lagging."""
        if empty_feeds := sorted(
            feed for feed, batch_id in self.batches.items() if batch_id is None
        ):
            raise SnapshotError(f"These feeds have no rows: {', '.join(empty_feeds)}")
        self.require_aligned()
        return max(self.batches.values())


def _get_latest_batch_ids(
    deliveries_df: DataFrame, feeds: Iterable[str]
) -> dict[str, int | None]:
    latest_batch_ids = dict(
        summarise(deliveries_df, ["feed"], batch_id="max(batch_id)").collect()
    )
    return {feed: latest_batch_ids.get(feed) for feed in feeds}
