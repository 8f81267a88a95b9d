"""Build Silver tables in dependency order."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from ledgersift.bronze.tables import open_feeds
from ledgersift.concurrency import (
    run_in_dependency_order,
    run_in_parallel,
    map_in_parallel,
    resolve_dependencies,
)
from ledgersift.errors import SnapshotError
from ledgersift.functions.lineage import format_run_id
from ledgersift.functions.reading import parse_as
from ledgersift.governance.classification import classification_table
from ledgersift.operators.ranking import max_row_per_key
from ledgersift.operators.staging import is_small, stage_if_costly
from ledgersift.quality import checks
from ledgersift.quality.checks import Check, CleanParent, ValidationContext
from ledgersift.quality.quarantine import Quarantine
from ledgersift.settings import Settings
from ledgersift.silver.cleaning import CLEANING_SPECS
from ledgersift.silver.lineage import field_lineage
from ledgersift.silver.verdicts import Verdicts
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse

# Unpublished tables keep only the lineage columns that are cheap to compute.
_MINIMAL_LINEAGE_COLUMNS = ("_run_id", "_batch_id", "_source_record_id")

_SPARSE_PAYMENT_FEEDS = {"disputes", "fraud_alerts", "case_transactions"}


def table_name(feed: str) -> str:
    """Return the name of a feed's Silver table in the warehouse."""
    return f"silver/{feed}"


def build_dependency_graph(feeds: Iterable[str]) -> dict[str, Collection[str]]:
    """Map the feeds and all their ancestors to their direct parents."""
    return resolve_dependencies(
        feeds, lambda feed: [parent.feed for parent in CLEANING_SPECS[feed].parents]
    )


def snapshot_for(
    spark: SparkSession,
    source_dir: str,
    feeds: Collection[str],
    looked_up: Collection[str] = (),
) -> Snapshot:
    """Return the latest raw snapshot of ``feeds`` and their upstream dependencies.

    ``looked_up`` lists additional feeds that the job only accesses by foreign key. Payments are by far
    the largest feed, and few are referenced by disputes, alerts or cases. If a job accesses payments
    only through those feeds, unreferenced payments are filtered out before any processing.
    """
    snapshot = Snapshot.latest(
        open_feeds(spark, source_dir), build_dependency_graph([*feeds, *looked_up])
    )
    child_feeds = {feed for feed, _ in snapshot.referring_columns("transactions")}
    if (
        "transactions" not in feeds
        and child_feeds
        and child_feeds <= _SPARSE_PAYMENT_FEEDS
    ):
        return snapshot.narrowed_to_referenced("transactions")
    return snapshot


def build_validation_context(
    snapshot: Snapshot, settings: Settings, clean_tables: Mapping[str, DataFrame]
) -> ValidationContext:
    """Build the context for cleaning checks from the snapshot and the clean tables derived from it."""

    def get_raw_rows(feed_name: str) -> DataFrame:
        feed = FEEDS[feed_name]
        df = snapshot.rows(feed_name)
        if not settings.keep_latest_copy:
            return df
        effective_at_expr = (
            parse_as("effective_at", "timestamp")
            if "effective_at" in feed.columns
            else "0"
        )
        timestamped_df = df.selectExpr("*", f"{effective_at_expr} AS _took_effect")
        return max_row_per_key(
            timestamped_df, feed.key, ["_took_effect", "_ingest_ts"]
        ).drop("_took_effect")

    return ValidationContext(settings.run_date, get_raw_rows, clean_tables)


def derive_silver(
    snapshot: Snapshot,
    settings: Settings,
    feeds: Iterable[str],
    reread: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Build the clean tables for ``feeds`` without publishing them.

    A table is staged if it is large, is referenced multiple times, or will be ``reread`` by the caller.
    """
    return _build_tables(
        snapshot, settings, Counter([*feeds, *reread]), published=(), warehouse=None
    )


def publish_silver(
    snapshot: Snapshot, settings: Settings, feeds: Collection[str], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the clean tables for ``feeds`` and their quarantine rows for this run.

    Ancestors not in ``feeds`` are built but not published. Returns the tables read back after writing.
    """
    if incomplete_feeds := sorted(snapshot.narrowed.keys() & set(feeds)):
        raise SnapshotError(
            f"The snapshot holds only a part of: {', '.join(incomplete_feeds)}"
        )
    return _build_tables(snapshot, settings, Counter(), feeds, warehouse)


def publish_layer(
    snapshot: Snapshot, settings: Settings, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish every Silver table, along with the field lineage and masking policy tables.

    Raises:
        SnapshotError: If the feeds are not all from the same batch. Raised before anything is written.
    """
    spark = snapshot.spark
    snapshot.only(FEEDS).common_batch()
    tasks = [
        lambda: publish_silver(snapshot, settings, FEEDS, warehouse),
        lambda: warehouse.write("governance/field_lineage", field_lineage(spark)),
        lambda: warehouse.write(
            "governance/masking_policies", classification_table(spark)
        ),
    ]
    return run_in_parallel(spark, tasks)[0]


def read_silver(
    warehouse: Warehouse, feeds: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read previously published Silver tables."""
    return map_in_parallel(
        warehouse.spark,
        lambda feed: warehouse.read(table_name(feed)),
        dict.fromkeys(feeds),
    )


def read_silver_if_exists(
    spark: SparkSession, source_dir: str, feeds: Collection[str]
) -> dict[str, DataFrame] | None:
    """Read the requested Silver tables, or return ``None`` if the source is an export or has none of them."""
    source = Warehouse(spark, source_dir)
    return read_silver(source, feeds) if source.holds(map(table_name, feeds)) else None


def read_or_derive_silver(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    feeds: Collection[str],
    reread: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Read Silver tables from the source if they exist, otherwise build them with :func:`derive_silver`."""
    stored_tables = read_silver_if_exists(spark, source_dir, feeds)
    return stored_tables or derive_silver(
        snapshot_for(spark, source_dir, feeds), settings, feeds, reread
    )


def evaluate_silver_checks(
    snapshot: Snapshot, settings: Settings, selected_checks: Sequence[Check]
) -> DataFrame:
    """Return the failures of the given cleaning checks, building only the parent tables they need."""
    checks_by_feed = checks.group_checks_by_feed(selected_checks)
    parent_lookups = {
        (check.feed, lookup)
        for check in selected_checks
        for lookup in check.needs
        if isinstance(lookup, CleanParent)
    }
    clean_tables = derive_silver(
        snapshot, settings, [parent.feed for _, parent in parent_lookups]
    )
    context = build_validation_context(snapshot, settings, clean_tables)

    def get_failures(feed: str) -> DataFrame:
        return Verdicts.of(
            CLEANING_SPECS[feed], context, checks_by_feed[feed]
        ).failures()

    return checks.deduplicate_failures(
        map_in_parallel(snapshot.spark, get_failures, checks_by_feed).values()
    )


def _build_tables(
    snapshot: Snapshot,
    settings: Settings,
    read_counts: Counter[str],
    published: Collection[str],
    warehouse: Warehouse | None,
) -> dict[str, DataFrame]:
    graph = build_dependency_graph([*read_counts, *published])
    parent_lookups = [
        parent for feed in graph for parent in CLEANING_SPECS[feed].parents
    ]
    quarantine = Quarantine(warehouse) if published else None

    def build_table(feed: str, parents: Mapping[str, DataFrame]) -> DataFrame:
        check_results = Verdicts.of(
            CLEANING_SPECS[feed], build_validation_context(snapshot, settings, parents)
        )
        if feed in published:
            return _publish_table(
                check_results, snapshot.batches[feed], warehouse, quarantine
            )
        feed_lookups = [parent for parent in parent_lookups if parent.feed == feed]
        if feed in read_counts:
            clean_df = check_results.clean().select(
                *CLEANING_SPECS[feed].projection, *_MINIMAL_LINEAGE_COLUMNS
            )
            return stage_if_costly(
                clean_df, readers=read_counts[feed] + len(feed_lookups)
            )
        keys_df = check_results.clean().select(
            *FEEDS[feed].key,
            *sorted({name for lookup in feed_lookups for name in lookup.columns}),
        )
        # Child tables reuse one exchange of these keys, so repeated reads are only costly for a large query plan.
        return stage_if_costly(
            keys_df,
            readers=len(feed_lookups) if len(build_dependency_graph([feed])) > 2 else 1,
        )

    tables = run_in_dependency_order(snapshot.spark, graph, build_table)
    return {feed: tables[feed] for feed in (*read_counts, *published)}


def _publish_table(
    check_results: Verdicts,
    batch_id: int | None,
    warehouse: Warehouse,
    quarantine: Quarantine,
) -> DataFrame:
    feed = check_results.cleaning.feed
    if batch_id is None or not check_results.applied:
        return warehouse.publish(table_name(feed), check_results.clean())
    # Stage a large feed so it is validated once for both outputs. A small one is faster to validate twice in parallel.
    with (
        nullcontext((check_results.clean(), check_results.failures()))
        if is_small(check_results.rows)
        else check_results.staged()
    ) as outputs:
        clean_df, failures_df = outputs
        writes = [
            lambda: warehouse.publish(table_name(feed), clean_df),
            lambda: quarantine.replace_feed(
                format_run_id(batch_id),
                feed,
                checks.deduplicate_failures([failures_df]),
            ),
        ]
        return run_in_parallel(warehouse.spark, writes)[0]
