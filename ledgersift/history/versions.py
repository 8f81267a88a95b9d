"""Current versions and SCD Type 2 history for feeds with an ``effective_at`` column."""

from pyspark.sql import DataFrame

from ledgersift.functions.reading import parse_as
from ledgersift.functions.text import is_not_blank, lower_code
from ledgersift.operators.asof import as_of_join
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.ranking import max_row_per_key
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.warehouse import Warehouse

_EFFECTIVE_AT_EXPR = f"{parse_as('effective_at', 'timestamp')} AS typed_effective_at"


def deduplicate_per_batch(df: DataFrame, feed: str) -> DataFrame:
    """Keep the latest raw row per batch and non-blank key, by effective time and then ingest time.

    Adds ``typed_effective_at`` and ``copies``, the key's row count in the batch before deduplication.
    """
    (key,), columns = FEEDS[feed].key, FEEDS[feed].columns
    versions = df.where(is_not_blank(key)).selectExpr(
        *columns, "_batch_id", "_ingest_ts", _EFFECTIVE_AT_EXPR
    )
    return max_row_per_key(
        versions,
        [key, "_batch_id"],
        ["typed_effective_at", "_ingest_ts"],
        count_as="copies",
    )


def merge_history(history: DataFrame | None, raw_df: DataFrame, feed: str) -> DataFrame:
    """Merge raw batches into an SCD Type 2 history with one row per key and version.

    A new version starts when any source value changes. Each version records the batches it appeared
    in, so the merge is idempotent and independent of batch order. Rows are deduplicated first, so
    the window functions process only one row per key and batch.
    """
    (key,), columns = FEEDS[feed].key, FEEDS[feed].columns
    batch_records = deduplicate_per_batch(raw_df, feed).select(*columns, "_batch_id")
    if history is not None:
        existing_df = history.selectExpr(
            *columns, "explode(seen_in_batches) AS _batch_id", "false AS _is_new"
        )
        combined_df = existing_df.unionByName(
            batch_records.selectExpr("*", "true AS _is_new")
        )
        batch_records = max_row_per_key(combined_df, [key, "_batch_id"], ["_is_new"])
    row_struct = f"struct({', '.join(columns)})"
    window = f"OVER (PARTITION BY {key} ORDER BY _batch_id)"
    versioned_df = batch_records.selectExpr(
        "*", f"NOT ({row_struct} <=> lag({row_struct}) {window}) AS _begins"
    ).selectExpr("*", f"int(count_if(_begins) {window}) AS version_no")
    versions = summarise(
        versioned_df,
        [*columns, "version_no"],
        seen_in_batches="sort_array(collect_list(_batch_id))",
        valid_from_batch="min(_batch_id)",
    )
    valid_to_expr = (
        f"lead(valid_from_batch) OVER (PARTITION BY {key} ORDER BY version_no)"
    )
    return versions.selectExpr(
        "*",
        _EFFECTIVE_AT_EXPR,
        f"{valid_to_expr} AS valid_to_batch",
        f"{valid_to_expr} IS NULL AS is_current",
    )


def update_history(warehouse: Warehouse, raw_df: DataFrame, feed: str) -> DataFrame:
    """Merge raw batches into the table ``history/<feed>`` and return it.

    The result is written to a staging table before overwriting the target, so a complete copy always exists.
    """
    table = f"history/{feed}"
    staging_table = f"control/merges/history/{feed}"
    if not warehouse.is_complete(table):
        if not warehouse.is_complete(staging_table):
            return warehouse.publish(table, merge_history(None, raw_df, feed))
        warehouse.write(table, warehouse.read(staging_table))
    return warehouse.publish(
        table,
        warehouse.publish(
            staging_table, merge_history(warehouse.read(table), raw_df, feed)
        ),
    )


def join_merchant_risk_as_of(
    payments: DataFrame, merchants: DataFrame, raw_merchants: DataFrame
) -> DataFrame:
    """Join each Silver payment to its merchant's risk rating at transaction time and to the current rating."""
    raw_ratings = raw_merchants.selectExpr(
        "merchant_id", _EFFECTIVE_AT_EXPR, "_batch_id", "_ingest_ts", "risk_rating"
    )
    versions = max_row_per_key(
        raw_ratings, ["merchant_id", "typed_effective_at"], ["_batch_id", "_ingest_ts"]
    ).selectExpr(
        "merchant_id",
        f"{lower_code('risk_rating')} AS risk_then",
        "typed_effective_at AS version_effective_at",
    )
    payment_events = payments.select("transaction_id", "merchant_id", "txn_ts")
    joined_df = as_of_join(
        payment_events, versions, "merchant_id", "txn_ts", "version_effective_at"
    )
    return lookup(
        joined_df,
        merchants.selectExpr("merchant_id", "risk_rating AS risk_now"),
        ["merchant_id"],
    ).select(
        "transaction_id", "merchant_id", "risk_then", "version_effective_at", "risk_now"
    )
