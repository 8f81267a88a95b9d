"""Maintain the latest version of each card with streaming upserts."""

from pyspark.sql import DataFrame

from ledgersift.functions.reading import parse_as
from ledgersift.functions.text import is_not_blank
from ledgersift.operators.ranking import max_row_per_key
from ledgersift.sources.streams import drain
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.sinks import UpsertTable

_ATTRIBUTES = ("account_id", "card_type", "expiry", "status")
_SCHEMA = (
    "card_id STRING, account_id STRING, card_type STRING, expiry STRING, status STRING, "
    "effective_at TIMESTAMP, batch_id BIGINT, _ingest_ts TIMESTAMP_NTZ"
)


def upsert_cards(cards: DataFrame, warehouse: Warehouse, num_buckets: int) -> DataFrame:
    """Upsert a stream of raw cards into ``streams/latest_cards`` and return that table.

    Versions are ordered by effective time rather than arrival time, so a late-arriving old version
    never overwrites a newer one.
    """
    table = UpsertTable(
        warehouse, "streams/latest_cards", _SCHEMA, ["card_id"], _latest, num_buckets
    )
    versions_df = cards.where(is_not_blank("card_id")).selectExpr(
        "card_id",
        *_ATTRIBUTES,
        f"{parse_as('effective_at', 'timestamp')} AS effective_at",
        "_batch_id AS batch_id",
        "_ingest_ts",
    )
    drain(versions_df, warehouse.path("control/progress/latest_cards"), table.merge)
    return table.read().drop("_ingest_ts")


def _latest(versions_df: DataFrame) -> DataFrame:
    return max_row_per_key(
        versions_df,
        ["card_id"],
        ["effective_at", "batch_id", "_ingest_ts", *_ATTRIBUTES],
    )
