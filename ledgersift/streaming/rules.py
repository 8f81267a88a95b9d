"""Validate streaming payments against the accounts and cards from the same source batch."""

from datetime import date

from pyspark.sql import DataFrame

from ledgersift.functions.sql import literal, one_of
from ledgersift.operators.frames import summarise
from ledgersift.quality.checks import ValidationContext
from ledgersift.quality.raw_rules import evaluate_raw_rules
from ledgersift.sources.raw import RawFeeds
from ledgersift.sources.streams import drain
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.sinks import AppendOnlyTable

ROW_RULES = (
    "DQ-TXN-AMT-POS",
    "DQ-TXN-MERCH-REQ",
    "DQ-TXN-TS-FUTURE",
    "DQ-TXN-ACCT-FK",
    "DQ-TXN-CARD-ACTIVE",
)
DUPLICATE_ID_RULE = "DQ-TXN-ID-DUP"

_VALIDATED_COLUMNS = (
    "transaction_id",
    "account_id",
    "card_id",
    "merchant_id",
    "amount",
    "txn_ts",
)
_RECORD_KEY = ["batch_id", "source_record_id"]
_RECORD_KEY_SCHEMA = "batch_id BIGINT, source_record_id STRING"


def quarantine_invalid_payments(
    transactions: DataFrame, parents: RawFeeds, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Append rule violations from a raw payment stream to ``streams/payment_quarantine`` and return that table.

    Applies the same rules as the batch job. Previously seen IDs are persisted so that duplicates
    are detected across any number of micro-batches.
    """
    quarantine = AppendOnlyTable(
        warehouse,
        "streams/payment_quarantine",
        f"{_RECORD_KEY_SCHEMA}, rule_id STRING",
        ["batch_id"],
    )
    seen_ids = AppendOnlyTable(
        warehouse,
        "streams/seen_payments",
        f"{_RECORD_KEY_SCHEMA}, copies BIGINT",
        ["batch_id"],
    )

    def validate_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        ids_df = summarise(
            batch_df,
            ["_batch_id AS batch_id", "_source_record_id AS source_record_id"],
            copies="count(*)",
        )
        ids_df = seen_ids.append(ids_df, micro_batch_id)
        batch_ids = [
            row.batch_id for row in ids_df.select("batch_id").distinct().collect()
        ]

        def read_feed(feed: str) -> DataFrame:
            return (
                batch_df
                if feed == "transactions"
                else parents.rows(feed).where(one_of("_batch_id", batch_ids))
            )

        duplicates_df = ids_df.where("copies > 1")
        if micro_batch_id:
            previous_ids_df = seen_ids.read(before=micro_batch_id).where(
                one_of("batch_id", batch_ids)
            )
            duplicates_df = (
                duplicates_df.unionByName(
                    previous_ids_df.join(ids_df, _RECORD_KEY, "semi")
                )
                .select(*_RECORD_KEY)
                .distinct()
            )
        invalid_df = evaluate_raw_rules(
            ValidationContext(run_date, read_feed, within=("_batch_id",)), ROW_RULES
        )
        violations_df = invalid_df.select(*_RECORD_KEY, "rule_id").union(
            duplicates_df.selectExpr(*_RECORD_KEY, literal(DUPLICATE_ID_RULE))
        )
        if micro_batch_id:
            violations_df = violations_df.join(
                quarantine.read(before=micro_batch_id).where(
                    one_of("batch_id", batch_ids)
                ),
                violations_df.columns,
                "anti",
            )
        quarantine.append(violations_df, micro_batch_id)

    stream_df = transactions.select(
        *_VALIDATED_COLUMNS, "_batch_id", "_source_record_id"
    )
    drain(
        stream_df,
        warehouse.path("control/progress/payment_quarantine"),
        validate_micro_batch,
    )
    return quarantine.read().select(*_RECORD_KEY, "rule_id")
