"""Incrementally maintain daily payment totals as snapshots resend, update and add payments."""

from datetime import date

from pyspark.sql import DataFrame

from ledgersift.functions.dates import to_date
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import literal
from ledgersift.functions.text import is_not_blank, upper_code
from ledgersift.operators.frames import summarise
from ledgersift.operators.ranking import max_row_per_key
from ledgersift.sources.streams import drain
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.sinks import BUCKET_COLUMNS, UpsertTable

_TOTALS_TABLE = "streams/daily_totals"
_BUCKET_TOTALS_TABLE = "streams/daily_totals_per_bucket"
_TOTALS_SCHEMA = "txn_date DATE, currency STRING, transaction_count BIGINT, total_amount DECIMAL(28,2)"
_PAYMENTS_SCHEMA = "transaction_id STRING, batch_id BIGINT, copies BIGINT, txn_date DATE, currency STRING, amount DECIMAL(12,2)"


def maintain_daily_totals(
    transactions: DataFrame, warehouse: Warehouse, run_date: date, num_buckets: int
) -> DataFrame:
    """Aggregate a stream of raw payments into ``streams/daily_totals`` and return that table.

    For each payment, the version with the highest batch ID is retained. Totals are stored per
    bucket, so a micro-batch re-aggregates only the buckets it changed.
    """
    payments = UpsertTable(
        warehouse,
        "streams/latest_payments",
        _PAYMENTS_SCHEMA,
        ["transaction_id"],
        _get_latest_payments,
        num_buckets,
    )

    def update_totals(batch_df: DataFrame, micro_batch_id: int) -> None:
        bucket_totals_df = _aggregate_bucket_totals(
            payments.merge(batch_df, micro_batch_id), run_date
        )
        overwrite = warehouse.write_partitions if micro_batch_id else warehouse.write
        overwrite(_BUCKET_TOTALS_TABLE, bucket_totals_df, BUCKET_COLUMNS)
        totals_df = summarise(
            warehouse.read(_BUCKET_TOTALS_TABLE, bucket_totals_df.schema).where(
                "transaction_count > 0"
            ),
            ["txn_date", "currency"],
            transaction_count="sum(transaction_count)",
            total_amount="CAST(sum(total_amount) AS DECIMAL(28,2))",
        )
        warehouse.write(_TOTALS_TABLE, totals_df)

    versions_df = transactions.where(is_not_blank("transaction_id")).selectExpr(
        "transaction_id",
        "_batch_id AS batch_id",
        "1L AS copies",
        f"{to_date(parse_as('txn_ts', 'timestamp'))} AS txn_date",
        f"{upper_code('currency')} AS currency",
        f"{parse_as('amount', 'decimal(12,2)')} AS amount",
    )
    drain(versions_df, warehouse.path("control/progress/daily_totals"), update_totals)
    return warehouse.read_or_empty(_TOTALS_TABLE, _TOTALS_SCHEMA)


def _get_latest_payments(versions_df: DataFrame) -> DataFrame:
    """Return each payment's latest batch and its row count in that batch.

    The date, currency and amount are only meaningful when that count is 1.
    """
    per_batch_df = summarise(
        versions_df,
        ["transaction_id", "batch_id"],
        copies="sum(copies)",
        txn_date="max(txn_date)",
        currency="max(currency)",
        amount="max(amount)",
    )
    return max_row_per_key(per_batch_df, ["transaction_id"], ["batch_id"])


def _aggregate_bucket_totals(payments: DataFrame, run_date: date) -> DataFrame:
    """Aggregate valid payments by bucket, date and currency.

    Groups with no valid payments are kept with a zero count, so they overwrite their bucket's stale totals.
    """
    is_valid = f"copies = 1 AND amount > 0 AND txn_date <= {literal(run_date)}"
    return summarise(
        payments,
        [*BUCKET_COLUMNS, "txn_date", "currency"],
        transaction_count=f"count_if({is_valid})",
        total_amount=f"sum(amount) FILTER (WHERE {is_valid})",
    )
