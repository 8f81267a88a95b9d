"""Fact tables for transactions under investigation. None contains personally identifying fields.

Facts are stored per case, so a transaction's records appear once for each linked case.
Silver excludes the links and notes of cases on hold, so these tables exclude them too.
"""

from pyspark.sql import DataFrame

from ledgersift.functions.dates import timestamp_to_date_key
from ledgersift.gold.dimensions import UNKNOWN
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import LookupJoin, enrich, join_many_to_many


def fact_case_transaction(
    case_transactions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join case links to their transactions, keeping unmatched links with a warning flag."""
    case_links = case_transactions.select(
        "case_id", "transaction_id", "_source_record_id"
    )
    transaction_lookup = transactions.selectExpr(
        "transaction_id",
        "merchant_id",
        "channel",
        "currency",
        "amount",
        "txn_ts",
        "status",
        "true AS is_found",
    )
    return enrich(
        case_links, [LookupJoin(transaction_lookup, ["transaction_id"])], as_stored=True
    ).selectExpr(
        "case_id",
        "transaction_id",
        f"coalesce(merchant_id, '{UNKNOWN}') AS merchant_id",
        f"coalesce(channel, '{UNKNOWN}') AS channel_code",
        f"coalesce(currency, '{UNKNOWN}') AS currency_code",
        f"{timestamp_to_date_key('txn_ts')} AS transaction_date_key",
        "CAST(amount AS DECIMAL(18,2)) AS amount",
        "txn_ts",
        "status AS transaction_status",
        "IF(is_found, array(), array('missing_transaction')) AS warning_flags",
        "_source_record_id",
    )


def fact_authorization_attempt(
    auth_attempts: DataFrame, case_transactions: DataFrame
) -> DataFrame:
    """Return the authorization attempts for each case's transactions."""
    return _join_to_cases(auth_attempts, case_transactions).selectExpr(
        "case_id",
        "attempt_id",
        "transaction_id",
        f"{timestamp_to_date_key('auth_ts')} AS authorization_date_key",
        "decision",
        "decline_reason",
        "auth_ts",
        "_source_record_id",
    )


def fact_dispute(disputes: DataFrame, fact_case_transaction: DataFrame) -> DataFrame:
    """Return the disputes for each case's transactions, with the transaction currency."""
    return _join_to_cases(disputes, fact_case_transaction, "currency_code").selectExpr(
        "case_id",
        "dispute_id",
        "transaction_id",
        "reason_code",
        "currency_code",
        f"{timestamp_to_date_key('raised_at')} AS raised_date_key",
        "amount",
        "status AS dispute_status",
        "raised_at",
        "_source_record_id",
    )


def fact_chargeback(chargebacks: DataFrame, fact_dispute: DataFrame) -> DataFrame:
    """Return the chargebacks for each case's disputes."""
    disputes = fact_dispute.select(
        "case_id", "dispute_id", "transaction_id", "currency_code"
    )
    return join_many_to_many(chargebacks, disputes, ["dispute_id"]).selectExpr(
        "case_id",
        "chargeback_id",
        "transaction_id",
        "dispute_id",
        "currency_code",
        f"{timestamp_to_date_key('processed_at')} AS processed_date_key",
        "scheme",
        "try_cast(amount AS DECIMAL(18,2)) AS amount",
        "stage AS chargeback_stage",
        "processed_at",
        "_source_record_id",
    )


def fact_fraud_alert(
    fraud_alerts: DataFrame, case_transactions: DataFrame
) -> DataFrame:
    """Return the fraud alerts for each case's transactions."""
    return _join_to_cases(fraud_alerts, case_transactions).selectExpr(
        "case_id",
        "alert_id",
        "transaction_id",
        f"{timestamp_to_date_key('triggered_at')} AS triggered_date_key",
        "rule_name",
        "score",
        "disposition",
        "triggered_at",
        "_source_record_id",
    )


def fact_investigation_note(investigation_notes: DataFrame) -> DataFrame:
    """Return the screened investigation notes without author information."""
    return investigation_notes.selectExpr(
        "case_id",
        "note_id",
        f"{timestamp_to_date_key('created_at')} AS created_date_key",
        "note_text AS safe_note_text",
        "created_at",
        "_source_record_id",
    )


def fact_case_party_summary(case_parties: DataFrame) -> DataFrame:
    """Count parties by case, party type and role."""
    return summarise(
        case_parties,
        ["case_id", "party_type", "role"],
        party_count="count(*)",
        _source_record_id="min(_source_record_id)",
    )


def _join_to_cases(
    events: DataFrame, case_links: DataFrame, *extra_columns: str
) -> DataFrame:
    return join_many_to_many(
        events,
        case_links.select("case_id", "transaction_id", *extra_columns),
        ["transaction_id"],
    )
