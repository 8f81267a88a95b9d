"""Schema contracts for the published Gold models."""

_CASE_DETAIL_SCHEMA = """priority string, status_code string, status_description string, fraud_type_code string,
    fraud_type_severity string, opened_at timestamp, closed_at timestamp"""

_MODEL_SCHEMAS = {
    "dim_date": """date_key int, date_id date, name string, year int, month int, quarter int, is_weekend boolean,
        is_unknown boolean""",
    "dim_channel": "channel_code string, channel_name string, is_unknown boolean",
    "dim_dispute_reason": "reason_code string, description string, is_unknown boolean",
    "dim_currency": "currency_code string, currency_name string, decimals int, is_unknown boolean",
    "dim_merchant": """merchant_id string, merchant_name string, mcc string, category_name string,
        category_group string, country string, risk_rating string, merchant_status string, effective_at timestamp,
        is_unknown boolean""",
    "dim_case": f"case_id string, {_CASE_DETAIL_SCHEMA}, opened_date_key int, closed_date_key int",
    "fact_case_transaction": """case_id string, transaction_id string, merchant_id string, channel_code string,
        currency_code string, transaction_date_key int, amount decimal(18,2), txn_ts timestamp,
        transaction_status string""",
    "fact_authorization_attempt": """case_id string, attempt_id string, transaction_id string,
        authorization_date_key int, decision string, decline_reason string, auth_ts timestamp""",
    "fact_dispute": """case_id string, dispute_id string, transaction_id string, reason_code string,
        currency_code string, raised_date_key int, amount decimal(18,2), dispute_status string, raised_at timestamp""",
    "fact_chargeback": """case_id string, chargeback_id string, transaction_id string, dispute_id string,
        currency_code string, processed_date_key int, scheme string, amount decimal(18,2), chargeback_stage string,
        processed_at timestamp""",
    "fact_fraud_alert": """case_id string, alert_id string, transaction_id string, triggered_date_key int,
        rule_name string, score double, disposition string, triggered_at timestamp""",
    "fact_investigation_note": """case_id string, note_id string, created_date_key int, safe_note_text string,
        created_at timestamp""",
    "fact_case_party_summary": "case_id string, party_type string, role string, party_count bigint",
    "dim_consumer_account": """account_id string, customer_id string, account_reference string, product_type string,
        account_status string, currency_code string, open_date date""",
    "dim_consumer_card": """card_id string, customer_id string, account_id string, account_reference string,
        card_reference string, card_last_four string, card_type string, expiry_month date, card_status string""",
    "fact_consumer_transaction": """transaction_id string, customer_id string, account_id string, card_id string,
        transaction_reference string, account_reference string, card_reference string, merchant_name string,
        merchant_category string, merchant_country string, channel string, currency_code string,
        transaction_at timestamp, transaction_status string, amount decimal(18,2)""",
    "fact_consumer_dispute": """dispute_id string, customer_id string, account_id string, card_id string,
        dispute_reference string, transaction_reference string, account_reference string, card_reference string,
        reason_description string, currency_code string, raised_at timestamp, dispute_status string,
        amount decimal(18,2)""",
    "investigation_context": f"""case_id string, page_no int, page_count int, context_category string,
        case_detail struct<{_CASE_DETAIL_SCHEMA}>, case_summary string,
        transactions array<struct<transaction_id string, amount decimal(18,2), currency_code string, txn_ts timestamp,
            transaction_status string, merchant_name string, category_name string, category_group string,
            channel_name string>>,
        disputes array<struct<dispute_id string, transaction_id string, amount decimal(18,2), currency_code string,
            dispute_status string, raised_at timestamp,
            chargebacks array<struct<chargeback_id string, scheme string, amount decimal(18,2),
                chargeback_stage string, processed_at timestamp>>>>,
        fraud_alerts array<struct<alert_id string, transaction_id string, rule_name string, score double,
            disposition string, triggered_at timestamp>>,
        authorization_attempts array<struct<attempt_id string, transaction_id string, decision string,
            decline_reason string, auth_ts timestamp>>,
        safe_notes array<struct<note_id string, safe_note_text string, created_at timestamp>>,
        party_summaries array<struct<party_type string, role string, party_count bigint>>,
        masking_status string, context_version string""",
}

_METADATA_SCHEMA = """quality_status string, warning_flags array<string>, pipeline_run_id string, batch_id bigint,
    last_refreshed_at timestamp, source_references array<struct<source_table string, source_record_id string>>,
    usage_restrictions string"""


def get_declared_schema(model: str) -> str:
    """Return the model's schema as a DDL string, including the standard metadata columns."""
    return f"{_MODEL_SCHEMAS[model]}, {_METADATA_SCHEMA}"
