"""Gold jobs that run on the raw feeds in an export or a warehouse.

Each job reads the Silver tables its model needs, or derives them if the source has none. It then
overwrites the model's table and returns its business columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.sql import literal
from ledgersift.gold.build import (
    publish_gold,
    publish_mart,
    load_silver_inputs,
    get_silver_inputs,
    load_source_snapshot,
)
from ledgersift.gold.dimensions import compute_link_warnings
from ledgersift.gold.models import (
    DOCUMENT_MODEL,
    MART,
    MODELS,
    PROVENANCE_COLUMNS,
    QUALITY_COLUMNS,
)
from ledgersift.operators.frames import (
    constant_table,
    stack_tables,
    summarise,
    union_all,
)
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import derive_silver, snapshot_for, read_silver_if_exists
from ledgersift.sources.warehouse import Warehouse

# Jobs return the quality columns for these models, because valid input can still produce incomplete rows.
_MODELS_WITH_PARTIAL_ROWS = (
    "dim_merchant",
    "fact_consumer_transaction",
    "fact_consumer_dispute",
)

# Display name column for each small dimension.
_SMALL_DIMENSIONS = {
    "dim_date": "name",
    "dim_channel": "channel_name",
    "dim_dispute_reason": "description",
    "dim_currency": "currency_name",
}


def gold_small_dimensions(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the date, channel, dispute reason and currency dimensions, and return their union."""
    dimension_dfs = [
        df.withColumnRenamed(_SMALL_DIMENSIONS[name], "name").selectExpr(
            "*",
            f"{literal(name)} AS model",
            f"string({MODELS[name].key[0]}) AS member_key",
        )
        for name, df in _publish(spark, source_dir, settings, _SMALL_DIMENSIONS).items()
    ]
    calendar_columns = ["date_id", "year", "month", "quarter", "is_weekend"]
    return union_all(dimension_dfs, fill_missing=True).select(
        "model",
        "member_key",
        "name",
        "decimals",
        *calendar_columns,
        "is_unknown",
        *QUALITY_COLUMNS,
    )


def gold_dim_merchant(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the merchant dimension, including categories and the unknown member."""
    return _publish_model(spark, source_dir, settings, "dim_merchant")


def gold_dim_case(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the case dimension with status, fraud severity and date keys."""
    return _publish_model(spark, source_dir, settings, "dim_case")


def gold_dim_consumer_account(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the account dimension with customer IDs and customer-facing masked references."""
    return _publish_model(spark, source_dir, settings, "dim_consumer_account")


def gold_dim_consumer_card(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the card dimension with customer IDs and the last four characters of each PAN."""
    return _publish_model(spark, source_dir, settings, "dim_consumer_card")


def gold_fact_consumer_transaction(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the customer-facing transaction fact table."""
    return _publish_model(spark, source_dir, settings, "fact_consumer_transaction")


def gold_fact_consumer_dispute(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the customer-facing dispute fact table."""
    return _publish_model(spark, source_dir, settings, "fact_consumer_dispute")


def gold_fact_case_transaction(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each case's transactions without customer identifiers."""
    return _publish_model(spark, source_dir, settings, "fact_case_transaction")


def gold_fact_authorization_attempt(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the authorization attempts for each case's transactions."""
    return _publish_model(spark, source_dir, settings, "fact_authorization_attempt")


def gold_fact_dispute(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the disputes for each case's transactions."""
    return _publish_model(spark, source_dir, settings, "fact_dispute")


def gold_fact_chargeback(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the chargebacks for each case's disputes."""
    return _publish_model(spark, source_dir, settings, "fact_chargeback")


def gold_fact_fraud_alert(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the fraud alerts for each case's transactions."""
    return _publish_model(spark, source_dir, settings, "fact_fraud_alert")


def gold_fact_investigation_note(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each case's screened notes, untruncated and without author information."""
    return _publish_model(spark, source_dir, settings, "fact_investigation_note")


def gold_fact_case_party_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish party counts by case, party type and role, without party identifiers."""
    return _publish_model(spark, source_dir, settings, "fact_case_party_summary")


def gold_investigation_context(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a nested document for each case, paginating very large cases."""
    return _publish(spark, source_dir, settings, [DOCUMENT_MODEL])[DOCUMENT_MODEL].drop(
        *PROVENANCE_COLUMNS
    )


def gold_build_all(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the whole mart from one Silver snapshot and return row counts per model."""
    if not (
        silver := read_silver_if_exists(spark, source_dir, get_silver_inputs(MART))
    ):
        snapshot = load_source_snapshot(spark, source_dir, MART)
        snapshot.require_aligned()
        silver = derive_silver(snapshot, settings, get_silver_inputs(MART))
    gold = publish_mart(silver, Warehouse.for_run(spark, settings))
    counts = summarise(
        stack_tables(gold, "quality_status"),
        ["table_name AS model"],
        row_count="count(*)",
        partial_rows="count_if(quality_status = 'partial')",
    )
    restrictions = [(name, MODELS[name].usage_restrictions) for name in MART]
    summary = constant_table(spark, ("model", "usage_restrictions"), restrictions).join(
        counts, "model", "left"
    )
    return summary.fillna(0).select(
        "model", "row_count", "partial_rows", "usage_restrictions"
    )


def case_warning_rollup(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which cases are incomplete because linked transactions are missing from Silver."""
    snapshot = snapshot_for(spark, source_dir, ["case_transactions"])
    silver = derive_silver(snapshot, settings, ["investigation_cases", "transactions"])
    return compute_link_warnings(
        silver["investigation_cases"],
        snapshot.rows("case_transactions"),
        silver["transactions"],
    )


def _publish(
    spark: SparkSession, source_dir: str, settings: Settings, models: Collection[str]
) -> dict[str, DataFrame]:
    silver, batches = load_silver_inputs(spark, source_dir, settings, models)
    return publish_gold(silver, batches, models, Warehouse.for_run(spark, settings))


def _publish_model(
    spark: SparkSession, source_dir: str, settings: Settings, name: str
) -> DataFrame:
    df = _publish(spark, source_dir, settings, [name])[name].drop(*PROVENANCE_COLUMNS)
    return df if name in _MODELS_WITH_PARTIAL_ROWS else df.drop(*QUALITY_COLUMNS)
