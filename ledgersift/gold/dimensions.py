"""Dimensions of the investigation mart.

Each builder's parameters are named after its input tables; the first is its Silver source table.
Builders return the business columns, ``_source_record_id`` and, optionally, ``warning_flags``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.dates import date_key, timestamp_to_date_key
from ledgersift.functions.sql import Scalar, literal
from ledgersift.operators.frames import constant_table, stack_tables, summarise
from ledgersift.operators.joins import LookupJoin, enrich, lookup

UNKNOWN = "UNKNOWN"
UNKNOWN_DATE = 0


def dim_date(date_dim: DataFrame) -> DataFrame:
    """Build the date dimension. Key 0 represents a missing date."""
    calendar_columns = ["date_id", "name", "year", "month", "quarter", "is_weekend"]
    members = date_dim.selectExpr(
        f"{date_key('date_id')} AS date_key", *calendar_columns, "_source_record_id"
    )
    return with_unknown_member(members, "unknown_date", date_key=UNKNOWN_DATE)


def dim_channel(channels: DataFrame) -> DataFrame:
    """Build the payment channel dimension."""
    members = channels.selectExpr(
        "code AS channel_code", "name AS channel_name", "_source_record_id"
    )
    return with_unknown_member(
        members, "unknown_channel", channel_code=UNKNOWN, channel_name="Unknown channel"
    )


def dim_dispute_reason(dispute_reason_codes: DataFrame) -> DataFrame:
    """Build the dispute reason dimension."""
    members = dispute_reason_codes.selectExpr(
        "code AS reason_code", "name AS description", "_source_record_id"
    )
    return with_unknown_member(
        members,
        "unknown_dispute_reason",
        reason_code=UNKNOWN,
        description="Unknown dispute reason",
    )


def dim_currency(currencies: DataFrame) -> DataFrame:
    """Build the currency dimension, including each currency's number of decimal places."""
    members = currencies.selectExpr(
        "code AS currency_code",
        "name AS currency_name",
        "decimals",
        "_source_record_id",
    )
    return with_unknown_member(
        members,
        "unknown_currency",
        currency_code=UNKNOWN,
        currency_name="Unknown currency",
    )


def dim_merchant(merchants: DataFrame, merchant_categories: DataFrame) -> DataFrame:
    """Build the merchant dimension, with category attributes where the MCC has a match."""
    members = join_merchant_categories(merchants, merchant_categories).selectExpr(
        "merchant_id",
        "name AS merchant_name",
        "mcc",
        "category_name",
        "category_group",
        "country",
        "risk_rating",
        "status AS merchant_status",
        "effective_at",
        "_source_record_id",
    )
    return with_unknown_member(
        members,
        "unknown_merchant",
        merchant_id=UNKNOWN,
        merchant_name="Unknown merchant",
    )


def dim_case(
    investigation_cases: DataFrame,
    case_status_types: DataFrame,
    fraud_types: DataFrame,
    **facts: DataFrame,
) -> DataFrame:
    """Build the case dimension without owner information, rolling up warning flags from any ``facts``."""
    lookups = [
        LookupJoin(
            case_status_types.selectExpr(
                "code AS status_code", "name AS status_description"
            ),
            ["status_code"],
        ),
        LookupJoin(
            fraud_types.selectExpr(
                "code AS fraud_type_code", "detail AS fraud_type_severity"
            ),
            ["fraud_type_code"],
        ),
    ]
    if facts:
        lookups.append(LookupJoin(_collect_case_warnings(facts), ["case_id"]))
    return enrich(investigation_cases, lookups).selectExpr(
        "case_id",
        "priority",
        "status_code",
        "status_description",
        "fraud_type_code",
        "fraud_type_severity",
        "opened_at",
        "closed_at",
        f"{timestamp_to_date_key('opened_at')} AS opened_date_key",
        f"{timestamp_to_date_key('closed_at')} AS closed_date_key",
        "_source_record_id",
        *(["warning_flags"] if facts else []),
    )


def join_merchant_categories(
    merchants: DataFrame, merchant_categories: DataFrame
) -> DataFrame:
    """Add ``category_name`` and ``category_group`` to Silver merchants."""
    categories = merchant_categories.selectExpr(
        "code AS mcc", "name AS category_name", "detail AS category_group"
    )
    return lookup(merchants, categories, ["mcc"])


def compute_link_warnings(
    cases: DataFrame, raw_links: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count each Silver case's linked transactions and how many of them are missing from Silver."""
    case_links = raw_links.where("trim(transaction_id) != ''").select(
        "case_id", "transaction_id"
    )
    joined_links = lookup(
        case_links,
        transactions.selectExpr("transaction_id", "true AS is_clean"),
        ["transaction_id"],
    )
    link_counts = summarise(
        joined_links.distinct(),
        ["case_id"],
        linked="count(*)",
        missing="count_if(is_clean IS NULL)",
    )
    return (
        cases.select("case_id")
        .join(link_counts, "case_id", "left")
        .selectExpr(
            "case_id",
            "coalesce(linked, 0) AS linked_transactions",
            "coalesce(missing, 0) AS missing_transactions",
            "IF(missing > 0, 'partial', 'pass') AS quality_status",
            "IF(missing > 0, array('missing_transaction'), array()) AS warning_flags",
        )
    )


def with_unknown_member(
    members: DataFrame, warning_flag: str, **values: Scalar
) -> DataFrame:
    """Add the unknown member that facts reference for missing values, even if the dimension is empty.

    The first entry in ``values`` is the reserved key; existing members with that key are dropped.
    Unspecified columns are null.
    """
    key_column, reserved_key = next(iter(values.items()))
    unknown_member = constant_table(
        members.sparkSession, list(values), [list(values.values())]
    ).selectExpr(
        "*", "true AS is_unknown", f"array({literal(warning_flag)}) AS warning_flags"
    )
    known_members = members.where(
        f"{key_column} != {literal(reserved_key)}"
    ).withColumn("is_unknown", F.lit(False))
    return known_members.unionByName(unknown_member, allowMissingColumns=True)


def _collect_case_warnings(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct, sorted ``warning_flags`` for each case that has warnings."""
    flags = stack_tables(facts, "case_id", "explode(warning_flags) AS flag")
    return summarise(flags, ["case_id"], warning_flags="sort_array(collect_set(flag))")
