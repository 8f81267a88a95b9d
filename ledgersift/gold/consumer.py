"""Customer-facing models for accounts, cards, transactions and disputes.

These tables retain the real IDs, which are unique and determine row ownership. Customers are shown
only the masked references, which may collide.
"""

from pyspark.sql import DataFrame

from ledgersift.functions.masks import masked_reference
from ledgersift.functions.reading import parse_as
from ledgersift.gold.dimensions import join_merchant_categories
from ledgersift.operators.joins import LookupJoin, enrich, lookup

_ACCOUNT_REFERENCE = (
    f"{masked_reference('Account', 'account_id', 4)} AS account_reference"
)
_CARD_REFERENCE = f"{masked_reference('Card', 'pan', 4)} AS card_reference"


def dim_consumer_account(accounts: DataFrame) -> DataFrame:
    """Build the account dimension with customer IDs and masked references."""
    return accounts.selectExpr(
        "account_id",
        "customer_id",
        _ACCOUNT_REFERENCE,
        "product_type",
        "status AS account_status",
        "upper(currency) AS currency_code",
        "open_date",
        "_source_record_id",
    )


def dim_consumer_card(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the card dimension with customer IDs, exposing only the last four characters of the PAN."""
    return lookup(
        cards, accounts.select("account_id", "customer_id"), ["account_id"], "inner"
    ).selectExpr(
        "card_id",
        "customer_id",
        "account_id",
        _ACCOUNT_REFERENCE,
        _CARD_REFERENCE,
        "right(pan, 4) AS card_last_four",
        "card_type",
        f"{parse_as('expiry', 'month')} AS expiry_month",
        "status AS card_status",
        "_source_record_id",
    )


def fact_consumer_transaction(
    transactions: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    merchant_categories: DataFrame,
) -> DataFrame:
    """Return each account's transactions, excluding those that would expose another account's card."""
    merchant_lookup = join_merchant_categories(
        merchants, merchant_categories
    ).selectExpr(
        "merchant_id",
        "name AS merchant_name",
        "category_name AS merchant_category",
        "country AS merchant_country",
    )
    payment_method_join = LookupJoin(
        _build_payment_methods(accounts, cards),
        ["account_id", "card_id"],
        "inner",
        nulls_match=True,
    )
    return enrich(
        transactions,
        [payment_method_join, LookupJoin(merchant_lookup, ["merchant_id"])],
    ).selectExpr(
        "transaction_id",
        "customer_id",
        "account_id",
        "card_id",
        f"{masked_reference('Transaction', 'transaction_id', 6)} AS transaction_reference",
        _ACCOUNT_REFERENCE,
        "card_reference",
        "merchant_name",
        "merchant_category",
        "merchant_country",
        "channel",
        "currency AS currency_code",
        "txn_ts AS transaction_at",
        "status AS transaction_status",
        "CAST(amount AS DECIMAL(18,2)) AS amount",
        _warn_if_null("merchant_category", "missing_merchant_category"),
        "_source_record_id",
    )


def fact_consumer_dispute(
    disputes: DataFrame,
    dispute_reason_codes: DataFrame,
    fact_consumer_transaction: DataFrame,
) -> DataFrame:
    """Return the disputes for customer-visible transactions, without any investigation data."""
    ownership_columns = ["customer_id", "account_id", "card_id"]
    masked_columns = ["transaction_reference", "account_reference", "card_reference"]
    transactions = fact_consumer_transaction.select(
        "transaction_id", "currency_code", *ownership_columns, *masked_columns
    )
    reasons = dispute_reason_codes.selectExpr(
        "code AS reason_code", "name AS reason_description"
    )
    lookups = [
        LookupJoin(transactions, ["transaction_id"], "inner"),
        LookupJoin(reasons, ["reason_code"]),
    ]
    return enrich(disputes, lookups, as_stored=True).selectExpr(
        "dispute_id",
        *ownership_columns,
        f"{masked_reference('Dispute', 'dispute_id', 6)} AS dispute_reference",
        *masked_columns,
        "reason_description",
        "currency_code",
        "raised_at",
        "status AS dispute_status",
        "amount",
        _warn_if_null("reason_description", "missing_dispute_reason"),
        "_source_record_id",
    )


def _build_payment_methods(accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return account-card pairs plus a null-card row per account, so transactions join both in one shuffle."""
    account_owners = accounts.where("account_id IS NOT NULL").select(
        "account_id", "customer_id"
    )
    issued_cards = cards.where("card_id IS NOT NULL").selectExpr(
        "account_id", "card_id", _CARD_REFERENCE
    )
    return lookup(issued_cards, account_owners, ["account_id"], "inner").unionByName(
        account_owners, allowMissingColumns=True
    )


def _warn_if_null(column: str, flag: str) -> str:
    return f"IF({column} IS NULL, array('{flag}'), array()) AS warning_flags"
