"""Correct payment account IDs using the cards feed, the source of truth for ownership."""

import logging

from pyspark.sql import DataFrame

from ledgersift.concurrency import run_in_parallel
from ledgersift.functions.sql import alias_expressions
from ledgersift.functions.text import is_not_blank
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def get_card_owners(cards: DataFrame) -> DataFrame:
    """Return the minimum and maximum account ID per card. They differ if ownership is ambiguous."""
    valid_cards = cards.where(
        f"{is_not_blank('card_id')} AND {is_not_blank('account_id')}"
    )
    return summarise(
        valid_cards,
        ["card_id"],
        first_owner="min(account_id)",
        last_owner="max(account_id)",
    )


def repair_owners(payments: DataFrame, owners: DataFrame) -> DataFrame:
    """Set each payment's account ID from its card, adding ``old_account_id`` and the repair ``outcome``.

    Payments with an unknown or ambiguous card are left unchanged. Lineage columns still describe
    the original source row.
    """
    outcome_expr = """CASE WHEN first_owner IS NULL THEN 'unknown_card'
        WHEN first_owner != last_owner THEN 'ambiguous_card'
        WHEN first_owner = account_id THEN 'unchanged' ELSE 'corrected' END"""
    columns = {name: name for name in payments.columns} | {
        "account_id": "IF(first_owner = last_owner, first_owner, account_id)",
        "old_account_id": "account_id",
        "outcome": outcome_expr,
    }
    return lookup(payments, owners, ["card_id"]).selectExpr(*alias_expressions(columns))


def save_repair(
    warehouse: Warehouse, payments: DataFrame, cards: DataFrame
) -> DataFrame:
    """Write the repaired payments and ambiguous cards, and log the corrected and ambiguous counts."""
    owners = get_card_owners(cards)

    def save_payments() -> DataFrame:
        repaired_df = warehouse.publish(
            "repaired/transactions", repair_owners(payments, owners)
        )
        log.info(
            "Corrected the account of %d payments",
            repaired_df.where("outcome = 'corrected'").count(),
        )
        return repaired_df

    def save_ambiguous_cards() -> None:
        if ambiguous_count := warehouse.publish(
            "repaired/ambiguous_cards", owners.where("first_owner != last_owner")
        ).count():
            log.error(
                "%d cards belong to several accounts; see repaired/ambiguous_cards",
                ambiguous_count,
            )

    return run_in_parallel(warehouse.spark, [save_payments, save_ambiguous_cards])[0]
