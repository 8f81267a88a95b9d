"""Tests for SCD Type 2 history and transaction owner repair."""

import logging

from ledgersift.history import repair, versions
from ledgersift.sources.raw import FeedExport
from tests.support.compare import assert_rows_equal, to_row_multiset


def test_update_history_is_idempotent_and_independent_of_batch_order(
    spark, odd_dir, warehouse
):
    customers = FeedExport(spark, odd_dir).rows("customers")
    for batch in (3, 1, 2, 2):
        history = versions.update_history(
            warehouse, customers.where(f"_batch_id = {batch}"), "customers"
        )
    assert_rows_equal(history, versions.merge_history(None, customers, "customers"))


def test_reverted_value_creates_version_but_batch_gap_does_not(spark, export, tmp_path):
    card = export.current("cards")[0]
    statuses = {1: "active", 2: "active", 4: "active", 5: None, 6: "", 7: "active"}
    export.tables["cards"] = [
        {**card, "batch_id": batch, "status": status}
        for batch, status in statuses.items()
    ]
    history = versions.merge_history(
        None, FeedExport(spark, export.write(tmp_path)).rows("cards"), "cards"
    )
    assert set(
        to_row_multiset(
            history,
            [
                "version_no",
                "status",
                "valid_from_batch",
                "valid_to_batch",
                "is_current",
            ],
        )
    ) == {
        (1, "active", 1, 5, False),
        (2, None, 5, 6, False),
        (3, "", 6, 7, False),
        (4, "active", 7, None, True),
    }


def test_repair_reports_ambiguous_cards_and_is_idempotent(spark, warehouse, caplog):
    schema = "card_id STRING, account_id STRING"
    cards = spark.createDataFrame(
        [("one", "A"), ("one", " "), ("two", "A"), ("two", "B"), (" ", "A")], schema
    )
    transactions = spark.createDataFrame(
        [("one", "A"), ("one", "X"), ("one", None), ("two", "X"), (" ", "X")], schema
    )
    with caplog.at_level(logging.INFO, "ledgersift"):
        repaired = repair.save_repair(warehouse, transactions, cards)

    assert to_row_multiset(repaired, ["account_id", "outcome"]) == {
        ("A", "unchanged"): 1,
        ("A", "corrected"): 2,
        ("X", "ambiguous_card"): 1,
        ("X", "unknown_card"): 1,
    }
    assert "Corrected the account of 2 payments" in caplog.text
    assert set(to_row_multiset(warehouse.read("repaired/ambiguous_cards"))) == {
        ("two", "A", "B")
    }
    second_pass = repair.repair_owners(repaired, repair.get_card_owners(cards))
    assert second_pass.where("outcome = 'corrected'").isEmpty()
