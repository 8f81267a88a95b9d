"""Tests for gold mart metadata, publish checks and case documents."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.errors import PolicyError, SnapshotError
from ledgersift.gold import case_facts, consumer, documents, jobs
from ledgersift.gold.build import publish_gold, publish_mart, read_gold
from ledgersift.gold.models import MODELS, PROVENANCE_COLUMNS, QUALITY_COLUMNS, Model
from ledgersift.gold.schemas import get_declared_schema
from ledgersift.governance.leaks import scan_for_leaks
from ledgersift.operators.staging import stage
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.warehouse import Warehouse
from ledgersift.validation.stored_mart import audit_mart
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_executed_plan,
    to_row_multiset,
    session_conf,
)

BATCHES = dict.fromkeys(FEEDS, 3)


def test_every_table_has_standard_metadata_columns(gold, published):
    for table in read_gold(published).values():
        assert table.columns[-7:] == [*QUALITY_COLUMNS, *PROVENANCE_COLUMNS]
    row = gold["fact_dispute"].first()
    assert (row.pipeline_run_id, row.batch_id, row.usage_restrictions) == (
        "RUN-03",
        3,
        "internal_only",
    )
    assert [tuple(source) for source in row.source_references] == [
        ("disputes", row.dispute_id)
    ]
    document = (
        gold["investigation_context"]
        .select("usage_restrictions", "source_references.source_table")
        .first()
    )
    assert tuple(document) == ("ai_allowed", ["investigation_cases"])


def test_transactions_join_accounts_and_cards_in_one_shuffle(spark):
    def create_df(columns: str, *rows: tuple):
        return spark.createDataFrame(
            list(rows), ", ".join(f"{name} STRING" for name in columns.split())
        )

    join_keys = [
        ("A1", "K1"),
        ("A1", None),
        ("A1", "K2"),
        ("A1", ""),
        ("A3", "K3"),
        (None, None),
        (None, "K4"),
    ]
    transactions = create_df(
        "transaction_id account_id card_id",
        *((f"T{n}", *ids) for n, ids in enumerate(join_keys)),
    )
    filler_columns = dict.fromkeys(
        ["merchant_id", "channel", "currency", "txn_ts", "status", "amount"], F.lit("1")
    )
    accounts = create_df(
        "account_id customer_id", ("A1", "C1"), ("A2", "C2"), (None, "C3")
    )
    cards = create_df(
        "card_id account_id",
        ("K1", "A1"),
        ("K2", "A2"),
        ("K3", "A3"),
        ("K4", None),
        (None, "A1"),
    )
    with session_conf(spark, LARGE_DATA_CONF):
        fact = consumer.fact_consumer_transaction(
            transactions.withColumns(
                {**filler_columns, "_source_record_id": F.col("transaction_id")}
            ),
            accounts,
            cards.withColumn("pan", F.lit("0042")),
            create_df("merchant_id name mcc country", ("1", "Shop", "1", "NO")),
            create_df("code name detail", ("1", "Food", "Daily")),
        )
        assert "hashpartitioning(card_id" not in get_executed_plan(fact)
    actual = to_row_multiset(fact, ["transaction_id", "customer_id", "card_reference"])
    assert actual == {("T0", "C1", "Card ••••0042"): 1, ("T1", "C1", None): 1}


def test_transaction_joins_use_links_and_disputes_as_build_side(spark):
    def create_staged_df(ids_df, columns: str):
        filler_exprs = (f"'1' AS {name}" for name in columns.split())
        return stage(
            ids_df.selectExpr(
                "string(id) AS transaction_id",
                "timestamp_seconds(0) AS txn_ts",
                *filler_exprs,
            )
        )

    transactions = create_staged_df(
        spark.range(0, 50000, 1, 1),
        "merchant_id channel currency amount status currency_code customer_id account_id card_id "
        "transaction_reference account_reference card_reference",
    )
    small_df = create_staged_df(
        spark.createDataFrame([(7,), (7,), (-1,), (None,)], "id BIGINT").coalesce(1),
        "case_id dispute_id reason_code raised_at status amount _source_record_id",
    )
    reasons = stage(spark.range(1).selectExpr("'1' AS code", "'Not received' AS name"))
    with session_conf(spark, LARGE_DATA_CONF):
        linked = case_facts.fact_case_transaction(small_df, transactions)
        disputed = consumer.fact_consumer_dispute(small_df, reasons, transactions)
        assert "LeftOuter, BuildLeft" in get_executed_plan(linked)
        assert "Inner, BuildLeft" in get_executed_plan(disputed)
        statuses = to_row_multiset(linked, ["transaction_id", "transaction_status"])
        assert statuses == {("7", "1"): 2, ("-1", None): 1, (None, None): 1}
        assert to_row_multiset(disputed, ["customer_id", "reason_description"]) == {
            ("1", "Not received"): 2
        }


def test_rebuilding_changes_only_the_refresh_time(silver, gold, warehouse):
    rebuilt = publish_mart(silver, warehouse)
    for name, table in gold.items():
        assert_rows_equal(rebuilt[name], table.drop("last_refreshed_at"))


def test_publish_mart_rejects_mixed_silver_batches(silver, warehouse):
    mixed_silver = {
        **silver,
        "disputes": silver["disputes"].withColumn("_batch_id", F.lit(2)),
    }
    with pytest.raises(SnapshotError):
        publish_mart(mixed_silver, warehouse)
    assert not Path(warehouse.root).exists()


def test_gold_build_rejects_stale_upstream_feed(spark, export, tmp_path):
    export.remove("customers", export.current("customers"))
    with pytest.raises(SnapshotError, match="customers"):
        jobs.gold_build_all(spark, export.write(tmp_path))


def test_publish_gold_rejects_model_with_nested_customer_id(
    silver, warehouse, monkeypatch
):
    def fact_owner(accounts):
        return accounts.selectExpr(
            "array(struct(customer_id)) AS owners", "_source_record_id"
        )

    monkeypatch.setitem(MODELS, "fact_owner", Model(fact_owner, ("owners",)))
    with pytest.raises(PolicyError, match="customer_id"):
        publish_gold(silver, BATCHES, ["fact_owner"], warehouse)


def test_missing_transaction_sets_warning_flag_on_link_and_case(silver, warehouse):
    link = silver["case_transactions"].first()
    incomplete_silver = {
        **silver,
        "transactions": silver["transactions"].where(
            F.col("transaction_id") != link.transaction_id
        ),
    }
    gold = publish_gold(
        incomplete_silver, BATCHES, ["fact_case_transaction", "dim_case"], warehouse
    )
    for table in gold.values():
        flagged = to_row_multiset(
            table.where("quality_status = 'partial'"), ["case_id", "warning_flags"]
        )
        assert (link.case_id, ("missing_transaction",)) in flagged


def flatten_page_items(pages):
    """Return a multiset of all array items with their case ID, deduplicating disputes that span pages."""
    items = Counter()
    for name in set(documents.ITEM_FIELDS) - {"disputes"}:
        items += to_row_multiset(pages.selectExpr("case_id", f"explode({name})"))
    disputes = pages.selectExpr("case_id", "inline(disputes)")
    items += to_row_multiset(
        disputes.selectExpr("case_id", "dispute_id", "explode(chargebacks)")
    )
    return items + to_row_multiset(disputes.drop("chargebacks").distinct())


def test_large_cases_are_paginated_in_key_order_without_data_loss(gold):
    inputs = {name: gold[name] for name in MODELS["investigation_context"].inputs}
    pages = documents.investigation_context(
        **inputs, page_bytes=10 * documents.ITEM_BYTES
    )
    pages = stage(pages.drop("_source_record_id"))
    unpaged = gold["investigation_context"].select(*pages.columns)

    assert (
        pages.where("page_no = 1").count()
        == unpaged.count()
        == gold["dim_case"].count()
        < pages.count()
    )
    assert (
        pages.groupBy("case_id", "page_count")
        .count()
        .where("count != page_count")
        .isEmpty()
    )
    assert pages.where(
        f"{' + '.join(f'size({name})' for name in documents.ITEM_FIELDS)} > 10"
    ).isEmpty()
    assert flatten_page_items(pages) == flatten_page_items(unpaged)
    transactions = sorted(
        to_row_multiset(
            pages.selectExpr(
                "case_id", "page_no", "posexplode(transactions.transaction_id)"
            )
        )
    )
    assert [(row[0], row[3]) for row in transactions] == sorted(
        (row[0], row[3]) for row in transactions
    )
    assert_rows_equal(
        scan_for_leaks(pages, "case_id", is_first_page="page_no = 1"),
        scan_for_leaks(unpaged, "case_id"),
    )


def test_oversized_case_is_fully_stored_in_single_document_table(
    spark, silver, warehouse
):
    note_copies = (
        silver["investigation_notes"]
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 600)) AS copy")
    )
    notes = stage(
        note_copies.withColumns(
            {"note_id": F.expr("string(copy)"), "note_text": F.lit("x" * 30_000)}
        )
    )
    gold = publish_mart({**silver, "investigation_notes": notes}, warehouse)
    pages = gold["investigation_context"].where(
        F.col("case_id") == notes.first().case_id
    )

    assert {path.name for path in Path(warehouse.path("gold")).iterdir()} == set(
        MODELS
    ) and len(MODELS) == 18
    assert tuple(
        pages.selectExpr("count(*)", "max(page_count)", "sum(size(safe_notes))").first()
    ) == (3, 3, 600)
    assert audit_mart(warehouse).where("NOT passed").isEmpty()


def test_models_match_declared_schemas(gold):
    for name, table in gold.items():
        assert (
            table.schema.simpleString()
            == StructType.fromDDL(get_declared_schema(name)).simpleString()
        )


def test_output_is_sorted_before_metadata_columns_are_added(
    silver, warehouse, monkeypatch
):
    original_publish, plans = Warehouse.publish, {}

    def publish_spy(self, table, rows):
        plans[table] = get_executed_plan(rows)
        return original_publish(self, table, rows)

    monkeypatch.setattr(Warehouse, "publish", publish_spy)
    (transactions,) = publish_gold(
        silver, BATCHES, ["fact_consumer_transaction"], warehouse
    ).values()
    post_sort, _, pre_sort = (
        plans["gold/fact_consumer_transaction"]
        .split("Initial Plan")[0]
        .partition("Sort [customer_id")
    )
    assert (
        "AS usage_restrictions" in post_sort
        and pre_sort
        and "usage_restrictions" not in pre_sort
    )
    customer_ids_per_file = [
        pq.read_table(file)["customer_id"].to_pylist()
        for file in transactions.inputFiles()
    ]
    assert any(customer_ids_per_file) and all(
        ids == sorted(ids) for ids in customer_ids_per_file
    )
