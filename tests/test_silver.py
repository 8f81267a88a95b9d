"""Tests for Silver publishing behavior and outputs not covered by the reference SQL queries."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from ledgersift.errors import SnapshotError
from ledgersift.functions.lineage import LINEAGE_COLUMNS
from ledgersift.operators.staging import stage
from ledgersift.quality.checks import Check, RawParent, ValidationContext, apply_checks
from ledgersift.quality.quarantine import Quarantine
from ledgersift.quality.registry import RULES
from ledgersift.silver import jobs
from ledgersift.silver.build import (
    derive_silver,
    publish_silver,
    read_silver,
    snapshot_for,
)
from ledgersift.silver.cleaning import CLEANING_SPECS
from ledgersift.sources.feeds import FEEDS
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    to_row_multiset,
    session_conf,
)
from tests.support.exports import Export


def test_tables_have_declared_and_lineage_columns(silver, published):
    for feed, df in read_silver(published).items():
        assert df.columns == [*CLEANING_SPECS[feed].projection, *LINEAGE_COLUMNS]
    lineage = silver["cards"].selectExpr(
        "_run_id", "_batch_id", "_source_record_id = card_id", "length(_record_hash)"
    )
    assert set(to_row_multiset(lineage)) == {("RUN-03", 3, True, 64)}


def test_registries_cover_every_column(silver, published):
    lineage = to_row_multiset(
        published.read("governance/field_lineage"),
        ["feed", "target_field", "source_field"],
    )
    assert {row[:2] for row in lineage} == {
        (feed, name) for feed in FEEDS for name in CLEANING_SPECS[feed].projection
    }
    assert ("customers", "age_band", "dob") in lineage
    assert ("cards", "pan", "mask_pan") in to_row_multiset(
        published.read("governance/masking_policies"),
        ["table_name", "column_name", "mask"],
    )


def test_quarantine_job_matches_published_quarantine(spark, odd_dir, silver, published):
    quarantine_df = jobs.silver_quarantine_table(spark, odd_dir)
    assert_rows_equal(quarantine_df, Quarantine(published).read().drop("detected_at"))
    assert set(
        to_row_multiset(
            quarantine_df, ["source_table", "source_record_id", "rule_id"]
        ).values()
    ) == {1}
    assert {rule for (rule,) in to_row_multiset(quarantine_df, ["rule_id"])} == set(
        RULES
    ) - {"DQ-NOTE-LEGALHOLD"}
    invalid_row = quarantine_df.where("rule_id = 'DQ-TXN-AMOUNT-TYPE'").first()
    record = json.loads(invalid_row.raw_record)
    assert (
        tuple(record) == FEEDS["transactions"].columns
        and record["amount"] in invalid_row.failure_reason
    )


def test_removal_reasons_account_for_every_row(spark, odd_dir, silver):
    input_counts = Counter()
    retained_counts = Counter()
    for feed, outcome, row_count in to_row_multiset(
        jobs.silver_removal_reasons(spark, odd_dir)
    ):
        input_counts[feed] += row_count
        retained_counts[feed] += row_count if outcome == "kept" else 0
    export = Export.read(odd_dir)
    assert input_counts == {feed: len(export.current(feed)) for feed in FEEDS}
    assert retained_counts == {feed: df.count() for feed, df in silver.items()}


def test_keep_latest_accounts_for_every_row_and_does_not_modify_silver(
    spark, odd_dir, settings, warehouse
):
    reasons_df = jobs.silver_removal_reasons(
        spark, odd_dir, replace(settings, keep_latest_copy=True)
    )
    export = Export.read(odd_dir)
    reason_rows = to_row_multiset(reasons_df)
    assert {
        feed: sum(row[2] for row in reason_rows if row[0] == feed) for feed in FEEDS
    } == {feed: len(export.current(feed)) for feed in FEEDS}
    assert ("cards", "superseded_version") in {row[:2] for row in reason_rows}
    jobs.silver_cards_keep_latest(spark, odd_dir, settings)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["keep_latest"]


def test_single_feed_rerun_preserves_quarantine_of_other_feeds(
    spark, odd_dir, settings, warehouse
):
    jobs.silver_employees(spark, odd_dir, settings)
    jobs.silver_merchants(spark, odd_dir, settings)
    rows_before = to_row_multiset(Quarantine(warehouse).read().drop("detected_at"))
    with session_conf(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            jobs.silver_merchants(spark, odd_dir, settings), "silver_merchants", odd_dir
        )
    assert (
        to_row_multiset(Quarantine(warehouse).read().drop("detected_at")) == rows_before
    )
    assert {row[1] for row in rows_before} == {"employees", "merchants"}


def test_selective_parent_filter_avoids_shuffling_child_rows(spark, settings):
    cards = stage(
        spark.range(0, 5000, 1, 1).selectExpr(
            "string(id) AS card_id", "IF(id = 7, 'closed', '') AS status"
        )
    )
    transactions = stage(cards.selectExpr("card_id", "'1' AS amount", "'' AS txn_ts"))
    parent = RawParent("closed", "cards", "card_id", "status = 'closed'")
    ctx = ValidationContext(settings.run_date, lambda feed: cards)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4000"}):
        result = apply_checks(
            "transactions",
            transactions,
            [Check("DQ-TXN-CARD-ACTIVE", parent.found, (parent,))],
            ctx,
        )
        assert "hashpartitioning" not in get_executed_plan(result)
    assert to_row_multiset(result.where("_failed != ''"), ["card_id"]) == {("7",): 1}


def test_build_fails_when_reference_feed_is_stale(spark, export, tmp_path, settings):
    export.remove("branches", export.current("branches"))
    with pytest.raises(SnapshotError, match="branches"):
        jobs.silver_build_all(spark, export.write(tmp_path / "export"), settings)
    assert not Path(settings.output_dir).exists()


def test_keep_latest_matches_result_for_deduplicated_input(spark, export, tmp_path):
    for feed in ("customers", "accounts", "cards"):
        key_counts = Counter(row[FEEDS[feed].key[0]] for row in export.current(feed))
        export.remove(
            feed,
            [
                row
                for row in export.current(feed)
                if key_counts[row[FEEDS[feed].key[0]]] > 1
            ],
        )
    for row in export.current("cards"):
        row["effective_at"] = "2026-01-01T00:00:00Z"
    deduplicated_dir = export.write(tmp_path / "without")
    older_values = {"effective_at": "2001-01-01T00:00:00Z", "status": "blocked"}
    export.add("cards", *({**row, **older_values} for row in export.current("cards")))
    export.add("customers", *export.current("customers"))
    duplicates_dir = export.write(tmp_path / "with")

    assert jobs.silver_cards(spark, duplicates_dir).isEmpty()
    assert_matches_sql(
        jobs.silver_cards_keep_latest(spark, duplicates_dir),
        "silver_cards",
        deduplicated_dir,
    )


def test_dispute_snapshot_filters_transactions_and_cannot_publish_them(
    spark, small_dir, settings, warehouse
):
    snapshot = snapshot_for(spark, small_dir, ["disputes"])
    transaction_ids = snapshot.rows("transactions").select("transaction_id").distinct()
    assert 0 < transaction_ids.count() <= snapshot.rows("disputes").count()
    with pytest.raises(SnapshotError, match="transactions"):
        publish_silver(snapshot, settings, ["transactions"], warehouse)


def test_case_staleness_depends_on_run_date(spark, small_dir, settings):
    future_settings = replace(settings, run_date=settings.run_date.replace(year=2027))
    assert (
        jobs.silver_investigation_cases(spark, small_dir, future_settings)
        .where("status_code = 'open'")
        .isEmpty()
    )


def test_scans_push_down_batch_filter_and_prune_columns(spark, small_dir, settings):
    cards = derive_silver(
        snapshot_for(spark, small_dir, ["cards"]), settings, ["cards"]
    )["cards"]
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_executed_plan(cards.select("card_id")).splitlines()
            if "FileScan" in line
        ]
    assert scans and all(
        "EqualTo(batch_id,3)" in scan and "pan:string" not in scan for scan in scans
    )
