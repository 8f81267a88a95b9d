"""Tests for the data quality rule registry, quarantine table, audit evidence and labels."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from ledgersift.quality import raw_rules
from ledgersift.quality.quarantine import (
    Quarantine,
    quarantine_snapshot,
    drop_blocked_records,
)
from ledgersift.quality.registry import RULES
from ledgersift.silver.cleaning import CLEANING_SPECS
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.raw import FeedExport
from ledgersift.sources.snapshot import Snapshot
from tests.support.compare import to_row_multiset

LABEL_SCHEMA = "source_table STRING, source_record_id STRING, rule_id STRING"


def test_every_registered_rule_has_a_check_in_its_layer():
    assert Counter(rule.layer for rule in RULES.values()) == {
        "bronze": 35,
        "silver": 36,
    }
    implemented_rule_ids = {
        "bronze": {*raw_rules.RAW_CHECKS, *raw_rules.DUPLICATE_RULES},
        "silver": {
            check.rule_id
            for spec in CLEANING_SPECS.values()
            for check in spec.all_checks
        },
    }
    for rule in RULES.values():
        assert rule.rule_id in implemented_rule_ids[rule.layer]
        assert set(rule.columns) <= set(FEEDS[rule.feed].columns)


def test_quarantine_rerun_overwrites_only_its_run_even_when_empty(
    spark, odd_dir, warehouse, settings
):
    rules = ["DQ-TXN-TS-FUTURE"]
    raw = FeedExport(spark, odd_dir)
    early_settings = replace(settings, run_date=date(2026, 4, 30))
    for batch in (2, 3, 3):
        quarantine_snapshot(
            Snapshot.at(raw, ["transactions"], batch), warehouse, early_settings, rules
        )
    stored = to_row_multiset(
        Quarantine(warehouse).read(), ["run_id", "source_record_id"]
    )
    assert set(stored.values()) == {1} and {run_id for run_id, _ in stored} == {
        "RUN-02-DQ",
        "RUN-03-DQ",
    }
    assert to_row_multiset(Quarantine(warehouse).newest(5), ["run_id"]) == {
        ("RUN-03-DQ",): 5
    }

    future_settings = replace(settings, run_date=date(2999, 1, 1))
    assert quarantine_snapshot(
        Snapshot.at(raw, ["transactions"], 3), warehouse, future_settings, rules
    ).isEmpty()
    remaining = to_row_multiset(
        Quarantine(warehouse).read(), ["run_id", "source_record_id"]
    )
    assert set(remaining) == {row for row in stored if row[0] == "RUN-02-DQ"}


def test_evidence_includes_key_and_invalid_values_but_excludes_pan(
    spark, odd_dir, warehouse, settings
):
    rules = ["DQ-CARD-EXPIRED-ACTIVE", "DQ-CARD-DUP"]
    quarantined = quarantine_snapshot(
        Snapshot.latest(FeedExport(spark, odd_dir), ["cards"]),
        warehouse,
        settings,
        rules,
    )
    evidence_fields = {
        (row.rule_id, *json.loads(row.raw_record)) for row in quarantined.collect()
    }
    assert evidence_fields == {
        ("DQ-CARD-EXPIRED-ACTIVE", "card_id", "status", "expiry"),
        ("DQ-CARD-DUP", "card_id"),
    }


def test_previous_snapshot_skips_gaps_and_may_be_empty(spark, export, tmp_path):
    export.remove(
        "cards", [row for row in export.rows("cards") if row["batch_id"] == 2]
    )
    export.remove(
        "employees", [row for row in export.rows("employees") if row["batch_id"] < 3]
    )
    latest = Snapshot.latest(
        FeedExport(spark, export.write(tmp_path)), ["accounts", "cards", "employees"]
    )
    assert latest.previous().batches == {"accounts": 2, "cards": 1, "employees": None}
    assert latest.previous().rows("employees").isEmpty()


def test_warnings_do_not_block_records(spark):
    df = spark.createDataFrame(
        [("held",), ("stale",), ("sound",)], "_source_record_id STRING"
    )
    violations = [
        ("investigation_cases", "held", "DQ-CASE-LEGALHOLD"),
        ("investigation_cases", "stale", "DQ-CASE-STALE"),
        ("cards", "sound", "DQ-CARD-DUP"),
    ]
    valid_df = drop_blocked_records(
        df, "investigation_cases", spark.createDataFrame(violations, LABEL_SCHEMA)
    )
    assert set(to_row_multiset(valid_df)) == {("held",), ("sound",)}
