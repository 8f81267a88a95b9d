"""Tests for masking, tokenization and leak scans. All personal data in this file is synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgersift.errors import PolicyError
from ledgersift.governance import jobs, leaks, tokens
from ledgersift.governance.masking import apply_masks
from tests.support.compare import to_row_multiset


def test_case_lineage_trace_reports_missing_source_record(
    spark, silver, gold, mart_copy, settings, warehouse
):
    note = gold["fact_investigation_note"].first()
    mart_copy.write(
        "silver/investigation_notes",
        silver["investigation_notes"].where(F.col("note_id") != note.note_id),
    )
    lineage = jobs.context_lineage_trace(spark, mart_copy.root, settings, note.case_id)
    assert set(to_row_multiset(lineage, ["case_id", "batch_id"])) == {(note.case_id, 3)}
    assert (note.note_id,) not in to_row_multiset(lineage, ["source_record_id"])
    (example,) = warehouse.read("validation/context_lineage/examples").collect()
    assert json.loads(example.offending_row)["item_key"] == [note.note_id]


def test_tokens_are_deterministic_and_differ_by_salt(silver):
    def get_email_tokens(salt):
        return to_row_multiset(
            tokens.tokenize(silver["employees"], "employees", salt).dropna(
                subset="email"
            ),
            ["email"],
        )

    assert get_email_tokens("it's ${one}") == get_email_tokens("it's ${one}")
    assert not get_email_tokens("it's ${one}") & get_email_tokens("two")


def test_all_tokenized_tables_are_written(spark, small_dir, settings, warehouse):
    jobs.tokenized_customers(spark, small_dir, settings)
    for feed, columns in tokens.TOKENIZATION_RULES.items():
        assert warehouse.read(f"tokenized/{feed}").columns == list(columns)
    assert (
        warehouse.read("tokenized/transaction_devices")
        .first()
        .device_id.startswith("DEV_")
    )


def test_leaks_are_counted_per_string_at_any_nesting_depth(spark):
    schema = "id STRING, tags ARRAY<STRING>, lists ARRAY<STRUCT<size: INT, inner: ARRAY<STRUCT<note: STRING>>>>"
    pii_note = ("ACC-1 and ACC-2 of ann@example.test",)
    rows = [
        (
            "dirty",
            ["EMP-7", "EMP-7", "emp-7", None],
            [(1, [pii_note, pii_note]), (2, None), None],
        ),
        ("clean", None, []),
    ]
    assert set(
        to_row_multiset(leaks.scan_for_leaks(spark.createDataFrame(rows, schema), "id"))
    ) == {
        ("dirty", "tags", "identifier", 2),
        ("dirty", "lists.inner.note", "identifier", 2),
        ("dirty", "lists.inner.note", "personal_data", 2),
    }


def test_case_document_under_legal_hold_is_rejected(gold):
    documents = gold["investigation_context"]
    with pytest.raises(PolicyError, match="legal hold"):
        leaks.check_no_legal_holds(
            documents, documents.select("case_id", F.lit(" Yes").alias("legal_hold"))
        )
