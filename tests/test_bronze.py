"""Tests for bronze CSV ingestion. All file contents, well-formed or deliberately malformed, are synthetic."""

import json
import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.bronze import jobs
from ledgersift.settings import Settings
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.warehouse import Warehouse
from tests.support.compare import to_row_multiset
from tests.support.exports import Export
from tests.support.plain_csv import parse_batch_id, parse_csv


@pytest.fixture(scope="module")
def parsed_files(odd_dir):
    """Return the name, feed, batch ID and parsed content of each CSV file, in ingestion order."""
    files = [
        (
            file["file_name"],
            file["feed"],
            parse_batch_id(file["file_name"]),
            parse_csv(file["content"]),
        )
        for file in Export.read(odd_dir).tables["landing_files"]
        if file["file_name"].lower().endswith(".csv")
    ]
    return sorted(files, key=lambda file: (-1 if file[2] is None else file[2], file[0]))


def declared(feed):
    return list(FEEDS[feed].columns) if feed in FEEDS else []


def write_landing_file(
    landing_dir: Path, feed: str, file_name: str, content: str
) -> str:
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / file_name).write_bytes(content.encode())
    return str(landing_dir)


def get_feed_table(tables, feed):
    return tables.table(tables.layouts()[feed])


def test_every_record_of_every_feed_is_ingested_exactly_once(
    spark, odd_dir, settings, parsed_files
):
    expected = Counter()
    for file_name, feed, batch_id, file in parsed_files:
        state_counts = Counter(state for state, _ in file.records)
        if file.records:
            run_id = None if batch_id is None else f"RUN-{batch_id:02d}"
            expected[
                file_name,
                feed,
                batch_id,
                run_id,
                len(file.records),
                state_counts["rescued"],
                state_counts["corrupt"],
            ] += 1
    for _ in range(2):
        assert (
            to_row_multiset(jobs.bronze_ingest_all_feeds(spark, odd_dir, settings))
            == expected
        )
    assert {path.name for path in Path(settings.output_dir).iterdir()} == {
        "bronze",
        "control",
    }


def test_transactions_are_mapped_by_column_name_and_hashed_by_content(
    spark, odd_dir, parsed_files
):
    columns = declared("transactions")
    records = [
        (file_name, batch_id, state, values)
        for file_name, feed, batch_id, file in parsed_files
        for state, values in file.records
        if feed == "transactions"
    ]
    bronze_df = jobs.bronze_ingest_transactions(spark, odd_dir)
    assert to_row_multiset(
        bronze_df,
        ["source_file", "batch_id", "record_state", "source_record_id", *columns],
    ) == Counter(
        (
            file_name,
            batch_id,
            state,
            values.get("transaction_id", "<NULL>"),
            *map(values.get, columns),
        )
        for file_name, batch_id, state, values in records
    )
    content_counts = Counter(
        (file_name, *sorted(values.items()))
        for file_name, _, state, values in records
        if state == "ok"
    )
    hash_counts = to_row_multiset(
        bronze_df.where("record_state = 'ok'"), ["source_file", "record_hash"]
    )
    assert sorted(hash_counts.values()) == sorted(content_counts.values())


def test_schema_evolution_reports_added_columns_and_non_null_counts(
    spark, odd_dir, parsed_files
):
    expected = Counter()
    for feed in {feed for _, feed, _, _ in parsed_files}:
        files = [
            (batch_id, file)
            for _, file_feed, batch_id, file in parsed_files
            if file_feed == feed
        ]
        columns = {
            *declared(feed),
            *(column for _, file in files for column in file.names or ()),
        }
        for batch_id in {batch_id for batch_id, file in files if file.records}:
            rows = [
                values
                for file_batch_id, file in files
                if file_batch_id == batch_id
                for _, values in file.records
            ]
            for column in columns:
                non_null_count = sum(column in row for row in rows)
                expected[
                    feed,
                    column,
                    batch_id,
                    len(rows),
                    non_null_count,
                    column not in declared(feed),
                ] += 1
    assert to_row_multiset(jobs.bronze_schema_evolution(spark, odd_dir)) == expected


def test_header_drift_matches_sequential_reference(spark, odd_dir, parsed_files):
    columns_by_feed, expected = {}, Counter()
    for file_name, feed, batch_id, file in parsed_files:
        known_columns = columns_by_feed.setdefault(feed, declared(feed))
        header = known_columns if file.names is None else file.names
        added, missing = tuple(sorted({*header} - {*known_columns})), tuple(
            sorted({*known_columns} - {*header})
        )
        has_drift = bool(added or missing)
        expected[
            file_name,
            feed,
            batch_id,
            file.names is not None,
            added,
            missing,
            header != known_columns and not has_drift,
            has_drift,
        ] += 1
        known_columns.extend([column for column in header if column in added])
    assert to_row_multiset(jobs.bronze_header_drift(spark, odd_dir)) == expected


@contextmanager
def stopping_before_the_ledger(monkeypatch):
    original_write = Warehouse.write

    def fail_on_loaded_files_write(self, table, *args):
        if "loaded_files" in table:
            raise OSError("stopped")
        original_write(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "write", fail_on_loaded_files_write)
        yield


def test_reports_are_empty_without_csv_files(spark, export, tmp_path):
    export.tables["landing_files"] = [
        {**export.tables["landing_files"][0], "file_name": "only.tmp"}
    ]
    source_dir = export.write(tmp_path / "export")
    for job in (
        jobs.bronze_ingest_all_feeds,
        jobs.bronze_schema_evolution,
        jobs.bronze_ingest_transactions,
    ):
        assert job(spark, source_dir, Settings()).isEmpty()
