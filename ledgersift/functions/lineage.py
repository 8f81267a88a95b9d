"""Lineage columns and identifiers for files, runs and records."""

from collections.abc import Sequence

from ledgersift.functions.sql import json_object

# Lineage columns on every Bronze and Silver row. Timestamps are UTC; exports have no file timestamps.
LINEAGE_TYPES = {
    "_source_file": "STRING",
    "_source_file_modified_at": "TIMESTAMP_NTZ",
    "_ingest_ts": "TIMESTAMP_NTZ",
    "_run_id": "STRING",
    "_batch_id": "BIGINT",
    "_source_record_id": "STRING",
    "_record_hash": "STRING",
}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)


def is_csv(file_name: str) -> str:
    """Check whether a file name ends in ``.csv`` (case-insensitive)."""
    return rf"({file_name} RLIKE r'(?i)\.csv\z')"


def batch_number(file_name: str) -> str:
    """Extract the batch number directly before ``.csv``, or null if it is missing or exceeds 18 digits."""
    return rf"try_cast(regexp_extract({file_name}, r'(?<!\d)(\d{{1,18}})\.csv\z', 1) AS BIGINT)"


def run_id(batch_id: str) -> str:
    """Derive a run ID, such as ``RUN-03``, from a batch ID column."""
    return f"concat('RUN-', IF({batch_id} BETWEEN 0 AND 9, '0', ''), CAST({batch_id} AS STRING))"


def format_run_id(batch_id: int) -> str:
    """Format an integer batch ID as a run ID. This is the Python equivalent of :func:`run_id`."""
    return f"RUN-{batch_id:02d}"


def record_id(key_columns: Sequence[str]) -> str:
    """Concatenate the key values with ``|``, replacing nulls with ``<NULL>``."""
    parts = ", ".join(f"coalesce({column}, '<NULL>')" for column in key_columns)
    return f"concat_ws('|', {parts})" if len(key_columns) > 1 else parts


def record_key(key_columns: Sequence[str]) -> str:
    """Return a human-readable key: the key value, or a composite key's non-null values separated by ``|``."""
    return (
        f"concat_ws('|', {', '.join(key_columns)})"
        if len(key_columns) > 1
        else key_columns[0]
    )


def record_hash(
    columns: Sequence[str],
    corrupt_record: str = "NULL",
    extra_exprs: Sequence[str] = (),
) -> str:
    """Compute the SHA-256 hash of a record's content. Null ``extra_exprs`` do not affect the hash."""
    content = json_object(
        [*columns, f"CAST({corrupt_record} AS STRING) AS _corrupt_record"]
    )
    return f"sha2(concat_ws('', {', '.join([content, *extra_exprs])}), 256)"
