"""Compare tables as multisets of rows."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgersift.statements import PACKAGE_DIR, StatementRegistry
from tests.support.exports import TABLES

STATEMENTS = StatementRegistry(PACKAGE_DIR)


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB over the tables of an export."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def to_row_multiset(
    table: DataFrame | pa.Table, columns: Sequence[str] | None = None
) -> Counter:
    """Return a multiset of row tuples, with timestamps in UTC and floats rounded to ten significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        _normalize_value(list(row.values()))
        for row in table.select(columns or table.column_names).to_pylist()
    )


def assert_rows_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same rows in any order, comparing only the columns of ``expected``."""
    columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows = to_row_multiset(actual, columns)
    expected_rows = to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_sql(
    actual: DataFrame, statement: str, source_dir: str, allow_empty: bool = False
) -> None:
    """Assert that ``actual`` matches the rows and column type categories of a SQL statement run on an export."""
    expected = run_sql(STATEMENTS.query(statement), source_dir)
    assert allow_empty or len(
        expected
    ), f"{statement} gives no rows, which proves nothing"
    actual_schema = to_arrow_schema(actual.schema)
    for column in expected.schema:
        assert _get_type_category(
            actual_schema.field(column.name).type
        ) == _get_type_category(column.type), column.name
    assert_rows_equal(actual, expected)


def get_statement_columns(statement: str, source_dir: str) -> list[str]:
    """Return the output column names of a SQL statement, in order."""
    return run_sql(f"DESCRIBE {STATEMENTS.query(statement)}", source_dir)[
        "column_name"
    ].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Disable automatic broadcast joins and partition coalescing so small test tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _get_type_category(data_type: pa.DataType) -> str:
    """Return the type category, grouping integers with scale-0 decimals: DuckDB widens integers and sums them as decimals."""
    is_integral = pa.types.is_integer(data_type) or (
        pa.types.is_decimal(data_type) and data_type.scale == 0
    )
    return "integer" if is_integral else re.match("[a-z]+", str(data_type))[0]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}") if abs(value) > 1e-13 else 0.0
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value
