"""Estimate DataFrame sizes and materialize intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import clone_session
from ledgersift.sources.filesystem import new_temporary_folder, temporary_folder
from ledgersift.sources.warehouse import Warehouse

_MEGABYTE = 1024 * 1024

# By default Parquet checks sizes only every 100 rows, and Spark decodes thousands of rows of a row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 * _MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables, counting repeated scans only once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(table.stats().sizeInBytes())) for table in tables.values())


def is_small(df: DataFrame, by_estimate_only: bool = False) -> bool:
    """Return whether a DataFrame is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a join as the product of its sides, so it never considers a cleaned table small.
    A DataFrame without fan-out is also bounded by its input file size, and either bound is
    sufficient. Stage a DataFrame that fans out before calling this.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if not by_estimate_only and input_bytes(df) <= threshold:
        return True
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def stage(
    df: DataFrame, bulky: bool = False, owner: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to the shared staging folder and read it back.

    This truncates its lineage, survives executor loss and gives Spark accurate size statistics.
    Set ``bulky`` if rows may be megabytes each; small row groups then limit a task to a few at a time.
    ``owner`` is the session whose staging folder to use, if the DataFrame belongs to a sibling session.
    """
    return _materialize_to_folder(
        new_temporary_folder(owner or df.sparkSession), df, bulky
    )


@contextmanager
def staged(df: DataFrame, bulky: bool = False) -> Iterator[DataFrame]:
    """Context manager version of :func:`stage` that deletes the staged files on exit."""
    with temporary_folder(df.sparkSession) as folder:
        yield _materialize_to_folder(folder, df, bulky)


def _materialize_to_folder(folder: str, df: DataFrame, bulky: bool) -> DataFrame:
    warehouse = Warehouse(df.sparkSession, folder)
    if not bulky:
        return warehouse.publish("rows", df)
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(warehouse.path("rows"))
    return warehouse.read("rows", df.schema)


def read_in_small_batches(staged_df: DataFrame) -> DataFrame:
    """Reread a staged table with Arrow batches of about 1 MB, leaving the caller's session unchanged."""
    session = clone_session(
        staged_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_MEGABYTE)},
    )
    (folder,) = {unquote(file).rpartition("/")[0] for file in staged_df.inputFiles()}
    return session.read.schema(staged_df.schema).parquet(folder)


def stage_if_costly(df: DataFrame, readers: int = 1) -> DataFrame:
    """Stage a DataFrame unless it is small and can be inlined into a single consumer's plan."""
    return df if readers <= 1 and is_small(df) else stage(df)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan across more tasks if its files are too small to use all cores.

    Raw text compresses so well that a few megabytes take seconds to parse and hash. Larger
    inputs already have a task per core and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.hint("rebalance")
        if _MEGABYTE <= input_bytes(df) < 4 * _MEGABYTE * parallelism
        else df
    )
