"""Idempotent Parquet sinks that apply each micro-batch exactly once, even if Spark replays it.

Late data must never be dropped, so streaming state can never expire. It is therefore stored in
these tables rather than in the executors' state stores. Micro-batch 0 resets a table, because a
stream without a checkpoint reprocesses all of its input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.sql import one_of
from ledgersift.settings import DEFAULTS
from ledgersift.sources import filesystem
from ledgersift.sources.warehouse import Warehouse

BUCKET_COLUMNS = ("_buckets", "_bucket")


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one partition per micro-batch."""

    warehouse: Warehouse
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, batch_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Append a micro-batch, overwriting any previous attempt, and read it back."""
        partition_path = f"{self.name}/_micro_batch={micro_batch_id}"
        if micro_batch_id == 0:
            _truncate_if_exists(self.warehouse, self.name)
        self.warehouse.write(partition_path, batch_df, self.partition_by)
        return self.warehouse.read(partition_path, self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a micro-batch ID less than ``before``."""
        df = self.warehouse.read_or_empty(
            self.name, f"{self.schema}, _micro_batch BIGINT"
        )
        return (df if before is None else df.where(f"_micro_batch < {before}")).drop(
            "_micro_batch"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A hash-bucketed table with one row per key. A merge rewrites only the affected buckets.

    Attributes:
        combine: Reduces a DataFrame with the table's schema to one row per key.
        buckets: The number of buckets to use when creating the table.
    """

    warehouse: Warehouse
    name: str
    schema: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = DEFAULTS.stream_buckets

    def merge(self, batch_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Upsert a micro-batch and return the rewritten buckets, including their bucket columns.

        Merged buckets are written to a staging table before they overwrite the target. A replayed
        micro-batch reuses the staged result, so it neither double-counts rows nor reads partially
        overwritten buckets.
        """
        staging_table = f"control/merges/{self.name}"
        if micro_batch_id == 0:
            _truncate_if_exists(self.warehouse, staging_table)
            initial_df = self._bucketed(self.combine(batch_df), self.buckets)
            self.warehouse.write(self.name, initial_df, BUCKET_COLUMNS)
            return self._stored(self.name)
        if not (
            self.warehouse.is_complete(staging_table)
            and self.warehouse.exists(f"{staging_table}/_micro_batch={micro_batch_id}")
        ):
            merged_df = self._merged(batch_df).selectExpr(
                "*", f"{micro_batch_id} AS _micro_batch"
            )
            self.warehouse.write(staging_table, merged_df, ["_micro_batch"])
        staged_df = self._stored(staging_table).drop("_micro_batch")
        self.warehouse.write_partitions(self.name, staged_df, BUCKET_COLUMNS)
        return staged_df

    def read(self) -> DataFrame:
        """Read the table without its bucket columns."""
        return self._stored(self.name).drop(*BUCKET_COLUMNS)

    def _merged(self, batch_df: DataFrame) -> DataFrame:
        num_buckets = self._bucket_count()
        affected_buckets = [
            row[0]
            for row in self._bucketed(batch_df, num_buckets)
            .select("_bucket")
            .distinct()
            .collect()
        ]
        existing_df = (
            self._stored(self.name)
            .where(one_of("_bucket", affected_buckets))
            .drop(*BUCKET_COLUMNS)
        )
        return self._bucketed(
            self.combine(existing_df.unionByName(batch_df)), num_buckets
        )

    def _bucket_count(self) -> int:
        """Return the bucket count, which is fixed by the first non-empty write regardless of later settings."""
        partition_paths = filesystem.glob(
            self.warehouse.spark, self.warehouse.path(f"{self.name}/_buckets=*")
        )
        return (
            int(partition_paths[0].rpartition("=")[2])
            if partition_paths
            else self.buckets
        )

    def _bucketed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{num_buckets} AS _buckets",
            f"pmod(hash({', '.join(self.key)}), {num_buckets}) AS _bucket",
        )

    def _stored(self, table: str) -> DataFrame:
        return self.warehouse.read_or_empty(
            table, f"{self.schema}, _buckets INT, _bucket INT"
        )


def _truncate_if_exists(warehouse: Warehouse, table: str) -> None:
    """Truncate a table partitioned by micro-batch, if a previous stream created it."""
    if warehouse.exists(table):
        warehouse.write(
            table,
            warehouse.spark.range(0).selectExpr("id", "id AS _micro_batch"),
            ["_micro_batch"],
        )
