"""Read and write Parquet tables under a warehouse root directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.errors import SnapshotError
from ledgersift.functions.sql import quote_identifier
from ledgersift.operators.frames import empty_table
from ledgersift.settings import Settings
from ledgersift.sources import filesystem


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``root``, identified by relative paths such as ``silver/cards``."""

    spark: SparkSession
    root: str

    @classmethod
    def for_run(cls, spark: SparkSession, settings: Settings) -> "Warehouse":
        """Return the warehouse at ``settings.output_dir``, or a new one in the cluster's shared directory."""
        return cls(
            spark, settings.output_dir or filesystem.new_shared_path(spark, "output")
        )

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.root.rstrip('/')}/{table}"

    def relation(self, table: str) -> str:
        """Return a SQL identifier for the table that is valid in any session and working directory."""
        return f"parquet.{quote_identifier(filesystem.qualify_path(self.spark, self.path(table)))}"

    def exists(self, table: str) -> bool:
        """Return True if the table's path exists, even if the write is incomplete."""
        return filesystem.exists(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return True if the last write to the table left a ``_SUCCESS`` marker."""
        return self.exists(f"{table}/_SUCCESS")

    def holds(self, tables: Iterable[str]) -> bool:
        """Return True if all the tables are complete, and False if none of them exists.

        Raises:
            SnapshotError: If only some of the tables exist, or if one is partially written.
        """
        tables = set(tables)
        if not any(map(self.exists, tables)):
            return False
        if incomplete := sorted(
            table for table in tables if not self.is_complete(table)
        ):
            raise SnapshotError(
                f"These tables are missing or incomplete; refresh the warehouse: {', '.join(incomplete)}"
            )
        return True

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        partitions: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table or selected partitions. Passing a schema avoids opening files for schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if not partitions:
            return reader.parquet(self.path(table))
        partition_paths = [
            self.path(f"{table}/{partition}") for partition in partitions
        ]
        return reader.option("basePath", self.path(table)).parquet(*partition_paths)

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet."""
        return (
            self.read(table, schema)
            if self.exists(table)
            else empty_table(self.spark, schema)
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table or a single partition directory, even if ``df`` is empty."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self.path(table), partitionBy=list(partition_by) or None)

    def write_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table), partitionBy=list(partition_by))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        self.write(table, df)
        return self.read(table, df.schema)
