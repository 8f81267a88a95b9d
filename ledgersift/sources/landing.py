"""Read landing files as rows of ``file_name``, ``feed``, ``modified_at`` (UTC) and ``content``."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.dates import to_utc_ntz
from ledgersift.functions.lineage import batch_number, is_csv
from ledgersift.sources.streams import create_file_stream_reader, to_streaming_path

SCHEMA = "file_name STRING, feed STRING, modified_at TIMESTAMP_NTZ, content STRING"

_EXPORT_TABLE = "landing_files.parquet"


def read_exported_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``landing_files`` table of an export."""
    return spark.read.schema(SCHEMA).parquet(f"{source_dir}/{_EXPORT_TABLE}")


def stream_exported_files(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of :func:`read_exported_files`."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMA)
    return reader.parquet(to_streaming_path(spark, f"{source_dir}/{_EXPORT_TABLE}"))


def stream_landing_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files from ``<landing_dir>/<feed>/``, with additional ``path`` and ``length`` columns.

    A file isn't opened if its content isn't selected or a filter on its length excludes it.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = create_file_stream_reader(spark, files_per_batch).option(
        "pathGlobFilter", "*.[cC][sS][vV]"
    )
    return reader.load(
        f"{landing_dir}/*/", format="binaryFile", schema=schema
    ).selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "split_part(path, '/', -2) AS feed",
        f"{to_utc_ntz('modificationTime')} AS modified_at",
        "string(content) AS content",
        "path",
        "length",
    )


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only CSV files and add a ``batch_id`` parsed from the file name."""
    return files_df.where(is_csv("file_name")).selectExpr(
        "*", f"{batch_number('file_name')} AS batch_id"
    )
