"""Parse CSV file contents into Bronze rows without discarding malformed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgersift.functions import csv_text
from ledgersift.functions.dates import to_utc_ntz
from ledgersift.functions.lineage import LINEAGE_TYPES, record_hash, record_id, run_id
from ledgersift.functions.sql import alias_expressions
from ledgersift.sources.feeds import LOADABLE_FEEDS

METADATA_TYPES = {
    **LINEAGE_TYPES,
    "_rescued_data": "STRING",
    "_corrupt_record": "STRING",
    "_load_id": "INT",
}
METADATA_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in METADATA_TYPES.items()
)


@dataclass(frozen=True)
class FeedLayout:
    """The string columns of a feed's Bronze table: declared columns, then those added by schema evolution."""

    feed: str
    added: Sequence[str] = ()

    @property
    def declared(self) -> tuple[str, ...]:
        """The declared source columns, or an empty tuple for an unregistered feed."""
        return LOADABLE_FEEDS[self.feed].columns if self.feed in LOADABLE_FEEDS else ()

    @property
    def stored_names(self) -> dict[str, str]:
        """The mapping from header names to table column names.

        Spark column names are case-insensitive, so collisions are resolved by appending underscores.
        """
        used_names = {name.upper() for name in METADATA_TYPES}
        column_mapping = {}
        for name in (*self.declared, *self.added):
            stored_name = name
            while stored_name.upper() in used_names:
                stored_name += "_"
            used_names.add(stored_name.upper())
            column_mapping[name] = stored_name
        return column_mapping

    @property
    def schema(self) -> StructType:
        """The full table schema, including metadata columns."""
        data_fields = [
            StructField(name, StringType()) for name in self.stored_names.values()
        ]
        return StructType(data_fields + StructType.fromDDL(METADATA_SCHEMA).fields)


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the trimmed fields of each file's first line, or null if it has no lines."""
    with_line = files.selectExpr("*", f"{csv_text.first_line('content')} AS _line")
    return with_line.selectExpr(
        *files.columns, f"{csv_text.header_fields('_line')} AS header"
    )


def parse_records(files: DataFrame, layout: FeedLayout) -> DataFrame:
    """Parse a feed's files into one row per record. ``files`` must include ``batch_id`` and ``header``.

    Fields are mapped to columns by header name, and extra fields go to ``_rescued_data``. A corrupt
    record (too few fields or an unclosed quote) keeps only its raw text, in ``_corrupt_record``.
    """
    # Added column names come from the data, so use placeholder aliases in SQL until the final rename.
    aliases = {name: name for name in layout.declared} | {
        name: f"_added_{i}" for i, name in enumerate(layout.added)
    }
    positions = [F.array_position("header", name).cast("int") - 1 for name in aliases]
    with_positions = files.withColumns(
        {"_positions": F.array(*positions), "_width": F.size("header")}
    )
    explode_expr = f"explode({csv_text.records('content')}) AS _line"
    lines = with_positions.selectExpr(
        "file_name", "modified_at", "batch_id", "_positions", "_width", explode_expr
    )
    parsed = lines.selectExpr("*", f"{csv_text.fields('_line')} AS _fields").selectExpr(
        "*",
        f"size(_fields) < _width OR {csv_text.ends_inside_quotes('_line')} AS _is_broken",
    )
    value_exprs = {
        alias: f"IF(_is_broken, NULL, nullif(get(_fields, _positions[{i}]), ''))"
        for i, alias in enumerate(aliases.values())
    }
    extra_fields = "to_json(slice(_fields, _width + 1, size(_fields)))"
    metadata_exprs = {
        "_source_file": "file_name",
        "_source_file_modified_at": "modified_at",
        "_ingest_ts": to_utc_ntz("current_timestamp()"),
        "_run_id": run_id("batch_id"),
        "_batch_id": "batch_id",
        "_rescued_data": f"IF(NOT _is_broken AND size(_fields) > _width, {extra_fields}, NULL)",
        "_corrupt_record": "IF(_is_broken, _line, NULL)",
    }
    df = _with_record_id_and_hash(
        parsed.selectExpr(*alias_expressions(value_exprs | metadata_exprs)),
        layout,
        aliases,
    )
    return df.toDF(*layout.stored_names.values(), *df.columns[len(aliases) :])


def _with_record_id_and_hash(
    df: DataFrame, layout: FeedLayout, aliases: dict[str, str]
) -> DataFrame:
    """Add the record ID and hash. Null added columns are ignored to keep hashes stable as the schema evolves."""
    added = F.struct(
        *(F.col(aliases[name]).alias(name) for name in sorted(layout.added))
    )
    df = df.withColumn(
        "_added",
        F.to_json(added, {"ignoreNullFields": "true"}) if layout.added else F.lit("{}"),
    )
    lineage_exprs = {
        "_source_record_id": (
            record_id(LOADABLE_FEEDS[layout.feed].key)
            if layout.declared
            else "string(NULL)"
        ),
        "_record_hash": record_hash(
            layout.declared,
            "_corrupt_record",
            ["nullif(_added, '{}')", "_rescued_data"],
        ),
    }
    return df.selectExpr("* EXCEPT (_added)", *alias_expressions(lineage_exprs))
