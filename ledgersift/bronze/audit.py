"""Audit reports for landed files and the data ingested from them."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.bronze.records import with_header
from ledgersift.bronze.tables import BronzeTables
from ledgersift.functions.csv_text import column_names
from ledgersift.functions.lineage import batch_number, is_csv
from ledgersift.functions.sql import quote_identifier, literal
from ledgersift.operators.frames import empty_table, summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.ranking import add_row_number, running_total
from ledgersift.operators.staging import stage
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.landing import filter_csv_files
from ledgersift.sources.raw import RawFeeds

_FILL_SCHEMA = "feed STRING, column_name STRING, batch_id BIGINT, row_count BIGINT, filled_rows BIGINT, is_added BOOLEAN"


def get_pending_files(files: DataFrame, raw_feeds: RawFeeds) -> DataFrame:
    """Return the CSV files with no ingested rows, numbered in load order within each feed."""
    loaded = (
        raw_feeds.deliveries(FEEDS)
        .selectExpr("feed", "source_file AS file_name")
        .distinct()
    )
    pending = (
        filter_csv_files(files)
        .select("file_name", "feed", "batch_id")
        .join(loaded, ["file_name", "feed"], "anti")
    )
    return add_row_number(pending, ["feed"], ["batch_id", "file_name"], "load_order")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each CSV header with the feed's expected schema at that point in the load order.

    Only the first occurrence of each column matters, so no sequential scan is needed: the expected
    schema is the declared columns plus those added by earlier files. Files with the same header and
    the same number of previously added columns share one comparison.
    """
    declared_cases = " ".join(
        f"WHEN {literal(name)} THEN array({', '.join(map(literal, feed.columns))})"
        for name, feed in FEEDS.items()
    )
    headers = stage(
        with_header(filter_csv_files(files)).selectExpr(
            "file_name", "feed", "batch_id", f"{column_names('header')} AS names"
        )
    ).selectExpr(
        "*",
        "struct(batch_id, file_name) AS turn",
        f"CASE feed {declared_cases} ELSE array() END AS declared",
    )
    undeclared = headers.selectExpr(
        "feed", "turn", "posexplode(array_except(names, declared)) AS (position, name)"
    )
    first_seen = summarise(
        undeclared, ["feed", "name"], debut="min(struct(turn, position))"
    )
    new_column_counts = summarise(
        first_seen, ["feed", "debut.turn.file_name AS file_name"], debuts="count(*)"
    )
    file_schemas = headers.join(
        new_column_counts, ["feed", "file_name"], "left"
    ).fillna({"debuts": 0})
    file_schemas = running_total(
        file_schemas, ["feed"], ["batch_id", "file_name"], "debuts", "seen"
    )
    file_schemas = file_schemas.selectExpr(
        "*", "struct(feed, names, int(seen - debuts) AS additions_known) AS variant"
    )

    added_columns = summarise(
        first_seen,
        ["feed"],
        additions="sort_array(collect_list(struct(debut, name))).name",
    )
    variants = (
        file_schemas.select("variant", "variant.*", "declared")
        .distinct()
        .join(added_columns, "feed", "left")
    )
    known_columns_expr = "concat(declared, coalesce(slice(additions, 1, additions_known), array())) AS known"
    schema_diffs = variants.selectExpr("*", known_columns_expr).selectExpr(
        "variant",
        "names IS NOT NULL AS has_header",
        "coalesce(sort_array(array_except(names, known)), array()) AS added_columns",
        "coalesce(sort_array(array_except(known, names)), array()) AS missing_columns",
        "coalesce(names != known AND sort_array(names) = sort_array(known), false) AS is_reordered",
    )
    file_diffs = lookup(
        file_schemas.select("file_name", "feed", "batch_id", "variant"),
        schema_diffs,
        ["variant"],
    )
    return file_diffs.selectExpr(
        "* EXCEPT (variant)",
        "size(added_columns) + size(missing_columns) > 0 AS has_drift",
    )


def compare_feed_batches(files: DataFrame) -> DataFrame:
    """Compare each feed's landed batches with the most common set of batches across feeds."""
    batch_expr = batch_number("file_name")
    feed_batches = summarise(
        files,
        ["feed"],
        batches=f"sort_array(collect_set({batch_expr}))",
        unnumbered_files=f"count_if({is_csv('file_name')} AND {batch_expr} IS NULL)",
    )
    batch_set_counts = summarise(feed_batches, ["batches"], feeds="count(*)")
    expected_batches = batch_set_counts.selectExpr(
        "max(struct(feeds, size(batches), batches)).batches"
    ).scalar()
    return feed_batches.withColumn("expected", expected_batches).selectExpr(
        "feed",
        "batches",
        "array_except(expected, batches) AS missing_batches",
        "array_except(batches, expected) AS unexpected_batches",
        "array_max(batches) AS latest_batch",
        "unnumbered_files",
        "batches = expected AND unnumbered_files = 0 AS is_consistent",
    )


def compute_batch_coverage(files: DataFrame) -> DataFrame:
    """Count files and feeds per landed batch, and flag the batches that cover every feed."""
    total_feeds = files.selectExpr("count(DISTINCT feed)").scalar()
    batch_files = filter_csv_files(files).where("batch_id IS NOT NULL")
    batch_counts = summarise(
        batch_files,
        ["batch_id"],
        file_count="count(*)",
        feed_count="count(DISTINCT feed)",
    )
    return batch_counts.withColumn("is_complete", F.col("feed_count") == total_feeds)


def count_rows_per_file(tables: BronzeTables) -> DataFrame:
    """Count the total, rescued and corrupt rows per source file in the Bronze tables."""
    return summarise(
        tables.metadata(tables.layouts()),
        [
            "_source_file AS source_file",
            "feed",
            "_batch_id AS batch_id",
            "_run_id AS run_id",
        ],
        row_count="count(*)",
        rescued_rows="count(_rescued_data)",
        corrupt_rows="count(_corrupt_record)",
    )


def count_rows_per_run(
    tables: BronzeTables, feeds: DataFrame, last_load_ids: Sequence[int]
) -> DataFrame:
    """Count the new files, new rows and cumulative rows per run and ``feed``.

    ``last_load_ids`` holds ``tables.last_load`` after each run. Files with no records are not counted.
    """
    files = summarise(
        tables.metadata(tables.layouts()),
        ["feed", "_load_id", "_source_file"],
        records="count(*)",
    )
    load_ranges = enumerate(pairwise([0, *last_load_ids]), start=1)
    runs = ", ".join(
        f"struct({run} AS run_no, {start} AS before, {end} AS after)"
        for run, (start, end) in load_ranges
    )
    is_new = "_load_id > before AND _load_id <= after"
    return summarise(
        union_all([files, feeds.distinct()], fill_missing=True).selectExpr(
            "*", f"inline(array({runs}))"
        ),
        ["run_no", "feed"],
        new_files=f"count_if({is_new})",
        new_rows=f"coalesce(sum(records) FILTER (WHERE {is_new}), 0)",
        total_rows="coalesce(sum(records) FILTER (WHERE _load_id <= after), 0)",
    )


def compute_column_completeness(tables: BronzeTables) -> DataFrame:
    """Count the non-null values per batch for each declared or added column."""
    reports = [empty_table(tables.spark, _FILL_SCHEMA)]
    for feed, layout in tables.layouts().items():
        if column_mapping := layout.stored_names:
            non_null_counts = F.array(
                *(
                    F.count(quote_identifier(column))
                    for column in column_mapping.values()
                )
            )
            counts_by_column = F.map_from_arrays(
                F.array(*map(F.lit, column_mapping)), non_null_counts
            )
            batch_counts = (
                tables.table(layout)
                .groupBy("_batch_id")
                .agg(F.count("*"), counts_by_column, F.lit(feed))
            )
            column_counts = batch_counts.toDF(
                "batch_id", "row_count", "per_name", "feed"
            ).selectExpr(
                "feed",
                "batch_id",
                "row_count",
                "explode(per_name) AS (column_name, filled_rows)",
            )
            reports.append(
                column_counts.withColumn(
                    "is_added", F.col("column_name").isin(list(layout.added))
                )
            )
    return union_all(reports)
