"""Role-based column masking. Masks are applied as projections and never modify stored data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.concurrency import map_in_parallel
from ledgersift.functions.sql import quote_identifier, literal, alias_expressions
from ledgersift.functions.text import has_personal_data
from ledgersift.governance.classification import (
    CLASSIFIED,
    PRIVILEGED_ROLE,
    REVEALING,
    classified_columns,
)
from ledgersift.operators.frames import constant_table, summarise, union_all
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.raw import RawFeeds
from ledgersift.sources.views import ViewDefinition

CLASSIFIED_FEEDS = tuple(feed for feed in FEEDS if classified_columns(feed))


def get_role_masks(table: str, role: str | None) -> dict[str, str]:
    """Return the mask expression for each column restricted for a role. Unknown roles are unprivileged."""
    if role == PRIVILEGED_ROLE:
        return {}
    return {
        entry.column: entry.mask(entry.column)
        for entry in CLASSIFIED + REVEALING
        if entry.table == table
    }


def apply_masks(df: DataFrame, table: str, role: str | None) -> DataFrame:
    """Apply a role's column masks to a Bronze, Silver or Gold table, or to ``quarantine_records``."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in get_role_masks(table, role).items()
            if name in df.columns
        }
    )


def view_name(table: str, role: str) -> str:
    """Return the quoted view name for a table and role."""
    return quote_identifier(f"{table}_for_{role}")


def build_view_definitions(raw: RawFeeds, roles: Sequence[str]) -> list[ViewDefinition]:
    """Build a masked view definition for each role and classified feed."""

    def build_definition(feed: str, role: str) -> ViewDefinition:
        masks = get_role_masks(feed, role)
        name = view_name(feed, role)
        columns = ", ".join(
            alias_expressions(
                {column: masks.get(column, column) for column in raw.rows(feed).columns}
            )
        )
        statement = f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {columns} FROM ({raw.query(feed)})"
        return ViewDefinition("masked", feed, name, statement, role)

    return [build_definition(feed, role) for role in roles for feed in CLASSIFIED_FEEDS]


def measure_exposure(
    tables: Mapping[str, DataFrame], roles: Sequence[str]
) -> DataFrame:
    """Count the values that each role's published view exposes, per classified column of the raw ``tables``.

    Views have no row ID, so rows are matched on the columns that are never masked. A raw value counts
    as unchanged if it appears in a matching view row. Only hashes are shuffled for the comparison.
    """
    spark = next(iter(tables.values())).sparkSession
    group_keys = ["feed", "column_name"]

    def unpivot_feed(feed: str) -> DataFrame:
        unmasked_columns = [
            name
            for name in tables[feed].columns
            if name not in get_role_masks(feed, None)
        ]
        raw_and_views = [
            tables[feed],
            *(spark.table(view_name(feed, role)) for role in roles),
        ]
        return union_all(
            _unpivot_classified_columns(df, feed, view_index, unmasked_columns)
            for view_index, df in enumerate(raw_and_views)
        )

    unpivoted_df = union_all(map_in_parallel(spark, unpivot_feed, tables).values())
    role_structs = (
        f"struct({literal(role)} AS role, least(count_if(viewer = 0), count_if(viewer = {view_index})) AS unchanged, "
        f"count_if(viewer = {view_index} AND has_pattern) AS patterns)"
        for view_index, role in enumerate(roles, start=1)
    )
    value_counts = summarise(
        unpivoted_df,
        [*group_keys, "context", "value"],
        filled="count_if(viewer = 0)",
        roles=f"array({', '.join(role_structs)})",
    )
    exposure_counts = summarise(
        value_counts.selectExpr(*group_keys, "filled", "explode(roles) AS shown"),
        ["shown.role AS role", *group_keys],
        filled_rows="sum(filled)",
        unchanged_rows="sum(shown.unchanged)",
        pattern_rows="sum(shown.patterns)",
    )
    expected_keys = (
        (role, feed, entry.column)
        for role in roles
        for feed in tables
        for entry in classified_columns(feed)
    )
    return (
        constant_table(spark, ["role", *group_keys], expected_keys)
        .join(exposure_counts, ["role", *group_keys], "left")
        .fillna(0)
    )


def _unpivot_classified_columns(
    df: DataFrame, feed: str, view_index: int, unmasked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null classified value. A ``view_index`` of 0 denotes the raw table."""
    stack_args = ", ".join(
        f"{literal(entry.column)}, string({entry.column})"
        for entry in classified_columns(feed)
    )
    stack_expr = (
        f"stack({len(classified_columns(feed))}, {stack_args}) AS (column_name, shown)"
    )
    unpivoted_df = df.selectExpr(
        f"xxhash64({', '.join(unmasked_columns)}) AS context", stack_expr
    )
    return unpivoted_df.where("shown IS NOT NULL").selectExpr(
        f"{literal(feed)} AS feed",
        "column_name",
        "context",
        "xxhash64(shown) AS value",
        f"{view_index} AS viewer",
        f"{has_personal_data('shown') if view_index else 'false'} AS has_pattern",
    )
