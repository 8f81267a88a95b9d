"""Validate feeds against their declared required fields and accepted values, independently of the quality rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgersift.functions.sql import literal, alias_expressions, one_of
from ledgersift.functions.text import blank, is_not_blank
from ledgersift.operators.frames import union_all
from ledgersift.sources.feeds import FEEDS, Feed


def compute_conformance(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Count missing and unaccepted values by ``layer``, ``feed`` and source column, scanning each table once."""
    counts_df = union_all(
        _count_column_violations(FEEDS[feed], df).selectExpr(
            f"{literal(layer)} AS layer", f"{literal(feed)} AS feed", "*"
        )
        for layer, tables in layers.items()
        for feed, df in tables.items()
    )
    conforms_expr = "NOT (is_required AND missing_rows > 0) AND coalesce(unaccepted_rows, 0) = 0 AS conforms"
    return counts_df.selectExpr("*", conforms_expr)


def _count_column_violations(feed: Feed, df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_counts_expr(column: str) -> str:
        is_missing = (
            blank(column) if dtypes[column] == "string" else f"{column} IS NULL"
        )
        is_unaccepted = f"{is_not_blank(column)} AND NOT {one_of(column, feed.accepted.get(column, ()))}"
        field_exprs = {
            "column_name": literal(column),
            "row_count": "count(*)",
            "is_required": literal(column not in feed.optional),
            "missing_rows": f"count_if({is_missing})",
            "unaccepted_rows": (
                f"count_if({is_unaccepted})"
                if column in feed.accepted
                else "bigint(NULL)"
            ),
        }
        return f"struct({', '.join(alias_expressions(field_exprs))})"

    return df.selectExpr(
        f"inline(array({', '.join(build_counts_expr(column) for column in feed.columns if column in dtypes)}))"
    )
