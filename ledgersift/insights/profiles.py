"""Profile raw columns to detect source data drift. Each feed is scanned once."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import literal, alias_expressions
from ledgersift.functions.text import blank, upper_code
from ledgersift.operators.frames import summarise, union_all
from ledgersift.sources.feeds import FEEDS

# 2^14 HyperLogLog registers give a standard error of 0.8 percent, in 8 KB per column.
_SKETCH_BITS = 14

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def profile_columns(
    read_feed: Callable[[str], DataFrame], feeds: Iterable[str]
) -> DataFrame:
    """Return each column's exact row count, blank count and max length, and its approximate distinct count."""

    def build_aggregations(column: str) -> dict[str, str]:
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        return {
            "blank_rows": f"count_if({blank(column)})",
            "max_length": f"max(length({column}))",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
        }

    return union_all(
        _aggregate_column_stats(read_feed(feed), feed, build_aggregations)
        for feed in feeds
    ).drop("batch_id")


def compute_null_rates(
    read_feed: Callable[[str], DataFrame], feeds: Iterable[str]
) -> DataFrame:
    """Return the null rate per column and batch, and its change from the feed's previous batch."""

    def build_aggregations(column: str) -> dict[str, str]:
        return {"null_rows": f"count(*) - count({column})"}

    previous_rate_expr = (
        "lag(null_rate) OVER (PARTITION BY feed, column_name ORDER BY batch_id)"
    )
    return (
        union_all(
            _aggregate_column_stats(read_feed(feed), feed, build_aggregations)
            for feed in feeds
        )
        .selectExpr("*", "null_rows / row_count AS null_rate")
        .selectExpr(
            "*",
            f"{previous_rate_expr} AS previous_null_rate",
            f"null_rate - {previous_rate_expr} AS rate_change",
        )
    )


def estimate_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 of parseable amounts per batch and currency."""
    amounts = payments.selectExpr(
        "_batch_id AS batch_id",
        f"{upper_code('currency')} AS currency",
        f"{parse_as('amount', 'decimal(12,2)')} AS amount",
    )
    quantiles = summarise(
        amounts,
        ["batch_id", "currency"],
        row_count="count(amount)",
        found=f"percentile_approx(amount, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})",
    )
    return quantiles.where("row_count > 0").selectExpr(
        "batch_id",
        "currency",
        "row_count",
        "found[0] AS p50",
        "found[1] AS p95",
        "found[2] AS p99",
    )


def _aggregate_column_stats(
    df: DataFrame, feed: str, build_aggregations: Callable[[str], dict[str, str]]
) -> DataFrame:
    """Compute statistics for all source columns in a single aggregation, returning one row per batch and column."""
    stat_structs = [
        f"struct({literal(column)} AS column_name, {', '.join(alias_expressions(build_aggregations(column)))})"
        for column in FEEDS[feed].columns
    ]
    batch_stats = summarise(
        df,
        ["_batch_id AS batch_id"],
        row_count="count(*)",
        columns=f"array({', '.join(stat_structs)})",
    )
    unpivoted_df = batch_stats.selectExpr(
        f"{literal(feed)} AS feed", "batch_id", "row_count", "inline(columns)"
    )
    return unpivoted_df.selectExpr(
        "feed", "column_name", "* EXCEPT (feed, column_name)"
    )
