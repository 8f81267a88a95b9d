"""Select and rank rows per group without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.operators.frames import summarise
from ledgersift.operators.staging import stage


def max_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, treating null as lowest.

    The remaining columns break ties, so the result never depends on row order. Partial aggregation
    shuffles only one row per key and task, however many duplicates the key has.
    ``count_as`` names an optional output column for the key's input row count.
    """
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_cols)
    ]
    count_agg = {count_as: "count(*)"} if count_as else {}
    max_df = summarise(
        df,
        key_cols,
        _winner=f"max(struct({', '.join([*order_cols, *other_cols])}))",
        **count_agg,
    )
    return max_df.selectExpr(*key_cols, "_winner.*", *count_agg)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark turns the filter on the rank into a limit on both sides of the shuffle, so each task
    shuffles at most ``limit`` rows per group.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {output_col}").where(
        f"{output_col} <= {limit}"
    )


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, ordered by ``order_cols`` ascending with nulls first."""
    return running_total(df, group_cols, order_cols, "1", output_col)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of the SQL expression ``value_expr`` per group, including the current row.

    The rows are range-partitioned into similar sizes. Each partition is summed independently and offset
    by the preceding partitions, so no task needs a whole group and ``group_cols`` may be empty. Staging
    fixes the partition boundaries, which Spark determines by sampling.
    """
    partitioned_df = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_slice"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = summarise(
        partitioned_df, partition_cols, _sum=f"sum({value_expr})"
    ).select(
        *partition_cols,
        (F.sum("_sum").over(offset_window) - F.col("_sum")).alias("_offset"),
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_key = F.struct(*partition_cols).alias("_part")
    joined_df = partitioned_df.select("*", partition_key).join(
        offsets.select(partition_key, "_offset"), "_part"
    )
    return joined_df.select(
        *df.columns,
        (F.col("_offset") + F.sum(F.expr(value_expr)).over(window)).alias(output_col),
    )
