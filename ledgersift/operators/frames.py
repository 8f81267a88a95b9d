"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.functions.sql import Scalar, literal


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. A balanced tree keeps plan analysis cheap for many inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to stack.")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    left = union_all(dfs[:mid], fill_missing)
    right = union_all(dfs[mid:], fill_missing)
    return left.unionByName(right, allowMissingColumns=fill_missing)


def stack_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Select the same SQL expressions from each table and union them, adding a ``table_name`` column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", *columns)
        for name, df in tables.items()
    )


def summarise(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    agg_cols = [
        F.expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, by)).agg(*agg_cols)


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a DataFrame from constants defined in code, such as a registry."""
    values = ", ".join("(" + ", ".join(map(literal, row)) + ")" for row in rows)
    return spark.sql(
        f"SELECT /*+ COALESCE(1) */ * FROM VALUES {values} AS constants({', '.join(columns)})"
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)
