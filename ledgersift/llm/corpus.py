"""Helpers for reading documents and joining operator decisions back to the original rows.

Operators use their own internal columns to avoid name collisions with other input columns.
Rows with a null ``doc_id`` are dropped, since no result could refer to them. Null text is treated as empty.
Decisions are joined on id and text hash, so different texts that share an id are never confused.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgersift.operators.staging import input_bytes

ROW_KEY = ["doc_id", "text_hash"]

# Spark schedules at most one scan task per this many input bytes.
_BYTES_PER_TASK = 4 << 20
_MAX_UNTUNED_TASKS = 4096


def text_hash() -> Column:
    """Return the ``text_hash`` column of the join key :data:`ROW_KEY`."""
    return F.xxhash64(_text_bytes()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes, both non-null, plus ``extra_columns``.

    Repartitions inputs that take seconds to process but are too small to give every core a task.
    """
    texts = _select_with_doc_id(docs, _text_bytes().alias("text"), *extra_columns)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts.repartition(parallelism)
        if 1 <= input_bytes(docs) / _BYTES_PER_TASK < parallelism
        else texts
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Pack each document into a ``row`` struct and join it to ``decisions``, which must be unique per row key.

    Decisions are narrow and not skewed, so they are the build side of a shuffle hash join, which avoids sorting texts.
    """
    keyed_docs = _select_with_doc_id(docs, text_hash(), F.struct("*").alias("row"))
    return keyed_docs.join(decisions.hint("shuffle_hash"), ROW_KEY, how)


def repeat_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to the ``copies`` value for its row key.

    Keys missing from ``copy_counts`` are dropped. Rows that share a key are deduplicated first.
    """
    joined = join_decisions(
        docs, copy_counts.where("copies > 0").select(*ROW_KEY, "copies"), "inner"
    )
    key_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = joined.withColumn("number", F.row_number().over(key_window)).where(
        "number = 1"
    )
    return deduplicated.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def group_by_partition(
    df: DataFrame, partition_column: str, num_partitions: int
) -> GroupedData:
    """Group rows by an integer column that identifies ``num_partitions`` partitions of similar size.

    Partitions are assigned to tasks round-robin, since hashing would give some tasks several and others none.
    """
    max_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_UNTUNED_TASKS,
    )
    return df.repartitionById(
        max(1, min(num_partitions, max_tasks)), partition_column
    ).groupBy(partition_column)


def _select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), *columns
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))
