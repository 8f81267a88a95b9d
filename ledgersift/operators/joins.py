"""Equi-joins that handle skewed join keys.

Broadcasts are never forced: compressed size is a poor guide, so Spark decides, using the actual size
at run time. Unless one side is small, a single pass over the key columns first finds the hot keys,
whose number is bounded. Their rows are salted across the shuffle partitions, and the matching rows
on the other side are replicated once per salt. No rows are dropped.

An evenly distributed side with small partitions is the build side of a shuffle hash join, which avoids a sort.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.staging import input_bytes, is_small, stage

# Keys with less than 1 / MAX_HOT_KEYS of the rows are left to adaptive query execution.
MAX_HOT_KEYS = 1000
# A join whose fan-out can exceed this is distributed across all shuffle partitions first.
HIGH_FAN_OUT = 64
# A hash table can't spill, so a side with more input bytes per shuffle partition uses a sort-merge join.
MAX_HASHED_BYTES = 16 * 1024 * 1024
# Full rows use more memory per input byte than the few columns of a lookup table.
_WHOLE_ROW_FACTOR = 8


@dataclass(frozen=True)
class LookupJoin:
    """A join on identically named columns to a lookup table with at most one row per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. With ``nulls_match``, keys are compared
    using null-safe equality.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key."""
    return enrich(df, [LookupJoin(lookup_df, on, how)])


def enrich(
    df: DataFrame,
    lookups: Sequence[LookupJoin],
    id_cols: Sequence[str] = (),
    as_stored: bool = False,
) -> DataFrame:
    """Apply several lookup joins keyed on columns of ``df``, detecting all hot keys in one pass.

    Pass ``id_cols`` if the rows have an identifier, so later filters can be pushed down to the scan.
    Set ``as_stored`` if ``df`` has not fanned out since it was read; it can then be the build side
    against a much larger lookup table.
    """
    small_flags = [is_small(spec.table) for spec in lookups]
    large_lookups = [spec for spec, small in zip(lookups, small_flags) if not small]
    is_large_input = any(small_flags) and not is_small(df)
    hot_keys_per_lookup = _find_hot_keys(df, [spec.on for spec in large_lookups])
    for spec, hot_keys in zip(large_lookups, hot_keys_per_lookup):
        df, lookup_df, on = _salt(df, spec.table, spec.on, hot_keys, "_salt", id_cols)
        if (
            as_stored
            and spec.how in ("left", "inner")
            and _should_hash_rows(df, lookup_df)
        ):
            df = df.hint("shuffle_hash")
        else:
            lookup_df = _hint_shuffle_hash_if_fits(lookup_df)
        df = _join(df, lookup_df, on, spec.how, spec.nulls_match).drop("_salt")
    for spec, small in zip(lookups, small_flags):
        if small:
            lookup_df = (
                _stage_if_overestimated(spec.table) if is_large_input else spec.table
            )
            df = _join(df, lookup_df, spec.on, spec.how, spec.nulls_match)
    return df


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate and skewed keys."""
    if (is_small(right) and not _has_high_fan_out(right, on)) or (
        is_small(left) and not _has_high_fan_out(left, on)
    ):
        return left.join(right, list(on))
    (left_hot_keys,), (right_hot_keys,) = _find_frequent_keys(
        left, [on]
    ), _find_frequent_keys(right, [on])
    # Salts come from partition ids, and a small side would have too few partitions.
    left, right = (
        df.repartition(_num_shuffle_partitions(df)) if is_small(df) else df
        for df in (left, right)
    )
    left, right, left_on = _salt(left, right, on, left_hot_keys, "_left_salt")
    right, left, right_on = _salt(right, left, on, right_hot_keys, "_right_salt")
    right = right if right_hot_keys else _hint_shuffle_hash_if_fits(right)
    return left.join(right, list(dict.fromkeys(left_on + right_on))).drop(
        "_left_salt", "_right_salt"
    )


def _hint_shuffle_hash_if_fits(df: DataFrame) -> DataFrame:
    return (
        df.hint("shuffle_hash")
        if input_bytes(df) <= MAX_HASHED_BYTES * _num_shuffle_partitions(df)
        else df
    )


def _should_hash_rows(df: DataFrame, lookup_df: DataFrame) -> bool:
    return _WHOLE_ROW_FACTOR * input_bytes(df) < min(
        input_bytes(lookup_df), MAX_HASHED_BYTES * _num_shuffle_partitions(df)
    )


def _stage_if_overestimated(df: DataFrame) -> DataFrame:
    """Stage a small table that Spark overestimates, or it would shuffle the other side before seeing the true size."""
    return df if is_small(df, by_estimate_only=True) else stage(df)


def _has_high_fan_out(df: DataFrame, on: Sequence[str]) -> bool:
    return not df.groupBy(*on).count().where(F.col("count") > HIGH_FAN_OUT).isEmpty()


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(on), how)
    aliases = {column: f"_other_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def _key_hash_expr(on: Sequence[str]) -> str:
    return "xxhash64(" + ", ".join(f"CAST({column} AS STRING)" for column in on) + ")"


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Run :func:`_find_frequent_keys`, or report no hot keys if ``df`` is small enough for one task."""
    return (
        _find_frequent_keys(df, join_keys)
        if join_keys and not is_small(df)
        else [[] for _ in join_keys]
    )


def _find_frequent_keys(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each join key, return the hashes of values that would each fill over half a shuffle partition."""
    k = min(2 * _num_shuffle_partitions(df), MAX_HOT_KEYS)
    sketches = [
        f"approx_top_k({_key_hash_expr(on)}, {k}, {10 * k})" for on in join_keys
    ]
    row_count, *top_k_per_key = df.selectExpr("count(*)", *sketches).first()
    return [
        [entry["item"] for entry in top_k if entry["count"] * k > row_count]
        for top_k in top_k_per_key
    ]


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[int],
    salt_col: str,
    id_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a salt column to both sides and to the join key, if there are hot keys.

    The salt is a hash of ``id_cols`` or, without them, the input partition id. The partition id also
    splits exact duplicates and, unlike a random number, is stable across task retries.
    """
    if not hot_keys:
        return skewed_df, replicated_df, list(on)
    num_salts = _num_shuffle_partitions(skewed_df)
    is_hot = F.expr(_key_hash_expr(on)).isin(list(hot_keys))
    salt_source = F.hash(*id_cols) if id_cols else F.spark_partition_id()
    row_salt = F.when(is_hot, F.pmod(salt_source, F.lit(num_salts))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        skewed_df.withColumn(salt_col, row_salt),
        replicated_df.withColumn(salt_col, all_salts),
        [*on, salt_col],
    )
