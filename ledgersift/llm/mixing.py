"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy and the remaining
0.4 is sampled. Each document is assigned an inclusion probability and ranked by the odds ratio of a
uniform random number to that probability. Documents are selected in rank order up to a fixed word
budget, so each source is within half a document of its target.

Random numbers are derived by hashing the id, so reruns are deterministic. The cutoff is computed
with distributed running totals, so no task has to hold an entire source.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgersift.llm.arrays import (
    flatten_binary_column,
    split_batches_by_size,
    is_space,
    find_word_bounds,
)
from ledgersift.llm.corpus import ROW_KEY, repeat_rows, text_hash, select_texts
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import LookupJoin, enrich
from ledgersift.operators.ranking import add_row_number, running_total
from ledgersift.operators.staging import stage

_TEXT_BYTES_PER_BATCH = 1 << 19


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = stage(docs.select("source").distinct()).withColumn(
        "is_null", F.isnull("source")
    )
    numbered_df = add_row_number(sources_df, [], ["is_null", "source"], "number")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered_df.select(
        "source",
        F.get(weight_array, ((F.col("number") - 1) % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def compute_source_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` size column based on each source's ``weight`` and ``source_size``.

    The budget, ``total_share`` times the combined size, is allocated by weight. Each target is capped
    at ``max_copies`` times the source's size, and the excess is redistributed to the other sources
    until no target exceeds its cap.
    """
    cap = max_copies * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (total_share * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * scale, cap.cast("double"))
            )
        scale = new_scale


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights_df`` maps each ``source`` to a ``weight``. Unlisted sources get zero weight, and null is
    treated as a regular source. Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (word count,
    split on ASCII whitespace), ``source_size``, ``target`` (see :func:`compute_source_targets`),
    ``copies`` and the ``inclusion`` probability of the sampled copy. Within a source, that probability
    is proportional to ``importance``, a column expression on ``docs``. It defaults to ``log1p(size)``,
    which samples very short texts less often and only slightly favours very long ones.

    Null or blank texts have size 0 and get only the guaranteed copies. Long texts are never
    truncated. Each input row with an id produces one output row, including duplicates. Rows with a
    null id and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    importance_col = (
        F.lit(None) if importance is None else F.greatest(importance, F.lit(0))
    ).cast("double")
    sizes_df = stage(
        _with_word_counts(
            select_texts(
                docs, text_hash(), "source", importance_col.alias("importance")
            )
        )
    )
    sizes_df = sizes_df.withColumn(
        "importance", F.coalesce("importance", F.log1p("size"))
    )
    sources_df = summarise(
        sizes_df, ["source"], source_size="sum(size)", mass="sum(size * importance)"
    )
    weights_df = summarise(
        weights_df, ["source AS weighed"], weight="sum(CAST(weight AS DOUBLE))"
    )
    sources_df = sources_df.join(weights_df, F.expr("source <=> weighed"), "left")
    sources_df = stage(
        sources_df.selectExpr(
            "source", "source_size", "mass", "greatest(weight, 0D) AS weight"
        )
    )

    guaranteed_copies_sql = "coalesce(floor(try_divide(target, source_size)), 0)"
    quotas_df = compute_source_targets(sources_df, total_share, max_copies).selectExpr(
        "*",
        f"{guaranteed_copies_sql} AS certain",
        f"target - {guaranteed_copies_sql} * source_size AS to_draw",
    )
    candidates_df = enrich(
        sizes_df, [LookupJoin(quotas_df, ["source"], "inner", nulls_match=True)]
    ).selectExpr(
        "*",
        "least(coalesce(try_divide(importance * to_draw, mass), 0D), 1D) AS inclusion",
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id), 12) + 0.5D) / pow(2, 52) AS draw",
    )
    odds_ratio_sql = "coalesce(try_divide(draw * (1 - inclusion), (1 - draw) * inclusion), double('inf'))"
    ranked_df = candidates_df.withColumn("pareto", F.expr(odds_ratio_sql)).drop(
        "importance", "mass", "weight"
    )
    totals_df = running_total(
        ranked_df, ["source"], ["pareto", "draw", *ROW_KEY], "size", "words_so_far"
    )
    copies_sql = (
        "certain + IF(size > 0 AND words_so_far - size / 2 <= to_draw, 1, 0) AS copies"
    )
    return totals_df.selectExpr(
        *ROW_KEY, "source", "size", "source_size", "target", "inclusion", copies_sql
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`, preserving ids and all other columns."""
    return repeat_rows(docs, summarise(plan_df, ROW_KEY, copies="sum(copies)"))


def _with_word_counts(texts_df: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            data, offsets = flatten_binary_column(batch["text"])
            word_counts = np.diff(find_word_bounds(~is_space(data), offsets)[2])
            yield batch.drop_columns("text").append_column(
                "size", pa.array(word_counts)
            )

    return texts_df.mapInArrow(
        count_words, texts_df.drop("text").schema.toNullable().add("size", LongType())
    )
