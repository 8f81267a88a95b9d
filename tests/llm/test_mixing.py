import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_document_rows,
    split_words,
)
from tests.support.compare import LARGE_DATA_CONF, to_row_multiset, session_conf


def reference_target_counts(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    remaining_weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while remaining_weights:
        budget_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        allocations = {
            source: weight * budget_per_weight
            for source, weight in remaining_weights.items()
        }
        targets |= {
            source: 2 * source_sizes[source]
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        } or allocations
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in targets
        }
    return targets


def assert_production_mix(plan_rows: list, rows: list[tuple]) -> None:
    expected_sizes = [
        (doc_id, source, len(split_words(text or "")))
        for doc_id, text, source in rows
        if doc_id is not None
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan_rows) == Counter(
        expected_sizes
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    source_sizes = Counter(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, target in reference_target_counts(source_sizes).items():
        source_rows, min_copies = rows_by_source[source], target // max(
            source_sizes[source], 1
        )
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            min_copies <= row.copies <= min(min_copies + 1, 2) for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_job_meets_every_target_within_half_a_document(spark, corpus_dir):
    plan_rows = jobs.source_mix(spark, corpus_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_production_mix(plan_rows, read_document_rows(corpus_dir))


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(spark):
    rows = make_edge_case_rows() + [(30, None, "only blank")]
    docs_df = create_documents_df(spark, rows, clashing=True)
    plan_df = jobs.plan_production_mix(docs_df)
    assert_production_mix(plan_df.collect(), rows)
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = Counter(
        (row.doc_id, "mine") for row in plan_df.collect() for _ in range(row.copies)
    )
    assert to_row_multiset(mixed_df, ["doc_id", "copies"]) == expected


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, "", source)
            for n, source in enumerate([None, "b", "\U0001f600", "B", "￠", "b"])
        ],
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "￠": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_skewed_source_is_sampled_by_importance_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark,
        [
            (n, "w " * rng.randint(5, 15), "hot" if n % 7 else "unlisted")
            for n in range(7000)
        ],
    )
    weights_df = spark.createDataFrame([("hot", 1)], "source string, weight int")
    importance = F.col("doc_id") % 3 + 1
    plan_df = plan_mix(
        docs_df, weights_df, total_share=0.4 * 6 / 7, importance=importance
    )
    plan_rows = plan_df.collect()
    assert not any(row.copies for row in plan_rows if row.source == "unlisted")
    for remainder, expected_rate in enumerate([0.2, 0.4, 0.6]):
        copies_and_probs = [
            (row.copies, row.inclusion)
            for row in plan_rows
            if row.source == "hot" and row.doc_id % 3 == remainder
        ]
        assert np.mean(copies_and_probs, axis=0) == pytest.approx(
            [expected_rate] * 2, abs=0.03
        )
    baseline_copies = Counter((row.doc_id, row.copies) for row in plan_rows)
    with session_conf(spark, LARGE_DATA_CONF):
        for seed in (0, 1):
            rerun_df = plan_mix(
                docs_df.repartition(5),
                weights_df,
                0.4 * 6 / 7,
                importance=importance,
                seed=seed,
            )
            assert (
                to_row_multiset(rerun_df, ["doc_id", "copies"]) == baseline_copies
            ) == (seed == 0)


def test_empty_input_returns_no_rows(spark):
    assert jobs.plan_production_mix(create_documents_df(spark, [])).isEmpty()
