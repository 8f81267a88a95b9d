import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from ledgersift.llm import jobs
from ledgersift.llm.top_k import BlockIndex, quantize, top_k
from tests.llm.corpora import run_reference_sql
from tests.support.compare import assert_rows_equal, to_row_multiset


def table(spark, rows: list[tuple]):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.selectExpr(
        "*", "'mine' AS score", "'mine' AS shard", "'mine' AS rank"
    )


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )
    return results


@pytest.mark.parametrize("magnitude", [2, 10**5, 10**9])
def test_ties_duplicates_and_large_components_match_brute_force_across_shards(
    spark, magnitude
):
    rng = random.Random(magnitude)
    rows = [
        (n - 50, [rng.randint(-magnitude, magnitude) for _ in range(6)])
        for n in range(400)
    ]
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    result_df = top_k(
        table(spark, rows[::20]), table(spark, rows), shard_vectors=150, group_queries=8
    )
    assert to_row_multiset(result_df) == reference_top_k(rows[::20], rows, 5)


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-100, 100, (40, 32))[rng.integers(0, 40, 8000)]
        + rng.integers(-5, 5, (8000, 32))
    ) * 1.0
    index = BlockIndex(np.arange(8000), vectors)
    _, ids = index.search(vectors[:50], 5)
    assert (ids == np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :5]).all()
    assert index.blocks_scored < 0.15 * 50 * 8000 / 16


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, -2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 5, 7])]
    edge_case_df = table(
        spark, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    assert to_row_multiset(top_k(edge_case_df, edge_case_df, k=9)) == reference_top_k(
        [valid_rows[0], *valid_rows[2:]], valid_rows, 9
    )


def test_quantize_floors_components_and_drops_null_or_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
        (6, []),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert to_row_multiset(quantize(embeddings_df)) == {(1, (128, -1)): 1, (6, ()): 1}


def test_raises_when_scores_may_overflow(spark):
    overflow_df = table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_df, overflow_df).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k(empty_df, non_empty_df).isEmpty()
        and top_k(non_empty_df, empty_df).isEmpty()
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        jobs.nearest_vectors(spark, corpus_dir),
        run_reference_sql("nearest_vectors", corpus_dir),
    )
