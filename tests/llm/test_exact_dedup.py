from collections import Counter

import pytest

from ledgersift.llm import exact_dedup, jobs
from ledgersift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ledgersift.operators.staging import stage
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    run_reference_sql,
)
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    to_row_multiset,
    session_conf,
)


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    docs = set(get_eligible_rows(rows))
    expected = Counter()
    for doc_id, text in docs:
        group_ids = [other_id for other_id, other_text in docs if other_text == text]
        expected[doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids)] += 1
    return expected


@pytest.mark.parametrize("sieve_words", [1, exact_dedup.FILTER_WORDS])
def test_edge_cases_and_shared_prefixes_match_reference_for_any_filter_size(
    spark, sieve_words
):
    rows = make_edge_case_rows() + [
        (20 + n, "p" * 500 + suffix)
        for n, suffix in enumerate(["a", "b", "a", "A", "a ", "é", "é"])
    ]
    assert to_row_multiset(
        find_exact_duplicates(
            create_documents_df(spark, rows, clashing=True), sieve_words=sieve_words
        )
    ) == reference_exact_dedup(rows)


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        exact_dedup, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    find_exact_duplicates(
        create_documents_df(
            spark, [(1, "abcd"), (2, "abce"), (3, "xbcd"), (4, "abcde"), (5, "abcd")]
        ),
        prefix_bytes=2,
    )
    assert to_row_multiset(
        staged_dfs[0].where("full_hash IS NOT NULL"), ["doc_id"]
    ).keys() == {(1,), (2,), (5,)}


def test_skewed_duplicate_group_matches_reference(spark):
    rows = [(n, "same" if n % 2 else f"text {n}") for n in range(600)]
    with session_conf(spark, LARGE_DATA_CONF):
        assert to_row_multiset(
            find_exact_duplicates(create_documents_df(spark, rows))
        ) == reference_exact_dedup(rows)


def test_dedup_keeps_full_row_with_largest_id(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b")],
        clashing=True,
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_row_multiset(deduped_df, ["doc_id", "kept"]) == {
        (2, "mine"): 1,
        (4, "mine"): 1,
        (5, "mine"): 1,
    }


def test_result_columns_override_passthrough_columns(spark):
    result_df = find_exact_duplicates(
        create_documents_df(spark, [(1, "a", "web")], clashing=True),
        carry=["source", "kept", "length"],
    )
    assert to_row_multiset(result_df) == {(1, 1, 1, True, "web", "mine"): 1}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        jobs.exact_copy_groups(spark, corpus_dir),
        run_reference_sql("exact_copy_groups", corpus_dir),
    )
