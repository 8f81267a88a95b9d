import random
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.cuckoo import CuckooFilter
from ledgersift.llm.line_dedup import LineIndex, LineRule, drop_frequent_lines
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

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(
    indexed_rows: list[tuple], rows: list[tuple], rule: LineRule
) -> Counter:
    def normalize_line(line: str) -> str:
        return "".join(
            c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r")
        )

    doc_line_pairs = {
        (doc_id, normalize_line(line))
        for doc_id, text in get_eligible_rows(indexed_rows)
        for line in text.split("\n")
    }
    doc_freqs = Counter(
        line_key for _, line_key in doc_line_pairs if len(line_key) >= rule.min_length
    )
    expected = Counter()
    for doc_id, text in get_eligible_rows(rows):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_freqs[normalize_line(line)] < rule.min_documents
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def test_cuckoo_filter_membership_reflects_inserts_and_deletes():
    retained_keys, removed_keys, unseen_keys = np.random.default_rng(1).integers(
        -(2**63), 2**63, (3, 6000)
    )
    cuckoo_filter = CuckooFilter.from_bytes(
        CuckooFilter.holding(
            np.concatenate([retained_keys, removed_keys])
        ).slots.tobytes()
    )
    assert cuckoo_filter.contains(removed_keys).all()
    cuckoo_filter.remove(removed_keys)
    assert cuckoo_filter.contains(retained_keys).all()
    assert (
        cuckoo_filter.contains(np.concatenate([removed_keys, unseen_keys])).mean()
        < 0.001
    )
    assert not cuckoo_filter.add(np.concatenate([removed_keys, unseen_keys]))


def test_edge_cases_match_reference(spark):
    rule = LineRule(min_documents=2, min_length=2, shards=3)
    rows = make_edge_case_rows() + [
        (20, "Menu\r\n\nÉé\né\nown\nown\n"),
        (21, "\t menu\n\néé\né\n menu"),
        (22, "MENU"),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    cleaned_df = drop_frequent_lines(docs_df, rule)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    actual = to_row_multiset(cleaned_df, RESULT_COLUMNS)
    assert actual == reference_line_dedup(rows, rows, rule)
    assert {
        (20, "\nÉé\né\nown\nown\n", 7, 1),
        (22, "", 1, 1),
        (1, "", 1, 0),
    } <= actual.keys()


def test_incremental_upserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(3)
    rule = LineRule(min_documents=3, shards=2)
    rows = [
        (n, "\n".join(f"line {rng.randrange(150)}" for _ in range(8)))
        for n in range(60)
    ]
    first_batch = rows[:25]
    second_batch = rows[25:]
    docs_df = create_documents_df(spark, rows)

    initial_index = LineIndex.empty(spark, rule).insert(
        create_documents_df(spark, first_batch)
    )
    initial_index.insert(
        create_documents_df(spark, second_batch + first_batch[:5])
    ).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    reverted_index = full_index.delete(
        create_documents_df(spark, second_batch + [(999, None)]).select("doc_id")
    )
    upserted_index = reverted_index.insert(
        create_documents_df(spark, [(0, rows[59][1]), (1, None)])
    )

    assert reference_line_dedup(first_batch, rows, rule) != reference_line_dedup(
        rows, rows, rule
    )
    for index, indexed_rows in (
        (full_index, rows),
        (reverted_index, first_batch),
        (upserted_index, [(0, rows[59][1]), *first_batch[2:]]),
    ):
        assert to_row_multiset(
            index.clean(docs_df), RESULT_COLUMNS
        ) == reference_line_dedup(indexed_rows, rows, rule)
        occupied_slots = sum(
            np.count_nonzero(CuckooFilter.from_bytes(row.slots).slots)
            for row in index.filters.collect()
        )
        assert occupied_slots == index.counts.where("documents >= 3").count()
    assert to_row_multiset(reverted_index.counts) == to_row_multiset(
        initial_index.counts
    )


@pytest.mark.parametrize("filter_bytes", [0, 40])
def test_skewed_line_matches_reference_with_small_broadcast_budget(spark, filter_bytes):
    rule = LineRule(shards=8)
    rows = [(n, f"everywhere\nown {n}\ngroup {n % 35}") for n in range(330)]
    docs_df = create_documents_df(spark, rows)
    with session_conf(spark, LARGE_DATA_CONF):
        cleaned_df = (
            LineIndex.empty(spark, rule).insert(docs_df).clean(docs_df, filter_bytes)
        )
        assert to_row_multiset(cleaned_df, RESULT_COLUMNS) == reference_line_dedup(
            rows, rows, rule
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        jobs.frequent_line_removal(spark, corpus_dir),
        run_reference_sql("frequent_line_removal", corpus_dir),
    )
