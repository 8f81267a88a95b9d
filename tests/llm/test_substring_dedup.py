import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import jobs
from ledgersift.llm.arrays import flatten_binary_column
from ledgersift.llm.passages import Cutter
from ledgersift.llm.substring_dedup import remove_repeated_strings
from ledgersift.llm.suffix_array import suffix_arrays
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    generate_random_text,
    read_document_rows,
)
from tests.support.compare import get_executed_plan, to_row_multiset

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"]), max_size=80).map(
        b"".join
    )
)


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    docs = sorted((doc_id, text.encode()) for doc_id, text in get_eligible_rows(rows))
    first_doc_by_window, results = {}, Counter()
    for doc_id, text in docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + window], doc_id)
                < doc_id
            ):
                removal_mask[start : start + window] = b"\x01" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


@given(REPETITIVE_TEXTS)
@settings(database=None, deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flatten_binary_column(pa.array(texts, pa.binary()))
    suffixes_per_text = [
        sorted((text[i:], start + i) for i in range(len(text)))
        for start, text in zip(offsets, texts)
    ]
    assert suffix_arrays(data, offsets).tolist() == [
        position for suffixes in suffixes_per_text for _, position in suffixes
    ]


@given(REPETITIVE_TEXTS, st.sampled_from([1, 5, 12, 50]))
@settings(database=None, deadline=None)
def test_passages_cover_each_window_once_and_equal_windows_share_anchor(texts, window):
    data, offsets = flatten_binary_column(pa.array(texts, pa.binary()))
    starts, anchors = [], {}
    for _, passage_start, length, anchor in zip(
        *Cutter.for_window(window).cut(data, offsets)
    ):
        for start in range(passage_start, passage_start + length - window + 1):
            starts.append(start)
            assert (
                anchors.setdefault(data[start : start + window].tobytes(), anchor)
                == anchor
            )
    assert starts == [
        start + i
        for start, text in zip(offsets, texts)
        for i in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "crowd", "fan_out"),
    [(50, 9999, 99), (50, 3, 4), (13, 9999, 2), (3, 20, 99)],
)
def test_overlapping_substrings_across_many_blocks_match_brute_force(
    spark, window, crowd, fan_out
):
    rng = random.Random(window)
    shared_text = generate_random_text(rng, 80) + "ab" * 60
    spans = [sorted(rng.sample(range(len(shared_text)), 2)) for _ in range(200)]
    rows = [
        (
            rng.randrange(-500, 500),
            generate_random_text(rng, rng.randrange(9))
            + shared_text[start:end]
            + generate_random_text(rng, 2),
        )
        for start, end in spans
    ]
    rows += [(1000 + n, rows[0][1] + shared_text) for n in range(100)]
    result_df = remove_repeated_strings(
        create_documents_df(spark, rows),
        window,
        block_bytes=10_000,
        crowd=crowd,
        fan_out=fan_out,
    )
    assert to_row_multiset(result_df) == reference_substring_dedup(rows, window)


def test_removes_only_substrings_of_at_least_50_bytes_contained_in_an_earlier_document(
    spark,
):
    text = generate_random_text(random.Random(1), 60).replace("é", "e")
    periodic_text = "0123456789" * 12
    rows = [
        (1, text[:150]),
        (2, text[150:]),
        (3, f"<{text[:50]}|{text[60:109]}>"),
        (4, text[120:180]),
        (5, periodic_text),
    ]
    result_df = remove_repeated_strings(create_documents_df(spark, rows))
    assert to_row_multiset(result_df, ["doc_id", "spans"]).keys() == {
        (1, ()),
        (2, ()),
        (3, ((1, 51),)),
        (4, ()),
        (5, ()),
    }


def test_edge_case_rows_match_brute_force(spark):
    result_df = remove_repeated_strings(
        create_documents_df(spark, make_edge_case_rows(), clashing=True)
    )
    assert to_row_multiset(result_df) == reference_substring_dedup(
        make_edge_case_rows(), 50
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert to_row_multiset(
        remove_repeated_strings(create_documents_df(spark, rows))
    ) == reference_substring_dedup(rows, 50)


def test_job_matches_brute_force_and_scans_input_once(spark, corpus_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_substring_dedup(
            read_document_rows(corpus_dir), 50
        )
    )
    result_df = jobs.repeated_string_removal(spark, corpus_dir)
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert to_row_multiset(result_df) == expected
