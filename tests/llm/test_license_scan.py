import random

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.license_scan import (
    TemplateIndex,
    align_in_band,
    scan_licenses,
    winnow,
)
from ledgersift.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    generate_random_text,
    read_document_rows,
)

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.6)


def render_template(template: Template) -> str:
    return template.wording.replace("{", "").replace("}", "")


def find_license_matches(text: str) -> list[dict]:
    return INDEX.matches(pa.array([text.encode()]))[0]


MIT = next(
    render_template(template)
    for template in TEMPLATES
    if (template.license, template.kind) == ("MIT", "text")
)


def test_winnowing_selects_minimum_hash_of_every_window():
    ngram_hashes = np.random.default_rng(1).integers(0, 50, 300)
    selected = winnow(ngram_hashes, 4)
    assert len(selected) < 150
    for start in range(len(ngram_hashes) - 3):
        assert (
            min(ngram_hashes[i] for i in selected if start <= i < start + 4)
            == ngram_hashes[start : start + 4].min()
        )


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2))
        dp_table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            diagonal_score = dp_table[i, j] + (2 if left[i] == right[j] else -1)
            dp_table[i + 1, j + 1] = max(
                0, diagonal_score, dp_table[i, j + 1] - 1, dp_table[i + 1, j] - 1
            )
        score, pairs = align_in_band(left, right, range(-14, 15))
        assert score == dp_table.max()
        assert all(left[i] == right[j] for i, j in pairs) and 2 * len(pairs) >= score


def test_each_template_matches_only_itself():
    for template in TEMPLATES:
        (match,) = find_license_matches(
            f"Intro. {render_template(template).upper()} Outro."
        )
        assert (match["license"], match["kind"], match["coverage"]) == (
            template.license,
            template.kind,
            1.0,
        )


def test_spans_use_character_offsets_and_exclude_insertions():
    # The license text is modified and formatted as a code comment for this test.
    text = "Préambule 中文\n# " + MIT.replace("\n", "\n# ").replace('"', "”").replace(
        "IN NO", "xx yy zz IN NO"
    )
    (match,) = find_license_matches(text)
    first, second = (text[start:end] for start, end in match["spans"])
    assert first.startswith("Permission") and first.endswith("NONINFRINGEMENT")
    assert second.startswith("IN NO") and second.endswith("THE SOFTWARE")


def test_coverage_is_fraction_of_template_matched():
    words = MIT.split()
    (edited_match,) = find_license_matches(
        " ".join("xxx" if n % 10 == 9 else word for n, word in enumerate(words))
    )
    (shortened_match,) = find_license_matches(" ".join(words[:60] + words[85:]))
    assert edited_match["coverage"] == pytest.approx(0.9, abs=0.02)
    assert shortened_match["coverage"] == pytest.approx(1 - 25 / len(words), abs=0.02)
    assert find_license_matches(" ".join(words[:50])) == []


@pytest.mark.parametrize("added", [20, 33, 200, 20_000])
@pytest.mark.parametrize(
    "places", [["THE SOFTWARE IS"], ["to any person"], ["and to permit", "IN NO EVENT"]]
)
def test_segments_split_by_long_insertions_merge_into_one_match(added, places):
    # The inserted clauses are synthetic test data.
    text = MIT
    for anchor in places:
        text = text.replace(anchor, f"{'clause ' * added}{anchor}")
    first, second = find_license_matches(f"{text}\n{text}")
    for match in first, second:
        assert (match["license"], match["kind"], match["coverage"]) == (
            "MIT",
            "text",
            1.0,
        )
        assert len(match["spans"]) == len(places) + 1
    assert first["spans"][-1][1] <= len(text) < second["spans"][0][0]


def test_reordered_or_repeated_segments_are_not_merged():
    # The license text is split and padded for this test.
    split_offset = MIT.index("THE SOFTWARE IS")
    padding = " clause " * 50
    assert find_license_matches(MIT[split_offset:] + padding + MIT[:split_offset]) == []
    assert find_license_matches(MIT[:split_offset] + padding + MIT[:split_offset]) == []


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Licensed under the GNU General Public License, version 9.",
        "All the rights were reserved.",
        " ".join(random.Random(1).sample(MIT.split(), 150)),
    ],
)
def test_similar_text_produces_no_false_positives(text):
    assert find_license_matches(text) == []


def test_multiple_notices_are_reported_in_order():
    matches = find_license_matches(
        "Released under the MIT License. " * 3
        + "Licensed under CC BY-NC-SA 4.0. All rights reserved"
    )
    assert [match["license"] for match in matches] == ["MIT"] * 3 + [
        "CC-BY-NC-SA-4.0",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_scan_handles_edge_cases_and_finds_custom_template_at_end_of_long_text(spark):
    custom_templates = [Template("Own", "notice", "nur für den {internen} Gebrauch")]
    rows = make_edge_case_rows() + [
        (
            20,
            generate_random_text(random.Random(1), 90_000)
            + " Nur für den internen Gebrauch",
        )
    ]
    rows += [(21, "nur für den"), (22, "internen Gebrauch")]
    results = scan_licenses(
        create_documents_df(spark, rows, clashing=True).coalesce(1), custom_templates
    ).collect()
    assert sorted(row.doc_id for row in results) == sorted(
        doc_id for doc_id, _ in get_eligible_rows(rows)
    )
    assert [
        (row.doc_id, match.license) for row in results for match in row.matches
    ] == [(20, "Own")]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_job_finds_same_notices_as_substring_search(spark, corpus_dir):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: [
            license_id
            for license_id, notice in notices.items()
            if notice in " ".join(text.lower().split())
        ]
        for doc_id, text in get_eligible_rows(read_document_rows(corpus_dir))
    }
    assert any(expected.values())
    assert (
        dict(
            jobs.license_matches(spark, corpus_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
