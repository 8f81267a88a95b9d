import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgersift.llm import golay, jobs
from ledgersift.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    read_document_rows,
)
from tests.support.compare import to_row_multiset


def reference_fingerprint(text: str, shingle_words: int = 4) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows: list[tuple], shingle_words: int = 4) -> Counter:
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words))
        for doc_id, text in get_eligible_rows(rows)
    ]
    groups = reference_groups({fp for _, fp in fingerprints}, 4)
    return Counter(
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in groups[fp]
            ),
        )
        for doc_id, fp in fingerprints
    )


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return (
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits)) ^ 2**63
    ) - 2**63


def test_words_within_hamming_distance_two_share_a_codeword():
    flip_masks = [0, *(1 << i | 1 << j for i in range(23) for j in range(i + 1))]
    for word in random.Random(1).sample(range(1 << 23), 100):
        positions, codeword_indices = golay.find_nearby_codeword_indices(
            np.array(flip_masks) ^ word
        )
        assert set(np.bincount(positions)) <= {1, 6}
        assert set(
            positions[np.isin(codeword_indices, codeword_indices[positions == 0])]
        ) == set(range(len(flip_masks)))


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_distance_always_share_a_bucket_key(distance):
    rng = random.Random(distance)
    exact_halves = golay.min_exact_halves(distance)
    for _ in range(500):
        base_fp = rng.getrandbits(64) - 2**63
        keys = [
            set(golay.generate_fuzzy_keys(np.array([fp]), exact_halves)[0])
            for fp in (base_fp, flip_random_bits(rng, base_fp, distance))
        ]
        assert keys[0] & keys[1]


def test_random_fingerprints_have_few_key_collisions():
    keys, _ = golay.generate_fuzzy_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000),
        golay.min_exact_halves(4),
    )
    assert len(keys) - len(np.unique(keys)) < 100


def test_distance_above_maximum_raises():
    with pytest.raises(ValueError, match="distance"):
        golay.min_exact_halves(9)


@pytest.mark.parametrize(("distance", "crowd"), [(4, 8192), (4, 5), (3, 5)])
def test_chains_and_clusters_match_reference_in_normal_and_skewed_buckets(
    spark, distance, crowd
):
    rng = random.Random(2)
    fingerprints = [flip_random_bits(rng, 0, rng.randint(0, 5)) for _ in range(150)] + [
        12345678901234567
    ]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(
                rng, fingerprints[-1], rng.choice([distance] * 9 + [distance + 1])
            )
        )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in set(fingerprints)], "fingerprint long"
    )
    expected = {
        fp: min(group)
        for fp, group in reference_groups(set(fingerprints), distance).items()
        if fp != min(group)
    }
    assert (
        dict(cluster_fingerprints(fingerprints_df, distance, crowd).collect())
        == expected
    )


def test_edge_cases_match_reference(spark):
    actual = find_near_duplicates(
        create_documents_df(spark, make_edge_case_rows(), clashing=True),
        shingle_words=3,
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    assert actual == reference_components(make_edge_case_rows(), 3)
    assert {(1, 0, 1), (2, 0, 1), (3, 0, 1)} <= actual.keys()


def test_dedup_keeps_one_full_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            (3, "a b c d e"),
            (2, "A  b\nc d e"),
            (2, "A  b\nc d e"),
            (5, "other"),
            (None, "x"),
        ],
        True,
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_row_multiset(deduped_df, ["doc_id", "text", "row"]) == {
        (2, "A  b\nc d e", "mine"): 1,
        (5, "other", "mine"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_matches_reference(spark, corpus_dir):
    expected = Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_components(
            read_document_rows(corpus_dir)
        )
    )
    assert to_row_multiset(jobs.near_duplicate_groups(spark, corpus_dir)) == expected
