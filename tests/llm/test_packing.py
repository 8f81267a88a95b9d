import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm import bm25, jobs, packing, retrieval, tokens
from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.bm25 import CorpusStatistics, ShardIndex
from ledgersift.llm.packing import pack_by_retrieval, assemble_sequences
from ledgersift.llm.tokens import Vocabulary
from ledgersift.operators.staging import staged
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    generate_random_text,
    read_document_rows,
)
from tests.support.compare import to_row_multiset

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t\r",
    "\x0b",
    "\x1c",
    " ",
    " ",
    "́",
    "'s",
    "Σ",
    "İ",
    "12",
    "<|endoftext|>",
    ".",
]


def reference_token_ids(tokenizer_file, texts: list[str]) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def group_by_sequence(chunks: list, window_size: int) -> list[list]:
    """Group chunks by sequence, asserting that they are contiguous and fit in the context window."""
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sum(prev.length for prev in chunks_by_sequence[chunk.sequence_id])
            <= window_size - chunk.length
            < window_size
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    return list(chunks_by_sequence.values())


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=10,
    )
)
@settings(database=None, deadline=None, max_examples=15)
def test_per_word_encoding_matches_full_text_encoding(
    vocabulary, tokenizer_file, texts
):
    assert vocabulary.word_by_word
    encoded = vocabulary.encode(pa.array([text.encode() for text in texts]))
    actual = [
        doc_tokens.tolist()
        for _, token_ids, offsets in encoded
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == reference_token_ids(tokenizer_file, texts)


def test_word_is_encoded_once_regardless_of_trailing_punctuation(
    vocabulary, tokenizer_file, monkeypatch
):
    original_encode_each = tokens._encode_each
    encoded_words = []

    def spy_encode_each(tokenizer, words):
        encoded_words.extend(words.to_pylist())
        return original_encode_each(tokenizer, words)

    monkeypatch.setattr(tokens, "_encode_each", spy_encode_each)
    for texts in (
        ["Café! CAFé?! café; café). Café*** café", "it's! (no) 4% <|endoftext|>!"],
        ["", " "],
        ["?!"],
    ):
        ((_, token_ids, offsets),) = vocabulary.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_file, texts)
    assert [word for word in encoded_words if "é" in word] == ["café"]


def test_whitespace_sensitive_tokenizer_encodes_full_texts(spark, tokenizer_file):
    path = tokenizer_file.with_name("byte_bpe_50k.json")
    texts = ["two  words\n", ""]
    ((_, token_ids, offsets),) = Vocabulary.from_file(spark, str(path), 2).encode(
        pa.array(texts, pa.binary())
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == reference_token_ids(path, texts)


def test_index_scores_match_bm25_formula():
    rng = random.Random(1)
    docs = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(20)]
    doc_freqs = np.array([sum(term in doc for doc in docs) for term in range(30)])
    avg_doc_length = sum(map(len, docs)) / 20

    def score_term(term: int, doc: list[int]) -> float:
        idf = math.log(1 + (20 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
        )

    corpus_stats = CorpusStatistics.of(doc_freqs, 20, sum(map(len, docs)))
    index = ShardIndex(
        np.concatenate(docs).astype("<u2"),
        lengths_to_offsets(np.array([len(doc) for doc in docs])),
        corpus_stats,
    )
    assert index.scores_like(3) == pytest.approx(
        [sum(score_term(term, doc) for term in set(docs[3])) for doc in docs]
    )


def test_lowest_weight_term_of_long_seed_contributes_to_score():
    docs = [list(range(200)), [199, 200], [201, 202]]
    token_ids = np.concatenate(docs).astype("<u2")
    corpus_stats = CorpusStatistics.of(
        np.bincount(token_ids), len(docs), len(token_ids)
    )
    _, related_score, unrelated_score = ShardIndex(
        token_ids,
        lengths_to_offsets(np.array([len(doc) for doc in docs])),
        corpus_stats,
    ).scores_like(0)
    assert related_score > unrelated_score == 0


def test_threshold_pruning_skips_documents_without_changing_top_k():
    rng = np.random.default_rng(4)
    # Four topics of 60 terms each; adjacent topics share ten terms.
    docs = [
        (50 * (n % 4) + rng.integers(60, size=rng.integers(20, 80))).astype("<u2")
        for n in range(512)
    ]
    queries = [bm25.document_to_query(doc) for doc in docs]
    lengths = np.array([len(doc) for doc in docs])
    corpus_stats = CorpusStatistics.of(
        np.bincount(np.concatenate(queries)), len(docs), lengths.sum()
    )
    index = ShardIndex(np.concatenate(docs), lengths_to_offsets(lengths), corpus_stats)
    order = bm25.order_queries_by_similarity(queries)
    assert sorted(order) == list(range(512))
    ordered_queries = [queries[n] for n in order]
    demoted_ranges = [[range(n, n + 1), range(n + 512, n + 513)] for n in order]
    # The same documents are searched again with lower document numbers, so they win every tie-break.
    initial_hits = retrieval._search_index(
        index, np.arange(512, 1024), ordered_queries, demoted_ranges, 5
    )
    for top_k in (1, 5):
        top_hits = np.sort(initial_hits)[:, -top_k:]
        thresholds = retrieval._score_thresholds(top_hits, top_k)
        results = (
            retrieval._search_index(
                index,
                np.arange(512),
                ordered_queries,
                demoted_ranges,
                top_k,
                min_scores,
            )
            for min_scores in (None, thresholds)
        )
        assert np.array_equal(
            *(
                retrieval._decode_doc_numbers(
                    np.sort(np.hstack([top_hits, hits]))[:, -top_k:]
                )
                for hits in results
            )
        )
    full_scores, pruned_scores = (
        np.vstack([scores for _, scores in index.scores(ordered_queries, min_scores)])
        for min_scores in (None, thresholds)
    )
    assert np.count_nonzero(pruned_scores) < 0.7 * np.count_nonzero(full_scores)


def test_query_is_skipped_when_no_document_can_meet_its_threshold():
    docs = [
        np.arange(first_term, first_term + 40, dtype="<u2")
        for first_term in [0] * 64 + [39] * 64
    ]
    corpus_stats = CorpusStatistics.of(np.bincount(np.concatenate(docs)), 128, 128 * 40)
    index = ShardIndex(
        np.concatenate(docs[:64]), lengths_to_offsets(np.full(64, 40)), corpus_stats
    )
    # The first 64 queries score exactly at their threshold; the rest share only one term with the indexed documents.
    thresholds = np.full(128, index.scores_like(0)[0])
    assert [
        i
        for query_indices, _ in index.scores(docs, thresholds)
        for i in np.arange(128)[query_indices]
    ] == list(range(64))


def test_candidate_documents_are_pruned_per_query_group():
    rng = np.random.default_rng(7)
    # Four topics with 600 documents and 32 queries each. All share one term, so every unpruned score is nonzero.
    docs = [
        np.append(50 * (n // 600) + rng.integers(50, size=40), 200).astype("<u2")
        for n in range(2400)
    ]
    queries = [bm25.document_to_query(doc) for doc in docs]
    corpus_stats = CorpusStatistics.of(
        np.bincount(np.concatenate(queries)), 2400, 2400 * 41
    )
    index = ShardIndex(
        np.concatenate(docs), lengths_to_offsets(np.full(2400, 41)), corpus_stats
    )
    selected_queries = [query for n, query in enumerate(queries) if n % 600 < 32]
    full_scores = np.vstack([scores for _, scores in index.scores(selected_queries)])
    thresholds = np.sort(full_scores)[:, -5]
    pruned_scores = np.zeros_like(full_scores)
    for query_indices, scores in index.scores(selected_queries, thresholds):
        pruned_scores[query_indices] = scores
    hit_mask = full_scores >= thresholds[:, None]
    assert full_scores.all() and np.array_equal(
        pruned_scores[hit_mask], full_scores[hit_mask]
    )
    assert np.count_nonzero(pruned_scores) <= full_scores.size / 4


def test_search_matches_brute_force_after_staged_tokens_are_released(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bm25, "_DOCUMENTS_PER_BLOCK", 8, raising=False)
    monkeypatch.setattr(retrieval, "_POSTINGS_TOGETHER", 10_000, raising=False)
    rng = random.Random(6)
    topics = [generate_random_text(rng, 50).split() for _ in range(3)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 3], k=rng.randint(0, 90))))
        for n in range(600)
    ]
    # Add duplicates to force ties, plus term frequencies that overflow one-byte and two-byte integers.
    rows += [(n, rows[1][1]) for n in range(600, 640)] + [
        (640, "a " * 300),
        (641, "a " * 70_000),
        (642, "a"),
    ]
    with staged(
        packing._group_into_shards(
            packing._tokenize(create_documents_df(spark, rows), vocabulary), 20
        ),
        bulky=True,
    ) as shards_df:
        search = retrieval.CorpusSearch(shards_df, 20, vocabulary)
        token_ids = np.frombuffer(
            b"".join(row.ids for row in shards_df.orderBy("shard").collect()),
            vocabulary.id_type,
        )
    offsets = lengths_to_offsets(search.lengths)
    doc_numbers = np.arange(len(rows))
    doc_freqs = np.bincount(
        np.concatenate(
            [np.unique(doc_tokens) for doc_tokens in np.split(token_ids, offsets[1:-1])]
        )
    )
    full_index = ShardIndex(
        token_ids, offsets, CorpusStatistics.of(doc_freqs, len(rows), len(token_ids))
    )
    rankings = [
        np.argsort(
            np.where(doc_numbers == seed, 1, -full_index.scores_like(seed)),
            kind="stable",
        )
        for seed in doc_numbers
    ]
    for used_mask in (doc_numbers % 4 == 0, doc_numbers >= 2):
        results = search.neighbours(
            doc_numbers.tolist(),
            [[range(seed, seed + 1)] for seed in doc_numbers],
            used_mask,
            3,
        )
        assert [result.numbers.tolist() for result in results] == [
            ranking[~used_mask[ranking]][:3].tolist() for ranking in rankings
        ]
        assert {result.complete for result in results} == {
            np.count_nonzero(~used_mask) < 3
        }


def test_batched_scores_match_single_query_scores():
    rng = np.random.default_rng(5)
    docs = [
        rng.integers(200, size=rng.integers(50, 300)).astype("<u2") for _ in range(100)
    ]
    queries = [bm25.document_to_query(doc) for doc in docs]
    lengths = np.array([len(doc) for doc in docs])
    corpus_stats = CorpusStatistics.of(
        np.bincount(np.concatenate(queries)), len(docs), lengths.sum()
    )
    index = ShardIndex(np.concatenate(docs), lengths_to_offsets(lengths), corpus_stats)
    batched_scores = np.vstack([scores for _, scores in index.scores(queries)])
    assert np.array_equal(
        batched_scores, [index.scores_like(n) for n in range(len(docs))]
    )


def test_edge_case_tokens_round_trip_through_packed_sequences(
    spark, vocabulary, tokenizer_file
):
    packed_df = pack_by_retrieval(
        create_documents_df(spark, make_edge_case_rows(), clashing=True),
        vocabulary,
        512,
        shard_tokens=100_000,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    group_by_sequence(chunks, 512)
    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        restored_tokens = restored[chunk.doc_id, chunk.copy, chunk.doc_tokens]
        assert chunk.start == len(restored_tokens)
        restored_tokens += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    doc_ids, texts = zip(*get_eligible_rows(make_edge_case_rows()))
    expected = Counter(
        (doc_id, len(token_ids), *token_ids)
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(tokenizer_file, list(texts))
        )
    )
    assert (
        Counter(
            (doc_id, num_tokens, *token_ids)
            for (doc_id, _, num_tokens), token_ids in restored.items()
        )
        == expected
    )


def test_packing_groups_by_topic_separates_duplicates_and_is_deterministic(
    spark, vocabulary
):
    rng = random.Random(2)
    topics = [
        "cat dog horse cow pig hen",
        "red blue green pink grey gold",
        "run walk jump swim fly ride",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 3].split() + ["the", "of"], k=19)))
        for n in range(240)
    ] * 2
    docs_df = create_documents_df(spark, rows)
    packed_df = pack_by_retrieval(docs_df, vocabulary, window=100)
    sequences = group_by_sequence(packed_df.collect(), 100)
    assert (
        np.mean(
            [
                len({chunk.doc_id % 3 for chunk in sequence}) == 1
                for sequence in sequences
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [len({chunk.doc_id for chunk in sequence}) == 5 for sequence in sequences]
        )
        > 0.95
    )
    assert to_row_multiset(packed_df) == to_row_multiset(
        pack_by_retrieval(docs_df.repartition(3), vocabulary, window=100)
    )


def test_large_duplicate_group_is_balanced_across_shards(spark, vocabulary):
    packed_df = pack_by_retrieval(
        create_documents_df(spark, [(n, "the " * 19) for n in range(2000)]),
        vocabulary,
        64,
        4000,
    )
    shard_sizes = to_row_multiset(
        packed_df.where("start = 0").selectExpr("shiftright(sequence_id, 32) AS shard")
    )
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 260


def test_seed_retrieves_related_document_across_shards(
    spark, vocabulary, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(packing, "_HITS_PER_PASS", 12, raising=False)
    candidates = sorted(set(generate_random_text(random.Random(3), 20_000).split()))
    encoded = zip(candidates, reference_token_ids(tokenizer_file, candidates))
    words = list(
        {
            token_ids[0]: word for word, token_ids in encoded if len(token_ids) == 2
        }.values()
    )
    # Documents n and n + 8 share one of their five words. They are packed in a single chain, so seeds do not compete.
    rows = [
        (n, " ".join([words[n % 8], *words[8 + 4 * n : 12 + 4 * n]])) for n in range(16)
    ]
    chunks = pack_by_retrieval(
        create_documents_df(spark, rows), vocabulary, window=12, shard_tokens=20
    ).collect()
    sequence_doc_ids = sorted(
        sorted(chunk.doc_id for chunk in sequence)
        for sequence in group_by_sequence(chunks, 12)
    )
    assert sequence_doc_ids == [[n, n + 8] for n in range(8)]


def test_tasks_receive_shards_in_bounded_arrow_batches(spark, vocabulary, monkeypatch):
    original_document_frequencies = retrieval._document_frequencies
    batch_sizes = []

    def get_batch_sizes(batches):
        return (pa.record_batch([[batch.nbytes]], names=["size"]) for batch in batches)

    def spy_document_frequencies(shards_df, *args):
        batch_sizes.extend(
            row.size
            for row in shards_df.coalesce(1)
            .mapInArrow(get_batch_sizes, "size long")
            .collect()
        )
        return original_document_frequencies(shards_df, *args)

    monkeypatch.setattr(retrieval, "_document_frequencies", spy_document_frequencies)
    pack_by_retrieval(
        create_documents_df(spark, [(n, "a b " * 5000) for n in range(200)]),
        vocabulary,
        1 << 21,
        100_000,
    )
    assert sum(batch_sizes) > 4_000_000 and max(batch_sizes) < 2_000_000


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_by_retrieval(create_documents_df(spark, []), vocabulary).isEmpty()


def test_job_covers_every_token_with_little_padding(spark, corpus_dir, tokenizer_file):
    doc_ids, texts = zip(*get_eligible_rows(read_document_rows(corpus_dir)))
    expected = {
        doc_id: np.array(token_ids, "<u4")
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(tokenizer_file, list(texts))
        )
    }
    chunks = jobs.packed_pieces(spark, corpus_dir).collect()
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert token_counts.total() / (4096 * len(group_by_sequence(chunks, 4096))) > 0.99
