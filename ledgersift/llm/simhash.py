"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002) bucketed by Golay keys.

Fingerprints are deduplicated first, so any number of exact copies costs a single fingerprint. The
distinct fingerprints are bucketed by fuzzy key, and candidate pairs are verified by Hamming distance.
Each task emits only a spanning forest of the edges it finds, rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    flatten_binary_column,
    split_batches_by_size,
    is_space,
    lower_ascii,
    concat_ranges,
    find_word_bounds,
)
from ledgersift.llm.corpus import ROW_KEY, repeat_rows, text_hash, select_texts
from ledgersift.llm.golay import min_exact_halves, generate_fuzzy_keys
from ledgersift.operators.components import connected_components
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage, staged

HASH_SEED = 42
# At this many distinct fingerprints per bucket, pairwise comparison costs more than enumerating midpoints.
HOT_BUCKET_THRESHOLD = 8192

_TEXT_BYTES_PER_BATCH = 1 << 19
_SHINGLES_PER_BATCH = 1 << 16
_SAMPLES_PER_HOT_BUCKET = 64
_FINGERPRINTS_PER_BATCH = 2048
_ROWS_TO_VERIFY = 200_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash`` and its 64-bit ``fingerprint`` as a long.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text shorter than a shingle
    is treated as a single shingle, and a text that is null or has no words gets fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield batch.select(ROW_KEY).append_column(
                "fingerprint", pa.array(fingerprints)
            )

    return select_texts(docs, text_hash()).mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with a ``component_id`` column.

    The component id is the smallest id reachable through fingerprints at most ``max_distance`` bits apart.
    Null, empty and blank texts have fingerprint zero and match like any other. Long texts are not
    truncated. Each input row, including duplicates, produces one output row, except that rows with a
    null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    with staged(
        summarise(fingerprints, ["fingerprint"], first_id="min(doc_id)")
    ) as distinct:
        roots = cluster_fingerprints(
            distinct.select("fingerprint"), max_distance, hot_threshold
        )
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        with staged(with_roots) as members:
            component_ids = summarise(members, ["root"], component_id="min(first_id)")
            components = stage(
                lookup(members, component_ids, ["root"]).select(
                    "fingerprint", "component_id"
                )
            )
    return lookup(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the full row with the smallest id in each component, only once even if that row is duplicated."""
    representatives = find_near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id = component_id"
    )
    return repeat_rows(
        docs, representatives.select(*ROW_KEY).distinct().withColumn("copies", F.lit(1))
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Map distinct ``fingerprint`` values to the ``root`` of their component. Roots themselves are omitted.

    Hot buckets, those with roughly ``hot_threshold`` fingerprints or more, are detected by sampling.
    The sample only selects which of two exact algorithms processes a bucket.
    """
    exact_halves = min_exact_halves(max_distance)
    sample_modulus = max(1, hot_threshold // _SAMPLES_PER_HOT_BUCKET)
    sampled = _add_bucket_keys(
        fingerprints.where(F.xxhash64("fingerprint") % sample_modulus == 0),
        exact_halves,
    )
    with staged(
        sampled.groupBy("key")
        .count()
        .where(F.col("count") * sample_modulus >= hot_threshold)
        .select("key")
    ) as hot_keys:
        keyed = _add_bucket_keys(fingerprints, exact_halves)
        if hot_keys.isEmpty():
            edges = _build_verified_edges(keyed, max_distance)
        else:
            hot_fingerprints = (
                lookup(keyed, hot_keys, ["key"], "semi")
                .select("fingerprint")
                .distinct()
            )
            edges = _build_verified_edges(
                lookup(keyed, hot_keys, ["key"], "anti"), max_distance
            )
            edges = edges.unionByName(
                _build_midpoint_edges(stage(hot_fingerprints), max_distance)
            )
        return connected_components(edges).toDF("fingerprint", "root")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count of each text."""
    data, offsets = flatten_binary_column(texts)
    in_word = ~is_space(data)
    starts, ends, word_offsets = find_word_bounds(in_word, offsets)
    keep_mask = np.append(in_word, False)
    keep_mask[ends] = True
    normalized = np.where(in_word, lower_ascii(data), np.uint8(ord(" ")))[
        keep_mask[:-1]
    ].tobytes()
    dropped_bytes = np.cumsum(
        np.maximum(starts - np.concatenate([[0], ends[:-1] + 1]), 0)
    )
    starts = starts - dropped_bytes
    ends = ends - dropped_bytes

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(
        np.minimum(word_counts, shingle_words) - 1, shingle_counts
    )
    hashes = np.empty(len(first_words), "<u8")
    for batch_start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        bounds = zip(
            starts[first_words[batch]].tolist(), ends[last_words[batch]].tolist()
        )
        hashes[batch] = [
            xxhash.xxh64_intdigest(normalized[start:end], HASH_SEED)
            for start, end in bounds
        ]
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, per text, the bits set in more than half of its hashes. Bits are counted one byte at a time."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _add_bucket_keys(fingerprints: DataFrame, exact_halves: int) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                chunk = (
                    batch["fingerprint"]
                    .slice(start, _FINGERPRINTS_PER_BATCH)
                    .to_numpy()
                )
                yield pa.record_batch(
                    list(generate_fuzzy_keys(chunk, exact_halves)),
                    names=["key", "fingerprint"],
                )

    return fingerprints.mapInArrow(add_keys, "key long, fingerprint long")


def _build_verified_edges(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Self-join fingerprints on bucket key (sort-merge) and connect those within ``max_distance``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            if buffer.shape[1] >= _ROWS_TO_VERIFY:
                complete_buckets, buffer = np.hsplit(
                    buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
                )
                yield _build_spanning_edges(*complete_buckets, max_distance)
        yield _build_spanning_edges(*buffer, max_distance)

    sorted_by_key = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    return sorted_by_key.mapInArrow(verify_candidates, "node long, parent long")


def _build_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return node-to-root edges connecting same-key fingerprints within ``max_distance``. Keys must be sorted."""
    left = np.flatnonzero(keys[1:] == keys[:-1])
    nodes = np.union1d(fingerprints[left], fingerprints[left + 1])
    node_indices = np.searchsorted(nodes, fingerprints)
    root = np.arange(len(nodes))
    keys, gap = np.append(keys, -1), 1
    while len(left):
        matches = left[
            np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        src = node_indices[matches]
        dst = node_indices[matches + gap]
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        gap += 1
        left = left[keys[left] == keys[left + gap]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes[non_roots], nodes[root[non_roots]]], names=["node", "parent"]
    )


def _build_midpoint_edges(hot_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges without pairwise comparison, at a cost linear in the number of fingerprints.

    Two fingerprints match if and only if some midpoint is within half of ``max_distance`` of both, rounded
    down for one and up for the other. Each midpoint connects its fingerprints in a star graph.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    bits = [1 << bit for bit in range(64)]
    flip_masks = [
        sum(flipped)
        for count in range(outer_radius + 1)
        for flipped in combinations(bits, count)
    ]
    flip_masks = np.array(flip_masks, np.uint64).view(np.int64)

    def add_midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch["fingerprint"].to_numpy():
                yield pa.record_batch(
                    [np.full(len(flip_masks), node), flip_masks ^ node],
                    names=["node", "midpoint"],
                )

    midpoints = hot_fingerprints.repartition("fingerprint").mapInArrow(
        add_midpoints, "node long, midpoint long"
    )
    # Each window partition has at most one row per flip mask.
    hub_expr = f"min(IF(bit_count(node ^ midpoint) <= {inner_radius}, node, NULL)) OVER (PARTITION BY midpoint)"
    edges = midpoints.selectExpr("node", f"{hub_expr} AS hub").where("node != hub")
    return edges.selectExpr("greatest(node, hub) AS node", "least(node, hub) AS parent")
