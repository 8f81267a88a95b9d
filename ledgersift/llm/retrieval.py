"""Retrieve the top-k unused BM25 neighbours of seed documents across a sharded corpus.

Term counts are computed once and staged in *blocks* of similar documents. Every query runs against
every block, and the hits are merged per query. Documents are numbered consecutively in shard order.
A *hit* is an int64 with the score in the high bits and the inverted document number in the low bits,
so better hits compare greater. Each task prunes documents that cannot enter its current top k,
which does not affect the results.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
)
from ledgersift.llm.bm25 import (
    CorpusStatistics,
    Queries,
    ShardIndex,
    TermCounts,
    cluster_into_blocks,
    order_queries_by_similarity,
)
from ledgersift.llm.corpus import group_by_partition
from ledgersift.llm.tokens import Vocabulary
from ledgersift.operators.frames import summarise
from ledgersift.operators.staging import read_in_small_batches, stage

SHARD_SCHEMA = (
    "shard int, doc_ids array<long>, copies array<int>, lengths array<int>, ids binary"
)

# Documents in a block are sorted by total, descending. Frequencies use the narrowest dtype that fits the block's maximum.
_BLOCK_SCHEMA = (
    "numbers array<long>, totals array<float>, terms array<binary>, frequencies binary"
)
# Each call's queries are partitioned, with one hit matrix per partition and one merge task per this many search tasks.
_HITS = "part int, hits binary"
_SEARCHES_PER_MERGE = 4
_MAX_DOC_NUMBER = (1 << 32) - 1
# Approximate number of postings a task buffers for clustering or search. Each document counts as at least _MIN_SIZE.
_POSTINGS_TOGETHER = 1 << 24
_MIN_SIZE = 256
# Number of postings sampled from each block to determine the block search order.
_SAMPLE_POSTINGS = 2048


class Shard(NamedTuple):
    """The documents of one shard, sorted by id, with their token ids concatenated into one array."""

    numbers: np.ndarray
    doc_ids: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class ShardLayout(NamedTuple):
    """The first document number of each shard, and the token id dtype."""

    firsts: np.ndarray
    id_type: np.dtype

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
        """Deserialize shards from :data:`SHARD_SCHEMA` rows."""
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            columns = [
                row[name].flatten().to_numpy().astype(np.int64)
                for name in ("doc_ids", "copies", "lengths")
            ]
            numbers = self.firsts[row["shard"][0].as_py()] + np.arange(len(columns[0]))
            yield Shard(
                numbers,
                *columns,
                flatten_binary_column(row["ids"])[0].view(self.id_type),
            )


class Neighbours(NamedTuple):
    """Unused document numbers, best match first. If ``complete``, only demoted documents can have been omitted."""

    numbers: np.ndarray
    complete: bool


class _Block(NamedTuple):
    numbers: np.ndarray
    totals: np.ndarray
    counts: TermCounts

    def where(self, kept: np.ndarray) -> "_Block":
        return _Block(self.numbers[kept], self.totals[kept], self.counts.where(kept))


class CorpusSearch:
    """BM25 search over a staged :data:`SHARD_SCHEMA` table. ``lengths`` and ``copies`` are indexed by document number."""

    def __init__(self, shards: DataFrame, count: int, vocabulary: Vocabulary):
        spark = shards.sparkSession
        shards = read_in_small_batches(shards)
        metadata = (
            shards.selectExpr("shard", "size(lengths) AS size", "lengths", "copies")
            .toArrow()
            .sort_by("shard")
        )
        self.lengths, self.copies = (
            metadata[name].combine_chunks().flatten().to_numpy()
            for name in ("lengths", "copies")
        )
        if len(self.lengths) > _MAX_DOC_NUMBER:
            raise ValueError(
                f"At most {_MAX_DOC_NUMBER} documents can be searched together."
            )
        sizes = np.bincount(
            metadata["shard"].to_numpy(), metadata["size"].to_numpy(), count
        )
        self.layout = ShardLayout(lengths_to_offsets(sizes), vocabulary.id_type)
        self._context = spark.sparkContext
        parallelism = self._context.defaultParallelism
        doc_frequencies = _document_frequencies(
            shards.coalesce(parallelism), self.layout, vocabulary.size
        )
        self._corpus = CorpusStatistics.of(
            doc_frequencies, len(self.lengths), int(self.lengths.sum())
        )
        # Search a single-shard corpus on the driver, which saves two Spark jobs per call.
        self._only = (
            next(self.layout.read(shards.toArrow().to_batches()))
            if count == 1
            else None
        )
        if self._only:
            sizes, terms, frequencies = TermCounts.of(
                self._only.ids, lengths_to_offsets(self._only.lengths)
            )
            self._index = ShardIndex(
                terms, lengths_to_offsets(sizes), self._corpus, frequencies
            )
            self._queries = np.split(terms, lengths_to_offsets(sizes)[1:-1])
        else:
            # Disable compression because every call reads the blocks twice. The session is private to this search.
            shards.sparkSession.conf.set(
                "spark.sql.parquet.compression.codec", "uncompressed"
            )
            blocks_df = stage(
                _build_blocks(shards.coalesce(parallelism), self.layout, self._corpus),
                bulky=True,
                owner=spark,
            )
            self._blocks = read_in_small_batches(blocks_df).coalesce(parallelism)

    def neighbours(
        self,
        seeds: Sequence[int],
        last: Sequence[Iterable[range]],
        used_mask: np.ndarray,
        top_k: int,
    ) -> list[Neighbours]:
        """Return each seed's ``top_k`` unused documents, demoting those in its ``last`` ranges below all others."""
        id_type = self.layout.id_type
        corpus_stats = self._corpus
        if self._only:
            results = _search_index(
                self._index,
                self._only.numbers,
                [self._queries[seed] for seed in seeds],
                last,
                len(used_mask),
            )
            return [
                _to_neighbours(hits[~used_mask[_decode_doc_numbers(hits)]], top_k)
                for hits in np.sort(results)[:, ::-1]
            ]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batch, demoted_ranges, used_bitmap = request_bc.value
            blocks = _read_blocks(batches, id_type)
            filtered_blocks = (
                block.where(
                    used_bitmap[block.numbers >> 3] >> (block.numbers & 7) & 1 == 0
                )
                for block in blocks
            )
            top_hits = _search_blocks(
                filtered_blocks,
                corpus_stats,
                Queries(*query_batch),
                demoted_ranges,
                top_k,
            )
            for partition_id, hits in enumerate(
                np.array_split(top_hits, num_partitions)
            ):
                yield pa.record_batch(
                    {"part": np.int32([partition_id]), "hits": [hits.tobytes()]}
                )

        def merge_hits(table: pa.Table) -> pa.Table:
            hits = np.hstack(
                flatten_binary_column(table["hits"])[0]
                .view(np.int64)
                .reshape(len(table), -1, top_k)
            )
            return pa.table(
                {
                    "part": table["part"][:1],
                    "hits": [np.sort(_top_hits(hits, top_k))[:, ::-1].tobytes()],
                }
            )

        num_partitions = min(
            len(seeds), -(-self._context.defaultParallelism // _SEARCHES_PER_MERGE)
        )
        doc_terms_df = self._blocks.selectExpr(
            "inline(arrays_zip(numbers, terms)) AS (number, terms)"
        )
        seed_rows = (
            doc_terms_df.where(f"number IN ({', '.join(map(str, seeds))})")
            .toArrow()
            .to_pylist()
        )
        terms_by_seed = {
            row["number"]: np.frombuffer(row["terms"], id_type) for row in seed_rows
        }
        order = order_queries_by_similarity([terms_by_seed[seed] for seed in seeds])
        query_batch = Queries.of(
            [terms_by_seed[seeds[i]] for i in order], len(corpus_stats.idf)
        )
        demoted_ranges = [
            [
                doc_range
                for doc_range in last[i]
                if not used_mask[doc_range.start : doc_range.stop].all()
            ]
            for i in order
        ]
        request_bc = self._context.broadcast(
            (
                tuple(query_batch),
                demoted_ranges,
                np.packbits(used_mask, bitorder="little"),
            )
        )
        try:
            partial_hits_df = self._blocks.mapInArrow(search_partition, _HITS)
            merged = (
                group_by_partition(partial_hits_df, "part", num_partitions)
                .applyInArrow(merge_hits, _HITS)
                .toArrow()
                .sort_by("part")
            )
        finally:
            request_bc.destroy()
        results = (
            flatten_binary_column(merged["hits"])[0].view(np.int64).reshape(-1, top_k)
        )
        return [
            _to_neighbours(hits[hits >= 0], top_k)
            for hits in results[np.argsort(order)]
        ]


def _document_frequencies(
    shards: DataFrame, layout: ShardLayout, size: int
) -> np.ndarray:
    """Return the number of documents containing each token id in the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for shard in layout.read(batches):
            counts += np.bincount(
                TermCounts.of(shard.ids, lengths_to_offsets(shard.lengths)).terms,
                minlength=size,
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["term", "documents"]
        )

    partial_counts_df = shards.mapInArrow(count_partition, "term long, documents long")
    totals = summarise(
        partial_counts_df, ["term"], documents="sum(documents)"
    ).toArrow()
    return np.bincount(totals["term"].to_numpy(), totals["documents"].to_numpy(), size)


def _build_blocks(
    shards: DataFrame, layout: ShardLayout, corpus_stats: CorpusStatistics
) -> DataFrame:
    """Compute term counts and cluster documents into ``_BLOCK_SCHEMA`` rows, a few shards at a time."""

    def count_terms(shard: Shard) -> _Block:
        counts = TermCounts.of(shard.ids, lengths_to_offsets(shard.lengths))
        return _Block(shard.numbers, counts.impacts(corpus_stats)[1], counts)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batch in _batch_blocks(
            map(count_terms, layout.read(batches)), _POSTINGS_TOGETHER
        ):
            numbers, totals, *columns = map(
                np.concatenate,
                zip(*((*block[:2], *block.counts) for block in block_batch)),
            )
            counts = TermCounts(*columns)
            block_batch.clear()
            for doc_idx in cluster_into_blocks(counts, totals):
                sizes, terms, frequencies = counts.take(doc_idx)
                downcast_frequencies = frequencies.astype(
                    f"<u{np.min_scalar_type(frequencies.max()).itemsize}"
                )
                yield pa.record_batch(
                    {
                        "numbers": [numbers[doc_idx]],
                        "totals": [totals[doc_idx]],
                        "terms": pa.ListArray.from_arrays(
                            [0, len(doc_idx)],
                            to_binary_column(terms, lengths_to_offsets(sizes)),
                        ),
                        "frequencies": [downcast_frequencies.tobytes()],
                    }
                )

    return shards.mapInArrow(index_partition, _BLOCK_SCHEMA)


def _batch_blocks(
    blocks: Iterable[_Block], target_postings: int
) -> Iterator[list[_Block]]:
    """Yield non-empty blocks in batches of about ``target_postings`` postings.

    The yielded list is reused and is cleared before the next batch is read.
    """
    batch, num_postings = [], 0
    for block in blocks:
        if len(block.numbers):
            batch.append(block)
            num_postings += np.maximum(block.counts.sizes, _MIN_SIZE).sum()
        if num_postings >= target_postings:
            yield batch
            batch.clear()
            num_postings = 0
    if batch:
        yield batch


def _read_blocks(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[_Block]:
    """Deserialize blocks from ``_BLOCK_SCHEMA`` rows."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        (term_bytes, offsets), (frequency_bytes, _) = flatten_binary_column(
            row["terms"].flatten()
        ), flatten_binary_column(row["frequencies"])
        terms = term_bytes.view(id_type)
        counts = TermCounts(
            np.diff(offsets) // id_type.itemsize,
            terms,
            frequency_bytes.view(f"<u{len(frequency_bytes) // len(terms)}"),
        )
        yield _Block(
            row["numbers"].flatten().to_numpy(),
            row["totals"].flatten().to_numpy(),
            counts,
        )


def _search_blocks(
    blocks: Iterable[_Block],
    corpus_stats: CorpusStatistics,
    queries: Queries,
    last: Sequence[Iterable[range]],
    top_k: int,
) -> np.ndarray:
    """Return one row per query with its ``top_k`` hits across all blocks, unsorted and padded with -1."""
    top_hits = np.full((queries.size, top_k), -1)
    thresholds = np.zeros(queries.size, np.float32)
    for block_batch in _batch_blocks(blocks, _POSTINGS_TOGETHER):
        for (numbers, _, (sizes, terms, frequencies)), group_mask in _prioritize_blocks(
            block_batch, corpus_stats, queries
        ):
            index = ShardIndex(
                terms, lengths_to_offsets(sizes), corpus_stats, frequencies
            )
            _search_index(
                index,
                numbers,
                queries._replace(asking=group_mask),
                last,
                top_k,
                thresholds,
                top_hits,
            )
    return top_hits


def _prioritize_blocks(
    blocks: Sequence[_Block], corpus_stats: CorpusStatistics, queries: Queries
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield (block, query group mask) pairs so that each group searches each block exactly once.

    Each group starts with its most relevant block, estimated from postings sampled mid-block.
    This raises its pruning thresholds for the remaining blocks.
    """
    samples = [
        block.counts.terms[len(block.counts.terms) // 2 :][:_SAMPLE_POSTINGS]
        for block in blocks
    ]
    overlaps = [
        corpus_stats.idf[terms] @ np.bitwise_count(queries.masks[queries.rows[terms]])
        for terms in samples
    ]
    relevance = np.array(overlaps) * [
        [block.counts.sizes.mean() / len(terms)]
        for block, terms in zip(blocks, samples)
    ]
    best_block_idx = relevance.argmax(axis=0)
    for i in np.unique(best_block_idx):
        yield blocks[i], best_block_idx == i
    for i in np.argsort(
        -(relevance / np.maximum(relevance.max(axis=0), 1)).max(axis=1)
    ):
        if (best_block_idx != i).any():
            yield blocks[i], best_block_idx != i


def _search_index(
    index: ShardIndex,
    numbers: np.ndarray,
    queries: Queries | Sequence[np.ndarray],
    last: Sequence[Iterable[range]],
    top_k: int,
    thresholds: np.ndarray | None = None,
    found: np.ndarray | None = None,
) -> np.ndarray:
    """Return one row per query with its top hits in one index, unsorted, with -1 replacing any below its threshold.

    If ``found`` holds earlier hits, new hits are merged into it and ``thresholds`` are raised, both in place.
    """
    if found is None:
        found = np.full((len(last), min(top_k, len(numbers))), -1)
        thresholds = (
            np.zeros(len(last), np.float32) if thresholds is None else thresholds.copy()
        )
    demoted_query_idx, demoted_doc_idx = _find_demoted_positions(numbers, last)
    for query_idx, doc_idx, scores in index.tiles(queries, thresholds):
        # Non-negative floats sort in the same order as their int32 bit patterns, and -1 sorts below all of them.
        score_bits = scores.view(np.int32)
        threshold_bits = np.where(
            thresholds[query_idx] > 0, thresholds[query_idx].view(np.int32), -1
        )
        if len(demoted_query_idx):
            in_tile = np.isin(demoted_query_idx, query_idx) & np.isin(
                demoted_doc_idx, doc_idx
            )
            score_bits[
                np.searchsorted(query_idx, demoted_query_idx[in_tile]),
                np.searchsorted(doc_idx, demoted_doc_idx[in_tile]),
            ] = -1
        rows, hits = _select_candidates(
            score_bits, threshold_bits, numbers[doc_idx], found.shape[1]
        )
        found[query_idx[rows]] = merged = _top_hits(
            np.hstack([found[query_idx[rows]], hits]), found.shape[1]
        )
        thresholds[query_idx[rows]] = _score_thresholds(merged, top_k)
    return found


def _find_demoted_positions(
    numbers: np.ndarray, last: Sequence[Iterable[range]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query indices, document indices) for each document number within a query's ``last`` ranges."""
    query_ranges = [
        (i, doc_range.start, doc_range.stop)
        for i in compress(range(len(last)), last)
        for doc_range in last[i]
    ]
    (query_idx, *bounds), order = np.array(query_ranges, np.int64).reshape(
        -1, 3
    ).T, np.argsort(numbers)
    starts, ends = np.searchsorted(numbers[order], bounds)
    return (
        np.repeat(query_idx, ends - starts),
        order[concat_ranges(starts, ends - starts)],
    )


def _select_candidates(
    score_bits: np.ndarray, threshold_bits: np.ndarray, numbers: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that meet their threshold, and their candidate top-k hits padded with -1."""
    is_candidate = score_bits >= threshold_bits[:, None]
    if np.count_nonzero(is_candidate) > top_k * len(score_bits):
        is_candidate &= score_bits >= np.partition(score_bits, -top_k)[:, [-top_k]]
    flat_idx = np.flatnonzero(is_candidate)
    row_offsets = np.searchsorted(
        flat_idx, np.arange(len(score_bits) + 1) * len(numbers)
    )
    rows = np.flatnonzero(np.diff(row_offsets))
    counts = np.diff(row_offsets)[rows]
    columns = flat_idx - np.repeat(rows * len(numbers), counts)
    hits = np.full((len(rows), counts.max(initial=0)), -1)
    encoded_hits = np.add(score_bits.take(flat_idx), 1, dtype=np.int64) << 32 | (
        _MAX_DOC_NUMBER - numbers
    ).take(columns)
    hits.reshape(-1)[
        concat_ranges(np.arange(len(rows)) * hits.shape[1], counts)
    ] = encoded_hits
    return rows, hits


def _score_thresholds(top_hits: np.ndarray, top_k: int) -> np.ndarray:
    """Return the minimum score a new hit needs for each query, or zero until the query has ``top_k`` hits."""
    if top_hits.shape[1] < top_k:
        return np.zeros(len(top_hits), np.float32)
    return (
        np.maximum((top_hits.min(axis=1) >> 32) - 1, 0)
        .astype(np.int32)
        .view(np.float32)
    )


def _top_hits(hits: np.ndarray, top_k: int) -> np.ndarray:
    if hits.shape[1] > top_k:
        hits.partition(-top_k)
    return hits[:, -top_k:].copy()


def _decode_doc_numbers(hits: np.ndarray) -> np.ndarray:
    return ~hits & _MAX_DOC_NUMBER


def _to_neighbours(hits: np.ndarray, top_k: int) -> Neighbours:
    return Neighbours(
        _decode_doc_numbers(hits[:top_k]),
        len(hits) < top_k or hits[top_k - 1] <= _MAX_DOC_NUMBER,
    )
