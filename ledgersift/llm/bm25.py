"""One shard of a BM25 inverted index (Robertson and Zaragoza, 2009) whose terms are token ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgersift.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Terms that occur in more than this fraction of an index's documents are cheaper to score with a matrix product.
_DENSE_FRACTION = 1 / 48
# Score upper bounds only check terms above this fraction, and assume the query contains all other terms.
_BOUND_FRACTION = 1 / 128
_DENSE_CELLS = 1 << 24
_SCORES_PER_CHUNK = 1 << 20
# Memory budget in bytes for the term-query indicator matrices of one matrix product.
_QUERY_CELLS_PER_CHUNK = 1 << 23
_POSTINGS_PER_CHUNK = 1 << 16
# Each query in a group uses one bit of a bitmask. The group shares a score upper bound.
_MASK_DTYPE = np.dtype("<u4")
_QUERIES_PER_BOUND = 8 * _MASK_DTYPE.itemsize
# Larger matrix products are faster, so a batch of groups may score this fraction and number of extra documents.
_SPARE_SHARE, _SPARE_DOCUMENTS = 1 / 8, 256
_DOCUMENTS_PER_BLOCK = 2048
_POSTINGS_PER_BLOCK = 3 << 18
_NUM_CLUSTERING_TERMS = 512
# Cluster bisection settings: document sample size, maximum centroid cosine similarity, minimum cluster fraction.
_TOPIC_SAMPLE = 2048
_SAME_TOPIC = 0.8
_LEAST_TOPIC = 1 / 32


@dataclass(frozen=True)
class CorpusStatistics:
    """Scoring statistics shared by all shards: per-term inverse document frequency and mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, documents: int, num_tokens: int
    ) -> "CorpusStatistics":
        """Compute the statistics from document frequencies and the total document and token counts."""
        idf = np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_tokens / max(documents, 1))


def document_to_query(ids: np.ndarray) -> np.ndarray:
    """Build a query from all distinct terms of a document."""
    return np.unique(ids).astype(np.int32)


def order_queries_by_similarity(queries: Sequence[np.ndarray]) -> np.ndarray:
    """Return a permutation in which adjacent queries share many terms, so they can prune the same documents."""
    term_matrix = _build_top_term_matrix(
        np.concatenate(queries), np.array([len(query) for query in queries])
    )

    def bisect(indices: np.ndarray) -> np.ndarray:
        """Order the queries by recursively bisecting them along their principal axis."""
        if len(indices) <= _QUERIES_PER_BOUND:
            return indices
        projection = _project_on_principal_axis(term_matrix[indices])
        mid = -(-len(indices) // (2 * _QUERIES_PER_BOUND)) * _QUERIES_PER_BOUND
        return np.concatenate(
            [
                bisect(part)
                for part in np.split(
                    indices[np.argsort(projection, kind="stable")], [mid]
                )
            ]
        )

    return bisect(np.arange(len(queries)))


class TermCounts(NamedTuple):
    """Sparse term counts: the distinct term count per document, plus flat term and frequency arrays in document order."""

    sizes: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, offsets: np.ndarray) -> "TermCounts":
        """Count the terms in each document, given a flat array of token ids and the document offsets."""
        keys = ids.astype(np.uint32)
        for start, end in pairwise(offsets.tolist()):
            keys[start:end].sort()
        is_run_start = mark_run_starts(keys)
        is_run_start[offsets[offsets < len(keys)]] = True
        run_starts, frequencies = find_runs(is_run_start)
        terms = keys.take(run_starts).astype(ids.dtype)
        downcast_freqs = frequencies.astype(
            np.min_scalar_type(frequencies.max(initial=0))
        )
        return cls(np.diff(np.searchsorted(run_starts, offsets)), terms, downcast_freqs)

    def take(self, documents: np.ndarray) -> "TermCounts":
        """Return the counts for the documents at the given indices."""
        indices = concat_ranges(
            lengths_to_offsets(self.sizes)[documents], self.sizes[documents]
        )
        return TermCounts(
            self.sizes[documents],
            self.terms.take(indices),
            self.frequencies.take(indices),
        )

    def where(self, kept: np.ndarray) -> "TermCounts":
        """Return the counts for the documents selected by a boolean mask."""
        selector = slice(None) if kept.all() else np.repeat(kept, self.sizes)
        return TermCounts(
            self.sizes[kept], self.terms[selector], self.frequencies[selector]
        )

    def impacts(self, stats: CorpusStatistics) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's score contribution (impact) and each document's total, an upper bound on its score.

        Impacts are rounded to the precision of their total so that summing them is exact. Otherwise ties would
        be broken by the summation order of the matrix product, which depends on its shape and on the CPU.
        """
        impacts = self.frequencies.astype(np.float64)
        denominators = np.repeat(
            K1 * (1 - B + B * _segment_sums(impacts, self.sizes) / stats.mean_length),
            self.sizes,
        )
        denominators += impacts
        impacts *= (stats.idf * (K1 + 1)).take(self.terms)
        impacts /= denominators
        step_sizes = np.ldexp(
            np.finfo(np.float32).eps, np.frexp(_segment_sums(impacts, self.sizes))[1]
        )
        impacts *= np.repeat(1 / step_sizes, self.sizes)
        impacts = np.rint(impacts, out=impacts).astype(np.float32)
        impacts[impacts < 1] = 1
        impacts *= np.repeat(step_sizes, self.sizes)
        return impacts, _segment_sums(impacts, self.sizes)


def cluster_into_blocks(counts: TermCounts, totals: np.ndarray) -> list[np.ndarray]:
    """Cluster similar documents into blocks sorted by descending total, so many queries can skip a whole block.

    Clusters are bisected repeatedly for as long as the two parts are sufficiently dissimilar.
    """
    term_matrix, blocks, clusters = (
        _build_top_term_matrix(counts.terms, counts.sizes),
        [],
        [np.argsort(-totals, kind="stable")],
    )
    while clusters:
        cluster = clusters.pop()
        in_left = (
            _bisect_by_topic(term_matrix, cluster)
            if len(cluster) > _DOCUMENTS_PER_BLOCK
            else None
        )
        if in_left is None:
            blocks += np.array_split(cluster, -(-len(cluster) // _DOCUMENTS_PER_BLOCK))
        else:
            clusters += [cluster[in_left], cluster[~in_left]]
    return [
        block[chunk]
        for block in blocks
        for chunk in slice_by_size(counts.sizes[block], _POSTINGS_PER_BLOCK)
    ]


class Queries(NamedTuple):
    """A batch of queries, each a list of distinct terms, encoded once for reuse across indexes.

    Adjacent queries form groups. Each term's row in ``masks`` holds one bitmask per group, marking the queries
    that contain it. Unused terms all map to row 0. Only the groups enabled in ``asking`` are scored.
    """

    size: int
    rows: np.ndarray
    masks: np.ndarray
    asking: np.ndarray

    @classmethod
    def of(cls, queries: Sequence[np.ndarray], vocabulary_size: int) -> "Queries":
        """Group and encode the queries in the order given."""
        is_queried = np.zeros(vocabulary_size, bool)
        is_queried[np.concatenate(queries)] = True
        rows = np.cumsum(is_queried, dtype=np.int32) * is_queried
        masks = np.zeros(
            (-(-len(queries) // _QUERIES_PER_BOUND), rows.max() + 1), _MASK_DTYPE
        )
        for i, terms in enumerate(queries):
            masks[i // _QUERIES_PER_BOUND][rows.take(terms)] |= (
                1 << i % _QUERIES_PER_BOUND
            )
        return cls(len(queries), rows, masks.T.copy(), np.ones(len(masks), bool))


class ShardIndex:
    """An inverted index for one shard, built from a flat array of token ids and the document offsets.

    If ``frequencies`` is given, ``ids`` holds the distinct terms from :class:`TermCounts` and is not recounted.
    Posting lists of common terms are stored as dense matrix columns; only the remaining postings are sorted by term.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        stats: CorpusStatistics,
        frequencies: np.ndarray | None = None,
    ):
        self._ids = ids
        self._offsets = offsets
        self._vocabulary_size = len(stats.idf)
        counts = (
            TermCounts.of(ids, offsets)
            if frequencies is None
            else TermCounts(np.diff(offsets), ids, frequencies)
        )
        num_docs = len(counts.sizes)
        terms = counts.terms.astype(np.intp)
        impacts, self._totals = counts._replace(terms=terms).impacts(stats)
        doc_freqs = np.bincount(terms)
        shard_terms = np.flatnonzero(doc_freqs > 0)
        self._terms = shard_terms[np.argsort(-doc_freqs[shard_terms])]
        self._common, num_bound_terms = (
            min(
                np.count_nonzero(doc_freqs[shard_terms] > fraction * num_docs),
                _DENSE_CELLS // num_docs,
            )
            for fraction in (_DENSE_FRACTION, _BOUND_FRACTION)
        )
        term_to_column = np.zeros(len(doc_freqs), np.min_scalar_type(len(shard_terms)))
        term_to_column[self._terms] = np.arange(len(shard_terms))
        columns = term_to_column.take(terms)
        doc_idx = np.repeat(np.arange(num_docs), counts.sizes)
        # All remaining terms are written to an extra scratch column, which is then dropped.
        weights = np.zeros((num_docs, num_bound_terms + 1), np.float32)
        weights.reshape(-1)[
            doc_idx * (num_bound_terms + 1) + np.minimum(columns, int(num_bound_terms))
        ] = impacts
        rare_idx = np.flatnonzero(columns >= int(self._common))
        rare_idx = rare_idx[np.argsort(columns[rare_idx], kind="stable")]
        self._weights = weights[:, :-1]
        self._documents = doc_idx[rare_idx]
        self._impacts = impacts[rare_idx]
        self._list_starts = lengths_to_offsets(doc_freqs[self._terms[self._common :]])

    def scores_like(self, doc_idx: int) -> np.ndarray:
        """Score every document using the terms of the document at ``doc_idx`` as the query."""
        token_ids = self._ids[self._offsets[doc_idx] : self._offsets[doc_idx + 1]]
        return next(self.scores([document_to_query(token_ids)]))[1][0]

    def scores(
        self,
        queries: Queries | Sequence[np.ndarray],
        thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`tiles`, but yield a full row of document scores per query. Pruned documents score zero."""
        for query_idx, doc_idx, scores in self.tiles(queries, thresholds):
            dense_scores = np.zeros((len(query_idx), len(self._totals)), np.float32)
            dense_scores[:, doc_idx] = scores
            yield query_idx, dense_scores

    def tiles(
        self,
        queries: Queries | Sequence[np.ndarray],
        thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the query indices, document indices and exact pairwise scores for each batch of queries.

        Common terms are scored with a matrix product, and rare terms from their posting lists. Only pairs that
        provably score below the queries' ``thresholds`` are pruned, and each query is yielded at most once.
        """
        queries = (
            queries
            if isinstance(queries, Queries)
            else Queries.of(queries, self._vocabulary_size)
        )
        masks = queries.masks.take(queries.rows[self._terms], axis=0)
        thresholds = (
            np.zeros(queries.size, np.float32) if thresholds is None else thresholds
        )
        is_candidate = self._within_reach(masks, queries.asking, thresholds)
        for groups in _batch_overlapping_groups(
            is_candidate, _QUERY_CELLS_PER_CHUNK // (len(masks) + 4 * self._common)
        ):
            query_idx = concat_ranges(
                groups * _QUERIES_PER_BOUND, np.full(len(groups), _QUERIES_PER_BOUND)
            )
            query_idx = query_idx[query_idx < queries.size]
            doc_idx = np.flatnonzero(is_candidate[groups].any(axis=0))
            # Use a slice when nearly all documents are candidates, as copying them costs more than it saves.
            if doc_idx[-1] < len(doc_idx) * (1 + _SPARE_SHARE):
                doc_idx, weights = (
                    np.arange(doc_idx[-1] + 1),
                    self._weights[: doc_idx[-1] + 1, : self._common],
                )
            else:
                weights = self._weights[doc_idx, : self._common]
            has_term = np.unpackbits(
                masks.take(groups, axis=1).view(np.uint8),
                axis=1,
                count=len(query_idx),
                bitorder="little",
            )
            scores = has_term[: self._common].astype(np.float32).T @ weights.T
            self._add_rare(scores, doc_idx, has_term[self._common :].view(bool))
            yield query_idx, doc_idx, scores

    def _within_reach(
        self, masks: np.ndarray, asking: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask per query group of the candidate documents that may meet any of its score thresholds.

        A document's upper bound is its total minus the impacts of terms that no query in the group contains.
        """
        min_thresholds = np.minimum.reduceat(
            thresholds, np.arange(0, len(thresholds), _QUERIES_PER_BOUND)
        )
        is_candidate = (self._totals >= min_thresholds[:, None]) & asking[:, None]
        groups = np.flatnonzero(is_candidate.any(axis=1) & (min_thresholds > 0))
        absent_terms = (
            masks[: self._weights.shape[1]].take(groups, axis=1) == 0
        ).astype(np.float32)
        is_candidate[groups] = (
            self._totals - absent_terms.T @ self._weights.T
            >= min_thresholds[groups, None]
        )
        return is_candidate

    def _add_rare(
        self, scores: np.ndarray, documents: np.ndarray, has_term: np.ndarray
    ) -> None:
        """Add each rare term's impacts to ``scores`` in place, for the queries that contain the term."""
        columns = np.full(len(self._totals), -1)
        columns[documents] = np.arange(len(documents))
        columns = columns.take(self._documents)
        impacts = self._impacts
        starts = self._list_starts
        if len(documents) < len(self._totals):
            selected = np.flatnonzero(columns >= 0)
            columns = columns[selected]
            impacts = impacts[selected]
            starts = np.searchsorted(selected, starts)
        term_query_pairs = np.flatnonzero(has_term)
        terms = term_query_pairs // len(scores)
        row_offsets = (term_query_pairs - terms * len(scores)) * len(documents)
        lengths = np.diff(starts).take(terms)
        for chunk in slice_by_size(lengths, _POSTINGS_PER_CHUNK):
            posting_idx = concat_ranges(starts.take(terms[chunk]), lengths[chunk])
            flat_idx = np.repeat(row_offsets[chunk], lengths[chunk]) + columns.take(
                posting_idx
            )
            np.add.at(scores.reshape(-1), flat_idx, impacts.take(posting_idx))


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def _batch_overlapping_groups(
    is_candidate: np.ndarray, max_queries: int
) -> Iterator[np.ndarray]:
    """Yield batches of query groups with nearly the same candidate documents, skipping groups that have none."""
    bitsets = [int.from_bytes(row) for row in np.packbits(is_candidate, axis=1)]
    counts = [bitset.bit_count() for bitset in bitsets]
    batch = []
    union = 0
    num_needed = 0
    for group in sorted(
        np.flatnonzero(counts).tolist(), key=lambda group: -counts[group]
    ):
        num_scored = (len(batch) + 1) * (union | bitsets[group]).bit_count()
        max_scored = (num_needed + counts[group]) * (
            1 + _SPARE_SHARE
        ) + _SPARE_DOCUMENTS
        is_full = (
            len(batch) * _QUERIES_PER_BOUND >= max_queries
            or num_scored * _QUERIES_PER_BOUND > _SCORES_PER_CHUNK
        )
        if batch and (is_full or num_scored > max_scored):
            yield np.sort(batch)
            batch, union, num_needed = [], 0, 0
        batch.append(group)
        union = union | bitsets[group]
        num_needed = num_needed + counts[group]
    if batch:
        yield np.sort(batch)


def _bisect_by_topic(term_matrix: np.ndarray, indices: np.ndarray) -> np.ndarray | None:
    """Bisect rows by spherical k-means on a sample. Return one cluster's mask, or ``None`` if there is no good split."""
    sample = term_matrix[indices[:: -(-len(indices) // _TOPIC_SAMPLE)]].astype(
        np.float32
    )
    in_left = (
        _project_on_principal_axis(
            sample / np.linalg.norm(sample, axis=1, keepdims=True)
        )
        > 0
    )
    for _ in range(4):
        centroids = np.array([in_left, ~in_left], np.float32) @ sample
        left_centroid, right_centroid = centroids / np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), 1
        )
        in_left = sample @ (left_centroid - right_centroid) > 0
    if left_centroid @ right_centroid > _SAME_TOPIC:
        return None
    in_left = (
        np.einsum("ij,j->i", term_matrix[indices], left_centroid - right_centroid) > 0
    )
    return in_left if _LEAST_TOPIC <= in_left.mean() <= 1 - _LEAST_TOPIC else None


def _project_on_principal_axis(rows: np.ndarray) -> np.ndarray:
    """Project the rows onto their first principal component, estimated by power iteration."""
    centred = rows - rows.mean(axis=0, dtype=np.float32)
    projection = centred @ centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(4):
        projection = centred @ (projection @ centred) / (np.abs(projection).max() or 1)
    return projection


def _build_top_term_matrix(terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build an indicator row per term list, with columns for the most frequent terms and one for all others."""
    offsets = lengths_to_offsets(sizes)
    doc_freqs = np.zeros(int(terms.max()) + 1, np.int64)
    chunks = [
        (rows, terms[offsets[rows.start] : offsets[rows.stop]])
        for rows in slice_by_size(sizes, _POSTINGS_PER_CHUNK)
    ]
    for _, ids in chunks:
        doc_freqs += np.bincount(ids, minlength=len(doc_freqs))
    ranks = np.minimum(
        np.argsort(np.argsort(-doc_freqs, kind="stable")), _NUM_CLUSTERING_TERMS
    )
    matrix = np.zeros((len(sizes), _NUM_CLUSTERING_TERMS + 1), np.uint8)
    for rows, ids in chunks:
        matrix.reshape(-1)[
            np.repeat(np.arange(rows.start, rows.stop) * matrix.shape[1], sizes[rows])
            + ranks.take(ids)
        ] = 1
    return matrix
