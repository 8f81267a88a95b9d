"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension maps to two terms, one per sign, so that all query weights are non-negative. Each shard
is sorted by similarity and split into blocks. A block stores the maximum of every term and a forward
index of its vectors. A query uses the term maxima to compute an upper bound for each block, then
scores blocks in descending bound order until the bound falls below its k-th best score.

Each query group is paired with each shard exactly once. Both are bounded in size and hash-partitioned
by id, so task size does not grow with the input or with the number of duplicate vectors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgersift.operators.ranking import top_n_per_group
from ledgersift.operators.staging import stage

VECTORS_PER_SHARD = 1 << 15
QUERIES_PER_GROUP = 1 << 15
VECTORS_PER_BLOCK = 16

_QUERIES_PER_BATCH = 256
_NO_SCORE = -np.iinfo(np.int64).max


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(CAST(x AS DOUBLE)) < double('inf'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * CAST(x AS DOUBLE)))"
    return embeddings.where(is_finite).selectExpr("vec_id", f"{vector_expr} AS vector")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_vectors: int = VECTORS_PER_SHARD,
    group_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken
    by ascending id. Shorter vectors are zero-padded, and duplicate rows count as separate vectors.
    Rows with a null id, vector or component are dropped. If either input is empty, so is the result.
    Raises an error if components are large enough for a score to overflow 64 bits.
    """
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    columns = [
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(vector AS ARRAY<BIGINT>) AS vector",
    ]
    queries, vectors = (
        stage(df.where(is_valid).selectExpr(*columns)) for df in (queries, vectors)
    )
    num_vectors = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    bucket_counts = {
        "shard": max(
            1,
            -(-num_vectors // shard_vectors),
            min(parallelism, 16 * num_vectors // shard_vectors),
        ),
        "query_group": max(1, -(-queries.count() // group_queries)),
    }

    def bucket_and_replicate(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        df = df.withColumn(
            hash_col, F.pmod(F.hash("vec_id"), F.lit(bucket_counts[hash_col]))
        )
        return df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
        ).groupBy(*bucket_counts)

    cogrouped = bucket_and_replicate(
        queries.distinct(), "query_group", "shard"
    ).cogroup(bucket_and_replicate(vectors, "shard", "query_group"))
    candidates = cogrouped.applyInArrow(
        lambda query_group, shard: _search_shard(query_group, shard, k, exclude_self),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class BlockIndex:
    """Block-max index over one shard. Arithmetic uses the dtype of ``vectors``, which must represent scores exactly.

    Attributes:
        blocks_scored: Cumulative number of (query, block) pairs that were scored rather than pruned.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_size: int = VECTORS_PER_BLOCK
    ):
        order = _order_by_similarity(
            vectors, np.argsort(ids, kind="stable"), block_size
        )
        block_rows = np.pad(order, (0, -len(order) % block_size), "edge").reshape(
            -1, block_size
        )
        self._is_real = np.arange(block_rows.size).reshape(block_rows.shape) < len(
            order
        )
        self._ids = ids[block_rows]
        self._forward = vectors[block_rows]
        self._term_maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and ids in rank order. Each iteration scores one block per active query."""
        upper_bounds = (
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
            @ self._term_maxima.T
        )
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            new_scores = (self._forward[blocks] @ queries[active, :, None])[
                :, :, 0
            ].astype(np.int64)
            is_candidate = self._is_real[blocks] & (new_scores >= scores[active, -1:])
            if exclude_ids is not None:
                is_candidate &= self._ids[blocks] != exclude_ids[active, None]
            to_update = np.flatnonzero(is_candidate.any(axis=1))
            merged_scores = np.hstack(
                [
                    scores[active[to_update]],
                    np.where(is_candidate[to_update], new_scores[to_update], _NO_SCORE),
                ]
            )
            merged_ids = np.hstack(
                [ids[active[to_update]], self._ids[blocks[to_update]]]
            )
            top_indices = (
                np.arange(len(to_update))[:, None],
                np.lexsort([merged_ids, -merged_scores])[:, :k],
            )
            scores[active[to_update]], ids[active[to_update]] = (
                merged_scores[top_indices],
                merged_ids[top_indices],
            )
        return scores, ids


def _order_by_similarity(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> np.ndarray:
    """Order row indices by recursive bisection along the axis between two distant vectors."""
    if len(indices) <= block_size:
        return indices
    points = vectors[indices].astype(np.float32)
    pivot_a = points[np.square(points - points.mean(axis=0)).sum(axis=1).argmax()]
    pivot_b = points[np.square(points - pivot_a).sum(axis=1).argmax()]
    split_index = -(-len(indices) // (2 * block_size)) * block_size
    halves = np.split(
        indices[np.argsort(points @ (pivot_b - pivot_a), kind="stable")], [split_index]
    )
    return np.concatenate(
        [_order_by_similarity(vectors, half, block_size) for half in halves]
    )


def _search_shard(
    query_group: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_group) and len(shard):
        queries, vectors = _to_exact_matrices(query_group["vector"], shard["vector"])
        index = BlockIndex(shard["vec_id"].to_numpy(), vectors)
        query_ids = query_group["vec_id"].to_numpy()
        for batch in np.array_split(
            np.arange(len(query_group)), -(-len(query_group) // _QUERIES_PER_BATCH)
        ):
            scores, ids = index.search(
                queries[batch], k, query_ids[batch] if exclude_self else None
            )
            query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
            results.append(
                np.stack(
                    [
                        query_ids[batch[query_idx]],
                        ids[query_idx, rank_idx],
                        scores[query_idx, rank_idx],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert queries and vectors to equal-width matrices, using the fastest dtype that keeps every score exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    score_bound = np.dot(
        *(
            np.abs(np.array([m.min(axis=0), m.max(axis=0)], float)).max(axis=0)
            for m in matrices
        )
    )
    for dtype, exact_limit in (
        (np.float32, 2**24),
        (np.float64, 2**53),
        (np.int64, 2**63),
    ):
        if score_bound < exact_limit:
            return [matrix.astype(dtype) for matrix in matrices]
    raise OverflowError(
        "Inner products of these vectors may exceed 64 bits; quantize them on a smaller scale."
    )
