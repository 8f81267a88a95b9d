"""Connected components that scale to long chains and high-degree nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which need a number of iterations logarithmic in the component size.
Two optimizations reduce this further: each task first collapses its edges locally, and leaves are
pruned until their parent's component is known, so the graph shrinks with each iteration.
Iteration stops when the remaining edge count fits into one chunk.

An edge is a row of ``node`` and ``parent``, where the parent is the smaller of the two.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage, staged

EDGES_PER_CHUNK = 1_000_000


def group_by_shared_values(
    df: DataFrame, id_col: str, match_cols: Sequence[str]
) -> DataFrame:
    """Group ids that are transitively connected by equal ``match_cols`` values.

    Returns ``id_col`` and ``group_id``, the minimum id in the group, for every id except that
    minimum. Ids are linked to the minimum id sharing a value rather than pairwise, so a value
    shared by n ids produces n edges.
    """
    parents = summarise(
        df, match_cols, parent=f"min({id_col})", _last=f"max({id_col})"
    ).where("parent < _last")
    edges = lookup(df, parents, match_cols, "inner").selectExpr(
        f"{id_col} AS node", "parent"
    )
    return connected_components(edges).toDF(id_col, "group_id")


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its component's minimum node as ``parent``. Roots have no row of their own."""
    with ExitStack() as exit_stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return exit_stack.enter_context(staged(df))

        leaves_per_iteration = []
        edges = checkpoint(edges.select("node", "parent").distinct())
        while edges.count() > chunk_size:
            with ExitStack() as iteration_stack:
                leaves, edges = map(
                    checkpoint, _contract_edges(edges, chunk_size, iteration_stack)
                )
            leaves_per_iteration.append(leaves)
        stars = _collapse_to_stars(edges.coalesce(1), chunk_size)
        for leaves in reversed(leaves_per_iteration):
            stars = checkpoint(stars)
            leaves_with_root = lookup(leaves, stars.toDF("parent", "root"), ["parent"])
            stars = stars.unionByName(
                leaves_with_root.selectExpr("node", "coalesce(root, parent) AS parent")
            )
        return stage(stars)


def _contract_edges(
    edges: DataFrame, chunk_size: int, exit_stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration and return the pruned leaf edges and the unresolved edges."""
    # Sorting colocates neighbours in one chunk and makes task retries deterministic.
    sorted_edges = edges.repartitionByRange("parent", "node").sortWithinPartitions(
        "parent", "node"
    )
    edges = exit_stack.enter_context(
        staged(_collapse_to_stars(sorted_edges, chunk_size).distinct())
    )
    non_star_nodes = exit_stack.enter_context(staged(_find_non_star_nodes(edges)))
    non_star_edges = exit_stack.enter_context(
        staged(lookup(edges, non_star_nodes, ["node"], "semi"))
    )
    remaining_edges = _small_star(
        exit_stack.enter_context(staged(_large_star(non_star_edges)))
    ).distinct()
    return lookup(edges, non_star_nodes, ["node"], "anti"), remaining_edges


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that break the star shape by having multiple parents or being both parent and child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = summarise(
        endpoints, ["node"], parents="count_if(is_child)", degree="count(*)"
    )
    return degrees.where("parents > 0 AND degree > 1").select("node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach the children of each node to that node's minimum parent."""
    min_parents = summarise(edges, ["node"], smallest="min(parent)").toDF(
        "parent", "smallest"
    )
    return (
        lookup(edges, min_parents, ["parent"])
        .selectExpr("node", "coalesce(smallest, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = summarise(edges, ["node"], smallest="min(parent)")
    return lookup(edges, min_parents, ["node"]).selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _collapse_to_stars(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of a partition's edges with stars that connect the same nodes.

    The helpers are nested so that they are serialized with the task and executors needn't import this package.
    """

    def build_stars(chunk: pa.Table) -> list[pa.RecordBatch]:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        left, right = (
            pc.index_in(chunk[column], value_set=nodes).to_numpy()
            for column in ("node", "parent")
        )
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        ).to_batches()

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield from build_stars(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield from build_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(collapse_partition, edges.schema.toNullable())
