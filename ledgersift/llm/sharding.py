"""Assign documents to shards using consistent hashing with bounded loads (Mirrokni et al., 2018).

Each shard owns many virtual nodes on a hash ring. A document maps to the first node at or after
the hash of its id, and probes clockwise while that node's shard is full. This guarantees balanced
shards, and adding a shard moves little more than that shard's share of the documents.

All documents between two adjacent nodes (an *arc*) have the same probe sequence. Overflow is
therefore computed from per-arc counts, and the number of arcs is independent of the data. A
document's shard and slot follow from its rank within its arc. Only hashes are ranked, so full rows
are shuffled once.
"""

import math
from collections import deque
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.ranking import running_total
from ledgersift.operators.staging import stage

VIRTUAL_NODES = 256
# Caps the ring size, which also bounds the broadcast table of rank ranges.
MAX_RING_NODES = 1 << 20

_RANK_RANGE_SCHEMA = (
    "arc int, first_rank long, last_rank long, shard int, first_slot long"
)


class Ring:
    """Consistent hash ring holding the virtual nodes of all shards in clockwise order."""

    def __init__(self, shards: int, virtual_nodes: int = VIRTUAL_NODES):
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_NODES:
            raise ValueError(f"A ring needs between 1 and {MAX_RING_NODES} nodes.")
        node_names = (
            f"{shard}/{node}".encode()
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        positions = np.fromiter(
            map(xxhash.xxh64_intdigest, node_names), np.uint64
        ).view(np.int64)
        order = np.argsort(positions)
        self.positions = positions[order]
        self.owners = (order // virtual_nodes).tolist()

    def arcs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first node at or after each hash."""
        return (np.searchsorted(self.positions, hashes) % len(self.positions)).astype(
            np.int32
        )

    def fill(
        self, keys_per_arc: Mapping[int, int], capacities: Sequence[int]
    ) -> list[tuple[int, ...]]:
        """Assign every key to a shard, returning ``(arc, first_rank, last_rank, shard, first_slot)`` ranges.

        Unassigned keys advance one node per round, so each shard fills with its nearest keys first.
        """
        rank_ranges, loads = [], [0] * len(capacities)
        pending = deque((arc, arc, 0) for arc in sorted(keys_per_arc))
        while pending:
            arc, node, num_assigned = pending.popleft()
            shard = self.owners[node]
            range_size = min(
                keys_per_arc[arc] - num_assigned, capacities[shard] - loads[shard]
            )
            if range_size:
                rank_ranges.append(
                    (
                        arc,
                        num_assigned + 1,
                        num_assigned + range_size,
                        shard,
                        loads[shard],
                    )
                )
                loads[shard] += range_size
            if num_assigned + range_size < keys_per_arc[arc]:
                pending.append(
                    (arc, (node + 1) % len(self.owners), num_assigned + range_size)
                )
        return rank_ranges


def assign_shards(
    docs: DataFrame, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard to each row.

    With no ``slack``, shard row counts differ by at most one. Otherwise a shard may exceed the
    mean by that fraction, and fewer rows move when shards or documents are added.

    Assignment depends only on ``doc_id``, so null, empty, long and duplicate texts get no special
    handling. Duplicate rows each get a slot, and rows with a null id are dropped. Existing ``shard``
    and ``slot`` columns are overwritten; other columns pass through. Empty input returns no rows.
    """
    ring = Ring(shards, virtual_nodes)

    @F.arrow_udf("int")
    def find_arcs(hashes: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(hashes.to_numpy()))

    hashed = docs.where("doc_id IS NOT NULL").selectExpr(
        "xxhash64(bigint(doc_id)) AS hash", "struct(*) AS row"
    )
    hash_counts = stage(
        hashed.groupBy("hash").count().withColumn("arc", find_arcs("hash"))
    )
    keys_per_arc = dict(hash_counts.groupBy("arc").sum("count").collect())
    num_rows = sum(keys_per_arc.values())
    balanced_capacities = [
        num_rows // shards + (shard < num_rows % shards) for shard in range(shards)
    ]
    capacities = (
        [math.ceil((1 + slack) * num_rows / shards)] * shards
        if slack > 0
        else balanced_capacities
    )
    rank_ranges = docs.sparkSession.createDataFrame(
        ring.fill(keys_per_arc, capacities), _RANK_RANGE_SCHEMA
    )

    ranked = running_total(hash_counts, ["arc"], ["hash"], "count", "rows_so_far").hint(
        "shuffle_hash"
    )
    rank_expr = "rows_so_far - count + row_number() OVER (PARTITION BY hash ORDER BY row.doc_id) AS rank"
    assigned = (
        hashed.join(ranked, "hash")
        .selectExpr("row", "arc", rank_expr)
        .join(F.broadcast(rank_ranges), "arc")
    )
    assigned = assigned.where("rank BETWEEN first_rank AND last_rank")
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("first_slot + rank - first_rank"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by several tasks. Reading its files in name order yields its rows in slot order.
    """
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")
