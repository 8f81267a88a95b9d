"""Shuffle small records by batching them into one compressed *message* row per sender-receiver pair.

With many partitions, each pair has too few records to batch efficiently. Partition ids are then
treated as numbers in a chosen radix, and records are routed in multiple hops, each resolving one digit
of the receiver id. Each intermediate partition holds about one partition's worth of data and has a
bounded fan-out.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from ledgersift.llm.arrays import mark_run_starts, lengths_to_offsets, find_runs
from ledgersift.llm.corpus import group_by_partition

MESSAGE_SCHEMA = "stop int, kind string, payload binary"
# Up to this many receivers, the overhead of small messages takes less space than an extra hop.
FAN_OUT = 8192

_ADDRESS_DTYPE = np.dtype([("sender", "<u4"), ("receiver", "<u4")])
_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


class AddressedRecords(NamedTuple):
    """Records with their sender and receiver ids. Order is preserved within each sender-receiver pair."""

    records: np.ndarray
    senders: np.ndarray
    receivers: np.ndarray


@dataclass(frozen=True)
class RecordRouter:
    """Routes records among ``parts`` partitions. ``kinds`` maps each record kind to its structured dtype."""

    parts: int
    kinds: Mapping[str, np.dtype]
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        """Number of shuffles needed to deliver a record."""
        return next(
            hops for hops in count(1) if max(self.fan_out, 2) ** hops >= self.parts
        )

    @property
    def radix(self) -> int:
        """Number of destinations per partition in each hop."""
        return next(radix for radix in count(1) if radix**self.hops >= self.parts)

    def send(
        self, kind: str, records: np.ndarray, sender: int, receivers: np.ndarray
    ) -> pa.Table:
        """Build the first-hop messages that route each record to its receiver."""
        return self.pack(
            kind,
            AddressedRecords(records, np.full(len(records), sender), receivers),
            hop=1,
        )

    def receive(self, kind: str, messages: pa.Table) -> AddressedRecords:
        """Decompress and deserialize the records of the given kind."""
        record_dtype = self.kinds[kind]
        payloads = (
            messages["payload"].filter(pc.equal(messages["kind"], kind)).to_pylist()
        )
        sizes = np.array(
            [zstandard.frame_content_size(payload) for payload in payloads], np.int64
        )
        offsets = lengths_to_offsets(
            sizes // (record_dtype.itemsize + _ADDRESS_DTYPE.itemsize)
        )
        decompressor = zstandard.ZstdDecompressor()
        records = np.empty(offsets[-1], record_dtype)
        addresses = np.empty(offsets[-1], _ADDRESS_DTYPE)
        for payload, start, end in zip(payloads, offsets, offsets[1:]):
            buffer = decompressor.decompress(payload)
            position = 0
            for field in _fields(records[start:end], addresses[start:end]):
                field[:] = np.ndarray(field.shape, field.dtype, buffer, position)
                position += field.nbytes
        return AddressedRecords(records, addresses["sender"], addresses["receiver"])

    def pass_on(self, messages: pa.Table, hop: int) -> pa.Table:
        """Repack an intermediate partition's messages for the next hop."""
        return pa.concat_tables(
            self.pack(kind, self.receive(kind, messages), hop) for kind in self.kinds
        )

    def pack(self, kind: str, batch: AddressedRecords, hop: int) -> pa.Table:
        """Serialize records into one compressed message per destination for the given hop (1-based)."""
        addresses = np.empty(len(batch.records), _ADDRESS_DTYPE)
        addresses["sender"], addresses["receiver"] = batch.senders, batch.receivers
        modulus = self.radix**hop
        destinations = (
            addresses["sender"] // modulus * modulus + addresses["receiver"] % modulus
        )
        order = np.argsort(destinations, kind="stable")
        run_starts, run_lengths = find_runs(mark_run_starts(destinations[order]))
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = []
        for start, length in zip(run_starts, run_lengths):
            fields = _fields(
                *(
                    array[order[start : start + length]]
                    for array in (batch.records, addresses)
                )
            )
            stream = compressor.compressobj(sum(field.nbytes for field in fields))
            # Flush each field as a separate block so it gets its own entropy coding.
            blocks = [
                stream.compress(field.tobytes()) + stream.flush(_END_OF_BLOCK)
                for field in fields
            ]
            payloads.append(b"".join([*blocks, stream.flush()]))
        columns = [
            destinations[order[run_starts]].astype(np.int32),
            pa.repeat(kind, len(run_starts)),
            pa.array(payloads, pa.binary()),
        ]
        return pa.table(columns, names=["stop", "kind", "payload"])


def route_messages(
    router: RecordRouter,
    messages: DataFrame,
    forward_fn: Callable[[pa.Table, int], pa.Table] | None = None,
) -> GroupedData:
    """Shuffle messages through all hops and group them by receiver.

    ``forward_fn`` overrides :meth:`RecordRouter.pass_on` to combine records at intermediate partitions.
    """
    forward_fn = forward_fn or router.pass_on

    def apply_hop(df: DataFrame, hop: int) -> DataFrame:
        return group_by_partition(df, "stop", router.parts).applyInArrow(
            lambda table: forward_fn(table, hop), MESSAGE_SCHEMA
        )

    return group_by_partition(
        reduce(apply_hop, range(2, router.hops + 1), messages), "stop", router.parts
    )


def _fields(*arrays: np.ndarray) -> list[np.ndarray]:
    return [array[name] for array in arrays for name in array.dtype.names]
