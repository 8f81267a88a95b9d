"""Remove long substrings that also occur in an earlier document, using suffix arrays.

A corpus-wide suffix array is too large for one task, and per-shard arrays would miss cross-shard
matches. Suffixes are therefore partitioned by anchor (see :mod:`ledgersift.llm.passages`), which
preserves every match. Documents are partitioned into *blocks* by id, anchors into the same number
of *buckets*, and the two exchange messages in rounds:

1. Blocks report their anchors, and buckets respond with which ones occur in multiple documents.
2. Blocks send the passages for those anchors. Buckets build a suffix array over each anchor's distinct
   passages. Equal substrings are adjacent in it, which identifies the first document containing each.
   The spans to remove from later documents are sent back to their blocks.
3. Blocks remove the spans.

Hashes are used only for routing; everything removed has been compared byte by byte. Passages are
deduplicated before every shuffle and again before sorting, so duplicates do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from ledgersift.llm.corpus import group_by_partition, select_texts
from ledgersift.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    AddressedRecords,
    RecordRouter,
    route_messages,
)
from ledgersift.llm.passages import Cuts, Cutter, flatten_passage_bytes
from ledgersift.llm.suffix_array import suffix_arrays

BLOCK_BYTES = 8 << 20
# Anchors in more documents than this have their windows distributed individually across all buckets.
HOT_ANCHOR_THRESHOLD = 100_000

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<u4"), ("documents", "<u4")])
_ANCHOR_RESPONSE_DTYPE = np.dtype([("spread", "u1")])
_SPAN_DTYPE = np.dtype([("block", "<u4"), ("start", "<u4"), ("length", "<u2")])
_SHARED, _CROWDED = 1, 2

# A batch takes as many steps as its longest lane, so anchors with more passages are split further.
_PASSAGES_PER_LANE = 12
_SORT_BATCH_BYTES = 1 << 17
_SEND_BATCH_PASSAGES = 1 << 18


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end`` as UTF-8 byte offsets) and the ``kept`` bytes, which may contain partial characters.

    Substrings are matched against the original input and never cross document boundaries. Null texts
    are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are searched in
    full. Rows with the same id are not deduplicated against each other, and each produces an output row.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    ``block_bytes``, ``crowd`` (the hot anchor threshold) and ``fan_out`` affect only partitioning, never
    the result.
    """
    total_bytes = select_texts(docs).agg(F.sum(F.length("text") + 8)).first()[0] or 1
    min_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-32 * total_bytes // block_bytes),
    )
    num_partitions = max(-(-total_bytes // block_bytes), min_partitions)
    cutter = Cutter.for_window(min_bytes)
    router = RecordRouter(
        num_partitions,
        {
            "report": _ANCHOR_COUNT_DTYPE,
            "answer": _ANCHOR_RESPONSE_DTYPE,
            "passage": cutter.record,
            "span": _SPAN_DTYPE,
        },
        fan_out,
    )
    stages = _DedupStages(cutter, router, crowd)

    def group_by_block() -> GroupedData:
        # All three calls produce the same plan, so Spark shuffles the texts only once.
        return group_by_partition(
            select_texts(docs).withColumn(
                "block", F.pmod(F.hash("doc_id"), F.lit(num_partitions))
            ),
            "block",
            num_partitions,
        )

    reports = route_messages(
        router,
        group_by_block().applyInArrow(
            lambda rows: stages.report_anchors(rows), MESSAGE_SCHEMA
        ),
    )
    responses = route_messages(
        router,
        reports.applyInArrow(lambda messages: stages.answer(messages), MESSAGE_SCHEMA),
    )
    passages = (
        group_by_block()
        .cogroup(responses)
        .applyInArrow(
            lambda rows, messages: stages.send_passages(rows, messages), MESSAGE_SCHEMA
        )
    )
    buckets = route_messages(router, passages, stages.relay_passages)
    spans = route_messages(
        router,
        buckets.applyInArrow(
            lambda messages: stages.find_spans(messages), MESSAGE_SCHEMA
        ),
    )
    return (
        group_by_block()
        .cogroup(spans)
        .applyInArrow(
            lambda rows, messages: _remove_spans(
                rows, router.receive("span", messages)[0]
            ),
            _RESULT_SCHEMA,
        )
    )


@dataclass(frozen=True)
class _DedupStages:
    """The per-block and per-bucket stages of substring deduplication."""

    cutter: Cutter
    post: RecordRouter
    crowd: int

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Send each bucket this block's document count per anchor. Counts above one may be overestimates."""
        _, data, offsets = _sort_block(rows)
        cuts, keys = self._by_anchor(data, offsets)
        keys = keys[mark_run_starts(keys, cuts.row)]
        run_starts, doc_counts = find_runs(mark_run_starts(keys))
        reports = np.empty(len(run_starts), _ANCHOR_COUNT_DTYPE)
        reports["anchor"], reports["documents"] = keys[run_starts], doc_counts
        return self.post.send(
            "report", reports, rows["block"][0].as_py(), keys[run_starts] >> 32
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Respond to each report, in the order received, with whether its anchor is unique, shared or hot."""
        reports, blocks, _ = self.post.receive("report", messages)
        anchor_indices = (
            pa.array(reports["anchor"]).dictionary_encode().indices.to_numpy()
        )
        doc_counts = np.bincount(anchor_indices, reports["documents"])[anchor_indices]
        statuses = np.select(
            [doc_counts > self.crowd, doc_counts > 1], [_CROWDED, _SHARED]
        )
        return self.post.send(
            "answer",
            statuses.astype(np.uint8).view(_ANCHOR_RESPONSE_DTYPE),
            messages["stop"][0].as_py(),
            blocks,
        )

    def send_passages(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send the passages of shared anchors to their buckets, deduplicating within the block first."""
        block, (doc_ids, data, offsets) = rows["block"][0].as_py(), _sort_block(rows)
        cuts, keys = self._by_anchor(data, offsets)
        responses, buckets, _ = self.post.receive("answer", messages)
        statuses = responses["spread"][np.argsort(buckets, kind="stable")][
            np.cumsum(mark_run_starts(keys)) - 1
        ]

        def iter_passage_batches(
            status: int, batch_size: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            indices = np.flatnonzero(statuses == status)
            for batch_indices in np.array_split(
                indices, len(indices) // batch_size + 1
            ):
                passages = self.cutter.records(data, cuts.only(batch_indices))
                passages["block"], passages["doc_id"] = (
                    block,
                    doc_ids[cuts.row[batch_indices]],
                )
                yield passages, keys[batch_indices] >> 32

        def send(passages: np.ndarray, receivers: np.ndarray) -> pa.Table:
            outgoing = AddressedRecords(passages, passages["block"], receivers)
            return self._without_copies(
                outgoing, np.zeros(0, _SPAN_DTYPE), block, hop=1
            )

        tables = [
            send(*batch)
            for batch in iter_passage_batches(_SHARED, _SEND_BATCH_PASSAGES)
        ]
        for passages, _ in iter_passage_batches(
            _CROWDED, _SEND_BATCH_PASSAGES // self.cutter.choices
        ):
            windows, anchors = Cutter(self.cutter.window, 1).cut_again(passages)
            tables.append(send(windows, self._bucket_of(anchors)))
        return pa.concat_tables(tables)

    def relay_passages(self, messages: pa.Table, hop: int) -> pa.Table:
        """Deduplicate and forward passages at an intermediate partition between blocks and buckets."""
        in_transit, resolved_spans = (
            self.post.receive(kind, messages) for kind in ("passage", "span")
        )
        return self._without_copies(
            in_transit, resolved_spans.records, messages["stop"][0].as_py(), hop
        )

    def find_spans(self, messages: pa.Table) -> pa.Table:
        """Send the bucket's duplicate spans to their blocks, along with those already resolved in this partition."""
        passages, resolved_spans = (
            self.post.receive(kind, messages).records for kind in ("passage", "span")
        )
        spans = np.concatenate(
            [resolved_spans, *_find_repeated_spans(passages, self.cutter)]
        )
        return self.post.send(
            "span", spans, messages["stop"][0].as_py(), spans["block"]
        )

    def _without_copies(
        self,
        in_transit: AddressedRecords,
        resolved_spans: np.ndarray,
        partition_id: int,
        hop: int,
    ) -> pa.Table:
        """Forward passages, replacing exact duplicates of an earlier document's with spans held in this partition."""
        passages = in_transit.records
        content_ids, representatives = _deduplicate_passages(passages)
        is_duplicate = (
            passages["doc_id"] > passages["doc_id"][representatives][content_ids]
        )
        spans = np.concatenate([resolved_spans, _to_spans(passages[is_duplicate])])
        partition_ids = np.full(len(spans), partition_id)
        forwarded = self.post.pack(
            "passage",
            AddressedRecords(*(column[~is_duplicate] for column in in_transit)),
            hop,
        )
        return pa.concat_tables(
            [
                forwarded,
                self.post.pack(
                    "span", AddressedRecords(spans, partition_ids, partition_ids), hop
                ),
            ]
        )

    def _bucket_of(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors >> 32) % self.post.parts

    def _by_anchor(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Cuts, np.ndarray]:
        """Return passages and their keys, sorted by key. A key packs the bucket above the anchor's low 32 bits."""
        cuts = self.cutter.cut(data, offsets)
        keys = (self._bucket_of(cuts.anchor) << 32 | cuts.anchor & 0xFFFFFFFF).astype(
            np.int64
        )
        order = np.argsort(keys)
        return cuts.only(order), keys[order]


def _sort_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids, bytes and offsets in an order that is deterministic across stages and retries."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"].to_numpy(), *flatten_binary_column(rows["text"])


def _deduplicate_passages(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's content id and, per content id, the index of a passage with the smallest ``doc_id``."""
    content = np.column_stack(
        [passages["text"], passages["length"].copy().view(np.uint8).reshape(-1, 2)]
    )
    values = pa.Array.from_buffers(
        pa.binary(content.shape[1]), len(content), [None, pa.py_buffer(content.ravel())]
    )
    content_ids = values.dictionary_encode().indices.to_numpy()
    order = np.lexsort([passages["doc_id"], content_ids])
    return content_ids, order[mark_run_starts(content_ids[order])]


def _find_repeated_spans(passages: np.ndarray, cutter: Cutter) -> Iterator[np.ndarray]:
    """Yield spans covering the windows that also occur in a passage from an earlier document."""
    content_ids, representatives = _deduplicate_passages(passages)
    _, lane_ids, lane_sizes = np.unique(
        passages["anchor"][representatives], return_inverse=True, return_counts=True
    )
    needs_split = (lane_sizes[lane_ids] > _PASSAGES_PER_LANE) & (cutter.choices > 1)
    to_sort = np.flatnonzero(~needs_split)
    to_sort = to_sort[np.lexsort([lane_ids[to_sort], lane_sizes[lane_ids[to_sort]]])]

    min_doc_ids = np.full(
        (len(representatives), cutter.choices), np.iinfo(np.int64).max
    )
    run_starts, run_lengths = find_runs(mark_run_starts(lane_ids[to_sort]))
    for lanes in slice_by_size(run_lengths, _SORT_BATCH_BYTES // cutter.window):
        batch = to_sort[concat_ranges(run_starts[lanes], run_lengths[lanes])]
        passage_indices, window_offsets, doc_ids = _find_first_occurrences(
            passages[representatives[batch]],
            lengths_to_offsets(run_lengths[lanes]),
            cutter.window,
        )
        min_doc_ids[batch[passage_indices], window_offsets] = doc_ids

    # A passage's windows overlap, so its first and last duplicate windows cover all those in between.
    duplicates = np.flatnonzero(
        min_doc_ids.min(axis=1)[content_ids] < passages["doc_id"]
    )
    spans = _to_spans(passages[duplicates])
    is_duplicate = (
        min_doc_ids[content_ids[duplicates]] < passages["doc_id"][duplicates, None]
    )
    first_window = is_duplicate.argmax(axis=1)
    last_window = cutter.choices - 1 - is_duplicate[:, ::-1].argmax(axis=1)
    spans["start"], spans["length"] = (
        spans["start"] + first_window,
        last_window - first_window + cutter.window,
    )
    yield spans

    if needs_split.any():
        subpassages, _ = cutter.finer().cut_again(passages[needs_split[content_ids]])
        yield from _find_repeated_spans(subpassages, cutter.finer())


def _find_first_occurrences(
    passages: np.ndarray, lane_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each lane's suffixes and return each window's passage index, offset and smallest containing ``doc_id``."""
    data, offsets = flatten_passage_bytes(passages)
    suffixes = suffix_arrays(data, offsets[lane_offsets])
    passage_indices = np.repeat(np.arange(len(passages)), passages["length"])[suffixes]
    has_full_window = suffixes + window_size <= offsets[passage_indices + 1]
    suffixes = suffixes[has_full_window]
    passage_indices = passage_indices[has_full_window]
    run_starts, run_lengths = find_runs(
        mark_run_starts(
            sliding_window_view(data, window_size)[suffixes]
            .view(f"S{window_size}")
            .ravel()
        )
    )
    min_doc_ids = np.minimum.reduceat(passages["doc_id"][passage_indices], run_starts)
    return (
        passage_indices,
        suffixes - offsets[passage_indices],
        np.repeat(min_doc_ids, run_lengths),
    )


def _to_spans(passages: np.ndarray) -> np.ndarray:
    return passages[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE)


def _remove_spans(rows: pa.Table, spans: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent spans within each document of a block, then remove them from the text."""
    doc_ids, data, offsets = _sort_block(rows)
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    ends = np.maximum.accumulate(starts + spans["length"])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    run_starts, run_lengths = find_runs(
        mark_run_starts(row_indices) | (starts > np.roll(ends, 1))
    )
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    row_indices = row_indices[run_starts]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    doc_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), doc_spans),
            "kept": to_binary_column(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
