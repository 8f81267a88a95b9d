"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with its top unused BM25 neighbours from the
whole corpus (Staniszewski et al., "Structured Packing in LLM Training Improves Long Context
Utilization", 2023). The document that overflows is split, and its remainder seeds the next window
of the same *chain*.

Chains are grown in batches, so one pass over the shards serves many seeds. A seed is queried again if
other chains consumed all its hits, so each neighbour is the best one available at assignment time.
Once all documents are assigned, the chains' partial windows are concatenated, so only the last sequence
can be short. Time complexity is O(seeds * documents), and chain state takes 21 bytes per document.
"""

from bisect import bisect
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from ledgersift.llm.corpus import group_by_partition, select_texts
from ledgersift.llm.retrieval import SHARD_SCHEMA, CorpusSearch, ShardLayout, Neighbours
from ledgersift.llm.tokens import Vocabulary
from ledgersift.operators.frames import summarise
from ledgersift.operators.staging import stage

SHARD_TOKENS = 1 << 21

# Estimate used to choose the shard count before tokenization.
_BYTES_PER_TOKEN = 3
# Each document counts as at least 1 / _MAX_DOCUMENTS of a shard, which bounds the documents per shard.
_MAX_DOCUMENTS = 1 << 14
# Longer chains leave fewer partial windows at the end but need more passes.
_WINDOWS_PER_CHAIN = 8
_SEEDS_PER_PASS = 1 << 12
_HITS_PER_PASS = 1 << 19
_PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, copy long, start long, length long, doc_tokens long, ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    Every token belongs to exactly one segment. A segment begins at ``offset`` in sequence
    ``sequence_id``, which is contiguous and has at most ``window`` tokens. It covers ``length`` of the
    ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, stored in ``ids`` as little-endian
    32-bit integers. Ties are broken by shard and then id, so the output is deterministic.

    A null or empty text yields only the end-of-text token, and a long text can span multiple sequences.
    Duplicate rows are all packed, with a zero-based ``copy`` index, and share a window only if no other
    documents remain. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    token_estimate_expr = f"sum(greatest(length(text) div {_BYTES_PER_TOKEN}, {shard_tokens // _MAX_DOCUMENTS}) + 1)"
    num_shards = -(
        -(select_texts(docs).selectExpr(token_estimate_expr).first()[0] or 0)
        // shard_tokens
    )
    if not num_shards:
        return docs.sparkSession.createDataFrame([], _PIECE_SCHEMA)
    shards = stage(
        _group_into_shards(_tokenize(docs, vocabulary), num_shards), bulky=True
    )
    search = CorpusSearch(shards, num_shards, vocabulary)
    target_chains = (
        int(search.lengths.sum()) // (window * _WINDOWS_PER_CHAIN)
        if num_shards > 1
        else 1
    )
    chains = _Chains(
        search,
        window,
        max(1, min(target_chains, len(search.lengths) // _WINDOWS_PER_CHAIN)),
    )
    chains.grow()
    return _split_into_window_segments(
        shards, search.layout, chains, window, -(-shard_tokens // window)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate segments into one row per sequence, with concatenated ``ids`` and segment ``doc_ids`` and ``offsets``."""
    grouped_df = summarise(
        pieces,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, offsets in vocabulary.encode(batch["text"]):
                yield pa.record_batch(
                    [
                        batch["doc_id"][rows],
                        np.diff(offsets).astype(np.int32),
                        to_binary_column(token_ids, offsets),
                    ],
                    names=["doc_id", "doc_tokens", "ids"],
                )

    sanitized_df = docs.select(
        "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )
    return select_texts(sanitized_df).mapInArrow(
        tokenize_batches, "doc_id long, doc_tokens int, ids binary"
    )


def _group_into_shards(tokenized_df: DataFrame, count: int) -> DataFrame:
    """Hash-partition documents by id into ``count`` shards and return one row per shard."""

    def build_shard_row(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        doc_ids, (data, _) = table["doc_id"].to_numpy(), flatten_binary_column(
            table["ids"]
        )
        run_starts, run_lengths = find_runs(mark_run_starts(doc_ids))
        return pa.table(
            {
                "shard": table["shard"][:1],
                "doc_ids": [doc_ids],
                "copies": [
                    (
                        np.arange(len(doc_ids)) - np.repeat(run_starts, run_lengths)
                    ).astype(np.int32)
                ],
                "lengths": [table["doc_tokens"].to_numpy()],
                "ids": to_binary_column(data, np.array([0, len(data)])),
            }
        )

    sharded_df = tokenized_df.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(count))
    )
    return group_by_partition(sharded_df, "shard", count).applyInArrow(
        build_shard_row, SHARD_SCHEMA
    )


class _Chains:
    """Assigns documents to chains, tracking each one's ``chain`` and token ``position`` and the chain ``sizes``."""

    def __init__(self, search: CorpusSearch, window: int, count: int):
        num_docs, count = len(search.lengths), min(count, _SEEDS_PER_PASS)
        self._search = search
        self._window = window
        self._used = np.zeros(num_docs, bool)
        self.chain = np.zeros(num_docs, np.int32)
        self.position = np.zeros(num_docs, np.int64)
        self.sizes = [0] * count
        self._seeds = [0] * count
        self._in_window = [set() for _ in range(count)]
        for chain in range(count):
            self._place(chain, chain * num_docs // count)

    def grow(self) -> None:
        """Fill windows until every document is assigned to a chain."""
        queue, batch_size = deque(range(len(self.sizes))), len(self.sizes)
        while not self._used.all():
            active_chains = [queue.popleft() for _ in range(batch_size)]
            seeds, demoted_ranges = (
                [state[chain] for chain in active_chains]
                for state in (self._seeds, self._in_window)
            )
            neighbours = self._search.neighbours(
                seeds, demoted_ranges, self._used, max(1, _HITS_PER_PASS // batch_size)
            )
            num_filled = sum(map(self._fill, active_chains, neighbours))
            queue.extend(active_chains)
            # When seeds compete for the same documents, shrink the batch so each seed gets more hits.
            batch_size = min(len(queue), max(1, batch_size // 2, 2 * num_filled))

    def _fill(self, chain: int, found: Neighbours) -> bool:
        """Append neighbours to the chain's current window and return whether it overflowed."""
        duplicates = []
        for doc_number in map(int, found.numbers[~self._used[found.numbers]]):
            if self._same_id(doc_number) in self._in_window[chain]:
                duplicates.append(doc_number)
            elif self._place(chain, doc_number):
                return True
        return found.complete and any(
            self._place(chain, doc_number) for doc_number in duplicates
        )

    def _place(self, chain: int, doc_number: int) -> bool:
        """Append a document to the chain. If it extends into a new window, make it the seed and return True."""
        chain_size = self.sizes[chain]
        doc_length = int(self._search.lengths[doc_number])
        self._used[doc_number], self.chain[doc_number], self.position[doc_number] = (
            True,
            chain,
            chain_size,
        )
        self.sizes[chain] += doc_length
        if overflows := doc_length > -chain_size % self._window:
            self._seeds[chain], self._in_window[chain] = doc_number, set()
        self._in_window[chain].add(self._same_id(doc_number))
        return overflows

    def _same_id(self, doc_number: int) -> range:
        """Return the range of documents that share this document's id. Duplicates are numbered consecutively."""
        copies = self._search.copies
        first_copy = doc_number - int(copies[doc_number])
        if doc_number + 1 == len(copies) or not copies[doc_number + 1]:
            return range(first_copy, doc_number + 1)
        return range(
            first_copy,
            bisect(
                range(len(copies)),
                first_copy,
                doc_number,
                key=lambda i: i - int(copies[i]),
            ),
        )


def _split_into_window_segments(
    shards: DataFrame,
    layout: ShardLayout,
    chains: _Chains,
    window: int,
    windows_per_shard: int,
) -> DataFrame:
    """Concatenate all chains' full windows, then their partial windows, and split documents at window boundaries."""
    full_sizes = np.array(chains.sizes) // window * window
    full_offsets = lengths_to_offsets(full_sizes)
    partial_offsets = full_sizes.sum() + lengths_to_offsets(chains.sizes - full_sizes)
    assignments_bc = shards.sparkSession.sparkContext.broadcast(
        (chains.chain, chains.position)
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in layout.read(batches):
            chain, position = (array[shard.numbers] for array in assignments_bc.value)
            # Each document has one span in full windows and one in a partial window. Either may be empty.
            head_lengths = np.clip(full_sizes[chain] - position, 0, shard.lengths)
            span_lengths = np.column_stack(
                [head_lengths, shard.lengths - head_lengths]
            ).ravel()
            span_starts = (
                np.stack(
                    [
                        full_offsets[chain],
                        partial_offsets[chain] + head_lengths - full_sizes[chain],
                    ]
                )
                + position
            ).T.ravel()
            segment_counts = np.where(
                span_lengths > 0,
                (span_starts % window + span_lengths - 1) // window + 1,
                0,
            )
            window_idx = concat_ranges(span_starts // window, segment_counts)
            span_idx = np.repeat(np.arange(len(span_lengths)), segment_counts)
            segment_starts = np.maximum(span_starts[span_idx], window_idx * window)
            doc_idx = span_idx // 2
            segment_offsets = lengths_to_offsets(
                np.minimum(
                    (span_starts + span_lengths)[span_idx], (window_idx + 1) * window
                )
                - segment_starts
            )
            yield pa.record_batch(
                {
                    "sequence_id": (window_idx // windows_per_shard << 32)
                    + window_idx % windows_per_shard,
                    "offset": segment_starts % window,
                    "doc_id": shard.doc_ids[doc_idx],
                    "copy": shard.copies[doc_idx],
                    "start": segment_offsets[:-1]
                    - lengths_to_offsets(shard.lengths)[doc_idx],
                    "length": np.diff(segment_offsets),
                    "doc_tokens": shard.lengths[doc_idx],
                    "ids": to_binary_column(shard.ids.astype("<u4"), segment_offsets),
                }
            )

    return shards.mapInArrow(split_documents, _PIECE_SCHEMA)
