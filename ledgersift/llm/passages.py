"""Split texts into short passages so that duplicate substrings can be found within small, independent groups.

A *window* is a substring of the match length. Its *anchor* is a substring selected using only the
window's own bytes (mod-sampling; Groot Koerkamp and Pibiri, 2024), so identical windows have identical
anchors regardless of position. A *passage* is a run of consecutive windows that share an anchor. Every
window belongs to exactly one passage, and all its duplicates belong to passages with the same anchor.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgersift.llm.arrays import (
    ODD_MULTIPLIER,
    mark_run_starts,
    sliding_uint64,
    hash_ranges,
    lengths_to_offsets,
    concat_ranges,
)

MAX_WINDOW = 1 << 12

_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint32(0xFFFF)


class Cuts(NamedTuple):
    """Per-passage source row, start offset in the concatenated texts, byte length and anchor hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Cuts":
        """Select passages by mask, index array or slice."""
        return Cuts(*(column[selector] for column in self))


@dataclass(frozen=True)
class Cutter:
    """Splits texts into passages using windows of ``window`` bytes with ``choices`` candidate anchor positions.

    Fewer candidates give longer, more selective anchors but produce more passages.
    """

    window: int
    choices: int

    @classmethod
    def for_window(cls, window: int) -> "Cutter":
        """Create a cutter with anchors just over half a window long, which rarely repeat by chance in prose."""
        if not 1 <= window <= MAX_WINDOW:
            raise ValueError(
                f"The length of a match must be between 1 and {MAX_WINDOW} bytes."
            )
        return cls(window, max(1, (window - 4) // 2))

    def finer(self) -> "Cutter":
        """Return a cutter with longer anchors. When ``choices`` is 1, the anchor is the whole window."""
        return Cutter(self.window, max(1, self.choices // 3))

    @property
    def record(self) -> np.dtype:
        """Structured dtype of a passage record with zero-padded text. Depends only on the window size."""
        width = self.window + Cutter.for_window(self.window).choices - 1
        location_fields = [("block", "<u4"), ("start", "<u4"), ("length", "<u2")]
        return np.dtype(
            [
                *location_fields,
                ("doc_id", "<i8"),
                ("anchor", "<u4"),
                ("text", "u1", (width,)),
            ]
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Cuts:
        """Split the texts delimited by ``offsets`` into passages, preserving order."""
        start, anchor_start = self._anchor_changes(data, offsets)
        row = np.searchsorted(offsets, start, "right") - 1
        window_counts = (
            np.minimum(
                np.append(start[1:], len(data)), offsets[row + 1] - self.window + 1
            )
            - start
        )
        row, start, window_counts, anchor_start = (
            column[window_counts > 0]
            for column in (row, start, window_counts, anchor_start)
        )
        anchor_hashes = hash_ranges(
            data, anchor_start, np.full(len(row), self.window - self.choices + 1)
        )

        # In periodic text the anchor moves every period. Merge adjacent runs with equal anchors to limit the passage count.
        run_starts = np.flatnonzero(mark_run_starts(row, anchor_hashes))
        window_counts = np.add.reduceat(window_counts, run_starts)
        passage_counts = -(-window_counts // self.choices)
        offsets_in_run = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * self.choices
        )
        run_starts = np.repeat(run_starts, passage_counts)
        window_counts = np.minimum(
            np.repeat(window_counts, passage_counts) - offsets_in_run, self.choices
        )
        return Cuts(
            row[run_starts],
            start[run_starts] + offsets_in_run,
            window_counts + self.window - 1,
            anchor_hashes[run_starts],
        )

    def records(self, data: np.ndarray, spans: Cuts) -> np.ndarray:
        """Build passage records. The caller must populate ``block`` and ``doc_id``."""
        records = np.zeros(len(spans.row), self.record)
        width = records["text"].shape[1]
        text = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[spans.start]
        records["start"], records["length"], records["anchor"] = (
            spans.start,
            spans.length,
            spans.anchor,
        )
        records["text"] = text * _valid_byte_mask(records)
        return records

    def cut_again(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Re-split passages with this cutter, returning records for the same windows and their full 64-bit anchor hashes."""
        data, offsets = flatten_passage_bytes(passages)
        spans = self.cut(data, offsets)
        records = self.records(data, spans)
        records["start"] = (
            passages["start"][spans.row] + spans.start - offsets[spans.row]
        )
        records["block"], records["doc_id"] = (
            passages["block"][spans.row],
            passages["doc_id"][spans.row],
        )
        return records, spans.anchor

    def _anchor_changes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and anchor offsets wherever a text starts or the anchor position changes.

        The anchor's offset within a window is that of the n-gram with the minimum hash, modulo ``choices``.
        """
        num_ngrams = self.choices * max(1, (self.window - 3) // self.choices)
        unused_bits = np.uint64(64 - 8 * min(self.window - num_ngrams + 1, 7))
        packed_bytes = sliding_uint64(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        positions = np.arange(_CHUNK_SIZE + num_ngrams, dtype=np.uint32)
        changes = [np.zeros((2, 0), np.int64)]
        for chunk_start in range(0, len(data) - self.window + 1, _CHUNK_SIZE):
            num_windows = min(_CHUNK_SIZE, len(data) - self.window + 1 - chunk_start)
            ngrams = (
                packed_bytes[chunk_start : chunk_start + num_windows + num_ngrams - 1]
                << unused_bits
                >> unused_bits
            )
            hashes = (ngrams * ODD_MULTIPLIER >> np.uint64(32)).astype(
                np.uint32
            ) & ~_POSITION_MASK
            minimizer_offsets = (
                _sliding_min(hashes | positions[: len(hashes)], num_ngrams)
                & _POSITION_MASK
            ) - positions[:num_windows]
            anchor_starts = (
                positions[:num_windows]
                + minimizer_offsets
                - minimizer_offsets // self.choices * self.choices
            )
            change_idx = np.flatnonzero(
                mark_run_starts(anchor_starts)
                | is_text_start[chunk_start : chunk_start + num_windows]
            )
            changes.append(
                np.stack([change_idx, anchor_starts[change_idx]]) + chunk_start
            )
        return tuple(np.hstack(changes))


def flatten_passage_bytes(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, unpadded bytes of the passage records and their offsets."""
    return passages["text"][_valid_byte_mask(passages)], lengths_to_offsets(
        passages["length"]
    )


def _valid_byte_mask(passages: np.ndarray) -> np.ndarray:
    return (
        np.arange(passages["text"].shape[1], dtype=np.uint16)
        < passages["length"][:, None]
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
