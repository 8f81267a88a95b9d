"""Detect licence texts and notices in documents, including reflowed or lightly edited copies.

Each template's word trigrams are winnowed (Schleimer et al., 2003) into an inverted index. Every
trigram in a document is looked up, so any shared sequence of five words is guaranteed to produce a hit.
Hits at similar shifts relative to a template are clustered into a candidate, which is verified by
banded local alignment around those shifts. Alignments that occur in the same order in the template
and the text are chained, regardless of gap length. The index size depends only on the templates, so
the scan needs no shuffle and is unaffected by key skew.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgersift.llm.arrays import (
    ODD_MULTIPLIER,
    mark_run_starts,
    flatten_binary_column,
    hash_ranges,
    split_batches_by_size,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    find_word_bounds,
)
from ledgersift.llm.corpus import select_texts
from ledgersift.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3
WINNOW_WINDOW = 3
# Maximum shift, in words, that a single edit can introduce within one alignment band.
MAX_DRIFT = 32

_MATCH_SCORE, _EDIT_COST = 2, 1
_HASHED_WORD_BYTES = 64
_PROBE_BITS = 20
_TEXT_BYTES_PER_BATCH = 1 << 18
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("kind", pa.string()),
        ("coverage", pa.float64()),
        ("matched_words", pa.int32()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
_RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("matches", pa.list_(_MATCH_TYPE))])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and licence ``matches``, ordered by position.

    Each match has the template's ``license`` and ``kind``. ``coverage`` is the fraction of template
    words matched and is at least ``min_coverage``. ``spans`` lists the contiguous runs of matched
    words as zero-based, end-exclusive character offsets. When matches overlap, the highest-scoring
    one is kept. Licence fragments separated by other text count towards the same match.

    Texts are never truncated, and null or empty texts have no matches. Each input row with an id
    produces one output row, including duplicates. Rows with a null id and extra columns are ignored.
    Empty input returns an empty DataFrame.
    """
    index = TemplateIndex(templates, min_coverage)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                [batch["doc_id"], index.matches(batch["text"])], schema=_RESULT_SCHEMA
            )

    return select_texts(docs).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def winnow(ngram_hashes: np.ndarray, window_size: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(ngram_hashes, min(window_size, len(ngram_hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: Sequence[int], text: Sequence[int], shifts: range
) -> tuple[int, list[tuple[int, int]]]:
    """Compute a banded Smith-Waterman alignment, pairing template word i only with text words i + shift.

    Returns the best score and the (template, text) positions of the matching words.
    """
    scores = [[0] * (len(shifts) + 2)]
    for i, word in enumerate(template):
        prev_row = scores[-1]
        row = [0] * (len(shifts) + 2)
        for col, shift in enumerate(shifts, 1):
            if 0 <= i + shift < len(text):
                diagonal_score = prev_row[col] + (
                    _MATCH_SCORE if text[i + shift] == word else -_EDIT_COST
                )
                row[col] = max(
                    0,
                    diagonal_score,
                    prev_row[col + 1] - _EDIT_COST,
                    row[col - 1] - _EDIT_COST,
                )
        scores.append(row)

    best_row = max(range(len(scores)), key=lambda i: max(scores[i]))
    best_score, pairs = max(scores[best_row]), []
    i, col = best_row - 1, scores[best_row].index(best_score)
    while score := scores[i + 1][col]:
        is_match = text[i + shifts[col - 1]] == template[i]
        if score == scores[i][col] + (_MATCH_SCORE if is_match else -_EDIT_COST):
            pairs += [(i, i + shifts[col - 1])] * is_match
            i -= 1
        elif score == scores[i][col + 1] - _EDIT_COST:
            i, col = i - 1, col + 1
        else:
            col -= 1
    return best_score, pairs[::-1]


class _Words(NamedTuple):
    """Tokenized texts: each word's byte offsets and hash, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "_Words":
        """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters other than punctuation."""
        lower = lower_ascii(data)
        in_word = (
            (lower - np.uint8(ord("a")) < 26)
            | (lower - np.uint8(ord("0")) < 10)
            | (lower > 127)
        )
        # UTF-8 lead bytes and sequence lengths for Latin-1 symbols and typographic punctuation and symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            symbol_offsets = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
                length
            )
            in_word[symbol_offsets[symbol_offsets < len(data)]] = False
        starts, ends, first = find_word_bounds(in_word, offsets)
        return cls(
            starts,
            ends,
            hash_ranges(lower, starts, np.minimum(ends - starts, _HASHED_WORD_BYTES)),
            first,
        )

    def grams(self) -> np.ndarray:
        """Return the hash of the n-gram starting at each word."""
        num_ngrams = max(len(self.hashes) - GRAM_WORDS + 1, 0)
        ngram_hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(GRAM_WORDS):
            ngram_hashes = (
                ngram_hashes * ODD_MULTIPLIER
                + self.hashes[offset : offset + num_ngrams]
            )
        return ngram_hashes


class _Chain(NamedTuple):
    """A scored chain of matching words, stored as increasing (template, text) position pairs."""

    score: int
    pairs: list[tuple[int, int]]
    gap_cost: int = 0


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    words: list[int]


class TemplateIndex:
    """Inverted index mapping winnowed fingerprints to their source templates and positions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words, self._required, postings = [], [], []
        for template_id, template in enumerate(self._templates):
            data = np.frombuffer(template.wording.encode(), np.uint8)
            words = _Words.of(data, np.array([0, len(data)]))
            if len(words.hashes) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {template.license} has fewer than {GRAM_WORDS} words."
                )
            brace_positions = np.searchsorted(
                words.starts, np.flatnonzero((data == ord("{")) | (data == ord("}")))
            )
            self._words.append(words.hashes.tolist())
            self._required.append(
                [range(*bounds) for bounds in brace_positions.reshape(-1, 2)]
            )
            ngrams = words.grams()
            postings += [(ngrams[pos], template_id, pos) for pos in winnow(ngrams)]
        self._postings = np.array(
            sorted(postings), [("gram", "u8"), ("template", "i8"), ("position", "i8")]
        )
        self._fingerprints = np.bincount(self._postings["template"])
        self._drift = np.clip([len(words) // 4 for words in self._words], 1, MAX_DRIFT)
        self._may_be_indexed = np.zeros(1 << _PROBE_BITS, bool)
        self._may_be_indexed[self._postings["gram"] >> 64 - _PROBE_BITS] = True

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the licence matches for each UTF-8 text. See :func:`scan_licenses` for the format."""
        data, offsets = flatten_binary_column(texts)
        words = _Words.of(data, offsets)
        alignments_by_row = defaultdict(list)
        for (row, template_id), clusters in groupby(
            self._candidates(words), lambda cluster: cluster[:2]
        ):
            for alignment in self._align(
                words, row, template_id, [cluster[2:] for cluster in clusters]
            ):
                alignments_by_row[row].append(alignment)

        matches = [[] for _ in range(len(texts))]
        for row, alignments in alignments_by_row.items():
            char_offsets = lengths_to_offsets(
                data[offsets[row] : offsets[row + 1]] >> 6 != 0b10
            )
            for selected in _drop_overlapping_alignments(alignments):
                pos = np.array(selected.words)
                run_starts, run_lengths = find_runs(
                    mark_run_starts(pos - np.arange(len(pos)))
                )
                bounds = np.column_stack(
                    [
                        words.starts[pos[run_starts]],
                        words.ends[pos[run_starts + run_lengths - 1]],
                    ]
                )
                spans = [
                    tuple(span) for span in char_offsets[bounds - offsets[row]].tolist()
                ]
                template = self._templates[selected.template]
                matches[row].append(
                    dict(
                        zip(
                            _MATCH_TYPE.names,
                            (
                                template.license,
                                template.kind,
                                selected.coverage,
                                len(pos),
                                spans,
                            ),
                        )
                    )
                )
        return matches

    def _candidates(self, words: _Words) -> list[list[int]]:
        """Return [row, template, min shift, max shift] per cluster, for text-template pairs with enough total hits."""
        ngrams = words.grams()
        pos = np.flatnonzero(
            self._may_be_indexed[(ngrams >> 64 - _PROBE_BITS).view(np.int64)]
        )
        start, end = (
            np.searchsorted(self._postings["gram"], ngrams[pos], side)
            for side in ("left", "right")
        )
        hits, pos = self._postings[concat_ranges(start, end - start)], np.repeat(
            pos, end - start
        )
        row = np.searchsorted(words.first, pos, "right") - 1
        template = hits["template"]
        shift = pos - hits["position"]
        pair_id = np.unique(row * len(self._templates) + template, return_inverse=True)[
            1
        ]
        # Scattered edits leave about coverage ** GRAM_WORDS of the n-grams intact, so require half that many hits.
        eligible = (
            2 * np.bincount(pair_id)[pair_id]
            >= self._fingerprints[template] * self._min_coverage**GRAM_WORDS
        )
        order = np.lexsort([shift, template, row])
        row, template, shift = np.stack([row, template, shift])[
            :, order[eligible[order]]
        ]
        starts, counts = find_runs(
            mark_run_starts(row, template)
            | (np.diff(shift, prepend=0) > self._drift[template])
        )
        return np.column_stack(
            [row[starts], template[starts], shift[starts], shift[starts + counts - 1]]
        ).tolist()

    def _align(
        self, words: _Words, row: int, template_id: int, clusters: list[list[int]]
    ) -> Iterator[_Alignment]:
        """Yield a template's chained alignments in one text that meet min coverage and contain all required phrases."""
        template = self._words[template_id]
        required = self._required[template_id]
        drift = int(self._drift[template_id])
        bands = []
        for low, high in clusters:
            start = max(low - drift, int(words.first[row]))
            end = min(high + drift + len(template), words.first[row + 1])
            bands.append(
                (
                    words.hashes[start:end].tolist(),
                    start,
                    range(low - drift, high + drift + 1),
                )
            )
        if {template[i] for phrase in required for i in phrase}.difference(
            *(text for text, _, _ in bands)
        ):
            return
        for score, pairs, gap_cost in _build_chains(
            [
                segment
                for band in bands
                for segment in _find_banded_alignments(template, 0, *band)
            ]
        ):
            text_pos, coverage = dict(pairs), len(pairs) / len(template)
            if coverage >= self._min_coverage and all(
                all(i in text_pos for i in phrase)
                and all(text_pos[j] == text_pos[i] + 1 for i, j in pairwise(phrase))
                for phrase in required
            ):
                yield _Alignment(
                    score - gap_cost, coverage, template_id, list(text_pos.values())
                )


def _find_banded_alignments(
    template: list[int],
    template_start: int,
    text: list[int],
    text_start: int,
    shifts: range,
) -> Iterator[_Chain]:
    """Yield the best banded alignment and, recursively, the alignments before and after it.

    ``template_start`` and ``text_start`` are the word offsets at which the two slices begin.
    """
    if min(len(template), len(text)) < GRAM_WORDS:
        return
    score, pairs = align_in_band(
        template,
        text,
        range(
            shifts.start + template_start - text_start,
            shifts.stop + template_start - text_start,
        ),
    )
    if len(pairs) >= GRAM_WORDS:
        (i, j), (k, m) = pairs[0], pairs[-1]
        yield from _find_banded_alignments(
            template[:i], template_start, text[:j], text_start, shifts
        )
        yield _Chain(
            score,
            [
                (template_start + template_pos, text_start + text_pos)
                for template_pos, text_pos in pairs
            ],
        )
        yield from _find_banded_alignments(
            template[k + 1 :],
            template_start + k + 1,
            text[m + 1 :],
            text_start + m + 1,
            shifts,
        )


def _build_chains(segments: list[_Chain]) -> Iterator[_Chain]:
    """Yield each segment on its own, plus the best chains ending in it with and without the gap penalty."""
    # Keep only the nearest chain covering the same template words, so repeated text takes linear time.
    nearest_chains = {}
    for segment in sorted(segments, key=lambda segment: segment.pairs[0][1]):
        chains = [segment]
        if extended := [
            chain
            for prefix in nearest_chains.values()
            if (chain := _extend_chain(prefix, segment))
        ]:
            chains.append(
                max(extended, key=lambda chain: (chain.score, -chain.gap_cost))
            )
            chains.append(max(extended, key=lambda chain: chain.score - chain.gap_cost))
        nearest_chains.update(
            {(c.pairs[0][0], c.pairs[-1][0], len(c.pairs)): c for c in chains}
        )
        yield from chains


def _extend_chain(chain: _Chain, segment: _Chain) -> _Chain | None:
    """Append a segment to a chain, trimming any coincidental overlap.

    Returns None unless more than half of the segment lies after the chain.
    """
    last_template_pos, last_text_pos = chain.pairs[-1]
    pairs = [
        (i, j) for i, j in segment.pairs if i > last_template_pos and j > last_text_pos
    ]
    if 2 * len(pairs) <= len(segment.pairs):
        return None
    score = (
        chain.score + segment.score - _MATCH_SCORE * (len(segment.pairs) - len(pairs))
    )
    # The gap penalty is only used to rank overlapping matches, so there is no maximum gap length.
    gap = pairs[0][0] - last_template_pos + pairs[0][1] - last_text_pos
    return _Chain(
        score, chain.pairs + pairs, chain.gap_cost + _MATCH_SCORE * gap.bit_length()
    )


def _drop_overlapping_alignments(alignments: list[_Alignment]) -> list[_Alignment]:
    """Greedily select the highest-scoring non-overlapping alignments and return them in text order."""
    selected, covered_positions = [], set()
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage, a.template)
    ):
        if covered_positions.isdisjoint(alignment.words):
            selected.append(alignment)
            covered_positions.update(alignment.words)
    return sorted(selected, key=lambda a: a.words[0])
