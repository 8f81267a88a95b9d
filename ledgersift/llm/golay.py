"""Fuzzy keys from the perfect binary Golay code. Fingerprints within a small Hamming distance always share a key.

Each 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and
its 23 neighbours gives either one or six codewords. Two words within distance 2 share a neighbour,
and therefore a codeword (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a
Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. For distances up to 8, the pigeonhole principle guarantees
that one segment differs in at most two bits. Its 12-bit index alone would put a fixed fraction of the
corpus in every bucket, so a key also includes as many halves of the other two segments as are guaranteed
to match exactly. At distance 4 that is two halves, and about one random pair in ten million collides.
"""

from itertools import combinations, product

import numpy as np

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
MAX_DISTANCE = 8

# The two halves of each fingerprint segment, as (start bit, width).
SEGMENTS = (((0, 11), (11, 11)), ((22, 11), (33, 10)), ((43, 11), (54, 10)))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    words = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        words ^= (words >> shift + CHECK_BITS & 1) * (GENERATOR << shift)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that give the codewords of a word and its neighbours, padded with -1."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(flipped) for weight in range(4) for flipped in combinations(bits, weight)]
    )
    error_by_syndrome = errors[np.argsort(compute_syndromes(errors))]
    flip_masks = np.array([0, *bits])
    corrections = (
        flip_masks
        ^ error_by_syndrome[
            np.arange(len(errors))[:, None] ^ compute_syndromes(flip_masks)
        ]
    )
    return np.array(
        [[*sorted(set(row)), *[-1] * 5][:6] for row in corrections.tolist()], np.int32
    )


_CORRECTIONS = _build_correction_table()


def find_nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codewords near each word, as parallel arrays of word positions and codeword indices."""
    corrections = _CORRECTIONS[compute_syndromes(words)]
    word_idx, correction_idx = np.nonzero(corrections >= 0)
    return (
        word_idx,
        (words[word_idx] ^ corrections[word_idx, correction_idx]) >> CHECK_BITS,
    )


def min_exact_halves(max_distance: int) -> int:
    """Return how many halves are guaranteed to match exactly outside some segment with at most two bit errors."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")

    def count_exact_halves(error_counts: tuple[int, ...], fuzzy_segment: int) -> int:
        return sum(
            max(0, 2 - count)
            for segment, count in enumerate(error_counts)
            if segment != fuzzy_segment
        )

    return min(
        max(
            count_exact_halves(error_counts, segment)
            for segment, count in enumerate(error_counts)
            if count <= 2
        )
        for error_counts in product(range(max_distance + 1), repeat=len(SEGMENTS))
        if sum(error_counts) == max_distance
    )


def generate_fuzzy_keys(
    fingerprints: np.ndarray, num_exact_halves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all keys with the given number of exact halves and their signed 64-bit fingerprints."""
    keys, key_fingerprints = [], []
    for segment in SEGMENTS:
        (offset, low_width), (_, high_width) = segment
        positions, indices = find_nearby_codeword_indices(
            _extract_bits(fingerprints, offset, low_width + high_width)
        )
        source_fingerprints = fingerprints[positions]
        other_halves = [
            half for other in SEGMENTS if other != segment for half in other
        ]
        for exact_halves in combinations(other_halves, num_exact_halves):
            key = len(keys) << INDEX_BITS | indices
            for start, width in exact_halves:
                key = key << CHECK_BITS | _extract_bits(
                    source_fingerprints, start, width
                )
            keys.append(key)
            key_fingerprints.append(source_fingerprints)
    return np.concatenate(keys), np.concatenate(key_fingerprints)


def _extract_bits(values: np.ndarray, start: int, width: int) -> np.ndarray:
    return values >> start & (1 << width) - 1
