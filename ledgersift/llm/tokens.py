"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgersift.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    slice_by_size,
)

# Synthetic text covering the edge cases of word-by-word encoding: whitespace, case and punctuation.
_PROBE_TEXT = (
    "  One TWO,\tthree's end.\n\n4 5\x0b(six)\x0c\r\nÉtÉ ΟΔΟΣ \u0301x 中 文 ... ! "
)
# Latin-1 letters. None is a combining character, so each can be normalized independently.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
# Punctuation split off the end of a word. None of these characters starts a contraction.
_TRAILING_PUNCTUATION = '.,;:!?")*#$%&'
_WORDS_PER_CHUNK = 1 << 9
_BYTES_PER_CHUNK = 1 << 20
_BYTES_PER_BATCH = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer that tasks can use without access to its file.

    Attributes:
        size: The maximum token id plus one.
        end_id: The end-of-document token id, appended to every document.
        word_by_word: Whether the tokenizer ignores whitespace and case, and splits off punctuation.
            If so, each distinct word in a batch is encoded only once, which is several times faster.
    """

    tokenizer: Broadcast
    size: int
    end_id: int
    word_by_word: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer from a local file on the driver, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                _LETTERS,
                *added_tokens,
                *(f"One{mark} two{mark}{mark}." for mark in _TRAILING_PUNCTUATION),
            ]
        )
        ids_by_text, ids_by_word = (
            np.concatenate([ids for _, ids, _ in encode(tokenizer, probe)])
            for encode in (_encode_by_text, _encode_by_word)
        )
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(tokenizer),
            size,
            end_id,
            np.array_equal(ids_by_text, ids_by_word),
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts in chunks, yielding each chunk's row slice, flattened token ids and per-text offsets."""
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.tokenizer.value
        texts = texts.cast(pa.string())
        for batch in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
        ):
            for rows, ids, offsets in (
                _encode_by_word if self.word_by_word else _encode_by_text
            )(tokenizer, texts[batch]):
                terminated_ids = np.insert(
                    ids.astype(self.id_type), offsets[1:], self.end_id
                )
                yield slice(
                    batch.start + rows.start, batch.start + rows.stop
                ), terminated_ids, offsets + np.arange(len(offsets))
            # Arrow would otherwise retain the word dictionaries' memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def _encode_by_text(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows in slice_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CHUNK // 4
    ):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        yield rows, np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Tokenize each distinct word once. To save memory, dictionary-encode within chunks first, then across them."""
    slices = list(slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CHUNK))
    words, word_indices, word_offsets = zip(
        *(_split_words(texts[rows]) for rows in slices)
    )
    dictionary_offsets = lengths_to_offsets(
        np.array([len(chunk_words) for chunk_words in words])
    )
    words = pa.concat_arrays(words)
    words = words.dictionary_encode()
    parts, *word_to_parts = _split_words(_normalize_words(words.dictionary))
    encoded_words = to_binary_column(
        *_assemble_token_ids(_encode_each(tokenizer, parts), *word_to_parts)
    )
    for rows, start, chunk_indices, chunk_offsets in zip(
        slices, dictionary_offsets, word_indices, word_offsets
    ):
        yield rows, *_assemble_token_ids(
            encoded_words,
            words.indices.to_numpy()[start:].take(chunk_indices),
            chunk_offsets,
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace, returning the distinct words, each word's dictionary index and per-text offsets."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    return (
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        words.offsets.to_numpy(),
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words and separate their trailing punctuation, to reduce cardinality."""
    stems = pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    normalized = pc.binary_join_element_wise(stems, punctuation, " ")
    can_normalize = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    return pc.if_else(can_normalize, pc.ascii_rtrim_whitespace(normalized), words)


def _assemble_token_ids(
    encoded_words: pa.Array, numbers: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets for the word indices in ``numbers``, split at ``word_offsets``."""
    data, offsets = flatten_binary_column(encoded_words.take(numbers))
    ids = data.view(np.uint32)
    return ids, offsets[word_offsets] // ids.itemsize


def _encode_each(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's 32-bit token ids. Alphabetic words use a translation table and call the model directly."""
    translation_table = [
        _pre_tokenize_letter(tokenizer, char) if char in _LETTERS else char
        for char in map(chr, range(256))
    ]
    is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
    tokenize = tokenizer.model.tokenize
    ids = array("I")
    lengths = array("q")
    for chunk in _iter_word_chunks(words.filter(is_alpha)):
        tokens = [
            tokenize(word if word.isascii() else word.translate(translation_table))
            for word in chunk
        ]
        ids.fromlist([token.id for word_tokens in tokens for token in word_tokens])
        lengths.extend(map(len, tokens))
    for chunk in _iter_word_chunks(words.filter(~is_alpha)):
        for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
    indices = (
        np.where(is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha))
        - 1
    )
    return to_binary_column(
        np.asarray(ids), lengths_to_offsets(np.asarray(lengths))
    ).take(indices)


def _iter_word_chunks(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        yield words.slice(start, _WORDS_PER_CHUNK).to_numpy(
            zero_copy_only=False
        ).tolist()


def _pre_tokenize_letter(tokenizer: Tokenizer, letter: str) -> str:
    letter = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    return (
        tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        if tokenizer.pre_tokenizer
        else letter
    )
