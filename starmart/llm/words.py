"""Vectorized word tokenization and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    lengths_to_row_indices,
    positions_within_rows,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``counts`` holds the number of words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    data, offsets = RaggedArray.from_bytes(texts)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def hash_words(words: WordSpans) -> RaggedArray:
    """Return word hashes per text, lowercasing ASCII and reading whole words in 8-byte chunks."""
    padded = np.pad(words.data, (0, 8))
    padded |= ((padded >= ord("A")) & (padded <= ord("Z"))).view(np.uint8) << 5
    uint64_windows = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    chunk_counts = (words.ends - words.starts + 7) >> 3
    chunk_starts = np.repeat(words.starts, chunk_counts) + 8 * positions_within_rows(
        chunk_counts
    )
    remaining_bytes = (np.repeat(words.ends, chunk_counts) - chunk_starts).view(
        np.uint64
    )
    chunks = uint64_windows[chunk_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix64(chunks + remaining_bytes * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return RaggedArray.from_lengths(hashes, words.counts)


def hash_ngrams(hashes: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash each row's n-grams. A row shorter than ``ngram_size`` yields one, or none if empty."""
    lengths = hashes.lengths
    pad_width = ngram_size - 1
    padded = np.zeros(len(hashes.values) + pad_width * (len(lengths) + 1), np.uint64)
    padded[
        np.arange(len(hashes.values)) + pad_width * lengths_to_row_indices(lengths)
    ] = hashes.values
    window_hashes = padded[: len(padded) - pad_width].copy()
    for shift in range(1, ngram_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + len(window_hashes)]

    counts = np.maximum(lengths - pad_width, lengths > 0)
    row_starts = lengths_to_offsets(lengths + pad_width)[:-1]
    return RaggedArray.from_lengths(
        mix64(
            window_hashes[np.repeat(row_starts, counts) + positions_within_rows(counts)]
        ),
        counts,
    )
