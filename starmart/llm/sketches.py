"""Shingling, similarity sketches for LSH, and exact Jaccard comparison of small groups of sets.

See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017).
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.ragged import RaggedArray, lengths_to_row_indices
from starmart.llm.words import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    hash_words,
    mix64,
    split_words,
)

ROWS_PER_BAND = 7

# Each sketch value packs a hash into this many low bits, and the pass index into the high bits.
_RANDOM_BITS = 44
_EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct word shingles as 64-bit hashes in ascending order."""
    hashes, offsets = hash_ngrams(hash_words(split_words(texts)), shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def sketch_sets(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a similarity sketch of ``size`` values for each set.

    Two sketches match at each position with probability equal to the sets' Jaccard similarity.
    Each pass hashes every element into a bin, and a bin keeps the minimum hash from the earliest
    pass. A set is done once all its bins are filled, which takes ``size * log(size)`` updates on
    top of one per element, rather than ``size`` per element. The first ``size`` passes choose bins
    at random; each later pass assigns all elements to one bin in turn, so no bin stays empty. The
    fraction of matching values obeys the same Chernoff bounds as with independent MinHash values.
    """
    sketches = np.full((len(sets.lengths), size), _EMPTY_BIN)
    elements = sets.values
    rows = lengths_to_row_indices(sets.lengths)
    is_incomplete = sets.lengths > 0
    for pass_index, seed in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        if pass_index < size:
            bins = (((hashes >> _RANDOM_BITS) * size) >> (64 - _RANDOM_BITS)).view(
                np.int64
            )
        else:
            bins = pass_index - size
        values = (hashes & ((1 << _RANDOM_BITS) - 1)) | (pass_index << _RANDOM_BITS)
        np.minimum.at(sketches.ravel(), rows * size + bins, values)
        is_incomplete[is_incomplete] = sketches[is_incomplete].max(axis=1) == _EMPTY_BIN
        is_active = is_incomplete[rows]
        elements = elements[is_active]
        rows = rows[is_active]
    return sketches


def min_bands_required(similarity: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate of at most ``miss_rate`` at ``similarity``."""
    band_miss_prob = 1 - similarity**ROWS_PER_BAND
    return math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1


def compute_band_keys(sets: RaggedArray, num_bands: int) -> np.ndarray:
    """Return one row of LSH keys per set, each hashing a sketch band together with its index."""
    sketches = sketch_sets(sets, num_bands * ROWS_PER_BAND).reshape(
        -1, ROWS_PER_BAND, num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(ROWS_PER_BAND):
        keys = mix64(keys + sketches[:, row])
    return keys.view(np.int64)


def merge_similar_sets(
    sets: RaggedArray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the labels of sets whose Jaccard similarity is at least ``percent`` percent.

    Each set gets the highest label in its connected component. Sets that are already connected
    are not compared, so a group of true near-duplicates takes linear time.
    """
    sizes = sets.lengths
    bitsets = _build_shared_bitsets(sets)
    labels = labels.copy()
    for row in range(len(labels) - 1):
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.max()
    return labels


def _build_shared_bitsets(sets: RaggedArray) -> np.ndarray:
    """Encode each set as a bitset over the elements that occur in more than one set."""
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_ids]
    positions = np.cumsum(counts > 1)[element_ids[is_shared]].view(np.uint64)
    bitsets = np.zeros(
        (len(sets.lengths), int(positions.max(initial=0)) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets,
        (lengths_to_row_indices(sets.lengths)[is_shared], positions >> 6),
        1 << (positions & 63),
    )
    return bitsets
