"""Hilbert curve sort keys that cluster documents with similar vocabulary."""

import numpy as np

from starmart.llm.ragged import RaggedArray

_BUCKET_BITS = 10
_DIMENSIONS = 6
_GRID_BITS = 10
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The slope at which the logistic function best approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def compute_hilbert_keys(token_ids: RaggedArray, seed: int) -> np.ndarray:
    """Return a Hilbert curve key for each row of token ids.

    Each document is represented by the square roots of its hashed token frequencies. This vector
    has unit norm, so its random projections are normally distributed and can be mapped uniformly
    onto a grid without a pass over the corpus.
    """
    num_rows = len(token_ids.lengths)
    buckets = (token_ids.values * _HASH_MULTIPLIER) >> (32 - _BUCKET_BITS)
    flat_indices = (
        np.repeat(np.arange(num_rows) << _BUCKET_BITS, token_ids.lengths) + buckets
    )
    counts = np.bincount(flat_indices, minlength=num_rows << _BUCKET_BITS).reshape(
        num_rows, -1
    )
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (1 << _BUCKET_BITS, _DIMENSIONS)
    )
    projected = (
        np.sqrt(counts)
        @ projection_matrix
        / np.sqrt(np.maximum(token_ids.lengths, 1))[:, None]
    )
    quantiles = 1 / (1 + np.exp(-_LOGISTIC_SLOPE * projected))
    return hilbert_index(
        (quantiles * ((1 << _GRID_BITS) - 1)).astype(np.int64), _GRID_BITS
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points``, using ``bits`` bits per coordinate.

    See Skilling, "Programming the Hilbert curve" (AIP Conference Proceedings 707, 2004). Starting
    at the coarsest level, the lower bits are inverted or swapped to match the orientation of their
    cell. Interleaving the resulting bits gives the Gray code of the index.
    """
    axes = points.T.copy()
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        lower_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & lower_mask * (1 - bit)
            axes[0] ^= lower_mask * bit | swap_mask
            axis ^= swap_mask
            index = index << 1 | (index & 1) ^ bit
    return index
