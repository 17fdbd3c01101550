"""Binary quantization of vectors for unbiased cosine similarity estimates with known error.

A vector's code is the signs of its coordinates after a random rotation. Interpreted as a unit
vector, the code is about 37 degrees from the original, in a uniformly random direction. Dividing
it by the cosine between the two, the *correction factor*, therefore gives an unbiased estimate
of the original. See Gao and Long, "RaBitQ" (SIGMOD 2024).

In the paper, one side of a comparison keeps more than one bit per coordinate. Here every vector
is encoded under two independent rotations, and the first code of one vector is compared with the
second code of the other. The dot product stays unbiased, and both sides can be shuffled as bits.
"""

from functools import lru_cache
from math import acos, ceil, comb, pi, sqrt

import numpy as np

# Minimum code length in bits. LSH bucket keys are sampled from this prefix of the code.
BUCKET_BITS = 256


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly, by powers of two, to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's two codes as one row of 64-bit words, and its two correction factors."""
    unit_vectors = rescale(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    rotated = np.stack(
        [
            unit_vectors @ rotation
            for rotation in _random_rotations(unit_vectors.shape[1], seed)
        ],
        axis=1,
    )
    codes = np.packbits((rotated > 0).reshape(len(unit_vectors), -1), axis=1).view(
        np.int64
    )
    return codes, np.abs(rotated).sum(axis=2) / sqrt(rotated.shape[2])


def reconstruct_vectors(
    codes: np.ndarray, factors: np.ndarray, side: int, dimensions: int, seed: int
) -> np.ndarray:
    """Return unbiased estimates of the unit vectors from their first (0) or second (1) code."""
    rotation = _random_rotations(dimensions, seed)[side].astype(np.float32)
    bits = np.unpackbits(
        codes.view(np.uint8).reshape(len(codes), 2, -1)[:, side], axis=1
    )
    scale = (factors[:, [side]] * sqrt(bits.shape[1])).astype(np.float32)
    return (2 * bits.astype(np.float32) - 1) @ rotation.T / scale


def estimate_std_bound(
    left_factors: np.ndarray, right_factors: np.ndarray, cosine: float, num_bits: int
) -> np.ndarray:
    """Bound the standard deviation of a cosine estimate, given the two correction factors.

    Each code's quantization error is orthogonal to its vector, with squared norm
    ``1 / factor**2 - 1``. The estimation error is the sum of each error's dot product with the
    other vector and the dot product of the two errors.
    """
    squared_errors = [
        np.maximum(1 / factors**2 - 1, 0) for factors in (left_factors, right_factors)
    ]
    variance = (squared_errors[0] + squared_errors[1]) * (
        1 - cosine**2
    ) + squared_errors[0] * squared_errors[1]
    return np.sqrt(variance / (num_bits - 1))


def generate_band_masks(
    band_bits: int, shared_bits: int, cosine: float, recall: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate bundles of LSH band masks, each selecting ``band_bits`` random bits of a code.

    Returns, per bundle and as 64-bit words, a mask of the ``shared_bits`` common to all its bands,
    and the band masks. Bundles are added until two vectors with the given cosine collide in at
    least one band with probability ``recall``. Each bit differs with the probability that a random
    hyperplane separates the two vectors.
    """
    flip_prob = acos(cosine) / pi
    num_bits = BUCKET_BITS
    extra_bits = band_bits - shared_bits
    distances = range(num_bits + 1)
    miss_probs = np.array(
        [
            comb(num_bits, d) * flip_prob**d * (1 - flip_prob) ** (num_bits - d)
            for d in distances
        ]
    )

    def collision_probs(sampled: int, total: int) -> np.ndarray:
        return np.array(
            [comb(max(total - d, 0), sampled) / comb(total, sampled) for d in distances]
        )

    # A pair that matches on the shared bits is expected to collide in two of the bundle's bands.
    num_bands = ceil(2 / (1 - flip_prob) ** extra_bits) if extra_bits else 1
    hit_probs = collision_probs(shared_bits, num_bits) * (
        1 - (1 - collision_probs(extra_bits, num_bits - shared_bits)) ** num_bands
    )
    rng = np.random.default_rng([seed, band_bits])
    shared_masks = []
    band_masks = []
    while miss_probs.sum() > 1 - recall:
        miss_probs *= 1 - hit_probs
        is_shared = rng.permutation(num_bits) < shared_bits
        selected = np.tile(is_shared, (num_bands, 1))
        selected[:, ~is_shared] = [
            rng.permutation(num_bits - shared_bits) < extra_bits
            for _ in range(num_bands)
        ]
        shared_masks.append(np.packbits(is_shared).view(np.int64))
        band_masks.append(np.packbits(selected, axis=1).view(np.int64))
    return np.array(shared_masks), np.array(band_masks)


@lru_cache(maxsize=4)
def _random_rotations(dimensions: int, seed: int) -> np.ndarray:
    """Return two random orthonormal transforms, each with one output coordinate per code bit."""
    num_bits = max(BUCKET_BITS, 64 * ceil(dimensions / 64))
    samples = np.random.default_rng([seed, dimensions, num_bits]).standard_normal(
        (2, num_bits, dimensions)
    )
    q, r = np.linalg.qr(samples)
    return (q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]).transpose(0, 2, 1)
