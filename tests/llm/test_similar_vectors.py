import math

import numpy as np
import pytest

from starmart.llm import jobs, vector_codes
from starmart.llm.similar_vectors import find_similar_vectors
from tests.llm.support import assert_matches_sql, reference_components
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(7).standard_normal((2, count, dimensions))
    base = l2_normalize(base)
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], n == component_ids[n])
        for n in range(len(vectors))
    ]


def search(spark, vectors: np.ndarray, **options) -> list[tuple]:
    df = create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))
    return collect_sorted_rows(find_similar_vectors(df, **options))


@pytest.mark.parametrize("cosine", [0, 0.9])
@pytest.mark.parametrize("dimensions", [16, 64, 300])
def test_cosine_estimates_are_unbiased_and_within_std_bound(cosine, dimensions):
    errors = []
    for seed in range(10):
        encoded = [
            vector_codes.encode(side, seed)
            for side in make_pairs_with_cosine(cosine, 1000, dimensions)
        ]
        left, right = (
            vector_codes.reconstruct_vectors(*encoded[n], n, dimensions, seed)
            for n in (0, 1)
        )
        factors = (encoded[n][1][:, n] for n in (0, 1))
        bits = 32 * encoded[0][0].shape[1]
        bound = vector_codes.estimate_std_bound(*factors, cosine, bits)
        errors.append(((left * right).sum(axis=1) - cosine) / bound)
    assert abs(np.mean(errors)) < 0.05
    assert 0.5 < np.std(errors) < 1.05


def test_high_recall_and_no_false_positives_near_threshold(spark):
    above, below = (
        np.concatenate(make_pairs_with_cosine(cosine, 1000, 64))
        for cosine in (0.9001, 0.8999)
    )
    vectors = np.concatenate([above, np.roll(below, 1, axis=1)])
    actual = np.array([degree for _, degree, *_ in search(spark, vectors)])
    expected = np.array(
        [degree for _, degree, *_ in brute_force_duplicate_groups(vectors)]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() > 0


@pytest.mark.parametrize(("width", "shared"), [(6, 6), (7, 3), (18, 11)])
def test_grouped_lsh_bands_meet_target_recall(width, shared):
    cell_masks, band_masks = vector_codes.generate_band_masks(
        width, shared, 0.9, 0.99, seed=0
    )
    assert (np.bitwise_count(band_masks.view(np.uint64)).sum(axis=2) == width).all()
    assert (band_masks & cell_masks[:, None] == cell_masks[:, None]).all()
    left, right = (
        vector_codes.encode(side, 0)[0][:, :4]
        for side in make_pairs_with_cosine(0.9, 4000, 64)
    )
    missed = ((left ^ right)[:, None, None] & band_masks).any(axis=3).all(axis=(1, 2))
    assert missed.mean() < 0.02


def test_grouped_lsh_bands_shuffle_fewer_code_copies_than_single_bands():
    grouped_copies, single_copies = (
        len(vector_codes.generate_band_masks(18, n, 0.9, 0.999, 0)[0]) for n in (11, 18)
    )
    assert 3 * grouped_copies < single_copies


@pytest.mark.parametrize("cell_values", [32 * 64, 80 * 64, 1 << 22])
def test_dense_clusters_duplicates_and_chains_match_brute_force(
    spark, many_partitions, cell_values
):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((2, 32))
    noise = rng.standard_normal((400, 32)) * rng.choice(
        [0.02, 0.1, 0.25, 0.4], (400, 1)
    )
    clusters = centroids[rng.choice(2, 400, p=[0.7, 0.3])] + noise
    chain = np.zeros((12, 32))
    chain[:, 0], chain[:, 1] = np.cos(0.4 * np.arange(12)), np.sin(0.4 * np.arange(12))
    parts = [
        clusters,
        clusters[:30],
        3 * clusters[:5],
        chain,
        rng.standard_normal((100, 32)),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    size_options = {"bucket_size": 32, "cell_values": cell_values}
    actual = search(spark, vectors, recall=1 - 1e-8, deviations=6, **size_options)
    assert actual == brute_force_duplicate_groups(vectors)


def test_handles_invalid_vectors_threshold_ties_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1, 3, 0]),
        (21, [0, 3, 1]),
        (22, [1, 3]),
        (None, [1, 3]),
    ]
    rows += [
        (30, [1e300, 0]),
        (31, [1e-300, -0.0]),
        (31, [1e-300, 0]),
        (31, None),
        (32, [-1, 0]),
    ]
    df = create_dataframe(spark, f"{SCHEMA}, node int, digest int, kept int", rows)
    assert collect_sorted_rows(find_similar_vectors(df)) == [
        *((n, 0, n, True) for n in range(12)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[
            (30, 1, 30, True),
            (31, 1, 30, False),
            (32, 0, 32, True),
            (None, 0, None, True),
        ],
    ]


def test_empty_input_produces_no_rows(spark):
    assert search(spark, np.zeros((0, 4))) == []


def test_sample_matches_exact_sql_result(spark, sample_dir):
    job = jobs.group_similar_embeddings
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)
