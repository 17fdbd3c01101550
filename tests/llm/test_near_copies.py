import random
import re
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import jobs, near_copies
from starmart.llm.near_copies import drop_near_duplicates, find_near_duplicates
from starmart.llm.ragged import matrix_to_ragged
from starmart.llm.sketches import compute_band_keys, min_bands_required, sketch_sets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_matches_sql,
    generate_text,
    reference_components,
)
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


def brute_force_clusters(rows: list[tuple], percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    cluster_ids = reference_components(shingles, edges)
    return sort_rows(
        (n, len(shingles[n]), cluster_ids[n], n == cluster_ids[n]) for n in shingles
    )


def random_elements(num_rows: int, num_columns: int) -> np.ndarray:
    return np.random.default_rng(5).integers(
        1 << 64, size=(num_rows, num_columns), dtype=np.uint64
    )


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_estimate_jaccard_at_least_as_precisely_as_minhash(union):
    elements = random_elements(400, union)
    left_sketches = sketch_sets(matrix_to_ragged(elements[:, : 3 * union // 4]), 128)
    right_sketches = sketch_sets(matrix_to_ragged(elements[:, union // 4 :]), 128)
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() <= (0.5 * 0.5 / 128) ** 0.5 * 1.05


def test_singleton_set_fills_every_sketch_coordinate():
    assert (
        len(np.unique(sketch_sets(matrix_to_ragged(random_elements(50, 1)), 64)))
        == 50 * 64
    )


def test_lsh_false_negative_rate_at_threshold_is_within_target():
    elements = random_elements(4000, 100)
    num_bands = min_bands_required(0.8, miss_rate=0.05)
    left_keys, right_keys = (
        compute_band_keys(matrix_to_ragged(sets), num_bands)
        for sets in (elements, elements[:, :80])
    )
    assert 0 < (left_keys != right_keys).all(axis=1).mean() <= 0.05


def test_clusters_of_many_variants_match_brute_force_with_small_tiles(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(near_copies, "_SLICE_DOCUMENTS", 16)
    rng = random.Random(6)
    variants = [generate_text(1, 150).split()]
    for variant_index in range(250):
        words = list(rng.choice([variants[0], rng.choice(variants)]))
        for position in rng.sample(range(150), rng.randint(0, 5)):
            words[position] = f"edit{variant_index}"
        variants.append(words)
    texts = [
        *map(" ".join, variants),
        *(f"{generate_text(2, 60)} {generate_text(n, 15)}" for n in range(10, 90)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), percent=85
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(rows, 85)


def test_handles_threshold_boundary_and_short_and_long_texts(spark):
    long_text = generate_text(3, 60_000)
    texts = [
        generate_text(1, 104),
        generate_text(1, 89),
        generate_text(2, 104),
        generate_text(2, 88),
        long_text,
        f"x {long_text}",
    ]
    texts += [
        f"{generate_text(3, 30_000)} {generate_text(4, 30_000)}",
        None,
        "",
        " \n",
        "",
        "One  two",
        "ONE\ttwo",
    ]
    texts += ["one two three", "É", "é"]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        find_near_duplicates(
            create_dataframe(spark, DOCUMENTS_SCHEMA, rows), percent=85
        )
    )
    assert actual == brute_force_clusters(rows, 85)
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [1, 5, 12]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    schema = "node int, doc_id bigint, text string, kept string, `a.b` int"
    expected = [(9, 1, "a", "x", 0), (8, 3, "c", None, 0), (7, None, "a", None, None)]
    rows = [*expected, expected[0], (0, 1, "b"), (0, 2, "a")]
    assert collect_sorted_rows(
        drop_near_duplicates(create_dataframe(spark, schema, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(create_dataframe(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )


def test_sample_clusters_match_reference_sql(spark, larger_dir):
    job = jobs.group_near_copies
    assert_matches_sql(job(spark, larger_dir), job, larger_dir)
