"""Test model quality on held-out data, and the invariants that must hold for any input."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart.learning import jobs
from tests.support import (
    ALL_TABLES,
    sort_rows,
    query_rows,
    read_raw_rows,
    collect_sorted_rows,
    write_extract,
)

SINGLE_SALE_EXTRACT = {
    "artist": [(1,)],
    "album": [(1, "Only", 1)],
    "genre": [(1,)],
    "track": [(1, "Only", 1, None, 1)],
    "store_customer": [(1,)],
    "invoice": [(1, 1, datetime(2022, 5, 5))],
    "invoice_line": [(1, 1, 1, Decimal("0.00"), 1)],
}


@pytest.fixture(scope="module")
def one_sale_dir(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("one-sale"), SINGLE_SALE_EXTRACT)


@pytest.fixture(params=["awkward_dir", "one_sale_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def run_and_check_forecast(spark, source_dir):
    revenue_by_date = dict(
        query_rows(source_dir, "SELECT sale_date, sum(amount) FROM sales GROUP BY ALL")
    )
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    rows = collect_sorted_rows(jobs.forecast_daily_revenue(spark, source_dir))
    assert [row[:2] for row in rows] == [
        (day, revenue_by_date.get(day) or 0) for day in days
    ]
    assert all(math.isfinite(row[2]) for row in rows)
    return np.array([row[1:] for row in rows], dtype=float).T


def test_forecast_outperforms_prior_year_mean_baseline(spark, larger_dir):
    actual, predicted = run_and_check_forecast(spark, larger_dir)
    [(prior_year_mean,)] = query_rows(
        larger_dir, "SELECT sum(amount) / 365 FROM sales WHERE sale_year = 2023"
    )
    assert np.linalg.norm(actual - predicted) < 0.95 * np.linalg.norm(
        actual - prior_year_mean
    )


def test_forecast_covers_full_year_on_edge_case_data(spark, odd_dir):
    run_and_check_forecast(spark, odd_dir)


def test_forecast_learns_seasonality_from_months_without_sales(spark, tmp_path):
    days = [datetime(2020, 1, 1) + timedelta(offset) for offset in range(4 * 365)]
    sale_days = [day for day in days if day.month not in (6, 7, 8)]
    sales_tables = {
        "invoice": [(invoice_id, 1, day) for invoice_id, day in enumerate(sale_days)],
        "invoice_line": [
            (invoice_id, invoice_id, 1, Decimal(100), 1)
            for invoice_id in range(len(sale_days))
        ],
    }
    forecast_df = jobs.forecast_daily_revenue(
        spark, write_extract(tmp_path, SINGLE_SALE_EXTRACT | sales_tables)
    )
    predicted = dict(collect_sorted_rows(forecast_df, "sale_date", "predicted_revenue"))
    assert predicted[date(2024, 7, 15)] < 20 and predicted[date(2024, 1, 15)] > 80


def run_and_check_repeat_buyers(spark, source_dir):
    query = """
        SELECT customer_id, count(DISTINCT invoice_id) FILTER (sale_year < 2024) AS orders,
            max(sale_date) FILTER (sale_year < 2024), bool_or(sale_year = 2024)
        FROM sales GROUP BY customer_id HAVING orders > 0
    """
    rows = collect_sorted_rows(jobs.predict_repeat_buyers(spark, source_dir))
    assert [row[:4] for row in rows] == sort_rows(query_rows(source_dir, query))
    assert all(0 <= row[4] <= 1 for row in rows)
    return rows


def test_repeat_buyer_auc_exceeds_threshold(spark, larger_dir):
    rows = run_and_check_repeat_buyers(spark, larger_dir)
    positive_scores = np.array(
        [score for *_, bought_again, score in rows if bought_again]
    )
    negative_scores = np.array(
        [score for *_, bought_again, score in rows if not bought_again]
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.8


def test_repeat_probabilities_are_valid_on_edge_case_data(spark, odd_dir):
    run_and_check_repeat_buyers(spark, odd_dir)


def run_and_check_segments(spark, source_dir):
    query = """
        SELECT customer_id, DATE '2025-01-01' - max(sale_date), count(DISTINCT invoice_id),
            coalesce(sum(amount), 0)
        FROM sales WHERE sale_year < 2025 GROUP BY customer_id
    """
    rows = collect_sorted_rows(jobs.segment_customers(spark, source_dir))
    assert [row[:4] for row in rows] == sort_rows(query_rows(source_dir, query))
    assert all(row[4] in range(5) for row in rows)
    return rows


@pytest.mark.parametrize("extract", ["sample_dir", "larger_dir"])
def test_segments_explain_most_of_the_variance(spark, request, extract):
    rows = run_and_check_segments(spark, request.getfixturevalue(extract))
    _, recency, frequency, monetary, segment = np.array(rows, dtype=float).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(monetary.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segment == segment_id] for segment_id in range(5)]
    assert all(len(cluster) for cluster in clusters)
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        < 0.32 * features.size
    )


def test_every_buyer_is_assigned_a_segment(spark, odd_dir):
    run_and_check_segments(spark, odd_dir)


def get_purchased_artists_by_customer(source_dir, period_filter):
    query = f"""
        SELECT customer_id, list(artist_id) FROM sales
        WHERE artist_id IS NOT NULL AND {period_filter} GROUP BY ALL
    """
    return {
        customer: set(artists) for customer, artists in query_rows(source_dir, query)
    }


def run_and_check_recommendations(spark, source_dir):
    purchases = get_purchased_artists_by_customer(source_dir, "sale_year < 2024")
    known_artists = set().union(*purchases.values())
    recommendations = defaultdict(list)
    for customer, rank, artist in collect_sorted_rows(
        jobs.recommend_artists(spark, source_dir)
    ):
        recommendations[customer].append(artist)
        assert rank == len(set(recommendations[customer]))
        assert artist in known_artists and artist not in purchases[customer]
    for customer, purchased_artists in purchases.items():
        assert len(recommendations[customer]) == min(
            10, len(known_artists - purchased_artists)
        )
    return purchases, recommendations


def test_recommendations_outperform_popularity_baseline(spark, larger_dir):
    purchases, recommendations = run_and_check_recommendations(spark, larger_dir)
    holdout_purchases = get_purchased_artists_by_customer(
        larger_dir, "sale_year = 2024"
    )
    buyer_counts = Counter(
        artist for artists in purchases.values() for artist in artists
    )
    artists_by_popularity = sorted(
        buyer_counts, key=lambda artist: (-buyer_counts[artist], artist)
    )
    baseline = {
        customer: [
            artist
            for artist in artists_by_popularity
            if artist not in purchased_artists
        ][:10]
        for customer, purchased_artists in purchases.items()
    }

    def count_hits(predictions):
        return sum(
            len(holdout_purchases.get(customer, set()) & set(predictions[customer]))
            for customer in purchases
        )

    assert count_hits(recommendations) > 1.3 * count_hits(baseline)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, odd_dir):
    run_and_check_recommendations(spark, odd_dir)


def test_genre_inference_outperforms_majority_class_baseline(spark, larger_dir):
    rows = [
        row
        for row in collect_sorted_rows(jobs.infer_track_genre(spark, larger_dir))
        if row[1] is not None
    ]
    [(_, majority_count)] = Counter(actual for _, actual, _ in rows).most_common(1)
    assert sum(
        actual == predicted for _, actual, predicted in rows
    ) > majority_count + 0.4 * len(rows)


def test_genre_inference_uses_leave_one_out_majority_vote(spark, odd_dir):
    query = """
        SELECT track_id, t.album_id, artist_id, 'all', g.genre_id FROM tracks t
        LEFT JOIN albums USING (album_id) LEFT JOIN genres g ON g.genre_id = t.genre_id
    """
    tracks = query_rows(odd_dir, query)

    def predict_genre(track):
        other_tracks = [
            other for other in tracks if other is not track and other[4] is not None
        ]
        for group_index in (1, 2, 3):
            votes = Counter(
                other[4]
                for other in other_tracks
                if other[group_index] == track[group_index]
            )
            if votes and track[group_index] is not None:
                return min(votes, key=lambda genre: (-votes[genre], genre))
        return None

    expected = [(track[0], track[4], predict_genre(track)) for track in tracks]
    assert collect_sorted_rows(jobs.infer_track_genre(spark, odd_dir)) == sort_rows(
        expected
    )


@pytest.fixture(scope="module")
def past_dir(sample_dir, tmp_path_factory):
    """Write a copy of the sample extract that excludes sales from 2024 onward."""
    rows_by_table = {
        table_name: read_raw_rows(sample_dir, table_name) for table_name in ALL_TABLES
    }
    holdout_ids = set(
        query_rows(sample_dir, "SELECT invoice_id FROM sales WHERE sale_year >= 2024")
    )
    lines = rows_by_table["invoice_line"]
    rows_by_table["invoice_line"] = [
        line for line in lines if (line["invoice_id"],) not in holdout_ids
    ]
    return write_extract(tmp_path_factory.mktemp("past"), rows_by_table)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.forecast_daily_revenue, ["sale_date", "predicted_revenue"]),
        (jobs.predict_repeat_buyers, ["customer_id", "repeat_probability"]),
        (jobs.recommend_artists, []),
    ],
)
def test_holdout_year_does_not_leak_into_training(
    spark, sample_dir, past_dir, job, columns
):
    assert collect_sorted_rows(job(spark, sample_dir), *columns) == collect_sorted_rows(
        job(spark, past_dir), *columns
    )
