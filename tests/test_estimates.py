"""Compare approximate aggregations with exact results."""

import pytest

from starmart.insights import jobs
from tests.support import sort_rows, query_rows, read_raw_rows, collect_sorted_rows


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_buyers_rollup_counts_distinct_buyers_at_each_level(
    spark, folder, tmp_path
):
    exact_rows = query_rows(
        folder,
        """
        SELECT country, ['month', 'year', NULL, 'all'][grouping(sale_year, sale_month) + 1],
            sale_year, sale_month, count(*), count(DISTINCT customer_id)
        FROM sales WHERE sale_date IS NOT NULL
        GROUP BY country, ROLLUP (sale_year, sale_month)
        """,
    )
    approx_rows = collect_sorted_rows(
        jobs.approx_buyers_rollup(spark, folder, target_dir=str(tmp_path))
    )
    for row, expected in zip(approx_rows, sort_rows(exact_rows), strict=True):
        assert row[:-1] == expected[:-1]
        assert row[-1] == pytest.approx(expected[-1], rel=0.03)
    assert len(read_raw_rows(tmp_path, "buyer_sketches")) == sum(
        row[1] == "month" for row in exact_rows
    )


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, folder):
    query = """
        SELECT year(invoice_date), billing_country, list(total) FROM invoices
        WHERE total IS NOT NULL GROUP BY ALL
    """
    totals_by_group = {
        (year, country): totals for year, country, totals in query_rows(folder, query)
    }
    approx_rows = collect_sorted_rows(jobs.approx_invoice_quantiles(spark, folder))
    assert len(approx_rows) == len(totals_by_group)
    for year, country, count, *estimates in approx_rows:
        totals = totals_by_group[year, country]
        assert count == len(totals) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in totals
            assert sum(total < estimate for total in totals) / count <= quantile + 0.002
            assert (
                sum(total <= estimate for total in totals) / count >= quantile - 0.002
            )
