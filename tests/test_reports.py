import pytest

from starmart.cli import JOBS
from starmart.model import star
from starmart.reports import jobs
from starmart.sources.tables import warehouse_tables
from starmart.warehouse.jobs import warehouse_initial_load
from tests.support import get_executed_plan, query_rows


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_initial_load(spark, awkward_dir, target_dir=target_dir)
    return target_dir


def test_single_year_report_scans_one_partition_and_one_dimension(spark, warehouse_dir):
    plan = get_executed_plan(jobs.report_track_sales(spark, warehouse_dir, year=2022))
    [fact_scan] = [
        line for line in plan.splitlines() if "FileScan" in line and "quantity" in line
    ]
    assert "= 2022)" in fact_scan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert plan.count("FileScan") == 2


def test_empty_warehouse_produces_empty_cube(spark):
    warehouse = warehouse_tables(spark)
    for name in star.TABLES:
        warehouse.ensure(name)
    assert JOBS["build_sales_cube"](spark, warehouse.root).count() == 0


def test_regions_are_sorted_by_spending(spark, awkward_dir):
    regions = jobs.report_spending_by_region(spark, awkward_dir).collect()
    query = "SELECT country FROM sales GROUP BY ALL ORDER BY sum(amount) DESC NULLS LAST, country"
    assert [(row.region,) for row in regions] == query_rows(awkward_dir, query)


@pytest.mark.parametrize(
    ("sort_by", "measure"), [("revenue", "amount"), ("units", "quantity")]
)
def test_tracks_are_sorted_by_selected_measure_with_nulls_last(
    spark, sample_dir, sort_by, measure
):
    tracks = jobs.report_track_sales(
        spark, sample_dir, year=2022, sort_by=sort_by
    ).collect()
    query = f"""
        SELECT track_name FROM sales WHERE sale_year = 2022
        GROUP BY ALL ORDER BY sum({measure}) DESC NULLS LAST, track_name NULLS LAST
    """
    assert [(row.track_name,) for row in tracks] == query_rows(sample_dir, query)


def test_year_without_sales_returns_no_rows(spark, sample_dir):
    assert jobs.report_album_revenue(spark, sample_dir, year=1999).count() == 0


def test_unknown_sort_measure_is_rejected(spark, sample_dir):
    with pytest.raises(ValueError, match="revenue or units"):
        jobs.report_track_sales(spark, sample_dir, sort_by="length")
