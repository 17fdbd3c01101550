"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from starmart.cli import JOBS
from starmart.model import shop
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import lookup_join
from starmart.plans.star import SourceStar
from starmart.sources.tables import shop_tables
from tests.support import get_executed_plan, settings

# AQE skew join thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_source(spark):
    """Return skewed source tables: half the lines share one invoice, and half share one track."""
    ids_df = spark.range(0, 4000, numPartitions=4).selectExpr("3999 - id as id")
    return {
        "invoice_line": spark.range(0, 60_000, numPartitions=8).selectExpr(
            "60000 - id as invoice_line_id",
            "if(id % 2 = 0, 7, id % 3999) as invoice_id",
            "if(id % 4 < 2, 9, id % 3997) as track_id",
            "cast(id % 977 as decimal(10,2)) as unit_price",
            "1 as quantity",
        ),
        "invoice": ids_df.selectExpr("id as invoice_id", "id as customer_id"),
        "store_customer": ids_df.selectExpr("id as customer_id"),
        "track": ids_df.selectExpr(
            "id as track_id", "cast(id as string) as track_name"
        ),
    }


@pytest.mark.parametrize("selective", [False, True])
def test_invoice_and_track_joins_split_skewed_partitions(
    spark, many_partitions, hot_source, selective
):
    star = SourceStar(hot_source, selective=selective)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        sales_df = star.sales("track_id", "track_name", "total_amount")
        plan = get_executed_plan(
            sales_df.groupBy("track_id", "track_name").sum("total_amount")
        )
    skew_join_keys = re.findall(r"Join\(skew=true\) \[([a-z_]+)", plan)
    assert sorted(skew_join_keys) == ["invoice_id", "track_id"]


def test_skew_optimization_applies_to_lookup_join_but_not_plain_join(
    spark, many_partitions, hot_source
):
    lines_df = hot_source["invoice_line"]
    tracks_df = deduplicate_by_key(hot_source["track"], shop.TRACK, [])
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in get_executed_plan(
            lines_df.join(tracks_df, "track_id")
        )
        assert "skew=true" in get_executed_plan(
            lookup_join(lines_df, tracks_df, "track_id", "inner")
        )


def test_duplicate_lines_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        SourceStar(shop_tables(spark, sample_dir)).sales("total_amount")
    )
    plan_above_scan = plan[: plan.index("FileScan parquet [invoice_line_id")]
    assert "HashAggregate" in plan_above_scan.rsplit("Exchange", 1)[1]


@pytest.mark.parametrize(
    "name", ["olap_dice", "olap_roll_up", "olap_sales_in_quarter", "report_track_sales"]
)
def test_date_filter_is_applied_before_line_deduplication(
    spark, many_partitions, sample_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    (plan_below_dedup,) = re.findall(
        r"(?s)Exchange hashpartitioning\([^)]*invoice_line_id(.*)", plan
    )
    plan_above_scan = plan_below_dedup[
        : plan_below_dedup.index("FileScan parquet [invoice_line_id")
    ]
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan_above_scan) == [
        "invoice_id"
    ]
    assert re.search(r"Filter .*year\(", plan_below_dedup)


def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(
        deduplicate_by_key(shop_tables(spark, sample_dir)["invoice"], shop.INVOICE)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_report_scans_only_required_tables_and_columns(spark, sample_dir):
    plan = get_executed_plan(JOBS["report_track_sales"](spark, sample_dir))
    scanned_columns = set(
        re.findall(r"FileScan parquet \[(.*?)]", re.sub(r"#\d+L?", "", plan))
    )
    assert scanned_columns == {
        "invoice_line_id,invoice_id,track_id,unit_price,quantity",
        "invoice_id,customer_id,invoice_date",
        "track_id,track_name",
        "customer_id",
    }


def find_nearest_join_or_exchange(plan_prefix: str) -> str | None:
    """Return the nearest join or exchange ancestor of the node where `plan_prefix` ends, if any."""
    *lines, indent = plan_prefix.split("\n")
    depth = len(indent)
    for line in reversed(lines):
        node_indent, node = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        if len(node_indent) < depth:
            depth = len(node_indent)
            if node.endswith(("Join", "Exchange")):
                return node
    return None


def test_staging_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        JOBS["stage_customers"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "stage_customers",
        "report_customer_share",
        "report_top_tracks",
        "report_support_rep_sales",
        "olap_sales_by_album",
        "albums_bought_together",
        "similar_artist_names",
        "recommend_artists",
        "infer_track_genre",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_global_window(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"Sort .*\n(.*ShuffleQueryStage.*\n)?.*Exchange SinglePartition", plan
    )
