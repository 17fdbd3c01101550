"""Compact the small files that repeated loads leave in the fact table."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    percentile_approx,
)

from starmart.concurrency import map_concurrently
from starmart.functions.numbers import money_sum_or_zero, null_to_zero
from starmart.model.star import FACT
from starmart.operators.frames import empty_frame, records_frame, union_all
from starmart.sources.partitions import get_partition_stats, partition_name
from starmart.sources.tables import TableFolder
from starmart.warehouse.rewrite import YEAR, in_years, rewrite_years

TARGET_BYTES = 128 * 1024 * 1024

_FILE_STAT_COLUMNS = ("files_before", "files_after", "bytes_before")
_LINE_ID = "invoice_line_id"
_MIN_ID = -(2**63)

# Parquet keeps min/max statistics per page, and a page holds up to this many rows by default.
_PAGE_ROWS = 20_000
# Each range scan opens all files of the year and reads every page that may contain its ids. Above
# this many scans, or this many reads per row on average, a single shuffle is cheaper.
_MAX_RANGE_SCANS = 32
_MAX_READ_AMPLIFICATION = 2


def compact_fact(warehouse: TableFolder, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each year partition that has more files than needed at ``target_bytes`` per file.

    Each new file is written by its own task and holds one range of line ids, which enables file
    skipping in later loads. Returns the sales totals and before/after file statistics per year.
    """
    if target_bytes < 1:
        raise ValueError(
            f"the target size must be at least one byte, not {target_bytes}"
        )
    warehouse.checked([FACT])
    spark = warehouse.spark
    path = warehouse.path(FACT.name)
    stats_before = get_partition_stats(spark, path)
    target_file_counts = {
        year: math.ceil(stats.size / target_bytes)
        for year, stats in stats_before.items()
    }
    years_to_compact = [
        year
        for year, stats in stats_before.items()
        if stats.files > target_file_counts[year]
    ]

    def write_partitions(sales_df: DataFrame, output_dir: str) -> None:
        map_concurrently(
            spark,
            lambda year: _write_year_partition(
                sales_df, year, target_file_counts[year], output_dir
            ),
            years_to_compact,
        )

    rewrite_years(warehouse, years_to_compact, write_partitions)
    records = (
        {
            YEAR: year,
            **dict(
                zip(
                    _FILE_STAT_COLUMNS,
                    (
                        stats_before[year].files,
                        stats_after.files,
                        stats_before[year].size,
                    ),
                )
            ),
        }
        for year, stats_after in get_partition_stats(spark, path).items()
    )
    schema = ", ".join(
        [f"{YEAR} int", *(f"{name} bigint" for name in _FILE_STAT_COLUMNS)]
    )
    file_stats_df = records_frame(spark, records, schema)
    totals_df = (
        warehouse[FACT.name]
        .groupBy(YEAR)
        .agg(
            count("*").alias("line_count"),
            money_sum_or_zero("total_amount").alias("total_amount"),
        )
    )
    joined_df = totals_df.join(
        file_stats_df, totals_df[YEAR].eqNullSafe(file_stats_df[YEAR])
    )
    return joined_df.select(totals_df["*"], *_FILE_STAT_COLUMNS)


def _write_year_partition(
    sales_df: DataFrame, year: int | None, num_files: int, output_dir: str
) -> None:
    partitioned_df = _partition_by_id_range(
        in_years(sales_df, [year]).drop(YEAR), num_files
    )
    writer = partitioned_df.sortWithinPartitions(_LINE_ID).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(f"{output_dir}/{partition_name(YEAR, year)}")


def _partition_by_id_range(sales_df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition stored sales by line id into at most ``num_partitions`` of similar size.

    Loads write their files sorted by line id, so a task can usually scan its range directly and
    skip the other pages. Falls back to a shuffle when the stored layout does not allow that.
    """
    if num_partitions == 1:
        return sales_df.coalesce(1)
    bounds = (
        _compute_range_bounds(sales_df, num_partitions)
        if num_partitions <= _MAX_RANGE_SCANS
        else []
    )
    if (
        bounds
        and _estimate_read_amplification(sales_df, bounds) <= _MAX_READ_AMPLIFICATION
    ):
        return _scan_ranges(sales_df, bounds)
    return sales_df.repartitionByRange(num_partitions, _LINE_ID)


def _compute_range_bounds(sales_df: DataFrame, num_partitions: int) -> list[int]:
    """Return the line ids that split the sales into ranges of similar size. Null ids sort first."""
    line_id = coalesce(_LINE_ID, lit(_MIN_ID))
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    (quantiles,) = sales_df.agg(percentile_approx(line_id, probabilities)).first()
    return sorted(set(quantiles or ()))


def _estimate_read_amplification(sales_df: DataFrame, bounds: Sequence[int]) -> float:
    """Estimate the row-weighted average number of ranges a page overlaps, reading only the ids."""
    range_index = null_to_zero(
        sum((col(_LINE_ID) > bound).cast("int") for bound in bounds)
    )
    page_index = floor(col("_metadata.row_index") / _PAGE_ROWS)
    page_stats_df = sales_df.groupBy("_metadata.file_path", page_index).agg(
        count("*").alias("rows"),
        (F.max(range_index) - F.min(range_index) + 1).alias("ranges"),
    )
    return page_stats_df.agg(
        F.sum(col("rows") * col("ranges")) / F.sum("rows")
    ).first()[0]


def _scan_ranges(sales_df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Build one partition per upper bound, plus one for the rest. Null ids go in the first."""
    line_id = col(_LINE_ID)
    range_filters = [
        isnull(line_id) | (line_id <= bounds[0]),
        *((line_id > low) & (line_id <= high) for low, high in pairwise(bounds)),
        line_id > bounds[-1],
    ]
    range_dfs = [sales_df.where(in_range).coalesce(1) for in_range in range_filters]
    # Without the empty DataFrame, Spark would merge a union of single partitions into one.
    return union_all([*range_dfs, empty_frame(sales_df.sparkSession, sales_df.schema)])
