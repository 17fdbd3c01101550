"""Wrappers for time-dependent jobs, with ``now`` pinned to the year-end extract timestamp.

Unlike the underlying jobs, these return the same results regardless of when they run.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.cleansing import jobs as cleansing
from starmart.growth import jobs as growth
from starmart.model.shop import EXTRACT_TIME
from starmart.plans import jobs as plans
from starmart.quality import jobs as quality


def audit_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_source_database(spark, source_dir, now=EXTRACT_TIME)


def find_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.find_invalid_rows(spark, source_dir, now=EXTRACT_TIME)


def repair_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.repair_source_database(spark, source_dir, now=EXTRACT_TIME)


def clamp_future_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleansing.clamp_future_invoice_dates(spark, source_dir, now=EXTRACT_TIME)


def grow_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    return growth.grow_source_database(spark, source_dir, now=EXTRACT_TIME)


def nightly_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return plans.nightly_warehouse_run(spark, source_dir, now=EXTRACT_TIME)
