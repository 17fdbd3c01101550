"""Slowly changing dimensions: detect and apply the updates and deletes an insert-only load ignores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    equal_null,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.numbers import null_to_zero
from starmart.functions.rows import first_matching_label
from starmart.model.spec import DATE
from starmart.model.star import Dimension
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.sources.scratch import ScratchSpace
from starmart.sources.versions import VersionedTable


def detect_drift(
    members_df: DataFrame, extract_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare a raw extract with a dimension and return the new, deleted and changed natural keys."""
    drift = first_matching_label(
        [
            ("new", isnull("old")),
            ("deleted", isnull("new")),
            ("changed", _has_changed()),
        ]
    )
    changed_columns = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in dimension.attributes
    ]
    compared_df = _join_old_and_new(members_df, extract_df, dimension).select(
        dimension.natural_key,
        drift.alias("drift"),
        when(_has_changed(), concat_ws(",", *changed_columns)).alias("changed_columns"),
    )
    return compared_df.where("drift is not null")


def open_upserted_dimension(
    spark: SparkSession, path: str, dimension: Dimension
) -> VersionedTable:
    """Open the dimension table maintained by ``upsert``. ``latest()`` returns its members."""
    fields = dimension.table.schema
    column_names = [dimension.natural_key, dimension.key, *dimension.attributes]
    schema = StructType([fields[name] for name in column_names]).add(
        "merge_action", "string"
    )
    return VersionedTable(spark, path, schema)


def upsert(
    target: VersionedTable, extract_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge a raw extract into a dimension (SCD Type 1), preserving existing surrogate keys.

    The result is written as a new version, so the previous one stays readable during the merge.
    Each row has a ``merge_action``: inserted, updated, unchanged or retained.
    """
    members_df = target.latest()
    max_key = members_df.agg(null_to_zero(F.max(dimension.key))).first()[0]
    merge_action = first_matching_label(
        [
            ("inserted", isnull("old")),
            ("retained", isnull("new")),
            ("updated", _has_changed()),
        ],
        otherwise="unchanged",
    )
    merged_df = _join_old_and_new(
        members_df, extract_df, dimension, dimension.key
    ).select(
        dimension.natural_key,
        dimension.key,
        *(coalesce("new", "old")[name].alias(name) for name in dimension.attributes),
        merge_action.alias("merge_action"),
    )
    is_new = col("merge_action") == "inserted"
    with ScratchSpace(target.spark, "upsert") as scratch:
        merged_df = scratch.store(merged_df)
        inserts_df = merged_df.where(is_new).orderBy(dimension.natural_key)
        keyed_inserts_df = number_rows(
            inserts_df, dimension.key, after=max_key, scratch=scratch
        ).rows
        target.write(merged_df.where(~is_new).unionByName(keyed_inserts_df))
    return target.latest()


def open_history(
    spark: SparkSession, path: str, dimension: Dimension
) -> VersionedTable:
    """Open the table maintained by ``record_history``. ``latest()`` returns the full history."""
    fields = dimension.table.schema
    validity_fields = StructType.fromDDL(
        "valid_from date, valid_to date, is_current boolean"
    )
    attribute_fields = [fields[name] for name in dimension.attributes]
    schema = StructType(
        [fields[dimension.natural_key], *validity_fields, *attribute_fields]
    )
    return VersionedTable(spark, path, schema)


def record_history(
    target: VersionedTable,
    extract_df: DataFrame,
    dimension: Dimension,
    effective_date: date,
) -> DataFrame:
    """Apply a full raw extract to a dimension's SCD Type 2 history as of ``effective_date``.

    Current versions that are changed in or missing from the extract are closed on that date
    (``valid_to`` is exclusive); new and changed members get a new version. Extracts must be applied
    in date order. A second extract for the latest date corrects the versions that began on it.
    """
    effective_date_col = lit(effective_date)
    history_df = target.latest()
    if not history_df.where(
        greatest("valid_from", "valid_to") > effective_date_col
    ).isEmpty():
        raise ValueError(
            f"the history already holds changes later than {effective_date}"
        )

    def build_version(valid_from: Column, valid_to: Column, struct_name: str) -> Column:
        validity_columns = [
            valid_from.alias("valid_from"),
            valid_to.cast(DATE).alias("valid_to"),
        ]
        return struct(
            *validity_columns, valid_to.isNull().alias("is_current"), f"{struct_name}.*"
        )

    is_unchanged = equal_null("old", "new")
    keep_old_version = isnotnull("old") & (
        is_unchanged | (col("valid_from") < effective_date_col)
    )
    versions = array(
        when(
            keep_old_version,
            build_version(
                col("valid_from"), when(~is_unchanged, effective_date_col), "old"
            ),
        ),
        when(
            isnotnull("new") & ~is_unchanged,
            build_version(effective_date_col, lit(None), "new"),
        ),
    )
    compared_df = _join_old_and_new(
        history_df.where("is_current"), extract_df, dimension, "valid_from"
    )
    updated_df = compared_df.select(
        dimension.natural_key, inline(array_compact(versions))
    )
    target.write(history_df.where("not is_current").unionByName(updated_df))
    return target.latest()


def join_as_of(
    df: DataFrame,
    date_column: str,
    history_df: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
) -> DataFrame:
    """Add the dimension attributes valid on each row's date, or null if no version was valid.

    A member has at most one version per extract. Its versions are collected into a single row
    before the join, so the join does not fan out and skewed keys can still be split.
    """
    version_struct = struct("valid_from", "valid_to", *attributes)
    versions_df = history_df.groupBy(dimension.natural_key).agg(
        collect_list(version_struct).alias("_versions")
    )

    def is_valid_on_date(version: Column) -> Column:
        not_expired = version["valid_to"].isNull() | (
            col(date_column) < version["valid_to"]
        )
        return (version["valid_from"] <= col(date_column)) & not_expired

    as_of_version = get(F.filter("_versions", is_valid_on_date), 0)
    joined_df = lookup_join(df, versions_df, dimension.natural_key)
    return joined_df.select(
        *df.columns, *(as_of_version[name].alias(name) for name in attributes)
    )


def _join_old_and_new(
    members_df: DataFrame,
    extract_df: DataFrame,
    dimension: Dimension,
    *passthrough_columns: str,
) -> DataFrame:
    """Full outer join on the natural key, with attributes as ``old`` and ``new`` (null if absent)."""
    attributes = struct(*dimension.attributes)
    deduplicated_df = deduplicate_by_key(
        extract_df, dimension.source, dimension.attributes
    )
    return members_df.select(
        dimension.natural_key, *passthrough_columns, attributes.alias("old")
    ).join(
        deduplicated_df.select(dimension.natural_key, attributes.alias("new")),
        dimension.natural_key,
        "full",
    )


def _has_changed() -> Column:
    """Check whether ``old`` and ``new`` differ; null if either is missing. Fields compare null-safely."""
    return col("old") != col("new")
