"""Query sales with their dimension attributes, joining only the tables a query needs.

Reports and OLAP operations use the ``Star`` interface, so they return the same results on a
loaded warehouse and directly on a source extract.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from starmart.concurrency import map_concurrently
from starmart.functions.dates import date_parts
from starmart.functions.numbers import line_amount
from starmart.model import shop, star
from starmart.model.spec import Table
from starmart.model.star import Dimension
from starmart.operators.dedupe import deduplicate_by_key
from starmart.operators.frames import require_columns, estimate_task_count
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.sources.tables import Tables, shop_tables, warehouse_tables

KeyMaps = Mapping[Dimension, DataFrame]

# Each dimension's foreign key columns in the source, mapped to the dimensions they reference.
_FOREIGN_KEYS = {
    star.CUSTOMER: {"support_rep_id": star.EMPLOYEE},
    star.TRACK: {
        "album_id": star.ALBUM,
        "genre_id": star.GENRE,
        "media_type_id": star.MEDIA_TYPE,
    },
    star.ALBUM: {"artist_id": star.ARTIST},
}

_YEARLY_TOTAL_COLUMNS = ("sale_year", "quantity", "total_amount")

# At this many invoice lines per track or more, a full partition of lines covers only few tracks.
_LINES_PER_TRACK = 4


class Star(ABC):
    """A star schema consisting of the sales fact table and its dimensions."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Return one row per sale with the requested fact columns and dimension attributes.

        A sale is an invoice line whose track, invoice and customer exist. Attributes of unmatched
        dimensions, such as the title of a missing album, are null.
        """

    @abstractmethod
    def track_years(self, *columns: str) -> DataFrame:
        """Sum sales by track and ``sale_year``, with the requested keys and catalogue attributes.

        ``quantity`` and ``total_amount`` are aggregated before the catalogue join, so even a
        best-selling track contributes only one row per year to that join.
        """

    @abstractmethod
    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return one row per dimension member, with its key and the requested columns."""


class StoredStar(Star):
    """A star schema backed by a loaded warehouse."""

    def __init__(self, warehouse: Tables):
        self._warehouse = warehouse

    def sales(self, *columns: str) -> DataFrame:
        return self._with_attributes(self._warehouse[star.FACT.name], columns)

    def track_years(self, *columns: str) -> DataFrame:
        keys = [dimension.key for dimension in (star.TRACK, *star.TRACK.parents)]
        totals = _sum_per_year(self._warehouse[star.FACT.name], keys)
        return self._with_attributes(totals, [*_YEARLY_TOTAL_COLUMNS, *columns])

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        return self._warehouse[dimension.table.name].select(dimension.key, *columns)

    def _with_attributes(self, sales: DataFrame, columns: Sequence[str]) -> DataFrame:
        requested = set(columns) - set(sales.columns)
        for dimension in star.FACT_DIMENSIONS:
            needs_artist = dimension is star.ALBUM and requested & _reachable_columns(
                star.ARTIST
            )
            if not needs_artist and requested.isdisjoint(dimension.flat_names):
                continue
            members = self._flat(dimension, requested)
            if needs_artist:
                members = lookup_join(
                    members, self._flat(star.ARTIST, requested), star.ARTIST.key
                )
            attributes = [name for name in members.columns if name in requested]
            require_columns(sales, [dimension.key], star.FACT.name)
            sales = lookup_join(
                sales, members.select(dimension.key, *attributes), dimension.key
            )
        require_columns(sales, columns, "the star")
        return sales.select(*columns)

    def _flat(self, dimension: Dimension, requested: set[str]) -> DataFrame:
        members = self._warehouse[dimension.table.name]
        renames = {
            name: alias
            for alias, name in dimension.flat_names.items()
            if alias in requested
        }
        require_columns(members, [dimension.key, *renames], dimension.table.name)
        return members.withColumnsRenamed(renames)


class SourceStar(Star):
    """A lazy view over the source tables, equivalent to the star schema a load would produce.

    A dimension's surrogate keys come from its entry in ``key_maps``. Without an entry, natural
    keys are used, which is enough for queries that only join and group by them. Sales also expose
    ``invoice_id``. Their surrogate keys are generated only if ``sales_key`` is requested.

    Dimensions are joined to invoices and tracks before those are joined to the invoice lines, so
    the largest table takes part in two joins regardless of how many attributes are requested.

    Use ``selective`` for queries that keep only some invoices, such as those of one year. Lines
    are then deduplicated after the invoice join, so only that join processes all of them.
    """

    def __init__(
        self, source: Tables, key_maps: KeyMaps | None = None, selective: bool = False
    ):
        self._source = source
        self._key_maps = key_maps or {}
        self._selective = selective

    def sales(self, *columns: str) -> DataFrame:
        key = star.FACT.id_column
        if key in columns:
            non_key = dict.fromkeys(
                name for name in ("invoice_line_id", *columns) if name != key
            )
            sorted_sales = self.sales(*non_key).orderBy("invoice_line_id")
            return number_rows(sorted_sales, key).rows.select(*columns)
        return self.sales_of(self.orders(*columns), *columns)

    def sales_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Return the sales for the given ``orders``, which may supply additional columns."""
        lines = self._lines_of(orders, columns)
        tracks = self.tracks(*columns)
        if self._hashes_tracks:
            tracks = tracks.hint("shuffle_hash")
        return _select_sale_columns(
            lookup_join(lines, tracks, "track_id", "inner"), columns
        )

    def track_years(self, *columns: str) -> DataFrame:
        years = self.orders("sale_date").selectExpr(
            "invoice_id", "year(sale_date) as sale_year"
        )
        lines = self._lines_of(years, ["total_amount"])
        totals = _sum_per_year(
            lines.withColumn("total_amount", line_amount()), ["track_id"]
        )
        return totals.join(self.tracks(*columns), "track_id").select(
            *_YEARLY_TOTAL_COLUMNS, *columns
        )

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        members = get_dimension_members(self._source, dimension, columns)
        return self._with_key(members, dimension).select(dimension.key, *columns)

    def lines(self, *columns: str) -> DataFrame:
        """Return deduplicated invoice lines with foreign keys and the inputs for ``columns``."""
        measures = ["quantity", "unit_price"] if "total_amount" in columns else columns
        raw_lines = self._source[shop.INVOICE_LINE.name]
        return deduplicate_by_key(
            raw_lines, shop.INVOICE_LINE, ["invoice_id", "track_id", *measures]
        )

    def orders(self, *columns: str) -> DataFrame:
        """Return the invoices whose customer exists, with the inputs for ``columns``."""
        requested = set(columns)
        needs_date = bool(requested & _reachable_columns(star.DATE))
        source_columns = (
            ["customer_id", "invoice_date"] if needs_date else ["customer_id"]
        )
        orders = deduplicate_by_key(
            self._source[shop.INVOICE.name], shop.INVOICE, source_columns
        )
        if needs_date:
            orders = orders.withColumn("sale_date", to_date("invoice_date")).drop(
                "invoice_date"
            )
        if star.DATE.key in requested:
            orders = self._with_key(orders, star.DATE)
        return self._follow(orders, "customer_id", star.CUSTOMER, requested, "inner")

    def tracks(self, *columns: str) -> DataFrame:
        """Return each track's id with the requested catalogue columns."""
        return self._described(star.TRACK, {"track_id", *columns}).drop("_member")

    @cached_property
    def _hashes_tracks(self) -> bool:
        """Whether the catalogue is too large to broadcast, but each partition fits in memory.

        If so, a shuffle hash join is used, so no task has to sort all the lines of a hot track.
        """
        tracks = self._source[shop.TRACK.name]
        lines = self._source[shop.INVOICE_LINE.name]
        if self._selective or (tasks := estimate_task_count(tracks)) <= 1:
            return False
        num_partitions = int(
            tracks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            tasks <= num_partitions
            and tasks * _LINES_PER_TRACK <= estimate_task_count(lines)
        )

    def _lines_of(self, orders: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the orders' deduplicated lines. Duplicates are identical, so all or none match."""
        lines = self.lines(*columns)
        if not self._selective:
            return lookup_join(lines, orders, "invoice_id", "inner")
        raw_lines = self._source[shop.INVOICE_LINE.name].select(*lines.columns)
        return lookup_join(raw_lines, orders, "invoice_id", "inner").distinct()

    def _follow(
        self,
        df: DataFrame,
        foreign_key: str,
        dimension: Dimension,
        requested: set[str],
        how: str,
    ) -> DataFrame:
        """Replace a foreign key column with the requested columns of the referenced dimension."""
        key_only = requested & _reachable_columns(dimension) == {dimension.key}
        if how == "left" and key_only and dimension in self._key_maps:
            members = self._key_maps[dimension].withColumnRenamed(
                dimension.natural_key, "_member"
            )
        else:
            members = self._described(dimension, requested)
        keyed_df = df.withColumnRenamed(foreign_key, "_member")
        return lookup_join(keyed_df, members, "_member", how).drop("_member")

    def _described(self, dimension: Dimension, requested: set[str]) -> DataFrame:
        """Return natural keys as ``_member``, with requested dimension and ancestor columns."""
        renames = {
            name: alias
            for alias, name in dimension.flat_names.items()
            if alias in requested
        }
        parents = _FOREIGN_KEYS.get(dimension, {})
        join_keys = [
            fk
            for fk, parent in parents.items()
            if requested & _reachable_columns(parent)
        ]
        members = get_dimension_members(self._source, dimension, [*renames, *join_keys])
        if dimension.key in requested:
            members = self._with_key(members, dimension)
        members = members.withColumnsRenamed(renames)
        for fk in join_keys:
            members = self._follow(members, fk, parents[fk], requested, "left")
        output_columns = [name for name in members.columns if name in requested]
        return members.select(
            col(dimension.natural_key).alias("_member"), *output_columns
        )

    def _with_key(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        if dimension in self._key_maps:
            return lookup_join(df, self._key_maps[dimension], dimension.natural_key)
        return df.withColumn(dimension.key, col(dimension.natural_key))


def open_star(
    spark: SparkSession,
    folder: str,
    keyed_dimensions: Sequence[Dimension] = (),
    checked: Sequence[Table] = (),
    selective: bool = False,
) -> Star:
    """Open the star schema in a folder containing either a loaded warehouse or a source extract.

    For an extract, only ``keyed_dimensions`` get surrogate keys. If ``checked`` lists source
    tables, those tables (or, for a warehouse, its own tables) must exist with all their columns.
    ``selective`` hints that a single period will be queried. It affects the plan, not the results.
    """
    warehouse = warehouse_tables(spark, folder)
    if star.FACT.name in warehouse:
        return StoredStar(
            warehouse.checked(star.TABLES.values()) if checked else warehouse
        )
    extract = shop_tables(spark, folder)
    source = extract.checked(checked) if checked else extract
    key_maps = map_concurrently(spark, partial(first_keys, source), keyed_dimensions)
    return SourceStar(source, dict(zip(keyed_dimensions, key_maps)), selective)


def join_sales(
    lines: DataFrame,
    orders: DataFrame,
    tracks: DataFrame,
    columns: Sequence[str],
    tracks_first: bool = False,
) -> DataFrame:
    """Join distinct invoice lines to ``SourceStar.orders`` and ``SourceStar.tracks``.

    ``tracks_first`` leaves the output clustered by invoice, which compresses well. Use it for large
    inputs; a small set of lines is better broadcast and joined to the orders first.
    """
    joins = [(orders, "invoice_id"), (tracks, "track_id")]
    for lookup_df, key in reversed(joins) if tracks_first else joins:
        lines = lookup_join(lines, lookup_df, key, "inner")
    return _select_sale_columns(lines, columns)


def get_dimension_members(
    source: Tables, dimension: Dimension, columns: Iterable[str]
) -> DataFrame:
    """Return one row per dimension member in the source, with its natural key and ``columns``."""
    df = source[dimension.source.name]
    if dimension is not star.DATE:
        return deduplicate_by_key(df, dimension.source, columns)
    invoices = deduplicate_by_key(df, dimension.source, ["invoice_date"])
    dates = (
        invoices.select(to_date("invoice_date").alias("sale_date")).dropna().distinct()
    )
    parts = date_parts(col("sale_date"))
    return dates.withColumns({name: parts[name] for name in columns if name in parts})


def first_keys(source: Tables, dimension: Dimension) -> DataFrame:
    """Map natural keys to initial-load surrogate keys, numbered from 1 in natural key order."""
    members = get_dimension_members(source, dimension, [])
    return number_rows(members.orderBy(dimension.natural_key), dimension.key).rows


def _select_sale_columns(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive and select the requested columns from lines already joined to orders and tracks."""
    derived = date_parts(col("sale_date")) if "sale_date" in sales.columns else {}
    derived["total_amount"] = line_amount()
    sales = sales.withColumns(
        {name: derived[name] for name in columns if name in derived}
    )
    require_columns(sales, columns, "the star")
    return sales.select(*columns)


def _sum_per_year(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    year, *measures = _YEARLY_TOTAL_COLUMNS
    return sales.groupBy(year, *keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _reachable_columns(dimension: Dimension) -> set[str]:
    """Return the columns of a dimension and of all dimensions reachable via its foreign keys."""
    inherited = (
        _reachable_columns(parent)
        for parent in _FOREIGN_KEYS.get(dimension, {}).values()
    )
    return {dimension.key, *dimension.flat_names}.union(*inherited)
