"""OLAP jobs. Their ``source_dir`` may contain an extract or a loaded warehouse.

The slice, the cube query and the two exports also accept a folder with only a stored cube.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.model import shop
from starmart.model.shop import REPORT_YEAR
from starmart.model.star import DIMENSIONS, FACT
from starmart.olap import crosstab, cube, requests, wide_export
from starmart.olap.navigation import CubeRequest, run_cube_queries
from starmart.olap.requests import Request, RequestError
from starmart.olap.subtotals import compute_subtotals
from starmart.plans.star import Star, open_star
from starmart.sources.tables import TableFolder, output_tables

_MULTIPLE_PURCHASES_BY_REP = Request(
    select=["employee_key", "customer_id"],
    group_by=["employee_key", "customer_id"],
    filters=["quantity > 1"],
)

_DEFAULT_CUBE_QUERIES = {
    "roll_up": {"group_by": ["sale_year", "media_type_name"]},
    "dice": {
        "group_by": ["sale_quarter", "genre_name", "media_type_name"],
        "members": {
            "sale_year": [REPORT_YEAR],
            "sale_quarter": [1, 2],
            "genre_name": ["Rock", "Jazz"],
        },
    },
    "drill_down": {
        "group_by": ["sale_month", "artist_name"],
        "members": {"sale_year": [REPORT_YEAR], "genre_name": ["Rock"]},
    },
}


def olap_adhoc_query(
    spark: SparkSession,
    source_dir: str,
    *,
    request: Request = requests.LARGER_PURCHASES_REQUEST,
    target_dir: str | None = None,
) -> DataFrame:
    """Run an ad hoc aggregate query and export the result as JSON records."""
    result_df = _run_request(spark, source_dir, request)
    return output_tables(spark, target_dir).export_json("answer", result_df)


def olap_count_series(
    spark: SparkSession,
    source_dir: str,
    *,
    request: Request = _MULTIPLE_PURCHASES_BY_REP,
) -> DataFrame:
    """Return bar chart data: the sales count per value of the request's first grouping."""
    return requests.count_series(
        _open_star_for_request(spark, source_dir, request), request
    )


def olap_sales_by_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales total and count per album key."""
    return _run_request(spark, source_dir, requests.build_sales_request("album_key"))


def olap_sales_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales total and count per genre key."""
    return _run_request(spark, source_dir, requests.build_sales_request("genre_key"))


def olap_sales_in_quarter(
    spark: SparkSession, source_dir: str, *, year: int = REPORT_YEAR, quarter: int = 1
) -> DataFrame:
    """Return the sales total and count per date key within one quarter."""
    request = requests.build_quarter_sales_request(year, quarter)
    return requests.run_request(
        _open_star_for_request(spark, source_dir, request, selective=True), request
    )


def olap_wide_frame(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Denormalize the star schema: one row per sale with attributes of all eight dimensions."""
    star = open_star(spark, source_dir, checked=shop.SALES_TABLES)
    return cube.write_wide_sales(star, output_tables(spark, target_dir))


def build_sales_cube(
    spark: SparkSession, source_dir: str, *, target_dir: str | None = None
) -> DataFrame:
    """Build and store the cube: revenue by calendar day, genre, media type and artist."""
    tables = [table for table in shop.SALES_TABLES if table is not shop.EMPLOYEE]
    star = open_star(spark, source_dir, checked=tables)
    return cube.write_cube(star, output_tables(spark, target_dir))


def query_stored_cube(
    spark: SparkSession,
    source_dir: str,
    *,
    questions: Mapping[str, Mapping] = _DEFAULT_CUBE_QUERIES,
    target_dir: str | None = None,
) -> DataFrame:
    """Filter and group the stored cube by any of its seven dimension columns.

    Each named query in ``questions`` may have a ``group_by`` list and a ``members`` mapping from
    dimension column to the values to keep. If the folder has no cube, one is first built from its
    sales.
    """
    if not questions:
        raise RequestError("ask at least one question")
    cube_requests = {name: CubeRequest(**query) for name, query in questions.items()}
    folder = TableFolder(spark, source_dir, [cube.CUBE])
    if cube.CUBE.name in folder:
        return run_cube_queries(folder[cube.CUBE.name], cube_requests)
    return run_cube_queries(
        build_sales_cube(spark, source_dir, target_dir=target_dir), cube_requests
    )


def olap_slice(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    genre: str = "Rock",
) -> DataFrame:
    """Slice the cube by year and genre: daily revenue across all media types and artists."""
    return cube.slice_cube(
        _get_daily_genre_sales(spark, source_dir, selective=True), year, genre
    )


def olap_dice(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    genres: Sequence[str] = ("Rock", "Jazz"),
    quarters: Sequence[int] = (1, 2),
) -> DataFrame:
    """Dice sales by the given year, genres and quarters: revenue per genre and quarter."""
    return cube.dice(
        open_star(spark, source_dir, selective=True), year, genres, quarters
    )


def olap_drill_down(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = REPORT_YEAR,
    genre: str = "Rock",
) -> DataFrame:
    """Drill down into one genre and year: revenue per month."""
    return cube.drill_down(open_star(spark, source_dir, selective=True), year, genre)


def olap_roll_up(
    spark: SparkSession, source_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Roll up one year's sales to revenue per quarter, across all genres."""
    return cube.roll_up(open_star(spark, source_dir, selective=True), year)


def cube_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute the cube's subtotals at every time level, per genre and overall."""
    return compute_subtotals(open_star(spark, source_dir))


def export_cube_crosstab(
    spark: SparkSession,
    source_dir: str,
    *,
    genres: Sequence[str] = ("Rock", "Jazz"),
    target_dir: str | None = None,
) -> DataFrame:
    """Export the cube as CSV with a row per day and a column per listed genre; read it back."""
    crosstab_df = crosstab.genre_crosstab(
        _get_daily_genre_sales(spark, source_dir), genres
    )
    return output_tables(spark, target_dir).export_csv("genre_crosstab", crosstab_df)


def export_cube_wide_csv(
    spark: SparkSession,
    source_dir: str,
    *,
    sheet_width: int | None = None,
    compression: str | None = None,
    target_dir: str | None = None,
) -> DataFrame:
    """Export the whole cube as CSV, with a column per genre, media type and artist.

    ``sheet_width`` splits the columns into sheets of that width; 16380 fit in a spreadsheet.
    A cube with more columns is gzipped, unless ``compression`` names another codec or ``none``.
    Returns a daily summary of the files: column count, populated cell count and total amount.
    """
    target = output_tables(spark, target_dir)
    cube_df = _read_stored_cube(spark, source_dir)
    if cube_df is None:
        cube_df = build_sales_cube(spark, source_dir, target_dir=target.root)
    return wide_export.export_wide(cube_df, target, sheet_width, compression)


def _open_star_for_request(
    spark: SparkSession, source_dir: str, request: Request, selective: bool = False
) -> Star:
    """Open the star with real surrogate keys for the dimensions whose keys the request uses."""
    keyed_dimensions = [
        dimension for dimension in DIMENSIONS if dimension.key in request.columns
    ]
    return open_star(spark, source_dir, keyed_dimensions, selective=selective)


def _run_request(spark: SparkSession, source_dir: str, request: Request) -> DataFrame:
    return requests.run_request(
        _open_star_for_request(spark, source_dir, request), request
    )


def _read_stored_cube(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """Return the stored cube, or None if it is missing or the folder has possibly newer sales."""
    folder = TableFolder(spark, source_dir, [cube.CUBE])
    has_sales = FACT.name in folder or shop.INVOICE_LINE.name in folder
    return (
        folder[cube.CUBE.name] if not has_sales and cube.CUBE.name in folder else None
    )


def _get_daily_genre_sales(
    spark: SparkSession, source_dir: str, selective: bool = False
) -> DataFrame:
    """Return cube sales with day and genre columns. Pre-aggregating would only add a shuffle."""
    if (cube_df := _read_stored_cube(spark, source_dir)) is not None:
        return cube_df
    star = open_star(spark, source_dir, selective=selective)
    return cube.get_cube_sales(
        star, *cube.CALENDAR_COLUMNS, "genre_name", "total_amount"
    )
