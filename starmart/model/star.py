"""The star schema: eight dimensions and a sales fact table at invoice line grain."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from starmart.model import shop
from starmart.model.spec import DATE as DAY
from starmart.model.spec import FRACTION, ID, INT, MONEY, Field, ForeignKey, Table

# Attributes found in several dimensions. They get a dimension name prefix when denormalized.
_SHARED_ATTRIBUTES = ("first_name", "last_name")


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with a surrogate key, the source's natural key, attributes and parent keys."""

    name: str
    source: Table
    natural_field: Field
    attribute_fields: tuple[Field, ...]
    parents: tuple[Dimension, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def natural_key(self) -> str:
        return self.natural_field.name

    @property
    def attributes(self) -> list[str]:
        return [attribute.name for attribute in self.attribute_fields]

    @property
    def flat_names(self) -> dict[str, str]:
        """The natural key and attribute columns, keyed by their denormalized column names."""
        return {
            f"{self.name}_{column}" if column in _SHARED_ATTRIBUTES else column: column
            for column in (self.natural_key, *self.attributes)
        }

    @cached_property
    def table(self) -> Table:
        parent_fields = (Field(parent.key, ID) for parent in self.parents)
        return Table(
            f"dim_{self.name}",
            (
                Field(self.key, ID),
                self.natural_field,
                *self.attribute_fields,
                *parent_fields,
            ),
            key=(self.key,),
            foreign_keys=tuple(parent.foreign_key for parent in self.parents),
        )

    @property
    def foreign_key(self) -> ForeignKey:
        """The foreign key that other warehouse tables use to reference this dimension."""
        return ForeignKey(self.key, self.table.name, self.key)


def _dimension_from_source(
    name: str, source: Table, attributes: list[str], *parents: Dimension
) -> Dimension:
    fields = tuple(source.field(column) for column in attributes)
    return Dimension(name, source, source.field(source.id_column), fields, parents)


ARTIST = _dimension_from_source("artist", shop.ARTIST, ["artist_name"])
ALBUM = _dimension_from_source("album", shop.ALBUM, ["album_title"], ARTIST)
GENRE = _dimension_from_source("genre", shop.GENRE, ["genre_name"])
MEDIA_TYPE = _dimension_from_source("media_type", shop.MEDIA_TYPE, ["media_type_name"])
TRACK = _dimension_from_source(
    "track",
    shop.TRACK,
    ["track_name", "composer", "duration_ms", "size_bytes"],
    ALBUM,
    MEDIA_TYPE,
    GENRE,
)
EMPLOYEE = _dimension_from_source(
    "employee",
    shop.EMPLOYEE,
    ["first_name", "last_name", "job_title", "reports_to", "hire_date"],
)
CUSTOMER = _dimension_from_source(
    "customer",
    shop.CUSTOMER,
    [
        "first_name",
        "last_name",
        "company",
        "address",
        "city",
        "state_name",
        "country",
        "postal_code",
    ],
)
DATE = Dimension(
    "date",
    shop.INVOICE,
    Field("sale_date", DAY),
    (
        Field("sale_day", INT),
        Field("sale_month", INT),
        Field("sale_year", INT),
        Field("sale_quarter", INT),
    ),
)

# In load order: every dimension comes after its parents.
DIMENSIONS = (ARTIST, ALBUM, GENRE, MEDIA_TYPE, TRACK, EMPLOYEE, CUSTOMER, DATE)

# Dimensions that the fact table references directly. Artists are joined through albums.
FACT_DIMENSIONS = (DATE, CUSTOMER, TRACK, ALBUM, GENRE, MEDIA_TYPE, EMPLOYEE)

# The sale year is denormalized into the fact table so a single-year report reads one partition.
FACT = Table(
    "fact_sales",
    fields=(
        Field("sales_key", ID),
        Field("invoice_line_id", ID),
        *(Field(dimension.key, ID) for dimension in FACT_DIMENSIONS),
        Field("quantity", INT),
        Field("unit_price", MONEY),
        Field("total_amount", MONEY),
        Field("sale_year", INT),
    ),
    key=("sales_key",),
    foreign_keys=tuple(dimension.foreign_key for dimension in FACT_DIMENSIONS),
    immutable=True,
    partition_by=("sale_year",),
)
FACT_COLUMNS = [column for column in FACT.columns if column not in FACT.partition_by]

# All queryable columns of a sale: the fact columns and the denormalized dimension columns.
SALE_COLUMNS = [
    *FACT_COLUMNS,
    *(name for dimension in DIMENSIONS for name in dimension.flat_names),
]

TABLES = {
    table.name: table
    for table in (*(dimension.table for dimension in DIMENSIONS), FACT)
}

# Optional playlist tables. Playlists join to sales only through the playlist-track bridge.
PLAYLIST = _dimension_from_source("playlist", shop.PLAYLIST, ["playlist_name"])
BRIDGE = Table(
    "bridge_playlist_track",
    fields=(Field(PLAYLIST.key, ID), Field(TRACK.key, ID), Field("weight", FRACTION)),
    key=(PLAYLIST.key, TRACK.key),
    foreign_keys=(PLAYLIST.foreign_key, TRACK.foreign_key),
)
PLAYLIST_TABLES = (PLAYLIST.table, BRIDGE)
