"""Definitions of the eleven source tables in the music shop's sales database."""

from dataclasses import replace
from datetime import datetime

from starmart.model.spec import (
    ID,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    RangeRule,
    Table,
)

# Job defaults: the extraction timestamp and the reporting year.
EXTRACT_TIME = datetime(2025, 1, 1)
REPORT_YEAR = 2023

# Maps country name variants found in customer records to their canonical form.
COUNTRY_SPELLINGS = {
    "United States": "USA",
    "US": "USA",
    "United Kingdom": "UK",
    "GB": "UK",
}

_CONTACT_FIELDS = (
    Field("address", TEXT, 70),
    Field("city", TEXT, 40),
    Field("state_name", TEXT, 40),
    Field("country", TEXT, 40),
    Field("postal_code", TEXT, 10),
    Field("phone", TEXT, 24),
    Field("fax", TEXT, 24),
)
_LOCATION_COLUMNS = ("address", "city", "state_name", "country")
_PRICE_RULE = RangeRule("unit_price", "bad_price", allow_zero=True)

ARTIST = Table(
    "artist",
    fields=(Field("artist_id", ID), Field("artist_name", TEXT, 120)),
    key=("artist_id",),
    tidied=("artist_name",),
)

ALBUM = Table(
    "album",
    fields=(
        Field("album_id", ID),
        Field("album_title", TEXT, 160, required=True),
        Field("artist_id", ID, required=True),
    ),
    key=("album_id",),
    foreign_keys=(ForeignKey("artist_id", "artist", "artist_id"),),
    tidied=("album_title",),
)

GENRE = Table(
    "genre",
    fields=(Field("genre_id", ID), Field("genre_name", TEXT, 120)),
    key=("genre_id",),
    tidied=("genre_name",),
)

MEDIA_TYPE = Table(
    "media_type",
    fields=(Field("media_type_id", ID), Field("media_type_name", TEXT, 120)),
    key=("media_type_id",),
    tidied=("media_type_name",),
)

TRACK = Table(
    "track",
    fields=(
        Field("track_id", ID),
        Field("track_name", TEXT, 200, required=True),
        Field("album_id", ID),
        Field("media_type_id", ID, required=True),
        Field("genre_id", ID),
        Field("composer", TEXT, 220),
        Field("duration_ms", INT, required=True),
        Field("size_bytes", INT),
        Field("unit_price", MONEY, required=True),
    ),
    key=("track_id",),
    foreign_keys=(
        ForeignKey("album_id", "album", "album_id"),
        ForeignKey("media_type_id", "media_type", "media_type_id"),
        ForeignKey("genre_id", "genre", "genre_id"),
    ),
    ranges=(RangeRule("duration_ms", "bad_duration", allow_zero=False), _PRICE_RULE),
    trimmed=("track_name", "composer"),
    tidied=("track_name", "composer"),
)

EMPLOYEE = Table(
    "employee",
    fields=(
        Field("employee_id", ID),
        Field("last_name", TEXT, 20, required=True),
        Field("first_name", TEXT, 20, required=True),
        Field("job_title", TEXT, 30),
        Field("reports_to", ID),
        Field("birth_date", TIMESTAMP),
        Field("hire_date", TIMESTAMP),
        *_CONTACT_FIELDS,
        Field("email", TEXT, 60),
    ),
    key=("employee_id",),
    foreign_keys=(ForeignKey("reports_to", "employee", "employee_id"),),
    trimmed=(
        "last_name",
        "first_name",
        "job_title",
        *_LOCATION_COLUMNS,
        "phone",
        "fax",
        "email",
    ),
    tidied=("last_name", "first_name", "job_title", *_LOCATION_COLUMNS),
    emails=("email",),
)

CUSTOMER = Table(
    "store_customer",
    fields=(
        Field("customer_id", ID),
        Field("first_name", TEXT, 40, required=True),
        Field("last_name", TEXT, 20, required=True),
        Field("company", TEXT, 80),
        *_CONTACT_FIELDS,
        Field("email", TEXT, 60, required=True),
        Field("support_rep_id", ID),
    ),
    key=("customer_id",),
    foreign_keys=(ForeignKey("support_rep_id", "employee", "employee_id"),),
    trimmed=(
        "first_name",
        "last_name",
        "company",
        *_LOCATION_COLUMNS,
        "phone",
        "fax",
        "email",
    ),
    spellings={"country": COUNTRY_SPELLINGS},
    tidied=("first_name", "last_name", "company", *_LOCATION_COLUMNS),
    emails=("email",),
)

INVOICE = Table(
    "invoice",
    fields=(
        Field("invoice_id", ID),
        Field("customer_id", ID, required=True),
        Field("invoice_date", TIMESTAMP, required=True),
        Field("billing_address", TEXT, 70),
        Field("billing_city", TEXT, 40),
        Field("billing_state", TEXT, 40),
        Field("billing_country", TEXT, 40),
        Field("billing_postal_code", TEXT, 10),
        Field("total", MONEY, required=True),
    ),
    key=("invoice_id",),
    foreign_keys=(ForeignKey("customer_id", "store_customer", "customer_id"),),
    ranges=(RangeRule("total", "bad_total", allow_zero=True),),
    tidied=("billing_address", "billing_city", "billing_state", "billing_country"),
)

INVOICE_LINE = Table(
    "invoice_line",
    fields=(
        Field("invoice_line_id", ID),
        Field("invoice_id", ID, required=True),
        Field("track_id", ID, required=True),
        Field("unit_price", MONEY, required=True),
        Field("quantity", INT, required=True),
    ),
    key=("invoice_line_id",),
    foreign_keys=(
        ForeignKey("invoice_id", "invoice", "invoice_id"),
        ForeignKey("track_id", "track", "track_id"),
    ),
    immutable=True,
    ranges=(RangeRule("quantity", "bad_quantity", allow_zero=False), _PRICE_RULE),
)

PLAYLIST = Table(
    "playlist",
    fields=(Field("playlist_id", ID), Field("playlist_name", TEXT, 120)),
    key=("playlist_id",),
)

PLAYLIST_TRACK = Table(
    "playlist_track",
    fields=(Field("playlist_id", ID), Field("track_id", ID)),
    key=("playlist_id", "track_id"),
    foreign_keys=(
        ForeignKey("playlist_id", "playlist", "playlist_id"),
        ForeignKey("track_id", "track", "track_id"),
    ),
    immutable=True,
)

TABLES = {
    table.name: table
    for table in (
        ARTIST,
        ALBUM,
        GENRE,
        MEDIA_TYPE,
        TRACK,
        EMPLOYEE,
        CUSTOMER,
        INVOICE,
        INVOICE_LINE,
        PLAYLIST,
        PLAYLIST_TRACK,
    )
}

# The nine tables that are staged and loaded. Playlists are not part of the sales data.
SALES_TABLES = (
    ARTIST,
    ALBUM,
    GENRE,
    MEDIA_TYPE,
    TRACK,
    EMPLOYEE,
    CUSTOMER,
    INVOICE,
    INVOICE_LINE,
)

# Subsequent full extracts of some tables, delivered alongside the eleven source tables.
NEXT_EXTRACT_TABLES = {
    table: replace(table, name=f"{table.name}_next")
    for table in (CUSTOMER, ALBUM, GENRE, MEDIA_TYPE, EMPLOYEE)
}
NEXT_EXTRACT_CUSTOMER = NEXT_EXTRACT_TABLES[CUSTOMER]
