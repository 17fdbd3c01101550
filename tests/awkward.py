"""A small synthetic extract with a high rate of every kind of data quality issue."""

import random
from datetime import datetime
from decimal import Decimal

from starmart.model import shop
from starmart.model.spec import INT, MONEY, TIMESTAMP, Field, Table

# Synthetic test strings, deliberately malformed.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "\t\n",
        "\u00a0x\u3000",
        " Rock",
        "Rock ",
        "rock",
        "Rack",
        "Rocks",
        "Unknown",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash",
        'end\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
    ),
    *(
        "#hash",
        "null",
        "\\N",
        "ßa",
        "ﬁn",
        "ΟΔΟΣ",
        "e\u0301e",
        "d'ARO 3rd",
        "\uff5e",
        "\U0001f3b8",
    ),
    "long \U0001f3b8" * 40,
]

_TEXTS_BY_COLUMN = {
    "genre_name": ["Rock", "Rock", "Jazz", "Jazz", "ROCK", "Jazz ", ""],
    "country": [
        "USA",
        "US",
        " US ",
        "us",
        "United States",
        "UK",
        "GB",
        "United Kingdom",
        "\tGB",
    ],
    "email": [
        *(f"user{number}@mail.example" for number in range(30)),
        *(
            " USER1@mail.example",
            "user2\u00a0@mail.example",
            "a@b",
            "a@b.example@c",
            "none",
            "",
        ),
    ],
    "phone": [*(f"+999 {number}" for number in range(40)), "(999) 1", "n/a", ""],
    "postal_code": [
        "00742",
        " 3.7 ",
        "-3.7",
        "1.23E+04",
        "NaN",
        "",
        "1e15",
        ".5",
        "5.",
        "Q1 2X",
    ],
}
_TIMESTAMPS = [
    *(datetime(2023, month, day, 12) for month in (1, 3, 4, 7) for day in (5, 6)),
    *(datetime(year, 3, 5) for year in (2021, 2022, 2024, 2031)),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 9, 24, 2, 30),
    datetime(2024, 2, 15),
    datetime(2024, 2, 29),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
]
_PRICES = [
    Decimal(text)
    for text in ("0.99", "0.99", "1.50", "1.51", "1999.99", "0.00", "-1.99")
]
_COUNTS = [1, 1, 1, 2, 2, 3, 7, 59, 0, -2]

_ROW_COUNTS = {
    "artist": 12,
    "album": 14,
    "genre": 8,
    "media_type": 5,
    "track": 40,
    "employee": 25,
    "store_customer": 30,
    "invoice": 120,
    "invoice_line": 500,
    "playlist": 15,
    "playlist_track": 80,
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for each source table.

    Covers nulls, exact duplicates, conflicting versions, rows that differ only by id, orphaned
    foreign keys, reference cycles and extreme ids.
    """
    rng = random.Random(seed)
    ids = {
        name: [-(2**62), 0, 2**62, *range(3, 2 * size - 3, 2)]
        for name, size in _ROW_COUNTS.items()
    }

    def generate_value(table: Table, field: Field) -> object:
        parents = [fk.parent for fk in table.foreign_keys if fk.column == field.name]
        if field.name not in table.key and rng.random() < 0.06:
            return None
        if parents:
            return rng.choice([4, 6] if rng.random() < 0.05 else ids[parents[0]])
        values_by_type = {INT: _COUNTS, MONEY: _PRICES, TIMESTAMP: _TIMESTAMPS}
        texts = _TEXTS_BY_COLUMN.get(
            field.name.removeprefix("billing_"), EDGE_CASE_TEXTS
        )
        return rng.choice(values_by_type.get(field.data_type, texts))

    def generate_row(table: Table, row_id: int) -> dict:
        values = {field.name: generate_value(table, field) for field in table.fields}
        return {**values, table.id_column: row_id} if table.value_columns else values

    def mutate_row(table: Table, original: dict) -> dict:
        field = table.field(rng.choice(table.value_columns))
        return {
            **original,
            field.name: rng.choice([None, generate_value(table, field)]),
        }

    extract = {}
    for name, table in shop.TABLES.items():
        rows = [generate_row(table, row_id) for row_id in ids[name]]
        rows[-1] = {**rows[-2], table.id_column: rows[-1][table.id_column]}
        if not table.immutable:
            rows += [
                mutate_row(table, original)
                for original in rng.sample(rows, len(rows) // 3)
            ]
        rows += rng.choices(rows, k=len(rows) // 5 + 1)
        extract[name] = rng.sample(rows, len(rows))

    updated_rows = [
        mutate_row(shop.CUSTOMER, row) for row in extract["store_customer"][10:]
    ]
    extract["store_customer_next"] = [
        *updated_rows,
        generate_row(shop.CUSTOMER, 4),
        generate_row(shop.CUSTOMER, 1000),
    ]
    for table in (shop.ALBUM, shop.GENRE, shop.MEDIA_TYPE, shop.EMPLOYEE):
        updated_rows = [mutate_row(table, row) for row in extract[table.name][3:]]
        new_rows = [generate_row(table, row_id) for row_id in (1000, 4, 4, -5)]
        extract[shop.NEXT_EXTRACT_TABLES[table].name] = updated_rows + new_rows
    return extract
