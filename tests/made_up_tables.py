"""Generate small Parquet datasets covering the edge cases of each column type.

All values, including the corrupted text and contact details, are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    *(
        None,
        "",
        " ",
        "UNKNOWN",
        " UNKNOWN",
        "unknown",
        "BAD_ID",
        " BAD_ID",
        "bad_id",
        "N/A",
        "null",
    ),
    *(
        "0",
        "-0",
        "-0.9",
        "007",
        "+7",
        "7.",
        "7.9",
        "0.7e1",
        "70E-1",
        "-7",
        "\u30007\u00a0",
        "\x017",
    ),
    *(
        "7." + "9" * 40,
        "9" * 30 + "e-29",
        "0e99999",
        "1e-99999999",
        "1e99999999999999999999",
    ),
    *(
        "9007199254740993",
        "9007199254740993.0",
        "9223372036854775807.9",
        "9223372036854775808",
    ),
    *(
        "-9223372036854775808.5",
        "1e19",
        "inf",
        "٧",
        "7\n",
        "7 7",
        ".",
        "x" * 51,
        "\U0001f600",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "inf",
        "-Infinity",
        "error_amount",
        "12,50",
        "12f",
        "1d",
        "0x10",
        "1_0",
    ),
    *(
        ".",
        "-",
        "1e",
        "e1",
        "1.2.3",
        "--1",
        "١",
        "5\x00",
        "0",
        "-0",
        "-0.0000004",
        "-0.0000005",
    ),
    *(
        "0.0000005",
        "2.9999999",
        "-0.5",
        "-5",
        "-12.345",
        "1.005",
        "0.004999",
        ".5",
        "5.",
        "+1.5E+2",
    ),
    *(
        "\t3\u2003",
        "2147483647.9",
        "2147483648",
        "-2147483649",
        "99999999.999999",
        "100000000",
    ),
    *(
        "9999999999999999.994",
        "9999999999999999.995",
        "999999999999999999.9999994",
        "1e18",
        "0e400",
    ),
    *(
        "999999999999999999.9999995",
        "1e-400",
        "0" * 60 + "4",
        "0." + "0" * 50 + "3e51",
        "9" * 80,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "not set",
        "now",
        "epoch",
        "2024",
        "2024-03",
        "20240313",
        "2024.03.13",
        "24-03-13",
    ),
    *(
        "2024-03/13",
        "2025-99-99",
        "2023-02-29",
        "2024-02-29",
        "13/13/2024",
        "00/05/2024",
        "0000-01-01",
    ),
    *(
        "05.03.2024",
        "13.03.2024",
        "3-13-2024",
        "2024/3/5 1:2:3",
        "2024-03-13 24:00",
        "2024-03-13 09",
    ),
    *(
        "2024-03-13 09:05:60",
        "2024-03-13  09:05",
        "2024-03-13t09:05",
        "2024-03-13Z",
        "2024-03-13 9:5Z",
    ),
    *(
        "2024-03-13T23:59:59.999999-11:00",
        "2024-03-13 09:05:00.1234567",
        "2024-03-13 09:05:00.",
    ),
    *(
        "\u20032024-03-10 02:30:00\n",
        "1900-01-01",
        "1900-01-01 00:00:00.000001",
        "1899-12-31 23:59",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "2011-12-30 12:00:00",
        "2024-12-31 23:59:59",
        "2024-12-31 23:59:59",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\u00a0",
        "N/A",
        " N/A",
        "NULL",
        "None",
        "nan",
        "True",
        "False",
        "123",
        "007",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "a,b",
        "a^b",
        "back\\slash\\",
        '\\"',
        "#hash",
        "it's",
        "%s",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "\nlead",
        "trail\r",
        "<event>&amp;</event>",
        "]]>",
    ),
    *(
        "nul\x00nul",
        "\x1fbell\x07",
        "\ufeffmark",
        "\uffff",
        "_x000D_",
        '{"a": -1}',
        "\u2028",
        "\x85x",
    ),
    *(
        "e\u0301",
        "é",
        "\U0001f600" * 11,
        "｡",
        "long " * 60,
        "Аннa",
        "AННA",
        "анна",
        "Anna",
    ),
]
TYPICAL_TEXTS = {
    "full_name": ["Анна", "Ивaн", "иван", *(f"Person {n}" for n in range(60))],
    "email": [
        "nobody",
        "@",
        " Shared@Example.test",
        *(f"p{n}@example.test" for n in range(400)),
    ],
    "phone": [
        "555-01",
        "+0 (555) 010",
        "0555010",
        *(f"+0 555 01{n:03}" for n in range(400)),
    ],
    "city": ["Alpha", "alpha", "Beta "],
    "product_name": ["Lamp", "Lamp ", "lamp", "Kettle", "Rug"],
    "category": ["Home", "home", "Garden"],
    "currency": ["usd", " EUR", "RUB"],
    "is_active": ["TRUE", "t", "1", "1.0", " true", "yes", "0", "True", "False"],
    "status": ["placed", " Shipped", "DELIVERED", "cancelled", "returned", "lost"],
    "payment_method": ["card", " Cash "],
    "event_type": ["view", " View", "VIEW", "cart"],
}
EXPORT_COLUMNS = {
    "raw_customers": "customer_id full_name email phone city created_at",
    "raw_products": "product_id product_name category price currency is_active",
    "raw_orders": "order_id customer_id product_id quantity unit_price currency order_timestamp status",
    "raw_payments": "payment_id order_id payment_method amount currency payment_timestamp",
    "raw_events": "event_id customer_id event_type event_timestamp product_id",
}
EDGE_CASE_KEYS = [None, 0, -1, -(2**63), 2**63 - 1]


def write_edge_case_tables(folder: Path, seed: int = 1, num_rows: int = 700) -> None:
    for name, table in _generate_tables(random.Random(seed), num_rows).items():
        pq.write_table(table, folder / f"{name}.parquet")


def write_empty_tables(folder: Path) -> None:
    for name, table in _generate_tables(random.Random(0), 10).items():
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")


def _generate_tables(rng: random.Random, num_rows: int) -> dict[str, pa.Table]:
    def generate_keys(count: int, max_key: int) -> pa.Array:
        keys = (
            (
                rng.choice(EDGE_CASE_KEYS)
                if rng.random() < 0.08
                else rng.randint(1, max_key)
            )
            for _ in range(count)
        )
        return pa.array(keys, pa.int64())

    def generate_texts(count: int, typical_values: list[str]) -> pa.Array:
        return pa.array(
            [
                rng.choice(rng.choice([typical_values, EDGE_CASE_TEXTS]))
                for _ in range(count)
            ],
            pa.string(),
        )

    def generate_unique_keys(count: int) -> pa.Array:
        return pa.array([*EDGE_CASE_KEYS[1:], *range(1, count - 3)], pa.int64())

    genres = ["Rock", "Rock", "rock", "Rock ", "", "Jazz", 'a,"b"\n', None]
    timestamps = [None, *(_random_timestamp(rng) for _ in range(30))]
    return {
        **{
            name: _generate_export(rng, columns.split(), num_rows)
            for name, columns in EXPORT_COLUMNS.items()
        },
        "listening_logs": pa.table(
            {
                "user_id": generate_keys(3 * num_rows, 300),
                "song_id": generate_keys(3 * num_rows, 130),
                "listen_time": pa.array(
                    rng.choices(timestamps, k=3 * num_rows), pa.timestamp("us")
                ),
                "region": rng.choices(
                    ["North", "NORTH", " North", "", "a\r\nb", None], k=3 * num_rows
                ),
            }
        ),
        "songs": pa.table(
            {
                "song_id": generate_unique_keys(120),
                "album_id": generate_keys(120, 30),
                "genres": [
                    rng.choices(genres, k=n % 5) if n % 11 else None for n in range(120)
                ],
            }
        ),
        "albums": pa.table(
            {
                "album_id": generate_unique_keys(30),
                "title": generate_texts(30, ["Hits"]),
                "artist_id": generate_keys(30, 14),
            }
        ),
        "artists": pa.table(
            {
                "artist_id": generate_unique_keys(16),
                "name": generate_texts(16, ["Duo", "duo", None]),
            }
        ),
        "song_artists": pa.table(
            {"song_id": generate_keys(300, 130), "artist_id": generate_keys(300, 14)}
        ),
        "id_links": pa.table(
            {
                "id1": generate_keys(250, 400),
                "id2": generate_keys(250, 400),
                "origin": rng.choices(["users", "users", "links", "Users", ""], k=250),
            }
        ),
        "monthly_series": _generate_series(rng),
    }


def _generate_export(rng: random.Random, columns: list[str], num_rows: int) -> pa.Table:
    def generate_value(column: str) -> str | None:
        is_edge_case = rng.random() < 0.25
        if column.endswith("_id"):
            max_key = num_rows if column == columns[0] or column == "order_id" else 25
            return (
                rng.choice(EDGE_CASE_IDS)
                if is_edge_case
                else str(rng.randint(1, max_key))
            )
        if column in ("price", "unit_price", "amount", "quantity"):
            return rng.choice(
                EDGE_CASE_NUMBERS if is_edge_case else ["1", "2", "3", "1.50", "4.505"]
            )
        if column == "created_at" or column.endswith("_timestamp"):
            return (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if is_edge_case
                else str(_random_timestamp(rng))
            )
        return rng.choice(EDGE_CASE_TEXTS if is_edge_case else TYPICAL_TEXTS[column])

    column_values = {
        column: [generate_value(column) for _ in range(num_rows)] for column in columns
    }
    is_recent = [
        any(str(text).startswith("2025") for text in row)
        for row in zip(*column_values.values())
    ]
    export_dates = [
        date(2025 if recent or rng.random() < 0.2 else 2024, rng.randint(1, 12), 1)
        for recent in is_recent
    ]
    return pa.table(
        {
            "src_order": pa.array(
                rng.sample(range(-(10**12), 10**12), num_rows), pa.int64()
            ),
            "export_date": export_dates,
            **{
                column: pa.array(values, pa.string())
                for column, values in column_values.items()
            },
        }
    )


def _generate_series(rng: random.Random) -> pa.Table:
    def to_monthly_rows(
        series_id: int, values: list[float | None], start_year: int = 2015
    ) -> list[tuple]:
        return [
            (series_id, start_year + n // 12, n % 12 + 1, value)
            for n, value in enumerate(values)
        ]

    def simulate_values(count: int) -> list[float]:
        return [
            200 + 2 * n + 30 * math.sin(n * math.pi / 6) + rng.gauss(0, 9)
            for n in range(count)
        ]

    rows = [
        row
        for count in (1, 23, 24, 25, 30, 36, 47, 48, 49, 130)
        for row in to_monthly_rows(count, simulate_values(count))
    ]
    rows += (
        to_monthly_rows(-1, [0.0] * 50)
        + to_monthly_rows(-2, [-5.0] * 60, 1900)
        + to_monthly_rows(-3, simulate_values(60), 2098)
    )
    rows += to_monthly_rows(
        -4, [1e12 * value for value in simulate_values(70)]
    ) + to_monthly_rows(-5, [*simulate_values(40), 9e3, *simulate_values(20)])
    rows += (
        2 * to_monthly_rows(-6, simulate_values(50))
        + to_monthly_rows(-7, simulate_values(50))
        + to_monthly_rows(-7, simulate_values(2))
    )
    rows += to_monthly_rows(-8, simulate_values(55)) + to_monthly_rows(
        -8, [None, math.nan, math.inf, -math.inf]
    )
    rows += to_monthly_rows(-9, simulate_values(70))[::2] + to_monthly_rows(
        -10, [None, *simulate_values(50), math.nan]
    )
    rows += [
        (-11, None, 1, 1.0),
        (-11, 2020, 13, 1.0),
        (-11, 2020, None, 1.0),
        (48, 2**31 - 1, 0, 1.0),
    ]
    rows += [
        (-12, 1899, 12, 1.0),
        (-12, 1900, 1, 0.0),
        (-12, 1900, 1, -0.0),
        (-12, 2100, 12, 2.0),
    ]
    rng.shuffle(rows)
    column_types = {
        "series_id": pa.int64(),
        "year": pa.int32(),
        "month": pa.int32(),
        "target": pa.float64(),
    }
    table = pa.table(dict(zip(column_types, zip(*rows))), pa.schema(column_types))
    covariates = {
        "c1": pa.nulls(len(rows), pa.float64()),
        "cat1": rng.choices(EDGE_CASE_TEXTS, k=len(rows)),
    }
    return pa.table({**{name: table[name] for name in column_types}, **covariates})


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 6, 1) + timedelta(seconds=rng.randrange(3 * 365 * 86_400))
