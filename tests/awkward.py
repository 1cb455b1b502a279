"""Source rows that are made up for the tests, and deliberately corrupted.

Values are drawn from short lists, so that keys repeat, ties are common and every boundary is met.
"""

import random
from datetime import date, datetime

from tallyhouse.sources.schemas import TEXT_COLUMNS

_MISSING_VALUES = [None, "", "NA", "null"]
_LANDING_TIMES = [
    datetime(2018, 3, 1),
    datetime(2018, 3, 8),
    datetime(2018, 3, 8, 0, 0, 1),
    datetime(2019, 1, 1),
    datetime(2019, 9, 30, 23, 59, 59),
    datetime(2019, 10, 1),
    datetime(2019, 12, 28),
]
_TIMES = 3 * [
    "2018-03-11 00:30:00",
    "2018-07-01",
    " 2018-12-31 23:59:59\t",
    "2019-02-03 10:00:00",
    "2019-02-03 23:00:00",
    "2019-06-30 23:59:59",
    "2019-07-01",
    "2019-12-31 12:00:00",
] + [
    "1678-01-01",
    "1969-12-31 23:59:59",
    "1970-01-01",
    "2015-12-31 23:59:59",
    "2020-02-29",
    "2021-01-01",
    "2261-12-31 23:59:59",
    "2262-01-01",
    "2019-02-30",
    "2019-1-5",
    "soon",
    None,
    "NaN",
]
_NUMBERS = 2 * ["10", "19.90", "250.5", "0"] + [
    "-3.005",
    "0.005",
    "+.5",
    "1e2",
    "\xa07.25 ",
    "12,50",
    "inf",
    "1e9",
    "999999999.99",
    None,
    "N/A",
]
_STATUSES = 4 * ["delivered"] + [
    " Shipped",
    "CANCELED\n",
    "unavailable",
    " ",
    None,
    "None",
]
_CITIES = [
    "avon",
    " Avon",
    "AVÓN",
    "avonn",
    "brook end",
    "\u2003",
    "unknown",
    *_MISSING_VALUES,
]
_STATES = ["AV", " av", "BQ", "CX", "zz", " ", None, "NA"]
_ZIPS = ["01000", "1000", " 01000", "02000", "03000", None]
_CATEGORIES = [
    "tents",
    "tents",
    "Tents",
    "dice",
    "blades",
    "same",
    "unknown",
    "new",
    None,
    "n/a",
]
_DEGREES = ["0", "-23.5", "23.5", "90", "-180", "180", "133.5", "x", None]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate up to a few hundred edge-case rows for each source table."""
    rng = random.Random(seed)
    orders = _make_ids("o", 90)
    customers = _make_ids("c", 12)
    products = _make_ids("p", 8)
    sellers = _make_ids("s", 5)
    customer_choices = [
        customers[2:],
        _make_ids("u", 60) + 20 * [None] + ["c3"],
        _ZIPS,
        _CITIES,
        _STATES,
    ]
    product_choices = [products[1:], _CATEGORIES, *7 * [_NUMBERS]]
    comments = [None, None, 'said "no",\r\nthen left', "back\\slash\\", " 🙂 ", "#N/A"]
    scores = ["1", "2", "4.5", "5.0", "10", "-1", "tbd", None]
    table_specs = {
        "raw_orders": (200, [orders[5:], customers, _STATUSES, *5 * [_TIMES]]),
        "raw_order_items": (
            500,
            [
                orders,
                ["1", "01", "2", "3", "4", None],
                products,
                sellers,
                _TIMES,
                *2 * [_NUMBERS],
            ],
        ),
        "raw_payments": (
            200,
            [
                orders,
                ["1", "01", "1.0", "2", None],
                ["Card ", "slip", " ", None],
                *2 * [_NUMBERS],
            ],
        ),
        "raw_reviews": (
            150,
            [_make_ids("r", 20), orders, scores, comments, comments, _TIMES, _TIMES],
        ),
        "raw_customers": (30, customer_choices),
        "past_customers": (60, [customers[1:], *customer_choices[1:]]),
        "raw_products": (25, product_choices),
        "past_products": (12, [products, *product_choices[1:]]),
        "raw_sellers": (20, [sellers[1:], _ZIPS, _CITIES, _STATES]),
        "raw_geolocation": (25, [_ZIPS, _DEGREES, _DEGREES, _CITIES, _STATES]),
        "raw_category_names": (
            12,
            [_CATEGORIES, ["camping_gear", "board_games", "same", None]],
        ),
    }
    tables = {
        table: [
            _random_row(rng, TEXT_COLUMNS[table], choices) for _ in range(row_count)
        ]
        for table, (row_count, choices) in table_specs.items()
    }
    return tables | {
        "load_log": [_random_log_record(rng, index) for index in range(12)]
    }


def _make_ids(prefix: str, count: int) -> list[str | None]:
    return [f"{prefix}{index}" for index in range(count)] + [
        f" {prefix}1",
        None,
        "NULL",
    ]


def _random_row(
    rng: random.Random, columns: tuple[str, ...], choices: list[list]
) -> dict:
    row = {
        name: rng.choice(options)
        for name, options in zip(columns, choices, strict=True)
    }
    event_time = (
        row.get("order_purchase_timestamp") or row.get("review_creation_date") or ""
    )
    # Future-dated rows land last; otherwise they would block every later extract.
    landed_at = (
        _LANDING_TIMES[-1] if event_time > "2019-10" else rng.choice(_LANDING_TIMES)
    )
    export_date = rng.choice([date(2018, 7, 1), date(2019, 2, 3), date(2020, 1, 1)])
    return row | {"landed_at": landed_at, "export_date": export_date}


def _random_log_record(rng: random.Random, index: int) -> dict:
    table, status = rng.choice(
        [
            ("RAW_ORDERS", "success"),
            ("raw_orders", "Success"),
            ("raw_returns", "failed"),
        ]
    )
    return {
        "log_id": 10**9 + index,
        "table_name": table,
        "last_loaded_at": rng.choice(_LANDING_TIMES),
        "rows_loaded": 2**31 - 1,
        "status": status,
        "run_started_at": _LANDING_TIMES[-1],
        "error_message": rng.choice([None, "disk\nfull"]),
    }
