"""Edge-case test tables for a small retail chain.

All data is synthetic, including the corrupted values and files.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache

from shelfcast.schemas import SALE_FIELDS
from tests.support import RECEIVED_AT, make_feed_record, make_sale, make_upload

# The last two labels of a list sort one way by code point and the other way by UTF-16 code unit.
BRANCHES = ["B1", "B2", "b1", "B1 ", "", "Ｂ", "\U0001d401"]
CITIES = [
    "Ashby",
    "ashby",
    " Ashby ",
    "All",
    "",
    'The "Old", Town',
    "Café",
    "Cafe\u0301",
]
CATEGORIES = [
    "Pantry",
    "PANTRY",
    "Tools, Paint",
    "city",
    "All",
    "",
    "a.b`c",
    "Ａ",
    "\U0001f34e",
]
PRODUCTS = ["P1", "P2", "P3", "p1", "", "X" * 2000]

BAD_NUMBERS = [
    None,
    "",
    "  ",
    "12.0",
    "+4",
    "1e2",
    "1,200",
    "１２",
    "\t7",
    "7\n",
    "1234567890",
    "-",
]
BAD_AMOUNTS = [None, "", "NaN", "7.125", ".5", "5.", "$4.20", "1234567890123"]
BAD_DATES = [
    None,
    " ",
    "2025-02-29",
    "2025-3-4",
    "0000-01-01",
    "today",
    "2025-03-04 10:15:00",
]

GOOD_LINE = "B1,Ashby,P1,Pantry,2,5.00,40,2025-03-01"

_FIRST_DAY = date(2023, 12, 20)
_DAYS = [*range(45), *range(68, 75), *range(150, 155), *range(355, 400)]
_STOCKS = [-3, 0, 0, 0, 1, 9, 10, 24, 25, 49, 50, 70, 400]


@cache
def tables():
    """Return the test rows, keyed by table name."""
    rng = random.Random(7)
    sales = _generate_sales(rng)
    return {
        "branch_sales": sales,
        "branch_feed": _generate_feed(rng, [row[0] for row in sales[:25]]),
        "branch_files": _generate_uploads(),
        "till_lines": _generate_till_lines(rng),
        "products": [
            ("P1", "Pantry", Decimal("2.50"), 8, 5, 60),
            ("P2", "Tools, Paint", Decimal("0.05"), None, None, 0),
            ("P3", "Pantry", None, 0, 1, 500),
            ("", "", Decimal("0.00"), 3, 1, None),
            ("never sold", "Toys", Decimal("9.99"), 1, 1, 2),
        ],
        "branches": [
            ("B1", "Ashby", "North", "Hills", Decimal("1.10")),
            ("B2", "Café", None, "Hills", None),
            ("b1", "ashby", "North", None, Decimal("0.00")),
            ("Ｂ", "All", "Unknown", "Hills", Decimal("0.95")),
            ("\U0001d401", "All", "North", "Hills", Decimal("1.00")),
            ("closed", "Ashby", "South", "Coast", Decimal("1.00")),
        ],
        "season_factors": [
            (1, Decimal("0.80")),
            (3, Decimal("0.85")),
            (12, Decimal("1.35")),
        ],
        "scenarios": _generate_scenarios(),
        "dashboard_filters": [
            (1, date(1, 1, 1), date(9999, 12, 31), "All", "All"),
            (2, date(2024, 1, 1), date(2024, 1, 1), "Ashby", "All"),
            (3, date(2024, 12, 25), date(2025, 1, 5), "All", "Pantry"),
            (4, date(2025, 1, 5), date(2024, 12, 25), "All", "All"),
            (5, date(2023, 1, 1), date(2026, 1, 1), "all", "All"),
            (6, date(2023, 1, 1), date(2026, 1, 1), "", ""),
            (7, date(2024, 12, 25), date(2025, 1, 5), "All", "Pantry"),
        ],
    }


def _generate_sales(rng):
    """Generate skewed sales: one series has over a third of the rows, many on a single day."""
    ids = iter(rng.sample(range(-500, 5000), 1000) + [-(2**63), 2**62])
    rows = []
    for row_index in range(950):
        offset = 10 if row_index < 120 else rng.choice(_DAYS)
        day = _FIRST_DAY + timedelta(offset)
        dimensions = {
            "branch": rng.choice(BRANCHES),
            "city": rng.choice(CITIES),
            "product": rng.choice(PRODUCTS),
            "category": rng.choice(CATEGORIES),
        }
        units = rng.choice([-2, 0, 1, 2, 4, 8, 8, 16, 30, 400])
        row = make_sale(
            next(ids),
            day,
            units=units,
            revenue=Decimal(units * rng.choice([237, 238, 250, 262, 263])) / 100,
            stock=rng.choice(_STOCKS),
            **({} if row_index < 380 else dimensions),
        )
        loaded_at = datetime.combine(day, time(23, 59)) + timedelta(
            rng.choice([-1, 0, 1, 2, 30])
        )
        rows.append((*row[:-1], rng.choice([None, loaded_at, loaded_at])))
    rows += [(next(ids), *row[1:]) for row in rng.choices(rows, k=30)]
    for offset in range(18):
        day = _FIRST_DAY + timedelta(3 * offset)
        rows.append(
            make_sale(next(ids), day, branch="flat", units=5, revenue="0.00", stock=0)
        )
    for day, revenue in (("2024-01-31", "-8.00"), ("2025-01-01", "0.01")):
        rows.append(
            make_sale(
                next(ids), day, branch="refunds", product="R", units=-1, revenue=revenue
            )
        )
    rows += [
        make_sale(sale_id, "2024-01-02", product="far ids", stock=sale_id % 97)
        for sale_id in ids
    ]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng, stored_ids):
    invalid_values = {name: [None, "", "   "] for name in SALE_FIELDS}
    invalid_values.update(
        units_sold=BAD_NUMBERS,
        stock_remaining=BAD_NUMBERS,
        revenue=BAD_AMOUNTS,
        sale_date=BAD_DATES,
    )
    overrides = [
        {name: value} for name, values in invalid_values.items() for value in values
    ]
    overrides += [{name: rng.choice(values) for name, values in invalid_values.items()}]
    for _ in range(150):
        valid_fields = {
            "branch_id": rng.choice(["B1", " B1 ", "B2", "new"]),
            "city": rng.choice(["Ashby", "\tAshby", "ASHBY  "]),
            "units_sold": rng.choice(["-0", " 007", "-999999999", "3"]),
            "revenue": rng.choice(["0", "-1.5", "999999999999.99 ", "12.34"]),
            "sale_date": rng.choice(["2024-02-29", " 2024-01-05", "2025-03-01"]),
        }
        overrides.append(valid_fields)
    rng.shuffle(overrides)
    sale_ids = [None, *stored_ids, *range(9000, 9030)]
    rows = [
        make_feed_record(n, rng.choice(sale_ids), **fields)
        for n, fields in enumerate(overrides)
    ]
    rows += [rows[0]] * 100 + rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_uploads():
    lines = [
        GOOD_LINE,
        GOOD_LINE,
        "",
        "   ",
        'B1,"Ashby,P1,Pantry,2,5.00,40,2025-03-01',
        ' B2 ,"The ""Old"", Town",P1, "Tools, Paint" ," -3 ",-7.5,0,2024-02-29',
        'B1,Ashby,5" nails,\\,1,1,1,2025-03-02',
        'B1,"Ashby"x,P1,Pantry,2,5.00,40,2025-03-01',
        'B1,"",P1,Pantry,2,5.00,40,2025-03-01',
        "B1,Ashby,P1,Pantry,2,5.00,40",
        f"{GOOD_LINE},",
        f"{GOOD_LINE},extra",
        "B1,Ashby,P1,Pantry,\t2,5.00,40,2025-03-01",
        "#1,Ash\u2028by,P1,Pan\rtry,2,5.00,40,2025-03-01",
        'B1,Ashby,P1,Pantry,2,5.00,40,"2025-03-01',
    ]
    return [
        make_upload(10**15, *lines),
        make_upload(3, *lines, "", end="\r\n"),
        make_upload(-2, GOOD_LINE),
        make_upload(4),
        make_upload(5, "B1,Ashby,P1,Pan"),
        (6, "B1/null.csv", RECEIVED_AT, None),
        (7, "B1/empty.csv", RECEIVED_AT, ""),
        (8, "B1/no header.csv", RECEIVED_AT, f"{GOOD_LINE}\n{GOOD_LINE}\n"),
        make_upload(9, *[GOOD_LINE] * 50),
    ]


def _generate_till_lines(rng):
    """Generate sales just before a DST transition, some of which arrive exactly a day later."""

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    rows = []
    for line_id in range(300):
        sold_at = datetime(2025, 3, 8, 12) + timedelta(minutes=30 * rng.randrange(60))
        delay = timedelta(
            hours=rng.choice([-3, 1, 24, 24, 90]), seconds=rng.choice([0, 1])
        )
        line = (
            rng.choice(["B1", "B1", "B2", "B1 ", "b1"]),
            rng.choice(["P1", "P1", "P2", "P2", "P3", "p1", ""]),
            rng.choice([-3, -1, 0, 1, 3, 5, 50]),
            Decimal(rng.choice(["1.000", "0.950", "0.500", "0.100", "1.002"])),
            rng.choice([-1, 0, 4, 100]),
            sold_at,
        )
        rows.append((line_id, *map(maybe_null, line), sold_at + delay))
    rows += [rows[1]] * 170 + rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_scenarios():
    defaults = ["B1", "Pantry", date(2025, 3, 1), 8, 9, 8.5, 8.0, 2.0]
    overrides = [
        (0, "B1"),
        (0, "B1"),
        (3, 0),
        (5, 500.0),
        (0, "nowhere"),
        (1, "pantry"),
    ]
    overrides += [(3, -1), (4, 501), (5, 500.01), (6, float("nan")), (7, float("inf"))]
    overrides += [(index, None) for index in range(len(defaults))]
    return [
        (scenario_id, *defaults[:index], value, *defaults[index + 1 :])
        for scenario_id, (index, value) in enumerate(overrides)
    ]
