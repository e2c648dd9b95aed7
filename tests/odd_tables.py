"""Small synthetic source and warehouse tables in which nearly every row is an edge case."""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starkeep.functions.dates import END_OF_TIME
from starkeep.schema.star import SWEDISH

NAMES = ["Ada Lind", "Ada Lind ", "ada lind", " Ada", "Solo", "", " "]
NAMES += ["a|1:b", "Tab\tName", "No Break", "O'Neil\n"]
NAMES += ["Andr\u00e9", "Andre\u0301", "\U0001f600" * 25]
UNSTORABLE_NAMES = [None, "\U0001f600" * 25 + "x", "y" * 101, "z" * 256]
IDS = [-70, -1, 0, 1, 2, 3, 5, 8, 63, 64, 123, 2**40]
CATEGORIES = [None, "", "Kiosk", "Kiosk", "Depot"]
LARGEST_PRICE = Decimal("9999999999999999.99")
PRICES = [
    Decimal("0.00"),
    Decimal("0.50"),
    Decimal("19.99"),
    Decimal("19.99"),
    Decimal("1234567890123456.78"),
]

# The third timestamp falls in the DST gap, so it does not exist in Swedish local time.
SNAPSHOTS = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 1, 0, 0, 0, 500),
    datetime(2024, 3, 31, 2, 30),
]
TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2022, 3, 1, 0, 0, 0, 1),
    datetime(2022, 3, 27, 2, 30),
    datetime(2022, 10, 30, 2, 30, 0, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 2),
]
DAYS = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 3, 1),
    date(2022, 3, 2),
    date(2022, 5, 30),
    date(2022, 12, 31),
]
DAYS += [date(2023, 1, 1), date(2023, 3, 1), date(2023, 3, 2)]


def fingerprint(business_id: int, *values: str | None) -> bytes:
    parts = [
        (
            ":"
            if value is None
            else f"{len(value.rstrip(' ').encode('utf-16-le')) // 2}:{value}"
        )
        for value in values
    ]
    return hashlib.sha256(
        "|".join([str(business_id), *parts]).encode("utf-16-le")
    ).digest()


def calendar_row(day: date) -> tuple:
    year_start = day.replace(month=1, day=1)
    mondays = sum(
        (year_start + timedelta(offset)).weekday() == 0
        for offset in range(1, (day - year_start).days + 1)
    )
    quarter = (day.month + 2) // 3
    month = (day.month, SWEDISH.months[day.month - 1])
    weekday = (day.isoweekday(), SWEDISH.weekdays[day.weekday()])
    return (
        int(f"{day:%Y%m%d}"),
        day,
        day.year,
        *month,
        *weekday,
        1 + mondays,
        day.day,
        quarter,
        f"Q{quarter}",
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    source = _generate_source_tables(rng)
    return (
        source | _generate_warehouse_tables(rng, source) | _generate_supply_tables(rng)
    )


def _generate_source_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_value(common: list, rare: list):
        return rng.choice(rare if rng.random() < 0.1 else common)

    def generate_snapshots(*attribute_choices: tuple[list, list]) -> list[tuple]:
        rows = []
        for business_id in IDS:
            attributes = None
            for snapshot_ts in SNAPSHOTS:
                if attributes is None or rng.random() < 0.4:
                    attributes = (
                        sample_value(NAMES, UNSTORABLE_NAMES),
                        *(sample_value(*values) for values in attribute_choices),
                    )
                if rng.random() < 0.87:
                    rows.append((business_id, *attributes, snapshot_ts))
        return rows

    entry_timestamps = [
        *TIMESTAMPS,
        *SNAPSHOTS,
        datetime(2024, 1, 15),
        datetime(2025, 1, 1),
    ]
    unknown_ids = [None, 99]

    def generate_order(order_id: int) -> tuple:
        entered_at = rng.choice(entry_timestamps)
        foreign_keys = (sample_value(IDS, unknown_ids), sample_value(IDS, unknown_ids))
        return (
            order_id,
            *foreign_keys,
            sample_value(DAYS, [None, date(2024, 2, 29)]),
            entered_at,
        )

    def generate_order_line(line_id: int) -> tuple:
        order_id = sample_value([7] * 20 + [*range(-2, 50)], unknown_ids)
        price = sample_value(PRICES, [None, LARGEST_PRICE])
        item_id = sample_value(IDS, unknown_ids)
        quantity = sample_value([-1, 0, 1, 3], [None, 2**31 - 1])
        return line_id, order_id, item_id, quantity, price, rng.choice(entry_timestamps)

    tables = {
        "customers": generate_snapshots(([1, 2, 3], [None, 9])),
        "customer_categories": [
            (category_id, sample_value(CATEGORIES, ["c" * 51]), ts)
            for category_id in (1, 2, 3)
            for ts in SNAPSHOTS
        ],
        "people": generate_snapshots(([True], [False, None])),
        # One table has no rows in the middle snapshot.
        "stock_items": [row for row in generate_snapshots() if row[-1] != SNAPSHOTS[1]],
        "sales_orders": [generate_order(order_id) for order_id in range(-2, 50)],
        "order_lines": [
            generate_order_line(line_id) for line_id in [*range(-70, 200), 2**62]
        ],
    }
    return {
        name: rows + rng.choices(rows, k=len(rows) // 3)
        for name, rows in tables.items()
    }


def _generate_warehouse_tables(
    rng: random.Random, source: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    def generate_scd2_rows(make_attributes) -> list[tuple]:
        business_ids = [123] * 9 + [77, 77] + rng.choices(IDS[2:], k=20)
        surrogate_keys = rng.sample(range(-3, 200), len(business_ids))
        end_timestamps = [*TIMESTAMPS, *[END_OF_TIME] * 4]
        return [
            (
                key,
                business_id,
                *make_attributes(),
                rng.choice(TIMESTAMPS),
                rng.choice(end_timestamps),
                rng.random() < 0.6,
            )
            for key, business_id in zip(surrogate_keys, business_ids, strict=True)
        ]

    def sample_name() -> str:
        return rng.choice(NAMES + UNSTORABLE_NAMES[1:])

    dimensions = {
        "dim_customer": generate_scd2_rows(
            lambda: (sample_name(), rng.choice(CATEGORIES))
        ),
        "dim_salesperson": generate_scd2_rows(
            lambda: (rng.choice([None, "Lind", "w" * 51]), sample_name())
        ),
        "dim_product": generate_scd2_rows(lambda: (sample_name(),)),
    }
    category_by_id = {
        row[0]: row[1]
        for row in source["customer_categories"]
        if row[-1] == SNAPSHOTS[-1]
    }
    latest = {
        table: [row for row in rows if row[-1] == SNAPSHOTS[-1]]
        for table, rows in source.items()
    }
    hashes = [
        *(
            (1, row[0], fingerprint(row[0], row[1], category_by_id.get(row[2])))
            for row in latest["customers"]
        ),
        *((2, row[0], fingerprint(*row[:2])) for row in latest["people"]),
        *((3, row[0], fingerprint(*row[:2])) for row in latest["stock_items"]),
        *(
            (3, row[1], fingerprint(*row[1:3]))
            for row in dimensions["dim_product"][-5:]
        ),
        *(
            (
                rng.randrange(5),
                rng.choice([*IDS, 55]),
                rng.randbytes(rng.choice([0, 32, 33])),
            )
            for _ in range(25)
        ),
    ]
    ledger = [
        (3 * key, *row, TIMESTAMPS[0])
        for key, row in enumerate(hashes)
        if rng.random() < 0.7
    ]

    days = [DAYS[0] + timedelta(offset) for offset in range(500)]
    calendar = [
        calendar_row(day) for day in days if day not in (DAYS[3], date(2022, 6, 1))
    ]
    calendar[40] = (*calendar[40][:4], "februari!!!", *calendar[40][5:])
    facts = []
    for key in range(5, 300, 2):
        dimension_keys = [
            rng.choice([*(row[0] for row in rows), 999]) for rows in dimensions.values()
        ]
        quantity = rng.choice([-1, 0, 1, 3])
        price = rng.choice(PRICES)
        amount = quantity * price if rng.random() < 0.9 else LARGEST_PRICE
        date_key = calendar_row(rng.choice(DAYS))[0]
        line_id = rng.randrange(-90, 100)
        facts.append((key, *dimension_keys, date_key, line_id, quantity, price, amount))
    return dimensions | {
        "hash_ledger": ledger,
        "dim_date": calendar,
        "fact_sales": facts,
    }


def _generate_supply_tables(rng: random.Random) -> dict[str, list[tuple]]:
    names = NAMES + UNSTORABLE_NAMES
    keys = [*range(4), *range(4), None, 9]
    return {
        "nation": [(0, "NORTH"), (1, None)],
        "customer": [
            (key, rng.choice(names), nation_key)
            for key, nation_key in enumerate([0, 1, 1, None, 7])
        ],
        "supplier": [(key, rng.choice(names)) for key in range(4)],
        "part": [(key, rng.choice(names)) for key in range(4)],
        "orders": [
            (0, 0, TIMESTAMPS[2]),
            (1, 1, datetime(2022, 1, 1, 23, 59)),
            (2, 2, None),
            (3, 3, TIMESTAMPS[0]),
        ],
        "lineitem": [
            (
                rng.randrange(5),
                rng.choice(keys),
                rng.choice(keys),
                rng.choice([None, 1.0, 2.5]),
            )
            for _ in range(200)
        ],
    }
