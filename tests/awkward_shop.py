"""Generate a small random shop dataset dense in edge cases. All data is synthetic, and the defects are intentional.

Values are drawn from small pools to produce key collisions, reverted updates and late-arriving parent rows.
Orphaned foreign keys are just above the existing ids, where naively generated surrogate keys would collide with them.
Feeds have different load timestamps: one has microseconds, and two are exactly 35 days apart across a DST transition.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import shops

DELIVERIES = [
    datetime(2025, 10, 20, 2),
    datetime(2025, 11, 24, 2),
    datetime(2025, 12, 29, 2, 0, 0, 100),
]

EMAILS = [f"u{n}@shop.example" for n in range(14)] + [
    "U1@shop.example",
    " u2@shop.example",
    "",
    "ü@x",
    "😀@x",
    "～@x",
]
SKUS = [f"S{n}" for n in range(12)] + ["s1", "S2 "]
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 7),
    DELIVERIES[1],
    datetime(2026, 2, 1),
]
TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "😀" * 50,
    "#tag",
    "\\N",
    None,
]
CATEGORIES = [f"C{n}" for n in range(18)]

CSV_VALUE_POOLS = {
    "payment_methods": [
        ["Card", "Coin", "coin", '"Gift, card"', '""', "x" * 51, "😀" * 50]
    ],
    "order_statuses": [["New", "Lost", " Lost", "null"]],
    "availability_statuses": [["In Stock", "Soon", "Gone"]],
    "categories": [CATEGORIES, CATEGORIES + ["", "", '""']],
    "brands": [
        ["B0", "B1", "B7", '"B8"', ""],
        ["", '""', "plain", '"a ""b"", c"', "\\", "tail\r"],
    ],
    "promotions": [
        ["P0", "P1", "P7", "P8", "p8"],
        [
            "5",
            "12.345",
            "0007.5",
            "33.33",
            "100.004",
            "100.005",
            "-0.004",
            "1e1",
            "0." + "9" * 50,
        ],
        [
            "1/2/2025",
            "01/02/2025 7:05",
            "12/31/0001 23:59:59",
            "3/9/2025 2:30",
            "2/29/2025",
        ],
        ["3/4/2025", "2/29/2024", "1/1/2020", "5/6/2026 0:00", "1/1/2025 24:00"],
        ["1", "T", "false", "FALSE", "0", "", "yes"],
    ],
    "product_properties": [
        SKUS,
        ["Volume", "Finish", "finish", "Ünit", "😀", "～", ""],
        ["007", '""', "a b", "9", ""],
    ],
    "order_details_archive": [
        ["u1@shop.example", "", "y" * 200],
        [
            "3/12/2023 2:30",
            "3/4/2023",
            "",
            '""',
            "13/1/2023",
            "1/1/2023 1:60",
            "1/1/2023 1:00:60",
            "1/1/0000",
            "1/1/23",
        ],
        ["S1", ""],
        ["1", "-0", "007", "", "-2147483648", "2147483648", "+1", " 1", "1.5", "١"],
    ],
    "wishes": [["pony", 'po"ny']],
}
MALFORMED_LINES = ["", "\r", '"open', 'a"b', '"a"b', '"a" ,b', ",,,,,,,", '"""']


def write_edge_case_shop(folder, seed):
    rng = random.Random(seed)
    tables = _random_snapshot(rng)
    tables |= _feeds(rng, tables)
    for name, rows in tables.items():
        if name.startswith("feed_"):
            for row, row_id in zip(rows, rng.sample(range(-50, 2**40), len(rows))):
                row["row_id"] = row_id
        rng.shuffle(rows)
    return shops.write_shop(folder, **tables)


def _random_person(rng):
    return {
        "first_name": rng.choice(["Ada", "Ada", "Ada Lee"]),
        "last_name": rng.choice(["Vale", "Vale", "Lee Vale"]),
        "phone_number": rng.choice([None, None, "", "1", f"2{rng.randrange(9)}"]),
        "address_line": rng.choice(
            ["1 Mill Row"] * 4 + [f"{rng.randrange(30)} Quay"] * 2
        ),
        "state": rng.choice([None, None, None, "", "North"]),
    }


def _random_snapshot(rng):
    choice = rng.choice
    parent_ids = [None, 31, 32, 33, 34, 37, 36, 37, 41, 39]
    lookups = [
        *(
            shops.lookup(3 - n, "payment_method", name)
            for n, name in enumerate(["Card", "Cash", "Wire"])
        ),
        *(
            shops.lookup(11 + n, "order_status", name)
            for n, name in enumerate(["New", "Card"])
        ),
        *(
            shops.lookup(21 + n, "availability_status", name)
            for n, name in enumerate(["In Stock", "Sold Out"])
        ),
        *(
            shops.lookup(31 + n, "category", f"C{n}", parent_id)
            for n, parent_id in enumerate(parent_ids)
        ),
        *(
            shops.lookup(2**33 + n, "brand", f"B{n}", description=choice(TEXTS))
            for n in range(3)
        ),
    ]
    promotions = [
        shops.promotion(
            2 + n,
            f"P{n}",
            percent,
            start_date=date(2024, 11, 1) + timedelta(40 * n),
            end_date=date(2025, 8, 1) - timedelta(35 * n),
            is_active=choice([True, False, None]),
        )
        for n, percent in enumerate(["33.33", "0", "100", "12.5", "0.01"])
    ]
    users = [
        shops.user(1 + n, email, **_random_person(rng))
        for n, email in enumerate(EMAILS[:9] + EMAILS[14:16])
    ]
    users[3] |= {
        "first_name": "longer than a feed allows " * 5,
        "address_line": "far " * 70,
    }
    products = [
        shops.product(
            1 + n,
            sku,
            choice(["0.01", "5", "9.99", "99999999.99"]),
            category_id=choice([*range(31, 43), 1]),
            brand_id=2**33 + rng.randrange(4),
            availability_status_id=choice([21, 21, 22, 23]),
            description=choice([None, ""]),
        )
        for n, sku in enumerate(SKUS[:8] + ["unsold", "unsold too"])
    ]
    orders = [
        shops.order(
            1 + n,
            choice([1, 1, 1, 1, *range(1, 14)]),
            choice(
                [
                    None,
                    *[
                        datetime(2023, 12, 25)
                        + timedelta(days=rng.randrange(640), microseconds=n)
                    ]
                    * 12,
                ]
            ),
            choice(["0", "0.05", "10.02", "-3.5", "77.77", "99999999.99"]),
            payment_method_id=choice([1, 1, 2, 2, 3, 3, 4, 11]),
            order_status_id=choice([11, 11, 11, 12, 12, 12, 13]),
            promotion_id=choice([None, None, *range(2, 8)]),
        )
        for n in range(70)
    ]
    details = [
        (choice(range(4, 73)), choice([*range(1, 9), 11]), choice([1, 2, 3, 2**31 - 1]))
        for _ in range(520)
    ]
    return {
        "oltp_lookups": lookups,
        "oltp_promotions": promotions,
        "oltp_users": users,
        "oltp_products": products,
        "oltp_orders": orders,
        "oltp_order_details": shops.lines(*details),
    }


def _feeds(rng, snapshot):
    choice = rng.choice

    def make_feed_rows(count, make_row, load_timestamps=DELIVERIES):
        """Generate `count` rows, inject null, oversized and out-of-range values, and add a blank row and duplicates."""
        rows = [make_row(choice(load_timestamps)) for _ in range(count)]
        for row in rng.sample(rows, count // 6):
            column = choice([name for name in row if name != "load_ts"])
            invalid_value = {str: "é" * 256, int: 0, Decimal: Decimal(0)}.get(
                type(row[column])
            )
            row[column] = choice([None, invalid_value])
        return [
            *rows,
            {"load_ts": load_timestamps[0]},
            *map(dict, rng.sample(rows, count // 8)),
        ]

    def make_product(load_ts):
        return shops.feed_product(
            load_ts,
            choice(SKUS + ["unsold", "passing", "fleeting"]),
            choice(["5", "5", "9.99", "0.01"]),
            category_name=choice(["C1", "C1", "C1", "C12", "C17", "from the catalog"]),
            brand_name=choice(["B0", "B0", "B0", "B7", "b0"]),
            availability_status_name=choice(
                ["In Stock", "In Stock", "Sold Out", "in stock", "Soon"]
            ),
            description=choice([None, "", "new"]),
        )

    def make_order(load_ts):
        return shops.feed_order(
            load_ts,
            *choice(order_keys),
            payment_method_name=choice(
                ["Card", "Cash", "Coin", "Gift, card", "", None]
            ),
            order_status_name=choice(["New", "Card", "Lost", "Cash", None]),
            promotion_code=choice([None, "P0", "P1", "P3", "P7", "P8", "nope"]),
        )

    def make_csv_line(pools):
        line = (
            choice(MALFORMED_LINES)
            if rng.random() < 0.1
            else ",".join(map(choice, pools))
        )
        return line + choice(["", "\r"])

    email_by_user_id = {row["user_id"]: row["email"] for row in snapshot["oltp_users"]}
    existing_keys = [
        (email_by_user_id.get(row["user_id"], EMAILS[9]), row["created_at"])
        for row in snapshot["oltp_orders"][:10]
    ]
    order_keys = existing_keys + [
        (choice(EMAILS), choice(TIMES) + timedelta(rng.randrange(3) * 3))
        for _ in range(40)
    ]
    batch_sizes = {
        "categories": 12,
        "promotions": 14,
        "product_properties": 30,
        "order_details_archive": 40,
    }
    return {
        "feed_users": make_feed_rows(
            50,
            lambda load_ts: shops.feed_user(
                load_ts, choice(EMAILS), **_random_person(rng)
            ),
        ),
        "feed_products": make_feed_rows(54, make_product),
        "feed_orders": make_feed_rows(110, make_order),
        "feed_order_details": make_feed_rows(
            330,
            lambda load_ts: shops.feed_order_line(
                load_ts, *choice(order_keys), choice(SKUS), choice([1, 2, 9])
            ),
        ),
        "feed_reviews": make_feed_rows(
            160,
            lambda load_ts: shops.feed_review(
                load_ts,
                choice(EMAILS[7:11]),
                choice(SKUS[6:10]),
                choice([1, 5, 5, 6]),
                choice(TEXTS),
            ),
            DELIVERIES[:2],
        ),
        "feed_csv": [
            line
            for feed, pools in CSV_VALUE_POOLS.items()
            for load_ts in (
                DELIVERIES if feed in batch_sizes else rng.sample(DELIVERIES, 2)
            )
            for line in shops.raw_csv_rows(
                load_ts,
                feed,
                *(make_csv_line(pools) for _ in range(batch_sizes.get(feed, 5))),
            )
        ],
    }
