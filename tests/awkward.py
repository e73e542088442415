"""Small edge-case input tables with many ties, boundary values, nulls, duplicates and skewed keys.

All names are synthetic, and the malformed CSV text is corrupted on purpose.
"""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from martwright.sources.feeds import ALL_FEEDS, Feed, FieldType

# Calendar, month and day boundaries, plus a daylight saving time transition.
BASE_TIMESTAMPS = [
    datetime(2020, 1, 1),
    datetime(2020, 2, 29, 23, 30),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2),
    datetime(2021, 12, 1),
    datetime(2022, 1, 1),
    datetime(2022, 2, 1),
]
OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 1, 15, 30, 60, 90, 24 * 60, 14 * 24 * 60)
]
ONE_MICROSECOND = timedelta(microseconds=1)
NAMES = [
    "Ada",
    "ada ",
    "ADA",
    "Юля",
    "O'Neil",
    'Tea, "green"',
    "a\\b",
    "NA",
    "",
    " ",
    "é",
    "é",
    "🍵" * 100,
    "￮",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "0.05",
        "1",
        "1",
        "9.99",
        "10",
        "10",
        "-0.05",
        "-10",
        "2500",
    )
]
REPORT_DATES = [
    date(2020, 1, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 2, 20),
]

VALID_TEXT = {
    FieldType.INTEGER: ["1", "2.0", " +3 ", "-0", "007.00", "2147483647", '"4"'],
    FieldType.MONEY: ["1", "0.005", "-0.005", " 12.344999 ", "99999999.994", '"7.5"'],
    FieldType.TIME: [
        "20220301",
        " 2021-03-14 02:30:00 ",
        "2022-03-01T23:59:59.999999",
        "2020-02-29",
        "0001-01-01",
    ],
    FieldType.UUID: [str(uuid.UUID(int=1)), f" {str(uuid.UUID(int=0xAB)).upper()} "],
    FieldType.TEXT: [
        "NA",
        "null",
        " x ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "a\\",
        "🍵" * 50,
        "a\x1fb",
        "#1",
        " ",
    ],
}
EDGE_CASE_TEXT = {
    FieldType.INTEGER: [
        "2.5",
        "2.",
        "1e3",
        "٣",
        " ",
        "2147483648",
        "9223372036854775808",
        "\t1",
    ],
    FieldType.MONEY: [
        ".5",
        "1e2",
        "NaN",
        '"1,5"',
        "99999999.995",
        "999999999999.995",
        " ",
    ],
    FieldType.TIME: [
        "2021-02-29",
        "20221301",
        "0000-01-01",
        "2022-03-01 24:00:00",
        "2022-03-01 10:00",
        "2022-3-1",
        " ",
    ],
    FieldType.UUID: ["x", uuid.UUID(int=1).hex, " "],
    FieldType.TEXT: ["я" * 51, "🍵" * 100, "z" * 101, '"' + '"",' * 5000 + '"'],
}


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return (
            choice(BASE_TIMESTAMPS)
            + choice((-1, 1)) * choice(OFFSETS)
            + choice((-1, 0, 0, 0, 1)) * ONE_MICROSECOND
        )

    def random_customer_id() -> int:
        return choice((1, 1, 2, rng.randrange(-3, 30), 2**40))

    def random_item_id() -> int:
        return choice((7, rng.randrange(4), rng.randrange(-2, 14)))

    def value_or_null(factory):
        return None if rng.random() < 0.06 else factory()

    def generate_rows(
        count: int, with_report_date: bool = True, **column_factories
    ) -> list[dict]:
        rows = [
            {name: value_or_null(factory) for name, factory in column_factories.items()}
            for _ in range(count)
        ]
        rows += [choice(rows) for _ in range(count // 10)] + [rows[0]] * (count // 10)
        rng.shuffle(rows)
        return (
            [row | {"report_date": choice(REPORT_DATES)} for row in rows]
            if with_report_date
            else rows
        )

    def random_source_id() -> str:
        return str(uuid.UUID(int=rng.randrange(1500)))

    return {
        "user_order_log": generate_rows(
            1200,
            uniq_id=random_source_id,
            date_time=random_timestamp,
            city_id=lambda: choice((1, rng.randrange(40))),
            city_name=lambda: choice(NAMES),
            customer_id=random_customer_id,
            first_name=lambda: choice(["Ada", choice(NAMES)]),
            last_name=lambda: choice(["", choice(NAMES)]),
            item_id=random_item_id,
            item_name=lambda: choice(NAMES),
            quantity=lambda: choice((-2, 0, 1, 1, 2, 3, 6, 2**33)),
            payment_amount=lambda: choice(AMOUNTS),
        ),
        "user_activity_log": generate_rows(
            1200,
            uniq_id=random_source_id,
            date_time=random_timestamp,
            action_id=lambda: rng.randrange(1, 6),
            customer_id=lambda: choice(
                (random_customer_id(), random_customer_id(), 99)
            ),
            quantity=lambda: choice((0, 1, 5, 2**32)),
        ),
        "customer_research": generate_rows(
            200,
            date_id=random_timestamp,
            category_id=lambda: rng.randrange(6),
            geo_id=lambda: choice((1, 2, 77)),
            sales_qty=lambda: choice((-1, 0, 5, 2**31 - 1)),
            sales_amt=lambda: choice(AMOUNTS),
        ),
        "price_log": generate_rows(
            200,
            with_report_date=False,
            datetime=random_timestamp,
            category_id=lambda: rng.randrange(4),
            category_name=lambda: choice(NAMES),
            item_id=lambda: random_item_id() + choice((0, 0, 3)),
            price=lambda: choice(AMOUNTS),
        ),
        **_generate_deliveries(rng),
    }


def _generate_deliveries(rng: random.Random) -> dict[str, list[dict]]:
    csv_files = [
        (feed.file_name, *_generate_csv_file(feed, rng))
        for _ in range(20)
        for feed in ALL_FEEDS
    ]
    csv_files += [
        (name, header, lines[::-1] + [" "]) for name, header, lines in csv_files[:12]
    ]
    csv_files += [
        (name, header, lines + lines[:1]) for name, header, lines in csv_files[:4]
    ]
    csv_files.append(("user_order_log.csv.tmp", "id", ["1"]))
    file_rows, line_rows = [], [{"file_id": -1, "line": "of no file"}]
    for file_id, (name, header, lines) in enumerate(csv_files):
        report_index = file_id // len(ALL_FEEDS)
        file_rows.append(
            {
                "file_id": file_id,
                "report_id": f"r{report_index % 20}" * bool(report_index)
                + ["", " a+b", "=%41/я", "[1]{*}"][report_index % 4],
                "report_date": date(2022, 3, 1) + timedelta(days=report_index * 7 % 27),
                "status": {5: "FAILED", 6: "success"}.get(report_index, "SUCCESS"),
                "file_name": name,
                "header": header,
            }
        )
        line_rows += [{"file_id": file_id, "line": line} for line in lines]
    return {
        "report_files": file_rows,
        "report_lines": [row | {"line_id": 3 * i} for i, row in enumerate(line_rows)],
    }


def _generate_csv_file(feed: Feed, rng: random.Random) -> tuple[str, list[str]]:
    choice = rng.choice
    field_types = {field.name: field.kind for field in feed.fields}
    columns = rng.sample(
        feed.column_names, len(feed.column_names) - choice((0, 0, 1, 2))
    )
    columns = choice(
        [columns] * 8
        + [
            ["", *columns],
            [*columns, columns[0]],
            [*columns, "promo"],
            [f" {columns[0]}", *columns[1:]],
        ]
    )
    edge_case_rate = choice((0, 0, 0.1))
    corruption_rate = choice((0, 0, 0.2))

    def generate_line() -> str:
        pools = (
            EDGE_CASE_TEXT if rng.random() < edge_case_rate else VALID_TEXT
            for _ in columns
        )
        line = ",".join(
            choice([*pool[field_types.get(name, FieldType.TEXT)], "", '""'])
            for name, pool in zip(columns, pools)
        )
        malformed_lines = [
            f"{line},",
            line[: len(line) // 2],
            f'"{line}',
            f'a"b{line}',
            f"{line}\n{line}",
            f"{line}\r",
            "\t",
        ]
        return (
            choice(malformed_lines)
            if rng.random() < corruption_rate
            else choice([line] * 12 + ["", "  "])
        )

    header = ",".join(columns)
    return choice((header, header.title())), [
        generate_line() for _ in range(choice((0, 1, 30, 30)))
    ] + [header] * bool(edge_case_rate)
