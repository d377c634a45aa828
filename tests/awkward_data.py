"""Small synthetic input tables that concentrate edge cases rarely seen in real data.

They cover hot keys, heavy duplication, ties, extreme numbers and dates, and deliberately malformed
CSV lines and JSON messages.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierwise.queries.inputs import SCHEMAS

HEADER = "order_id,customer_id,quantity,unit_price"

# The last two values sort in opposite order in UTF-8 and UTF-16.
TIERS = [
    None,
    "",
    "Gold",
    "gold",
    "Gold ",
    "Silver",
    "\N{FULLWIDTH TILDE}",
    "\N{GEM STONE}",
]
CITIES = [None, "", "Ash", "Zürich", "Zu\N{COMBINING DIAERESIS}rich", "x" * 3000]
CUSTOMERS = [
    "",
    " ",
    "C1",
    "c1",
    "C1 ",
    "O'Neil",
    *(f"K{number}" for number in range(30)),
]
OPERATIONS = ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete", "UPSERT"]
PRICES = [
    None,
    *map(
        Decimal, ["0.00", "0.10", "0.07", "19.99", "-4.35", "9999999.99", "-9999999.99"]
    ),
]

FILE_NAMES = [
    "plain.csv",
    "with space.csv",
    "_under.csv",
    "50%+x=y.csv",
    "007",
    "bär[1].csv",
]
NUMERIC_STRINGS = [
    *[
        "",
        " ",
        " 7 ",
        "007",
        "-0",
        "+1",
        "1.5",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "\t2",
        "-",
        "1 2",
        '"3"',
    ],
    *[
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    *["\N{ARABIC-INDIC DIGIT THREE}", "4\N{LINE SEPARATOR}"],
]
EDGE_CASE_LINES = [
    "",
    HEADER,
    f" {HEADER}",
    ",,,",
    ",,",
    "1;C1;1;1.0",
    "1,C1,1,1,0",
    '1,"C,1",1,1',
    "1, C1 ,1,",
]

EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        '{"customer_id": "K1", "sequence_num": 1',
    ],
    '{"customer_id": "K1", "sequence_num": 901} trailing',
    '{"customer_id": "K1", "sequence_num": 902}{}',
    '{"customer_id": "K1", "sequence_num": 903}, 1]',
    '[{"customer_id": "K1", "sequence_num": 904}]',
    "{'customer_id': 'K1', 'sequence_num': 905}",
    '{"Customer_Id": "K1", "sequence_num": 906}',
    '{"inner": {"customer_id": "K1"}, "sequence_num": 907}',
    '{"customer_id": 12, "sequence_num": 908}',
    '{"customer_id": "K1"}',
    ' {"sequence_num": 909, "customer_id": "\\u004b1", "tier": 5, "city": ["Ash"], "operation": true} ',
    *(
        f'{{"customer_id": "K2", "sequence_num": {sequence_num}}}'
        for sequence_num in [
            "null",
            '"3"',
            "3.0",
            "3e0",
            "true",
            "[3]",
            "{}",
            -(2**63),
            2**63 - 1,
            2**63,
        ]
    ),
]

RULES = [
    ("numbered", "orders", "order_id IS NOT NULL -- a comment", "drop"),
    ("no credit", "orders", "unit_price IS NULL OR unit_price >= 0", "drop"),
    ("some.units", "orders", "quantity >= 1", "fail"),
    ("priced", "orders", "unit_price > 0", "warn"),
    ("modest", "orders", "line_total < 100", "warn"),
    ("keyed", "changes", "customer_id <> ''", "fail"),
    ("known_operation", "changes", "operation <> 'UPSERT'", "drop"),
    ("known_tier", "changes", "tier IN ('Gold', 'Silver')", "warn"),
]


def write_edge_case_tables(folder: Path, source_quantities=(1, 2, 3, 5000)) -> None:
    rng = random.Random(7)
    lines = _generate_csv_lines(rng)
    payloads = [
        json.dumps(dict(zip(SCHEMAS["customers_cdf"].names, event)))
        for event in _generate_changes(rng, 200)
    ]
    extreme_sequence_changes = [
        ("K3", "Gold", "Ash", "UPDATE", 2**62),
        ("K3", "Silver", "Ash", "UPDATE", -(2**62)),
    ]
    invalid_changes = [
        (None, "Gold", "Ash", "UPDATE", 1),
        ("K1", None, None, "DELETE", None),
    ]
    write_tables(
        folder,
        orders_source=_generate_orders(rng, 500, source_quantities),
        orders_source_next=_generate_orders(rng, 150, [1, 2]),
        orders_source_bad=_generate_orders(rng, 150, [1, 2, 0, -1, None]),
        customers_cdf=_generate_changes(rng, 400)
        + extreme_sequence_changes
        + [("K4", "Gold", "Ash", "UPDATE", 3)] * 120,
        customers_cdf_next=_generate_changes(rng, 200),
        customers_cdf_bad=_generate_changes(random.Random(8), 80) + invalid_changes * 2,
        order_files=[(line_id, *line) for line_id, line in enumerate(lines)],
        change_messages=list(enumerate(payloads + EDGE_CASE_PAYLOADS * 2)),
        order_events=_generate_order_events(rng, 400),
        customer_events=_generate_customer_events(rng, 300),
        quality_rules=RULES,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    """Write each input table as a directory of three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


def _random_customer_id(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.4 else rng.choice(CUSTOMERS)


def _generate_orders(rng: random.Random, count: int, quantities: list) -> list[tuple]:
    def make_order() -> tuple:
        order_id = rng.choice([None, 1, 1, 1, *(rng.randrange(600) for _ in range(8))])
        customer_id = rng.choice(
            [
                None,
                "stranger",
                "unpriced",
                *(_random_customer_id(rng) for _ in range(9)),
            ]
        )
        price = rng.choice(
            [*PRICES, *(Decimal(rng.randrange(10_000)) / 100 for _ in range(300))]
        )
        return (
            order_id,
            customer_id,
            rng.choice(quantities),
            None if customer_id == "unpriced" else price,
        )

    orders = [make_order() for _ in range(count)]
    return orders + orders[:20]


def _generate_changes(rng: random.Random, count: int) -> list[tuple]:
    def make_event(customer_id: str) -> tuple:
        sequence_num = rng.randrange(-1, 200 if customer_id == "hot" else 9)
        tier = (
            "Gold" if customer_id == "hot" and rng.random() < 0.8 else rng.choice(TIERS)
        )
        return (
            customer_id,
            tier,
            rng.choice(CITIES),
            rng.choice(OPERATIONS),
            sequence_num,
        )

    return [make_event(_random_customer_id(rng)) for _ in range(count)]


def _generate_csv_lines(rng: random.Random) -> list[tuple[str, str]]:
    valid_lines = [
        (rng.choice(FILE_NAMES), f"{order_id},{_random_customer_id(rng)},2,9.99")
        for order_id in range(120)
    ]
    numeric_edge_cases = [
        ("numbers.csv", template.format(text))
        for text in NUMERIC_STRINGS
        for template in ("{0},C1,1,1.0", "1,C1,{0},1.0", "1,C1,1,{0}", "{0},C1,{0},{0}")
    ]
    return [
        *valid_lines,
        *numeric_edge_cases,
        *[("odd.csv", line) for line in EDGE_CASE_LINES],
        *[("plain.csv", "5,C1,1,2.50")] * 100,
        ("plain.csv", ",C1,1,2.50"),
        ("plain.csv", "5,C1,0"),
        ("header only.csv", HEADER),
        ("blank.csv", ""),
        ("marked.csv", "\N{BYTE ORDER MARK}1,C1,1,1.0"),
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near a DST transition and the March month end, coarse enough to produce ties."""
    offset = timedelta(
        days=rng.choice([0, 1, 2, 3, 9]),
        hours=rng.randrange(4),
        microseconds=rng.randrange(2),
    )
    return datetime(2025, 3, 29) + offset


def _generate_order_events(rng: random.Random, count: int) -> list[tuple]:
    def random_order_time() -> datetime | None:
        return rng.choice(
            [
                None,
                datetime(2025, 3, 31),
                datetime(2025, 3, 31),
                _random_timestamp(rng),
                _random_timestamp(rng),
            ]
        )

    orders = _generate_orders(rng, count, [1, 2, 3, 0, None])
    return [
        (
            event_id,
            rng.choice(["web", "web", "app"]),
            *order,
            random_order_time(),
            _random_timestamp(rng),
        )
        for event_id, order in enumerate(orders)
    ]


def _generate_customer_events(rng: random.Random, count: int) -> list[tuple]:
    events = [
        (
            event_id,
            rng.choice(["web", "web", "app"]),
            *event[:4],
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for event_id, event in enumerate(_generate_changes(rng, count))
    ]
    extreme_date_events = [
        (
            -1,
            "web",
            "K5",
            "Gold",
            "Ash",
            "INSERT",
            datetime(1900, 1, 1),
            datetime(2025, 3, 1),
        ),
        (
            -2,
            "web",
            "K5",
            "Silver",
            "Ash",
            "UPDATE",
            datetime(9999, 12, 31),
            datetime(2025, 3, 1),
        ),
    ]
    return events + extreme_date_events
