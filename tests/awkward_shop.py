"""A small shop dataset of edge cases. All names and addresses are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. Nullable
columns are often null, one skewed key accounts for a third of each table, and arrival numbers are
out of order with respect to landing times.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.shop import SCHEMAS
from cupel.sources.watermarks import WATERMARK_SCHEMA

TICK = timedelta(microseconds=1)
NEW_YEAR = datetime(2025, 1, 1)
MIDSUMMER = datetime(2024, 7, 1)

LOAD_TIMES = [
    datetime(2024, 1, 1) - TICK,
    datetime(2024, 1, 1),
    MIDSUMMER,
    MIDSUMMER + TICK,
    MIDSUMMER + timedelta(days=10),
    MIDSUMMER + timedelta(days=10) + 2 * TICK,
    NEW_YEAR,
    NEW_YEAR + timedelta(days=3),
]
TIMES = [
    None,
    datetime(1500, 2, 28, 12),
    datetime(1970, 1, 1) - TICK,
    # Timestamps before, inside and after New York's daylight saving time gap.
    *(datetime(2024, 3, 10, hour, 55) for hour in (1, 2, 3)),
    *(datetime(2024, 3, 10, 2, 55) + timedelta(seconds=600 * step) for step in (1, 2)),
    datetime(2024, 3, 10, 3, 25) + TICK,
    datetime(2024, 10, 3) - TICK,
    datetime(2024, 10, 3),
    *(NEW_YEAR - timedelta(days=days) for days in (6, 7, 13, 14)),
    *LOAD_TIMES,
    NEW_YEAR + TICK,
    datetime(9000, 1, 1),
]
AMOUNTS = [
    None,
    *map(Decimal, ["-5", "0", "0.99", "1", "10", "10", "10", "100", "100.01", "9e12"]),
]
FIRST_NAMES = [
    None,
    "",
    "Ann",
    "ann ",
    " ANN",
    "Anne",
    "Änn",
    "änn",
    "An",
    "𠮷nn",
    "Ann\t",
    "Bo",
]
LAST_NAMES = [
    None,
    " ",
    "Lee",
    "lee",
    "Le",
    "Leee",
    "Lea",
    "n Lee",
    'O"Lee\n',
    "x" * 300,
]
EMAILS = [
    None,
    "",
    "n/a",
    "a+b@x.test",
    "a@x",
    " a@x.test",
    "a@x.test\r",
    "a@x.test\n",
    "..@..c",
]
EMAILS += [
    "josé@x.test",
    "josé@x.test",
    "A@X.TEST",
    *(f"u{n}@x.test" for n in range(30)),
]
STATUSES = [
    None,
    "",
    " ",
    "pending",
    "shipped",
    "Shipped ",
    "delivered",
    "cancelled",
    "ÉCHEC",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the five raw tables and the watermark control table."""
    rng = random.Random(seed)

    def skewed_ids(count: int) -> list[int | None]:
        other_ids = [None, -1, 0, -(2**63), 2**63 - 1, *range(2, count)]
        return other_ids + [1] * (len(other_ids) // 2)

    def make_rows(count: int, **choices: Sequence) -> list[dict]:
        choices = {"landed_at": LOAD_TIMES, "updated_at": TIMES, **choices}
        return [
            {
                "arrival_no": arrival_no,
                **{name: rng.choice(pool) for name, pool in choices.items()},
            }
            for arrival_no in rng.sample(range(-(2**61), 2**61), count)
        ]

    return {
        "customers": make_rows(
            220,
            customer_id=skewed_ids(80),
            first_name=FIRST_NAMES,
            last_name=LAST_NAMES,
            email=EMAILS,
            country=[None, "Elbonia", "Elbonia", "Elbonia", "elbonia ", "Freedonia"],
            city=[None, "Port", "Port", "Port", "PORT", "Pört"],
        ),
        "categories": make_rows(
            14,
            category_id=skewed_ids(6),
            category_name=[None, "", "Tea", "Tea", "Toys"],
        ),
        "products": make_rows(
            90,
            product_id=skewed_ids(22),
            product_name=[
                None,
                "",
                "green tea",
                "GREEN Tea pot",
                "toy car",
                "toy " * 500,
                "#any",
            ],
            category_id=skewed_ids(8),
            price=AMOUNTS,
            stock_qty=[None, -3, 0, 7, 2**31 - 1],
        ),
        "orders": make_rows(
            400,
            order_id=skewed_ids(130),
            customer_id=skewed_ids(90),
            order_date=TIMES,
            total_amount=AMOUNTS,
            status=STATUSES,
        ),
        "order_items": make_rows(
            1500,
            order_item_id=skewed_ids(1200),
            order_id=skewed_ids(140),
            product_id=skewed_ids(25),
            quantity=[None, -1, 0, 1, 1, 1, 1, 2, 10, 10**12],
            price=AMOUNTS,
            line_total=AMOUNTS,
        ),
        "load_watermarks": [
            {"table_name": name, "watermark": watermark}
            for name, watermark in [
                ("orders", None),
                ("orders", MIDSUMMER),
                ("orders", datetime(2024, 1, 1)),
                ("Customers", MIDSUMMER),
                ("categories", None),
                ("products", NEW_YEAR),
                ("order_items", NEW_YEAR + timedelta(days=1)),
                ("coupons", MIDSUMMER),
            ]
        ],
    }


def write_shop(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write the tables as Parquet files. Omitted tables are empty and omitted columns are null."""
    schemas = {**SCHEMAS, "load_watermarks": WATERMARK_SCHEMA}
    for name, schema in schemas.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(
            arrow_table, folder / f"{'raw_' if name in SCHEMAS else ''}{name}.parquet"
        )
    return str(folder)
