"""Helpers for building small input datasets. All customers, products and orders in the tests are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model.feeds import (
    INITIAL_LOAD_LINES,
    RAW_LINES,
    TYPED_FEEDS,
    delivery_table,
)
from tillhouse.model.spec import index_by_name
from tillhouse.sources.snapshot import EXPORTED_TABLES

OCT = datetime(2025, 10, 1)
NOV = datetime(2025, 11, 1, 2)
DEC = datetime(2025, 12, 1, 2)
JAN = datetime(2026, 1, 1, 2)

INPUT_TABLES = index_by_name(
    *EXPORTED_TABLES.values(),
    *map(delivery_table, TYPED_FEEDS),
    RAW_LINES,
    INITIAL_LOAD_LINES,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}

DEFAULT_PERSON = {
    "first_name": "Ada",
    "last_name": "Vale",
    "phone_number": None,
    "address_line": "1 Mill Row",
    "city": "Arn",
    "state": None,
    "country": "Utopia",
    "postal_code": "007",
}


def write_table(path, table, rows):
    """Write dict rows to one Parquet file. Missing columns are null; `row_id` defaults to the 1-based row number."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    indexed_rows = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(indexed_rows, schema), path)


def write_shop(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name, table in INPUT_TABLES.items():
        write_table(Path(folder) / f"{name}.parquet", table, tables.get(name, []))
    return str(folder)


def lookup(lookup_id, kind, name, parent_id=None, description=None):
    return {
        "lookup_id": lookup_id,
        "kind": kind,
        "name": name,
        "parent_id": parent_id,
        "description": description,
    }


BASIC_LOOKUPS = [
    lookup(1, "payment_method", "Card"),
    lookup(2, "payment_method", "Cash"),
    lookup(11, "order_status", "New"),
    lookup(21, "availability_status", "In Stock"),
    lookup(31, "category", "Soap"),
    lookup(41, "brand", "Plain"),
]


def user(user_id, email, **values):
    return {"user_id": user_id, "email": email, **DEFAULT_PERSON, **values}


def product(product_id, sku, price="10", **values):
    ids = {"category_id": 31, "brand_id": 41, "availability_status_id": 21}
    return {
        "product_id": product_id,
        "sku": sku,
        "name": "Bar",
        "price": Decimal(price),
        **ids,
        **values,
    }


def promotion(promotion_id, code, percent, **values):
    defaults = {
        "start_date": date(2025, 1, 1),
        "end_date": date(2025, 12, 31),
        "is_active": True,
    }
    return {
        "promotion_id": promotion_id,
        "code": code,
        "discount_percent": Decimal(percent),
        **defaults,
        **values,
    }


def order(order_id, user_id, created_at, total="0", **values):
    ids = {
        "order_id": order_id,
        "user_id": user_id,
        "payment_method_id": 1,
        "order_status_id": 11,
    }
    return {**ids, "created_at": created_at, "total_amount": Decimal(total), **values}


def lines(*line_items):
    return [
        {
            "order_detail_id": detail_id,
            "order_id": order_id,
            "product_id": product_id,
            "quantity": quantity,
        }
        for detail_id, (order_id, product_id, quantity) in enumerate(
            line_items, start=1
        )
    ]


def feed_user(load_ts, email, **values):
    return {"load_ts": load_ts, "email": email, **DEFAULT_PERSON, **values}


def feed_product(load_ts, sku, price="10", **values):
    defaults = {
        "name": "Bar",
        "category_name": "Soap",
        "brand_name": "Plain",
        "availability_status_name": "In Stock",
    }
    return {
        "load_ts": load_ts,
        "sku": sku,
        "price": price and Decimal(price),
        **defaults,
        **values,
    }


def feed_order(load_ts, email, created_at, **values):
    defaults = {"payment_method_name": "Card", "order_status_name": "New"}
    return {
        "load_ts": load_ts,
        "email": email,
        "created_at": created_at,
        **defaults,
        **values,
    }


def feed_order_line(load_ts, email, created_at, sku, quantity=1):
    return {
        "load_ts": load_ts,
        "email": email,
        "created_at": created_at,
        "sku": sku,
        "quantity": quantity,
    }


def feed_review(load_ts, email, sku, rating, comment):
    return {
        "load_ts": load_ts,
        "email": email,
        "sku": sku,
        "rating": rating,
        "comment": comment,
    }


def raw_csv_rows(load_ts, feed, *records):
    file_name = f"{load_ts:%Y%m%d%H%M%S%f}_{feed}.csv"
    return [
        {
            "load_ts": load_ts,
            "feed": feed,
            "file_name": file_name,
            "line_no": line_no,
            "raw_line": line,
        }
        for line_no, line in enumerate(["header", *records], start=1)
    ]


def write_csv_delivery(
    source, feed, *records, load_ts=NOV, name="part.csv", line_end="\n"
):
    """Write a CSV file with a byte order mark and a placeholder header to a delivery folder."""
    path = source / feed / f"{load_ts:%Y-%m-%dT%H%M%S}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in ["\ufeffAny,Header", *records]).encode()
    )
