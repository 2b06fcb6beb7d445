"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = [
    "countries", "cities", "people", "customers", "suppliers", "stock_items", "sales_orders",
    "order_lines", "invoices", "invoice_lines", "purchase_order_lines", "purchase_documents",
    "purchase_confirmations",
]


def normalise(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
