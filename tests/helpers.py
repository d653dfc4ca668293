"""Shared test helpers: row normalisation and DuckDB views over the input tables."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ["security_types", "securities", "portfolios", "persons", "position_history",
          "custody_lines", "registry_lines", "holder_lines", "relay_requests", "security_history"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return None if v is None else str(v)


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
