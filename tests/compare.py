"""Compare a Spark result with DuckDB running check SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "agents", "listings", "feature_categories", "features", "listing_features", "customers",
    "saved_listings", "questions", "notifications", "price_log", "listing_log", "commands",
)


def duck_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql: str, show: int = 5) -> int:
    got = canon_rows(spark_df.collect())
    want = canon_rows(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    if missing or extra:
        lines = [f"rows: spark {sum(got.values())}, duckdb {sum(want.values())}"]
        lines += ["missing: " + repr(r) for r in list(missing)[:show]]
        lines += ["extra:   " + repr(r) for r in list(extra)[:show]]
        raise AssertionError("\n".join(lines))
    return sum(got.values())
