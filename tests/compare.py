"""Order-free comparison of Spark results with DuckDB SQL over the same tables."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ["transfer_records", "transfer_events", "alert_records", "detection_rules", "alert_lookups"]


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return repr(round(v, 9))
    return v


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_rows(sql: str, tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, tables: str):
    got = rows_of(df.collect())
    want = rows_of(duckdb_rows(sql, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {len(missing)}: {list(missing)[:3]} extra {len(extra)}: {list(extra)[:3]}"
