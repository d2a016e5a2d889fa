"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TOLERANCE_DIGITS = 6


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(base).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, TOLERANCE_DIGITS) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), TOLERANCE_DIGITS) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets (floats to 6 places); otherwise a short description."""
    cols_sql = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols_sql]:
        return f"columns differ: spark {df.columns} vs sql {cols_sql}"
    a, b = Counter(spark_rows(df)), Counter(duck_rows(con, sql))
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (f"rows differ: spark {sum(a.values())} sql {sum(b.values())}; "
            f"spark-only {sum(only_a.values())} e.g. {list(only_a)[:2]}; sql-only {sum(only_b.values())} e.g. {list(only_b)[:2]}")
