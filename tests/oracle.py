"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row
from pyspark.sql import types as T

TABLES = ["catalog_products", "shop_users", "raw_carts", "cart_sessions", "landed_cart_events",
          "main_cart_events", "recovery_actions", "etl_run_log"]


def scale_dirs(root: str) -> list[str]:
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


_DUCK = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.StringType: "VARCHAR", T.DoubleType: "DOUBLE",
         T.BooleanType: "BOOLEAN", T.DateType: "DATE", T.TimestampNTZType: "TIMESTAMP"}


def duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    for k, v in _DUCK.items():
        if isinstance(dtype, k):
            return v
    return dtype.simpleString()


def compare(df, con, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree)."""
    problems = []
    rel = con.sql(sql)
    d_cols, d_types = rel.columns, [str(t) for t in rel.types]
    s_cols = df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    for f, dt_ in zip(df.schema.fields, d_types):
        st = duck_type(f.dataType)
        if not isinstance(f.dataType, (T.ArrayType, T.StructType)) and st != dt_:
            problems.append(f"type of {f.name}: spark {st} vs duckdb {dt_}")
    s_rows = [norm(r) for r in df.collect()]
    d_rows = [norm(r) for r in rel.fetchall()]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    if ordered:
        if s_rows != d_rows:
            for i, (a, b) in enumerate(zip(s_rows, d_rows)):
                if a != b:
                    problems.append(f"first ordered difference at {i}: {a} vs {b}")
                    break
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:3]
        only_d = list((cd - cs).elements())[:3]
        problems.append(f"rows differ: spark-only {only_s} duckdb-only {only_d}")
    return problems
