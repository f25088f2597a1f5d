"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("loan_master", "loan_delinquency", "dpd_snapshots", "granted_contracts", "notgranted_contracts",
          "bureau_summary", "employment_records", "customer_details", "leased_goods", "contract_guarantees",
          "contract_history")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, base_dir: str) -> None:
    con = duck(base_dir)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    assert [c.lower() for c in spark_df.columns] == expected_cols, (spark_df.columns, rel.columns)
    expected = rows_of(rel.fetchall())
    got = rows_of(spark_df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
