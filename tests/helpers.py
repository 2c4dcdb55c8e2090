"""Comparison helpers shared by the tests."""

import datetime
import math

import duckdb


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return value


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql, folder, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)
