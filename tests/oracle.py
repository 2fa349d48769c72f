"""Compare a Spark result with a reference SQL statement run by DuckDB."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from tracefold.operators.reference_sql import reference_sql

TABLES = ("export_rows", "exports", "message_feed", "message_times")


def duck(data_folder: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_folder}/{t}.parquet')")
    table = con.sql(sql).arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.column_names, table.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(rec[c]) for c in columns) for rec in records]


def assert_matches_reference(df: DataFrame, name: str, data_folder: str, ordered: bool = False):
    """Row-for-row equality with the reference statement ``name``."""
    expected_columns, expected = duck(data_folder, reference_sql(name))
    columns = list(df.columns)
    assert expected_columns == columns, (expected_columns, columns)
    got = _rows([r.asDict(recursive=True) for r in df.collect()], columns)
    want = _rows(expected, columns)
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
