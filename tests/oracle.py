"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from marquee.catalog import ALL_NAMES, table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_NAMES:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(folder, name)}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, v)
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    return (6, str(v))


def rows_of(records) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == 2:
        return (2, float(f"{v[1]:.4g}"))
    if isinstance(v, tuple) and len(v) == 2 and v[0] == 4:
        return (4, tuple(_coarse(x) for x in v[1]))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == 2:
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, folder: str) -> int:
    got = sorted(rows_of(tuple(r) for r in df.collect()), key=lambda r: tuple(_coarse(v) for v in r))
    want = sorted(rows_of(duck(folder).execute(sql).fetchall()), key=lambda r: tuple(_coarse(v) for v in r))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
    return len(got)
