"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalize(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, data_dir: str, sql: str, digits: int = 9) -> int:
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalize(got, digits), normalize(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:5]
    return len(a)


def assert_close(df, data_dir: str, sql: str, relative: float = 1e-9) -> None:
    """Like ``assert_same`` for rows told apart by other values than floats, which may differ by ``relative``."""
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    exact = lambda r: tuple((v is None, str(_norm(v, 15))) for v in r if not isinstance(v, float))
    got, expected = (sorted(map(tuple, rows), key=exact) for rows in (df.collect(), expected))
    assert [exact(r) for r in got] == [exact(r) for r in expected]
    for a, b in zip(got, expected, strict=True):
        assert all(x == y or isinstance(x, float) and math.isclose(x, y, rel_tol=relative, abs_tol=1e-11)
                   for x, y in zip(a, b, strict=True)), (a, b)
