"""Compare a Spark result with the rows DuckDB returns for a SQL statement."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["estado", "cidade", "bairro", "categoria", "produto", "pessoa_fisica", "endereco",
          "nota_fiscal", "item_nota_fiscal", "empenhos", "unidade_gestora",
          "ordem_bancaria_orcamentaria"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, places) for x in v.tolist())
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in rows]


def assert_same(df, con, sql: str, ordered: bool = False, places: int = 6,
                order_cols: int | None = None) -> int:
    """Assert that ``df`` (Spark) and ``sql`` (DuckDB) return the same rows and columns."""
    got_cols = df.columns
    want = con.execute(sql)
    want_cols = [d[0] for d in want.description]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    want_rows = normalized(want.fetchall(), places)
    got_rows = normalized([tuple(r) for r in df.collect()], places)
    if ordered:
        k = order_cols
        if k is None:
            assert got_rows == want_rows
        else:
            assert [r[:k] for r in got_rows] == [r[:k] for r in want_rows]
            assert Counter(got_rows) == Counter(want_rows)
    else:
        missing = Counter(want_rows) - Counter(got_rows)
        extra = Counter(got_rows) - Counter(want_rows)
        assert not missing and not extra, (
            f"{len(got_rows)} vs {len(want_rows)} rows; missing {list(missing)[:3]}; extra {list(extra)[:3]}")
    return len(got_rows)
