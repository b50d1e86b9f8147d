"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

PACKAGE_DIR = Path(__file__).resolve().parent.parent / "parcelscope"


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sql(relative: str) -> str:
    return (PACKAGE_DIR / relative).read_text()


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, root: str, digits: int = 6) -> None:
    """Assert the DataFrame holds exactly the SQL result (as a multiset of rows)."""
    cols, expected = duck_rows(sql, root)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = normalise(df.collect(), digits)
    want = normalise(expected, digits)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
