"""Result comparison between a Spark DataFrame and a SQL twin run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("payments", "merchants", "cardholders", "cards", "products", "survey_responses",
          "city_costs", "movies", "movie_comments", "theaters", "api_responses", "text_feeds")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def close(a, b, rel=1e-9, abso=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abso)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abso) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql, columns=None):
    """Assert that the Spark result and the SQL twin hold the same rows."""
    got = spark_rows(df)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(canon(v) for v in r) for r in res.fetchall()]
    if columns is not None:
        assert list(df.columns) == list(columns)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
