"""Helpers that compare a Spark result with rows from an independent DuckDB query."""

import datetime as dt
import math

import duckdb

TABLES = ("forum_posts", "landed_posts", "post_labels", "coins", "price_responses", "landed_candles")


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "is_finite"):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+025.6f}") for v in row)


def same_rows(spark_rows, duck, rel_tol=1e-9):
    """Assert both row sets are equal as multisets (floats within ``rel_tol``)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
