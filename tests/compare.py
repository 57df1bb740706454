"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("listings", "listing_feed", "header_aliases", "feature_labels")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}e}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0 ** -digits)
    return a == b


def _pair_within_tolerance(left: Counter, right: Counter, digits: int) -> tuple[list, list]:
    """Matches leftover rows whose floats differ only by summation order; returns what stays unmatched."""
    rest = list(right.elements())
    if sum(left.values()) * len(rest) > 10_000_000:
        return list(left.elements()), rest
    unmatched = []
    for row in left.elements():
        for i, other in enumerate(rest):
            if len(row) == len(other) and all(_close(a, b, digits) for a, b in zip(row, other)):
                del rest[i]
                break
        else:
            unmatched.append(row)
    return unmatched, rest


def assert_same_rows(spark_rows, duck_rows, digits: int = 6) -> None:
    left, right = normalized(spark_rows, digits), normalized(duck_rows, digits)
    only_left, only_right = _pair_within_tolerance(left - right, right - left, digits)
    assert not only_left and not only_right, (
        f"{len(only_left)} rows only in Spark, e.g. {only_left[:3]}; "
        f"{len(only_right)} rows only in SQL, e.g. {only_right[:3]}"
    )
