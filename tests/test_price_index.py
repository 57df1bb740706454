"""The like-for-like price index against least squares over all rows."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellstat.operators.price_index import like_for_like_index
from dwellstat.schemas import CLEANED_LISTINGS


def made_up_rows(n=500):
    """Listings made up for the tests: prices rise by month, and later months hold dearer places."""
    chooser, rows = np.random.default_rng(2), []
    for i in range(n):
        month = int(chooser.integers(1, 6))
        place, kind, status = int(chooser.integers(0, 2 + month)), ["x", "y", None][chooser.integers(3)], ["s", None][chooser.integers(2)]
        area = float(chooser.integers(20, 90))
        price = 50 * np.exp(0.05 * month + 0.2 * place + 0.1 * (kind == "x") - 0.3 * np.log(area / 50) + chooser.normal(0, 0.1))
        date = f"2020-{month:02d}-11" if i % 3 else f"11/{month:02d}/2020"
        rows.append((date, str(i), f"d{place % 3}" if place else None, f"w{place // 3}", kind, status, None, None, area, None, None, float(price)))
    # A month whose only place has no other month: its effect is unknown.
    rows += [("2020-09-01", "z", "alone", "w", "x", "s", None, None, a, None, None, 70.0 + a) for a in (30.0, 40.0, 55.0)]
    return rows + [("2020-1-1", "bad date", "d1", "w0", "x", "s", None, None, 50.0, None, None, 4000.0), (None, "no date", "d1", "w0", "x", "s", None, None, 50.0, None, None, 4000.0)]


def expected(rows):
    kept = [r for r in rows if r[0] and len(r[0]) == 10]
    month = [int(r[0][5:7]) if r[0][4] == "-" else int(r[0][3:5]) for r in kept]
    columns = [(c, v) for c, values in enumerate(([*month], [(r[2], r[3]) for r in kept], [r[4] for r in kept], [r[5] for r in kept])) for v in dict.fromkeys(values)]
    design = np.array([[float((m, (r[2], r[3]), r[4], r[5])[c] == v) for c, v in columns] + [np.log(r[8])] for m, r in zip(month, kept)])
    solved = np.linalg.lstsq(design, np.log([r[11] for r in kept]), rcond=None)[0]
    effect = {v: solved[i] for i, (c, v) in enumerate(columns) if c == 0}
    return {m: 100 * np.exp(effect[m] - effect[1]) for m in effect}


def test_index_equals_least_squares_with_all_effects(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, CLEANED_LISTINGS).repartition(5)
    found = {r.month: r for r in like_for_like_index(table).collect()}
    want = expected(rows)
    assert set(found) == {datetime.date(2020, m, 1) for m in (1, 2, 3, 4, 5, 9)} and sum(r.listings for r in found.values()) == 503
    for m in (1, 2, 3, 4, 5):
        assert found[datetime.date(2020, m, 1)].price_index == pytest.approx(want[m])
    assert found[datetime.date(2020, 9, 1)].price_index is None and found[datetime.date(2020, 1, 1)].mean_index == 100
    dearer = F.when(F.col("date").rlike("2020-03|/03/"), F.col("price_per_m2") * 2).otherwise(F.col("price_per_m2") * 1)
    raised = {r.month: r for r in like_for_like_index(table.withColumn("price_per_m2", dearer)).collect()}
    for month, r in found.items():
        factor = 2 if month.month == 3 else 1
        assert raised[month].mean_index == pytest.approx(factor * r.mean_index)
        assert r.price_index is None or month.month == 9 or raised[month].listings == r.listings
    assert like_for_like_index(table.limit(0)).count() == 0
