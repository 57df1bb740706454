"""Deliveries beside stored listings, homes over time, and the choice of models."""

from __future__ import annotations

import datetime
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from dwellstat.config import CATEGORY_COLUMNS, DEFAULT_CONFIG, NUMERIC_COLUMNS
from dwellstat.operators import market, spellings
from dwellstat.schemas import CLEANED_LISTINGS


def listing(**changed):
    """One cleaned listing, made up for the tests."""
    values = {"date": "2020-08-05", "address": "Số 1", "district": "Quận 1", "ward": "Phường 2", "house_type": "Nhà ngõ, hẻm", "legal_status": None,
              "floors": 2.0, "bedrooms": None, "area": 50.0, "length": 10.0, "width": 5.0, "price_per_m2": 100.0}
    return tuple({**values, **changed}[f] for f in CLEANED_LISTINGS.fieldNames())


def table(spark, rows):
    return spark.createDataFrame(rows, CLEANED_LISTINGS)


def shares(values):
    present = [v for v in values if v is not None]
    return {v: n / len(present) for v, n in Counter(present).items()}


def expected_drift(stored, delivered):
    found = {}
    for i, column in enumerate(CLEANED_LISTINGS.fieldNames()):
        a, b = shares([r[i] for r in stored]), shares([r[i] for r in delivered])
        if column in NUMERIC_COLUMNS:
            upto = lambda s, x: sum(p for v, p in s.items() if v <= x)
            found[column] = (max(abs(upto(a, x) - upto(b, x)) for x in a | b) if a and b else None, None)
        elif column in CATEGORY_COLUMNS:
            apart = sum(abs(a.get(x, 0) - b.get(x, 0)) for x in a | b) / 2
            found[column] = (apart, sum(p for x, p in b.items() if x not in a)) if a and b else (None, None)
    return found


def random_rows(seed, n):
    chooser = np.random.default_rng(seed)
    pick = lambda *values: values[chooser.integers(len(values))]
    return [listing(district=pick("a", "b", "B", None), ward=None, house_type=pick("x", f"only {seed}"), floors=pick(None, 1.0, 2.0, float(seed)),
                    area=float(chooser.integers(1, 40 + 9 * seed)), length=None if seed == 1 else 3.0) for _ in range(n)]


def test_homes_listed_again_by_value(spark):
    rows = [listing(date="2020-03-01", price_per_m2=90.0), listing(date="01/02/2020", price_per_m2=100.0), listing(date="2020-02-01", price_per_m2=100.0),
            listing(date="2020-03-01", price_per_m2=95.0), listing(date="2020-3-9", price_per_m2=1.0), listing(date=None), listing(area=9.0, date="05/08/2020"),
            listing(area=9.0), listing(address=None, date="2020-01-01"), listing(address=None)]
    found = market.relisting_history(table(spark, rows)).collect()
    assert [tuple(r)[-5:] for r in found] == [(3, datetime.date(2020, 2, 1), datetime.date(2020, 3, 1), 100.0, 90.0)]


def priced_rows(n):
    """Made-up listings whose unit price follows district and floors."""
    return [listing(address=f"Số {i}", district=f"Quận {i % 3}", ward=f"Phường {i % 5}", floors=None if i % 7 == 0 else float(1 + i % 4), bedrooms=1 + i % 5,
                    area=30.0 + i * 7 % 60, price_per_m2=60.0 + 10 * (i % 3) + 5 * (i % 4)) for i in range(n)]


SMALL = replace(DEFAULT_CONFIG, forest_num_trees=3, training_partitions=4)


def test_comparables_match_sorting_by_distance(spark):
    chooser = np.random.default_rng(4)
    pick = lambda *values: values[chooser.integers(len(values))]
    rows = lambda n: [listing(address=str(i), district=pick("a", "b", None), ward=pick("x", "y"), area=float(pick(*range(20, 60)) + pick(0, 0.5)), price_per_m2=float(pick(*range(50, 90)))) for i in range(n)]
    stored, delivered = rows(400) + [listing(district="few", ward="x", area=50.0, price_per_m2=p) for p in (10.0, 20.0)], rows(150)
    delivered += [listing(district="few", ward="x", area=900.0), listing(district="none")]
    names = CLEANED_LISTINGS.fieldNames()
    found = market.value_by_comparables(table(spark, delivered), table(spark, stored)).collect()
    assert sorted(map(repr, (tuple(r)[:12] for r in found))) == sorted(map(repr, delivered))
    for r in found:
        same = [dict(zip(names, s)) for s in stored]
        near = sorted((abs(s["area"] - r.area), s["price_per_m2"]) for s in same if r.district is not None and all(s[c] == r[c] for c in market.PLACE_COLUMNS))
        prices = [p for d, p in near if d <= near[min(10, len(near)) - 1][0]]
        assert r.comparables == len(prices)
        assert r.comparable_price == (pytest.approx(float(np.median(prices))) if prices else None)
        assert r.price_ratio == (pytest.approx(r.price_per_m2 / float(np.median(prices))) if prices else None)


def test_each_label_keeps_its_most_frequent_spelling(spark):
    decomposed = "Qua\u0302\u0323n 1"
    rows = [listing(address=str(i), district=d, legal_status=s) for i, (d, s) in enumerate([
        ("Quận 1", "b"), ("Quận 1", "B"), (" Quận 1", None), (decomposed, ""), ("quận 1", " "), ("Quận 2 ", "c"), (None, "c")])]
    rows.append(listing(address="0", district="quận 1", legal_status="B"))
    cleaned = table(spark, rows)
    replaced = spellings.replaced_spellings(cleaned)
    assert {(r.column_name, r.spelling): (r.replacement, r.rows) for r in replaced.collect()} == {
        ("district", " Quận 1"): ("Quận 1", 1), ("district", decomposed): ("Quận 1", 1), ("district", "quận 1"): ("Quận 1", 2),
        ("legal_status", "b"): ("B", 1), ("legal_status", " "): ("", 1)}
    merged = spellings.merge_spellings(cleaned, replaced)
    assert sorted((r.address, r.district, r.legal_status) for r in merged.where("district is not null").collect()) == [
        ("0", "Quận 1", "B"), ("1", "Quận 1", "B"), ("2", "Quận 1", None), ("3", "Quận 1", ""), ("4", "Quận 1", ""), ("5", "Quận 2 ", "c")]
    assert merged.count() == 7 and spellings.replaced_spellings(merged).count() == 0
