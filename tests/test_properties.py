"""Laws of the reports, quantiles, splits and models, checked against NumPy and brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellstat.config import CORRELATION_COLUMNS, DEFAULT_CONFIG, FEATURE_COLUMNS, NUMERIC_COLUMNS
from dwellstat.operators import quantiles, reports
from dwellstat.operators.cleaning import deduplicate
from dwellstat.operators.models import CategoryCardinalityError, fit_category_indexer
from dwellstat.plans import jobs
from dwellstat.plans import queries as q


def _values(df, col):
    return np.array([r[0] for r in df.select(col).collect() if r[0] is not None and not math.isnan(r[0])], float)


def test_deduplication_is_idempotent(spark, sf_dir):
    cleaned = q.clean_listings(spark, sf_dir)
    assert deduplicate(cleaned).count() == cleaned.count()
    assert cleaned.where(~F.col("price_per_m2").between(1, 5000) | (F.col("area") <= 0)).count() == 0


def test_duplicate_groups_account_for_removed_rows(spark, sf_dir):
    groups = q.duplicate_listing_groups(spark, sf_dir)
    extra = groups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    loss = {r["step"]: r["rows_removed"] for r in q.row_loss_report(spark, sf_dir).collect()}
    assert extra == loss["duplicates"]


def test_exact_quantiles_match_sorted_values(spark, sf_dir):
    cleaned = q.clean_listings(spark, sf_dir)
    got = {(r["column_name"], r["prob"]): r["value"] for r in q.exact_quantiles(spark, sf_dir).collect()}
    for c in NUMERIC_COLUMNS:
        v = np.sort(_values(cleaned, F.col(c).cast("double")))
        for p in (0.25, 0.5, 0.75):
            want = v[max(1, math.ceil(p * len(v))) - 1] if len(v) else None
            assert got[(c, p)] == want, (c, p)


def test_order_statistics_of_a_dominant_group(spark):
    # Made-up values: a group with most rows and heavy ties spreads over several tasks.
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.integers(0, 50, 30_000), rng.normal(0, 1000, 30_000).round(1)])
    b = rng.exponential(5, 5_000).round(3)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    values = spark.createDataFrame(rows, "g string, v double")
    targets = spark.createDataFrame([("a", 1, 30_000, 60_000), ("b", 2_500, 5_000, 1)], "g string, k0 long, k1 long, k2 long")
    got = {r["g"]: (r["value0"], r["value1"], r["value2"]) for r in quantiles.order_statistics(values, ["g"], targets, 3).collect()}
    sa, sb = np.sort(a), np.sort(b)
    assert got["a"] == (sa[0], sa[29_999], sa[59_999])
    assert got["b"] == (sb[2_499], sb[4_999], sb[0])


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    v = np.sort(_values(q.clean_listings(spark, sf_dir), "price_per_m2"))
    n = len(v)
    for r in q.approx_quantiles(spark, sf_dir).collect():
        lo = np.searchsorted(v, r["value"], "left") + 1
        hi = np.searchsorted(v, r["value"], "right")
        target = r["prob"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_histogram_counts_cover_every_value(spark, sf_dir):
    hist = q.histogram(spark, sf_dir)
    extract = q.analysis_extract(spark, sf_dir)
    for c in ("total_price_million", "price_per_m2"):
        rows = hist.where(F.col("column_name") == c).orderBy("bin").collect()
        assert [r["bin"] for r in rows] == list(range(1, 51))
        v = _values(extract, c)
        counts, _ = np.histogram(v, bins=50, range=(v.min(), v.max()))
        assert sum(r["count"] for r in rows) == len(v)
        assert np.abs(np.array([r["count"] for r in rows]) - counts).sum() <= 2


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    rows = reports.histogram(df, ["x"], bins=5).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_box_stats_match_numpy(spark, sf_dir):
    extract = q.analysis_extract(spark, sf_dir)
    got = {r["legal_status"]: r for r in q.box_stats(spark, sf_dir).collect()}
    groups = {}
    for r in extract.select("legal_status", "total_price_million").collect():
        if r[1] is not None:
            groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for k, vals in groups.items():
        v = np.array(vals)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        wl = min(v[v >= q1 - 1.5 * iqr].min(), q1)
        wh = max(v[v <= q3 + 1.5 * iqr].max(), q3)
        row = got[k]
        assert row["n"] == len(v)
        assert row["q1"] == pytest.approx(q1) and row["median"] == pytest.approx(med) and row["q3"] == pytest.approx(q3)
        assert row["whisker_low"] == pytest.approx(wl) and row["whisker_high"] == pytest.approx(wh)
        assert row["outliers"] == int(((v < wl) | (v > wh)).sum())


def test_correlation_matches_pandas(spark, sf_dir):
    pdf = q.analysis_extract(spark, sf_dir).select(*CORRELATION_COLUMNS).toPandas().astype(float)
    want = pdf.corr()
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in q.correlation_matrix(spark, sf_dir).collect()}
    assert len(got) == 49
    for (a, b), r in got.items():
        assert r == got[(b, a)]
        if r is None:
            assert math.isnan(want.loc[a, b]) or pdf[a].std() == 0 or pdf[b].std() == 0
        else:
            assert r == pytest.approx(want.loc[a, b], abs=1e-9)


def test_split_is_disjoint_and_exhaustive(spark, sf_dir):
    split = q.train_test_split(spark, sf_dir)
    n = split.count()
    assert n == q.analysis_extract(spark, sf_dir).count()
    train = split.where(F.col("split") == "train").count()
    assert train + split.where(F.col("split") == "test").count() == n
    assert abs(train / n - 0.8) <= 3 * math.sqrt(0.16 / n)


def test_sample_has_exact_size(spark, sf_dir):
    from dwellstat.operators.sampling import sample_rows
    rows = q.analysis_extract(spark, sf_dir)
    assert sample_rows(rows, 100, 42).count() == 100
    assert sample_rows(rows, 100, 42).exceptAll(rows.select(*rows.columns)).count() == 0
    assert q.sample_rows(spark, sf_dir).count() == min(3000, rows.count())


def test_models_beat_the_mean_and_importances_sum_to_one(spark, sf_dir):
    results = {r["model"]: r for r in q.train_compare_price_models(spark, sf_dir).collect()}
    assert set(results) == {"Linear Regression", "Decision Tree", "Random Forest"}
    for r in results.values():
        assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1
    imp = [r["importance"] for r in q.feature_importances(spark, sf_dir).collect()]
    assert len(imp) == 10 and min(imp) >= 0 and sum(imp) == pytest.approx(1.0, abs=1e-9)
    best = q.select_best_model(spark, sf_dir).first()
    assert best["r2"] == max(r["r2"] for r in results.values())
    m = q.regression_metrics_of_best(spark, sf_dir).first()
    assert m["rmse"] == pytest.approx(best["rmse"]) and m["r2"] == pytest.approx(best["r2"])


def test_linear_coefficients_solve_the_ridge_equations(spark, sf_dir):
    feats = q.assemble_features(spark, sf_dir).where(F.col("split") == "train").collect()
    X = np.array([r["features"] for r in feats])
    y = np.array([r["label"] for r in feats])
    C = np.cov(X, rowvar=False, bias=True)
    c = np.array([np.cov(X[:, j], y, bias=True)[0, 1] for j in range(X.shape[1])])
    D = np.diag(np.diag(C))
    keep = np.diag(C) > 0
    w = np.zeros(X.shape[1])
    A = (C + (0.1 / y.std()) * D)[np.ix_(keep, keep)]
    w[keep] = np.linalg.solve(A, c[keep])
    b = y.mean() - w @ X.mean(axis=0)
    got = {r["term"]: r["coefficient"] for r in q.linear_coefficients(spark, sf_dir).collect()}
    for name, want in zip(FEATURE_COLUMNS, w):
        assert got[name] == pytest.approx(want, rel=1e-4, abs=1e-6 * max(1.0, abs(want)))
    assert got["intercept"] == pytest.approx(b, rel=1e-4, abs=1e-3)


def test_index_follows_training_frequency(spark, sf_dir):
    idx = q.index_categories(spark, sf_dir).where(F.col("column_name") == "district").collect()
    ordered = sorted(idx, key=lambda r: r["label_index"])
    keys = [(-r["train_count"], r["label"].encode()) for r in ordered]
    assert keys == sorted(keys)


def test_partitioned_round_trip_keeps_rows(spark, sf_dir):
    back = q.partitioned_round_trip(spark, sf_dir)
    src = q.prepare_listing_features(spark, sf_dir)
    assert back.columns == src.columns
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_rows(spark, sf_dir):
    back = q.csv_round_trip(spark, sf_dir)
    src = q.analysis_extract(spark, sf_dir)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def _half_up(x):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_legal_status_summary_matches_brute_force(spark, sf_dir):
    prepared = q.processed_table(spark, sf_dir).select("legal_status", "price_per_m2", "total_price_million")
    groups = {}
    for status, unit, total in prepared.collect():
        groups.setdefault(status, []).append((unit, total))
    got = {r["legal_status"]: r for r in q.legal_status_price_summary(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for status, rows in groups.items():
        units = [u for u, _ in rows if u is not None]
        totals = [t for _, t in rows if t is not None]
        assert got[status]["listings"] == len(rows)
        assert got[status]["avg_price_per_m2"] == pytest.approx(_half_up(sum(units) / len(units)), abs=0.011)
        assert got[status]["avg_total_price_million"] == pytest.approx(_half_up(sum(totals) / len(totals)), abs=0.011)


def test_category_summary_keeps_null_and_unknown_groups(spark):
    df = spark.createDataFrame(
        [("Sổ đỏ", 10.0, 1.0), ("Sổ đỏ", 20.005, 2.0), (None, 5.0, None), ("Unknown", 1.125, 3.0), (None, 7.0, 4.0)],
        "legal_status string, price_per_m2 double, total_price_million double",
    )
    got = {r["legal_status"]: r for r in reports.legal_status_price_summary(df).collect()}
    assert set(got) == {"Sổ đỏ", None, "Unknown"}
    assert got[None]["listings"] == 2 and got[None]["avg_total_price_million"] == 4.0
    assert got["Unknown"]["avg_price_per_m2"] == 1.13
    assert got["Sổ đỏ"]["listings"] == 2 and got["Sổ đỏ"]["avg_total_price_million"] == 1.5


def test_correlation_skips_missing_values_and_constants(spark):
    # Made-up columns: a large mean, gaps in different rows, a constant, and a constant where the other is present.
    rng = np.random.default_rng(1)
    x = rng.normal(1e6, 1, 400)
    frame = pd.DataFrame({"x": x, "y": 2 * x + rng.normal(0, 1, 400), "gaps": rng.normal(0, 1, 400), "same": 0.1, "half": np.where(np.arange(400) < 200, 3.3, x)})
    frame.loc[frame.index % 3 == 0, "gaps"] = np.nan
    frame.loc[200:, "y"] = np.nan
    want = frame.corr()
    rows = spark.createDataFrame([tuple(None if v != v else float(v) for v in r) for r in frame.to_numpy()], ", ".join(f"{c} double" for c in frame)).repartition(7)
    got = {(r.col_a, r.col_b): r["corr"] for r in reports.correlation_matrix(rows, list(frame)).collect()}
    for (a, b), r in got.items():
        if "same" in (a, b) or {a, b} == {"half", "y"}:
            assert r is None
        else:
            assert r == pytest.approx(want.loc[a, b], abs=1e-9)
    assert {r["corr"] for r in reports.correlation_matrix(rows.limit(0), ["x", "y"]).collect()} == {None}


def test_forest_does_not_depend_on_files(spark, sf_dir, tmp_path):
    prepared = q.prepare_listing_features(spark, sf_dir)
    small = replace(DEFAULT_CONFIG, forest_num_trees=5)
    importances = []
    for files in (1, 3):
        path = f"{tmp_path}/{files}"
        prepared.repartition(files).write.parquet(path)
        parts = jobs.split(spark.read.parquet(path), f"{path}-split", small)
        models, _ = jobs.fit_and_compare(spark.read.parquet(parts.assembled_path), small)
        importances.append([m.featureImportances for m in models[1:]] + [m.toDebugString for m in models[1:]][1:])
    assert importances[0][:2] == importances[1][:2]
    assert importances[0][2].split("\n")[1:] == importances[1][2].split("\n")[1:]


def test_too_many_labels_fail_before_they_are_gathered(spark):
    labels = spark.range(600).selectExpr("concat('label ', id % 511) as ward", "id")
    assert len(fit_category_indexer(labels, ["ward"]).labelsArray[0]) == 511
    with pytest.raises(CategoryCardinalityError, match="'ward' has 512 labels or more"):
        fit_category_indexer(labels.selectExpr("concat('label ', id) as ward"), ["ward"])
