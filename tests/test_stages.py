"""Stage outputs: fresh inputs, stable locations, empty texts, rules checked by value."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from dwellstat.config import RAW_HEADERS
from dwellstat.operators.features import apply_preparation
from dwellstat.operators.models import regression_metrics
from dwellstat.operators import reports
from dwellstat.plans import jobs, queries
from dwellstat.schemas import CLEANED_LISTINGS, PROCESSED_LISTINGS, RAW_LISTINGS
from dwellstat.sources.files import export_csv, read_partitioned, read_typed_csv, write_partitioned


def raw_row(number, **changed):
    """One listing, made up for the tests."""
    values = {
        "row_no": number, "ingested_at": datetime.datetime(2020, 8, 5), "date": "2020-08-05", "address": f"Số {number}, \"A\\B\"",
        "district": "Quận Một", "ward": "Phường Hai", "house_type": "Nhà ngõ, hẻm", "legal_status": "Đã có sổ", "floors": "4",
        "bedrooms": "3 phòng", "area": "50 m²", "length": "10 m", "width": "5 m", "price_per_m2": "100 triệu/m²",
    }
    return tuple({**values, **changed}[f] for f in RAW_LISTINGS.fieldNames())


def test_appended_files_reach_the_next_query(spark, tmp_path):
    folder = f"file://{tmp_path}"
    write = lambda rows: spark.createDataFrame(rows, RAW_LISTINGS).write.mode("append").parquet(f"{folder}/listings.parquet")
    write([raw_row(1), raw_row(2)])
    assert queries.clean_listings(spark, folder).count() == 2
    write([raw_row(3)])
    assert queries.clean_listings(spark, folder).count() == 3


def test_refreshed_tables_replace_the_earlier_ones(spark, tmp_path):
    folder = str(tmp_path)
    path = f"{folder}/listings.parquet"
    spark.createDataFrame([raw_row(1), raw_row(2, district="Quận Ba")], RAW_LISTINGS).write.parquet(path)
    first = queries.refresh_listing_tables(spark, folder)
    assert first.count() == 2
    spark.createDataFrame([raw_row(1)], RAW_LISTINGS).write.mode("overwrite").parquet(path)
    again = queries.refresh_listing_tables(spark.newSession(), folder)
    root = lambda df: df.inputFiles()[0].rsplit("/processed/", 1)[0]
    assert [r.district for r in again.select("district").collect()] == ["Quận Một"]
    assert root(again).startswith(spark.conf.get("spark.sql.warehouse.dir").replace("file:", "file://").rsplit("//", 1)[0])


def test_empty_texts_survive_csv_and_partitions(spark, tmp_path):
    rows = spark.createDataFrame([("", 1.0), (None, None), ("NaN", 2.0), ("a,\"b\"\n", 3.0)], "name string, value double")
    export_csv(rows, f"{tmp_path}/csv")
    back = read_typed_csv(spark, f"{tmp_path}/csv", rows.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    parts = rows.where("name is not null")
    write_partitioned(parts, f"{tmp_path}/parts", "name")
    found = read_partitioned(spark, f"{tmp_path}/parts", rows.schema, "name")
    assert sorted(found.collect()) == sorted(parts.collect())
    plan = found.where("name = 'NaN'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(name" in plan and found.where("name = ''").count() == 1


def test_csv_export_cleans_to_the_same_rows(spark, tmp_path):
    rows = [raw_row(1), raw_row(2, address="dòng\nhai, \"ba\" \\ "), raw_row(3, price_per_m2="Thỏa thuận"), raw_row(4, ward=None, floors="NaN"), raw_row(5), raw_row(5, row_no=6)]
    raw = spark.createDataFrame(rows, RAW_LISTINGS)
    named = raw.select(F.col("row_no").alias("_c0"), *[F.col(c).alias(h) for c, h in RAW_HEADERS.items()])
    named.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/raw")
    from_csv = jobs.clean_csv(spark, f"{tmp_path}/raw", f"{tmp_path}/a")
    direct = jobs.clean(raw, f"{tmp_path}/b")
    assert (from_csv.raw_rows, from_csv.priced_rows, from_csv.valid_rows, from_csv.cleaned_rows) == (6, 5, 5, 4)
    assert sorted(map(repr, from_csv.table(spark).collect())) == sorted(map(repr, direct.table(spark).collect()))


def test_preparation_rules_by_value(spark):
    base = ("2020-08-05", "x", "Q", "P", "H")
    cleaned = [(*base, "Đã có sổ", 2.0, 3, 50.0, 10.0, 5.0, 100.0), (*base, None, None, None, 60.0, None, 5.0, 110.0), (*base, "khác", 4.0, 5, 70.0, 12.0, 6.0, 120.0),
               (*base, "khác", 4.0, 5, 70.0, 12.0, 6.0, 4000.0), (*base, "khác", 2.0, 3, 50.0, 10.0, 5.0, 105.0)]
    frame = spark.createDataFrame(cleaned, CLEANED_LISTINGS)
    fitted = jobs.fit_preparation_one_pass(frame)
    assert fitted.fills == {"area": 60.0, "length": 10.0, "width": 5.0, "floors": 2.0, "bedrooms": 3.0, "price_per_m2": 110.0}
    assert (fitted.fences.q1, fitted.fences.q3, fitted.fences.lower, fitted.fences.upper) == (105.0, 120.0, 82.5, 142.5)
    found = {r.price_per_m2: r for r in apply_preparation(frame, fitted).select(*PROCESSED_LISTINGS.fieldNames()).collect()}
    assert set(found) == {100.0, 105.0, 110.0, 120.0}
    filled = found[110.0]
    assert (filled.floors, filled.bedrooms, filled.length) == (2.0, 3, 10.0)
    assert filled.total_price_million == 6600.0 and found[100.0].total_price_million == 5000.0


def test_metrics_by_value(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 3.0), (None, 1.0)], "total_price_million double, prediction double")
    row = regression_metrics(scored).first()
    assert row.n == 3 and row.mae == 1.0
    assert row.rmse == pytest.approx((5 / 3) ** 0.5) and row.r2 == pytest.approx(1 - (5 / 3) / (8 / 3))


def varied_rows(n):
    """Made-up listings whose price follows area and district."""
    return [
        raw_row(i, address=f"Số {i}", district=f"Quận {i % 3}", area=f"{30 + i % 40} m²", floors=None if i % 5 == 0 else str(1 + i % 4),
                price_per_m2=f"{60 + 10 * (i % 3) + i % 40} triệu/m²")
        for i in range(n)
    ]


def test_split_needs_no_model_and_models_explain_held_out_rows(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame(varied_rows(400), RAW_LISTINGS).write.parquet(f"{folder}/listings.parquet")
    parts = {r["split"]: r["count"] for r in queries.train_test_split(spark, folder).groupBy("split").count().collect()}
    assert queries.listing_run(spark, folder, "split").trained is None
    assert sum(parts.values()) == queries.prepare_listing_features(spark, folder).count() and min(parts.values()) > 0
    results = queries.train_compare_price_models(spark, folder).collect()
    assert len(results) == 3 and min(r.r2 for r in results) > 0


def test_reports_by_value(spark):
    rows = [("Q1", 10.0, 1.0), ("Q1", 20.0, 2.0), ("Q2", 90.0, 3.0), (None, 5.0, 4.0)]
    frame = spark.createDataFrame(rows, "district string, price_per_m2 double, total_price_million double")
    assert [tuple(r) for r in reports.district_price_summary(frame).collect()] == [("Q1", 2, 15.0), (None, 1, 5.0), ("Q2", 1, 90.0)]
    labels = spark.createDataFrame([("area", "Diện tích")], "feature string, label string")
    named = reports.attach_labels(spark.createDataFrame([("area", 0.7), ("ward_idx", 0.3)], "feature string, importance double"), labels, "feature")
    assert {r.feature: r.label for r in named.collect()}["area"] == "Diện tích"
