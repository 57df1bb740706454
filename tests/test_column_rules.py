"""Values of the derived columns, fills and extracts, on small made-up rows."""

from __future__ import annotations

from dwellstat.config import ANALYSIS_COLUMNS, EXTRACT_COLUMNS
from dwellstat.operators import features, reports


def test_total_rooms_are_cut_to_whole_numbers(spark):
    rows = [(0, 3, 2.0), (1, 2, 1.9), (2, None, 4.0), (3, 4, None), (4, 1, -2.5), (5, 0, 0.0), (6, 1, float("nan"))]
    found = features.add_total_rooms(spark.createDataFrame(rows, "id int, bedrooms int, floors double"))
    assert found.schema["total_rooms"].dataType.simpleString() == "int"
    assert {r.id: r.total_rooms for r in found.collect()} == {0: 5, 1: 3, 2: None, 3: None, 4: -1, 5: 0, 6: None}


def test_only_the_exact_title_counts_as_legal(spark):
    labels = ["Đã có sổ", "đã có sổ", "Đã có sổ ", "Đang chờ sổ", "", None]
    frame = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "id int, legal_status string")
    assert [r.has_legal for r in features.add_legal_flag(frame).orderBy("id").collect()] == [1, 0, 0, 0, 0, 0]
    other = features.add_legal_flag(frame, titled="Đang chờ sổ").orderBy("id").collect()
    assert [r.has_legal for r in other] == [0, 0, 0, 1, 0, 0]


def test_missing_categories_get_one_label_and_others_stay(spark):
    frame = spark.createDataFrame(
        [(None, "w", None, "", None), ("d", None, "NaN", None, None)],
        "district string, ward string, house_type string, legal_status string, address string",
    )
    found = [tuple(r) for r in features.impute_categories(frame).collect()]
    assert found == [("Unknown", "w", "Unknown", "", None), ("d", "Unknown", "NaN", "Unknown", None)]
    narrow = features.impute_categories(frame.select("ward", "address"), value="?")
    assert [tuple(r) for r in narrow.collect()] == [("w", None), ("?", None)]


def test_groups_rank_by_mean_then_name(spark):
    rows = [("b", 4.0), ("b", 6.0), ("a", 5.0), ("a", None), ("c", 100.0), ("c", 0.0), ("c", 2.0), (None, 999.0), ("empty", None), ("low", 1.0)]
    frame = spark.createDataFrame(rows, "district string, total_price_million double").repartition(4)
    found = [tuple(r) for r in reports.top_groups_by_mean(frame, k=5).collect()]
    assert found == [("c", 34.0), ("a", 5.0), ("b", 5.0), ("low", 1.0), ("empty", None)]
    assert [r.district for r in reports.top_groups_by_mean(frame, k=2).collect()] == ["c", "a"]


def test_extent_spans_actual_and_predicted_prices(spark):
    schema = "total_price_million double, prediction double"
    extent = lambda rows: tuple(reports.prediction_extent(spark.createDataFrame(rows, schema)).first())
    assert extent([(3.0, 5.0), (9.0, 4.0), (None, 6.0)]) == (3.0, 9.0)
    assert extent([(3.0, -5.0), (9.0, 40.0)]) == (-5.0, 40.0)
    assert extent([]) == (None, None)


def _priced_rows(spark, prices):
    """Rows with every extract column; each one's price and prediction tell it apart."""
    texts = "district string, ward string, house_type string, legal_status string"
    numbers = "area double, length double, width double, floors double, bedrooms int, price_per_m2 double, total_price_million double, prediction double, extra int"
    rows = [("d", None, "h", "l", 1.0, None, 2.0, 3.0, 4, 5.0, price, float(i), i) for i, price in enumerate(prices)]
    return spark.createDataFrame(rows, f"{texts}, {numbers}")


def test_analysis_extract_leaves_out_rows_without_a_total(spark):
    found = reports.analysis_extract(_priced_rows(spark, [7.0, None, 0.0, 7.0]))
    assert found.columns == list(ANALYSIS_COLUMNS)
    assert sorted(tuple(r) for r in found.select("total_price_million", "bedrooms", "length").collect()) == [(0.0, 4, None), (7.0, 4, None), (7.0, 4, None)]


def test_prediction_extract_takes_the_first_rows_in_order(spark):
    scored = _priced_rows(spark, [5.0, 1.0, 3.0, 2.0]).repartition(3)
    found = reports.prediction_extract(scored, n=3, order_by=[scored.total_price_million.asc()])
    assert found.columns == list(EXTRACT_COLUMNS)
    assert [(r.total_price_million, r.prediction) for r in found.collect()] == [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)]
    assert reports.prediction_extract(scored, n=10).count() == 4 and reports.prediction_extract(scored, n=2).count() == 2
