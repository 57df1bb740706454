"""Physical plans: no Python in the cleaning path, partition pruning and column pruning at the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from dwellstat.operators.cleaning import clean_listings, deduplicate
from dwellstat.plans import queries as q


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_runs_without_python(spark, sf_dir):
    plan = _plan(clean_listings(q.raw_listings(spark, sf_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_filters_read_parsed_values(spark, sf_dir):
    # The validity rules read each parsed number; none may re-run a parser.
    plan = _plan(clean_listings(q.raw_listings(spark, sf_dir)))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract" in line for line in filters)
    assert "Generate inline" in plan


def test_rows_are_shuffled_once_before_they_are_grouped(spark):
    nodes = [line for line in _plan(deduplicate(spark.range(9).selectExpr("id % 3 AS a", "id / 2 AS b"))).splitlines() if "Exchange" in line or "HashAggregate" in line]
    assert [("Exchange" in node) for node in nodes].count(True) == 1
    assert "Exchange" in nodes[-1]  # plans are printed from the result down to the input


def test_district_filter_prunes_partitions(spark, sf_dir):
    processed = q.prepare_listing_features(spark, sf_dir)
    district = processed.select("district").first()[0]
    plan = _plan(processed.where(F.col("district") == district))
    assert "PartitionFilters: [(coalesce(district" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    df = q.normalize_counts(spark, sf_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<row_no:bigint,bedrooms:string>" in plan
