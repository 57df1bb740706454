"""Spark queries against their reference SQL on DuckDB, on the scale tables and on the odd tables."""

from __future__ import annotations

import pytest

from dwellstat.plans import queries as q
from dwellstat.plans.reference_sql import QUERY_FILES, reference_sql
from compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module", params=["scale", "odd"])
def folder(request, sf_dir, data_root):
    return sf_dir if request.param == "scale" else f"{data_root}/odd"


@pytest.mark.parametrize("name", sorted(QUERY_FILES))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(q, name)(spark, folder)
    cols, rows = duckdb_rows(folder, reference_sql(name))
    assert cols == df.columns
    assert_same_rows([tuple(r) for r in df.collect()], rows)


def test_row_loss_steps_match_reference_sql(spark, folder):
    from dwellstat.plans.reference_sql import sql_text
    body = sql_text("cleaned_row_losses.sql")
    sql = f"WITH cleaned AS (\n{sql_text('cleaned_listings.sql')}\n),\n" + body.split("WITH ", 1)[1]
    _, rows = duckdb_rows(folder, sql)
    got = [tuple(r) for r in q.row_loss_report(spark, folder).where("step != 'outliers'").collect()]
    assert_same_rows(got, rows)
