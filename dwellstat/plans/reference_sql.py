"""Reference SQL for the queries whose results can be stated exactly.

Each ``.sql`` file in ``sql/`` computes one query's result in plain SQL over
the input tables registered as views under their own names (``listings``,
``listing_feed``); the tests run it on DuckDB and compare it with the Spark
query.  Files that read ``cleaned`` see the cleaned listings defined by
``cleaned_listings.sql``.
"""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file computing its result.
QUERY_FILES = {
    "normalize_prices": "normalize_prices.sql",
    "normalize_measures": "normalize_measures.sql",
    "normalize_counts": "normalize_counts.sql",
    "keep_priced_rows": "keep_priced_rows.sql",
    "clean_listings": "cleaned_listings.sql",
    "snapshot_round_trip": "cleaned_listings.sql",
    "quarantine_invalid_listings": "quarantined_listings.sql",
    "raw_null_profile": "raw_null_profile.sql",
    "unparsed_value_report": "unparsed_value_report.sql",
    "price_unit_breakdown": "price_unit_breakdown.sql",
    "category_spelling_variants": "category_spelling_variants.sql",
    "table_shape": "cleaned_table_shape.sql",
    "null_profile": "cleaned_null_profile.sql",
    "numeric_summary": "cleaned_numeric_summary.sql",
    "exact_quantiles": "cleaned_exact_quartiles.sql",
    "preview": "cleaned_preview.sql",
    "monthly_district_prices": "cleaned_monthly_district_prices.sql",
    "relisting_history": "cleaned_relisting_history.sql",
}


def sql_text(file_name: str) -> str:
    """One SQL file of this package, without its trailing newline."""
    return resources.files("dwellstat.plans").joinpath("sql", file_name).read_text(encoding="utf-8").strip()


def reference_sql(name: str) -> str:
    """The full SQL of one query; a reference to ``cleaned`` gets it as a common table expression."""
    body = sql_text(QUERY_FILES[name])
    if "FROM cleaned" not in body:
        return body
    cleaned = f"cleaned AS (\n{sql_text('cleaned_listings.sql')}\n)"
    lines = body.splitlines()
    start = next(i for i, line in enumerate(lines) if line.startswith("WITH ") or not line.startswith("--"))
    head, rest = lines[:start], "\n".join(lines[start:])
    if rest.startswith("WITH "):
        rest = f"WITH {cleaned},\n{rest[len('WITH '):]}"
    else:
        rest = f"WITH {cleaned}\n{rest}"
    return "\n".join(head + [rest])


def all_reference_sql() -> dict[str, str]:
    """Every query with reference SQL, by query name."""
    return {name: reference_sql(name) for name in QUERY_FILES}
