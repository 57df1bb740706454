"""Cleaning: unit filter, parsing, validity rules, deduplication, rejects and duplicates.

Raw listings are text.  Cleaning keeps rows whose unit price names million or
billion, parses the numbers, drops rows without a usable price or area, and
keeps one row per distinct parsed listing.  The parse is a set of built-in
column expressions, and deduplication is one hash aggregate with map-side
combining, so the whole job is one scan and one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.config import (
    CLEANED_COLUMNS, COUNT_COLUMNS, DEFAULT_CONFIG, MEASURE_COLUMNS, ListingConfig,
)
from dwellstat.functions.parsing import (
    parse_count, parse_measure, parse_price, price_unit_present,
)


def drop_index_column(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Removes the unnamed row-number column of a CSV export, if present."""
    return df.drop(name) if name in df.columns else df


def standardize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames raw headers to column names; headers absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def keep_priced_rows(
    df: DataFrame, col: str = "price_per_m2", config: ListingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keeps rows whose raw price text names one of the accepted units (case-sensitive)."""
    return df.where(price_unit_present(col, [u for u, _ in config.price_units]))


def normalize_prices(
    df: DataFrame, col: str = "price_per_m2", config: ListingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Replaces the raw unit-price text by millions of VND per m²."""
    return df.withColumn(col, parse_price(col, config.price_units))


def normalize_measures(df: DataFrame, cols: Iterable[str] = MEASURE_COLUMNS) -> DataFrame:
    """Replaces measure texts by numbers; columns absent from ``df`` are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_measure(c) for c in present}) if present else df


def normalize_counts(df: DataFrame, cols: Iterable[str] = COUNT_COLUMNS) -> DataFrame:
    """Replaces count texts by whole numbers; columns absent from ``df`` are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_count(c) for c in present}) if present else df


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each expression evaluated once per row.

    The optimizer pushes a filter below the projection that defines its
    inputs and inlines their expressions, so a rule that reads a parsed value
    five times would run the parser five times, in a generated method too large
    for the JVM to compile.  Adding the columns through a one-element
    ``inline`` generator keeps them real inputs of later filters: each parser
    runs once and the plan stays in whole-stage code generation.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in columns.items()]))))


def number_parsers(df: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The parse expression of every price, measure and count column present in ``df``."""
    exprs = {}
    if "price_per_m2" in df.columns:
        exprs["price_per_m2"] = parse_price("price_per_m2", config.price_units)
    exprs.update({c: parse_measure(c) for c in MEASURE_COLUMNS if c in df.columns})
    exprs.update({c: parse_count(c) for c in COUNT_COLUMNS if c in df.columns})
    return exprs


def parse_listing_columns(df: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replaces price, measure and count texts by numbers, each parsed once per row; order kept."""
    exprs = number_parsers(df, config)
    if not exprs:
        return df
    parsed = computed_once(df, {f"__parsed_{c}": e for c, e in exprs.items()})
    return parsed.select(*[F.col(f"__parsed_{c}").alias(c) if c in exprs else F.col(c) for c in df.columns])


def validity_condition(
    price: Column, area: Column, config: ListingConfig = DEFAULT_CONFIG
) -> Column:
    """True for a parsed price and area that pass the validity rules; never NULL."""
    return F.coalesce(
        price.isNotNull() & area.isNotNull() & ~F.isnan(price) & ~F.isnan(area)
        & (area > config.min_area_exclusive)
        & price.between(config.min_price, config.max_price),
        F.lit(False),
    )


def keep_valid_ranges(df: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keeps rows with a present price in [min_price, max_price] and a positive area."""
    return df.where(validity_condition(F.col("price_per_m2"), F.col("area"), config))


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (all columns by default); NULLs compare equal.

    Rows are shuffled before they are grouped.  Most are distinct, so grouping them in each task first
    would save no shuffle and hold whole input splits in memory, or spill them.
    """
    keys = list(cols or df.columns)
    return df.repartition(*keys).dropDuplicates(keys)


def parsed_valid_rows(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows after the unit filter, parsing and validity rules, other columns kept."""
    return keep_valid_ranges(parse_listing_columns(keep_priced_rows(raw, config=config), config), config)


def clean_listings(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, validated and deduplicated listings in the twelve cleaned columns.

    Text columns are copied unchanged; duplicates are judged after parsing, so
    '46 m²' and '46,0 m²' are the same listing, and the same house on another
    date is not.
    """
    valid = parsed_valid_rows(raw, config).select(*CLEANED_COLUMNS)
    return deduplicate(valid)


def checked_prices(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """``raw`` with ``unit_ok`` and ``valid`` flags, price and area parsed once per row."""
    units = [u for u, _ in config.price_units]
    parsed = computed_once(raw, {
        "__price": parse_price("price_per_m2", config.price_units), "__area": parse_measure("area"),
    })
    unit_ok = F.coalesce(price_unit_present("price_per_m2", units), F.lit(False))
    return parsed.select(
        *raw.columns, unit_ok.alias("unit_ok"),
        (unit_ok & validity_condition(F.col("__price"), F.col("__area"), config)).alias("valid"),
    )


def loss_counts(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: raw rows, rows passing the unit filter, rows also passing the validity rules.

    Reads only the price and area columns of the raw table.
    """
    checked = checked_prices(raw.select("price_per_m2", "area"), config)
    return checked.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("unit_ok").alias("priced_rows"),
        F.count_if("valid").alias("valid_rows"),
    )


def quarantine_invalid_listings(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every raw row the cleaning rejects, with the first rule it fails.

    Rules in order: 'unit' (no accepted unit in the price text), 'missing'
    (price or area does not parse), 'range' (area not above zero or price out
    of bounds).  The raw columns are kept beside the reason and parsed values.
    """
    unit_ok = F.coalesce(price_unit_present("price_per_m2", [u for u, _ in config.price_units]), F.lit(False))
    parsed = computed_once(raw, {
        "parsed_price": parse_price("price_per_m2", config.price_units), "parsed_area": parse_measure("area"),
    })
    p, a = F.col("parsed_price"), F.col("parsed_area")
    reason = (
        F.when(~unit_ok, F.lit("unit"))
        .when(p.isNull() | a.isNull() | F.isnan(p) | F.isnan(a), F.lit("missing"))
        .when(~validity_condition(p, a, config), F.lit("range"))
    )
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def duplicate_listing_groups(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups of valid parsed rows equal in all twelve columns that hold more than one row.

    ``copies`` is the group size and ``first_row_no`` its smallest row number;
    the sum of ``copies - 1`` is the number of rows deduplication removes.
    """
    valid = parsed_valid_rows(raw, config)
    # groupBy treats NULL keys as equal, as dropDuplicates does.
    return (
        valid.groupBy(*CLEANED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_no").alias("first_row_no"))
        .where(F.col("copies") > 1)
    )
