"""Profiles of raw and cleaned listings: shapes, NULLs, summaries and data-quality counts.

Each profile is one aggregate over the table (a few counters per column),
computed map-side on every task and combined after one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellstat.config import (
    CATEGORY_COLUMNS, DEFAULT_CONFIG, INDEXED_COLUMNS, NUMERIC_COLUMNS, ListingConfig,
)
from dwellstat.functions.parsing import parse_count, parse_measure, parse_price
from dwellstat.functions.unicode import nfc


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """One row (stage, row_count, column_count)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(stage).alias("stage"), F.col("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding each column's NULL count under the column's own name; NaN is a value."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def numeric_summary(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per column: non-NULL count, mean, sample standard deviation, min and max."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        ) for c in cols
    ])
    return wide.select(F.inline(rows))


def raw_null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blank strings (empty or white space only) and the exact text 'NaN'."""
    types = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if types[c] == "string":
            aggs.append(F.count_if(F.regexp_like(col, F.lit(r"^\s*$"))).alias(f"{c}__blanks"))
            aggs.append(F.count_if(col == F.lit("NaN")).alias(f"{c}__nan"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blanks"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__nan"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blanks").cast("long").alias("blanks"), F.col(f"{c}__nan").cast("long").alias("nan_text"),
        ) for c in df.columns
    ])
    return wide.select(F.inline(rows))


def unparsed_value_report(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per raw numeric column: present (non-NULL) values and present values that do not parse."""
    parsers = {
        "price_per_m2": lambda c: parse_price(c, config.price_units),
        "area": parse_measure, "length": parse_measure, "width": parse_measure,
        "floors": parse_measure, "bedrooms": parse_count,
    }
    aggs = []
    for c, parse in parsers.items():
        aggs.append(F.count(F.col(c)).alias(f"{c}__present"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse(c).isNull()).alias(f"{c}__unparsed"))
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__unparsed").alias("unparsed"))
        for c in parsers
    ])
    return wide.select(F.inline(rows))


def price_unit_breakdown(raw: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows by the unit their price text names, with parsed and in-range counts per class."""
    col = F.col("price_per_m2")
    million, billion = config.price_units[0][0], config.price_units[1][0]
    unit_class = (
        F.when(col.isNull(), F.lit("null"))
        .when(col.contains(million), F.lit("million"))
        .when(col.contains(billion), F.lit("billion"))
        .when(F.lower(col).contains(million), F.lit("million_other_case"))
        .otherwise(F.lit("other"))
    )
    price = parse_price("price_per_m2", config.price_units)
    return (
        raw.select(unit_class.alias("unit_class"), price.alias("p"))
        .groupBy("unit_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("p").alias("parsed"),
            F.count_if(F.col("p").between(config.min_price, config.max_price)).alias("in_range"),
        )
    )


def canonical_label(col: str) -> Column:
    """A label trimmed of white space, in composed Unicode and lower case."""
    return F.lower(nfc(F.regexp_replace(F.col(col), r"^\s+|\s+$", "")))


def category_spelling_variants(raw: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Category values that differ only in case, surrounding white space or Unicode composition.

    Rows are first counted per distinct raw value (one map-side aggregate);
    the canonical form (trimmed, NFC, lower-cased) is computed on those few
    distinct values only.
    """
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("s")).select("s.column_name", "s.value").where(F.col("value").isNotNull())
    distinct = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return (
        distinct.withColumn("canonical", canonical_label("value"))
        .groupBy("column_name", "canonical")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.col("spellings") >= 2)
        .select("column_name", "canonical", "spellings", F.col("rows").cast("long"))
    )


def category_cardinality_check(
    df: DataFrame, cols: Sequence[str] = INDEXED_COLUMNS, max_bins: int = DEFAULT_CONFIG.max_bins
) -> DataFrame:
    """Per model category: distinct labels and whether trees with ``max_bins`` bins can take them."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("labels")) for c in cols])
    return wide.select(F.inline(rows)).select(
        "column_name", "labels", (F.col("labels") <= max_bins - 1).alias("fits")
    )


def approx_distinct_wards(df: DataFrame, by: str = "district", col: str = "ward", rsd: float = 0.02) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct non-NULL values of ``col``."""
    return df.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias("wards"))
