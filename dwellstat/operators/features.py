"""Preparation: median fills, category fills, the unit-price fence and derived columns.

Fitting is separate from applying: the fitting job returns small driver
values from one aggregate, and the ``apply`` side is a projection or a
filter with those values as literals, so the fitted preparation can be reused
on other rows (for example newly delivered feed listings).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from dwellstat.config import (
    CATEGORY_COLUMNS, DEFAULT_CONFIG, PROCESSED_COLUMNS, ListingConfig,
)


@dataclass(frozen=True)
class PriceFences:
    """Quartiles of unit price and the fences derived from them."""

    q1: float
    q3: float
    lower: float
    upper: float


def impute_medians(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Fills NULLs of each column with its fitted value; integer columns keep their type."""
    types = dict(df.dtypes)
    exprs = {}
    for c, v in fills.items():
        if v is None or c not in types:
            continue
        value = F.lit(v).cast(types[c])
        exprs[c] = F.coalesce(F.col(c), value)
    return df.withColumns(exprs) if exprs else df


def impute_categories(
    df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, value: str = DEFAULT_CONFIG.unknown_category
) -> DataFrame:
    """Fills NULL categories with ``value``."""
    return df.fillna(value, subset=[c for c in cols if c in df.columns])


def remove_iqr_outliers(df: DataFrame, fences: PriceFences | None, col: str = "price_per_m2") -> DataFrame:
    """Keeps rows inside the fences; with no fences (empty input) nothing is kept."""
    if fences is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(fences.lower), F.lit(fences.upper)))


def add_total_price(df: DataFrame) -> DataFrame:
    """Adds ``total_price_million = price_per_m2 * area``, the regression target."""
    return df.withColumn("total_price_million", F.col("price_per_m2") * F.col("area"))


def add_total_rooms(df: DataFrame) -> DataFrame:
    """Adds ``total_rooms = bedrooms + floors`` truncated toward zero; NULL if either is NULL."""
    total = F.col("bedrooms").cast("double") + F.col("floors")
    return df.withColumn("total_rooms", total.try_cast(IntegerType()))


def add_legal_flag(df: DataFrame, titled: str = DEFAULT_CONFIG.titled_status) -> DataFrame:
    """Adds ``has_legal``: 1 when legal status equals ``titled`` exactly, else 0 (NULL included)."""
    return df.withColumn("has_legal", F.col("legal_status").eqNullSafe(F.lit(titled)).cast("int"))


def add_derived_columns(df: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds the three model columns in one projection."""
    return add_legal_flag(add_total_rooms(add_total_price(df)), config.titled_status)


@dataclass(frozen=True)
class FittedPreparation:
    """Everything preparation learns from the cleaned rows."""

    fills: dict
    fences: PriceFences | None


def apply_fills(df: DataFrame, fitted: FittedPreparation, config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Median and category fills, then the derived columns; no fence."""
    filled = impute_categories(impute_medians(df, fitted.fills), CATEGORY_COLUMNS, config.unknown_category)
    return add_derived_columns(filled, config)


def apply_preparation(
    cleaned: DataFrame, fitted: FittedPreparation, config: ListingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fills, fence and derived columns, in the fifteen processed columns."""
    filled = impute_categories(impute_medians(cleaned, fitted.fills), CATEGORY_COLUMNS, config.unknown_category)
    fenced = remove_iqr_outliers(filled, fitted.fences)
    return add_derived_columns(fenced, config).select(*PROCESSED_COLUMNS)
