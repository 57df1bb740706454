"""Declared schemas of every stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from dwellstat.config import RAW_TEXT_COLUMNS

RAW_LISTINGS = StructType(
    [StructField("row_no", LongType()), StructField("ingested_at", TimestampType())]
    + [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
)

_CLEANED_TYPES = {
    "date": StringType(), "address": StringType(), "district": StringType(),
    "ward": StringType(), "house_type": StringType(), "legal_status": StringType(),
    "floors": DoubleType(), "bedrooms": IntegerType(), "area": DoubleType(),
    "length": DoubleType(), "width": DoubleType(), "price_per_m2": DoubleType(),
}

CLEANED_LISTINGS = StructType([StructField(c, t) for c, t in _CLEANED_TYPES.items()])

PROCESSED_LISTINGS = StructType(
    CLEANED_LISTINGS.fields
    + [
        StructField("total_price_million", DoubleType()),
        StructField("total_rooms", IntegerType()),
        StructField("has_legal", IntegerType()),
    ]
)

ANALYSIS_EXTRACT = StructType(
    [StructField(c, _CLEANED_TYPES.get(c, DoubleType())) for c in (
        "district", "ward", "house_type", "legal_status", "area", "length", "width",
        "floors", "bedrooms", "price_per_m2", "total_price_million",
    )]
)

PREDICTION_EXTRACT = StructType(
    [StructField(c, _CLEANED_TYPES.get(c, DoubleType())) for c in (
        "district", "ward", "area", "bedrooms", "floors", "price_per_m2",
        "total_price_million", "prediction",
    )]
)

MODEL_RESULTS = StructType([
    StructField("model", StringType()), StructField("rmse", DoubleType()),
    StructField("r2", DoubleType()), StructField("mae", DoubleType()),
])

FEATURE_IMPORTANCES = StructType([
    StructField("feature", StringType()), StructField("importance", DoubleType()),
])

RAW_FEED = StructType([
    StructField("line_id", LongType()), StructField("file_name", StringType()),
    StructField("line_no", IntegerType()), StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

INGESTED_FEED = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS]
)
