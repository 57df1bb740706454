"""Defaults of the listing jobs: column names, units, bounds and model settings.

Every operator takes its columns and thresholds as arguments; these are the
values the jobs pass when a caller gives none.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text columns of a raw listing, in table order, after the two bookkeeping
# columns row_no and ingested_at.
RAW_TEXT_COLUMNS = (
    "date", "address", "district", "ward", "house_type", "legal_status",
    "floors", "bedrooms", "area", "length", "width", "price_per_m2",
)

# The twelve columns of a cleaned listing, in table order.
CLEANED_COLUMNS = RAW_TEXT_COLUMNS

CATEGORY_COLUMNS = ("district", "ward", "house_type", "legal_status")
MEASURE_COLUMNS = ("area", "length", "width", "floors")
COUNT_COLUMNS = ("bedrooms",)
# Header of a scraped CSV export, by column name.
RAW_HEADERS = {
    "date": "Ngày", "address": "Địa chỉ", "district": "Quận", "ward": "Huyện", "house_type": "Loại hình nhà ở",
    "legal_status": "Giấy tờ pháp lý", "floors": "Số tầng", "bedrooms": "Số phòng ngủ", "area": "Diện tích",
    "length": "Dài", "width": "Rộng", "price_per_m2": "Giá/m2",
}

NUMERIC_COLUMNS = ("area", "length", "width", "floors", "bedrooms", "price_per_m2")

# Columns the processed table adds to the cleaned ones.
DERIVED_COLUMNS = ("total_price_million", "total_rooms", "has_legal")
PROCESSED_COLUMNS = CLEANED_COLUMNS + DERIVED_COLUMNS

# The eleven columns exported for the report stage.
ANALYSIS_COLUMNS = (
    "district", "ward", "house_type", "legal_status", "area", "length", "width",
    "floors", "bedrooms", "price_per_m2", "total_price_million",
)

# Ten model features, in vector order.
FEATURE_COLUMNS = (
    "area", "length", "width", "floors", "bedrooms", "total_rooms", "has_legal",
    "district_idx", "ward_idx", "house_type_idx",
)
INDEXED_COLUMNS = ("district", "ward", "house_type")

# Columns of the prediction extract and the scored test rows.
EXTRACT_COLUMNS = (
    "district", "ward", "area", "bedrooms", "floors", "price_per_m2",
    "total_price_million", "prediction",
)

# Correlation matrix columns.
CORRELATION_COLUMNS = (
    "area", "length", "width", "floors", "bedrooms", "price_per_m2", "total_price_million",
)

# Price units as they appear in the text (NFC), in the order they are tested,
# with their multiplier to millions of VND: "triệu" is a million, "tỷ" a billion.
PRICE_UNITS = (("triệu", 1.0), ("tỷ", 1000.0))

# Lower-cased phrase meaning "more than"; such bedroom counts become 10.
OPEN_ENDED_PHRASE = "nhiều hơn"
OPEN_ENDED_COUNT = 10

# Listing date formats, tried in order: ISO and day/month/year.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Legal status text that means a title deed is held.
TITLED_STATUS = "Đã có sổ"

# Fill value for missing categories.
UNKNOWN_CATEGORY = "Unknown"

# Candidate model names, in tie-break order.
MODEL_NAMES = ("Linear Regression", "Decision Tree", "Random Forest")


@dataclass(frozen=True)
class ListingConfig:
    """Thresholds and model settings of the listing jobs."""

    price_units: tuple = PRICE_UNITS
    min_price: float = 1.0
    max_price: float = 5000.0
    min_area_exclusive: float = 0.0
    median_relative_error: float = 0.05
    fence_relative_error: float = 0.01
    fence_k: float = 1.5
    titled_status: str = TITLED_STATUS
    unknown_category: str = UNKNOWN_CATEGORY
    split_weights: tuple = (0.8, 0.2)
    seed: int = 42
    linear_max_iter: int = 100
    linear_reg_param: float = 0.1
    tree_max_depth: int = 8
    forest_num_trees: int = 100
    forest_max_depth: int = 10
    max_bins: int = 512
    # Node statistics one task may hold while trees grow.  Every task allocates up
    # to this much at once, and the forest's draws depend on it, so it is a setting
    # and never derived from the machine.
    tree_max_memory_mb: int = 64
    # Partitions of the training rows; the forest's bootstrap draws depend on them.
    training_partitions: int = 32
    tree_cache_node_ids: bool = True
    # Trees a forest grows at once; what it holds per row grows with them.
    forest_trees_at_once: int = 20
    extract_rows: int = 1000
    sample_rows: int = 3000
    histogram_bins: int = 50
    whisker: float = 1.5
    top_k: int = 10


DEFAULT_CONFIG = ListingConfig()
