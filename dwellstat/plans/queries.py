"""Named listing queries: each takes a session and a folder of input tables.

A folder holds ``listings.parquet``, ``listing_feed.parquet``,
``header_aliases.parquet`` and ``feature_labels.parquet``.  Queries that need
the cleaned, processed or trained stages run the jobs of ``plans.jobs`` once
per session and input folder and share their stored outputs, so asking for
twenty reports trains the models once.  Every query returns a DataFrame; none
collects a table to the Spark driver.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dwellstat.config import (
    ANALYSIS_COLUMNS, CLEANED_COLUMNS, DEFAULT_CONFIG, FEATURE_COLUMNS,
    MODEL_NAMES, NUMERIC_COLUMNS, ListingConfig,
)
from dwellstat.functions.parsing import parse_count, parse_measure, parse_price
from dwellstat.operators import cleaning, market, profiling, quantiles, reports, spellings
from dwellstat.operators.partitioning import spread
from dwellstat.operators.price_index import like_for_like_index
from dwellstat.operators.models import features_as_array, index_table, regression_metrics
from dwellstat.operators.sampling import sample_rows as draw_sample
from dwellstat.plans import jobs
from dwellstat.schemas import ANALYSIS_EXTRACT, CLEANED_LISTINGS, PROCESSED_LISTINGS, RAW_LISTINGS
from dwellstat.sources.files import (
    export_csv, read_partitioned, read_snapshot, read_typed_csv, write_partitioned, write_snapshot,
)
from dwellstat.sources.storage import new_run_dir

QUARTILES = (0.25, 0.5, 0.75)


def table_path(sf_dir: str, name: str) -> str:
    """Location of one input table inside a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def raw_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw listings in their declared column order and types, spread over all cores."""
    return spread(read_table(spark, sf_dir, "listings").select(*RAW_LISTINGS.fieldNames()))


# ---------------------------------------------------------------------------
# Shared stage runs


@dataclass
class ListingRun:
    """Stored outputs of the clean, prepare and train jobs for one input folder."""

    folder: str
    cleaned: jobs.CleanResult | None = None
    prepared: jobs.PrepareResult | None = None
    parts: jobs.SplitResult | None = None
    trained: jobs.TrainResult | None = None


_RUNS: dict = {}
_LOCK = threading.Lock()


def _input_signature(spark: SparkSession, path: str) -> str:
    """A digest of the input's files, their sizes and times, on any file system Spark reads."""
    # The files' contents are not read: only their listing is.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return f"{path}@{count}-{digest}"


def listing_run(spark: SparkSession, sf_dir: str, stage: str = "train",
                config: ListingConfig = DEFAULT_CONFIG) -> ListingRun:
    """The stage outputs for ``sf_dir`` up to ``stage`` ('clean', 'prepare', 'split' or 'train'), computed once."""
    key = (spark.sparkContext.applicationId, _input_signature(spark, table_path(sf_dir, "listings")), config)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            run = ListingRun(folder=new_run_dir(spark, "listing-run"))
            _RUNS[key] = run
        if run.cleaned is None:
            run.cleaned = jobs.clean(raw_listings(spark, sf_dir), f"{run.folder}/cleaned", config)
        if stage in ("prepare", "split", "train") and run.prepared is None:
            run.prepared = jobs.prepare(run.cleaned.table(spark), f"{run.folder}/processed", config)
        if stage in ("split", "train") and run.parts is None:
            run.parts = jobs.split(run.prepared.table(spark), f"{run.folder}/model", config)
        if stage == "train" and run.trained is None:
            run.trained = jobs.train(run.parts, run.prepared.table(spark), f"{run.folder}/model", config)
        return run


def forget_runs() -> None:
    """Drops the remembered stage outputs, so the next query runs the jobs again."""
    with _LOCK:
        _RUNS.clear()


def cleaned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return listing_run(spark, sf_dir, "clean").cleaned.table(spark)


def processed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return listing_run(spark, sf_dir, "prepare").prepared.table(spark)


def analysis_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.analysis_extract(processed_table(spark, sf_dir), ANALYSIS_COLUMNS)


# ---------------------------------------------------------------------------
# Parsing and cleaning


def normalize_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw unit price in millions of VND per m²."""
    return raw_listings(spark, sf_dir).select("row_no", parse_price("price_per_m2").alias("price_per_m2"))


def normalize_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw area, length, width and floors text as a number."""
    return raw_listings(spark, sf_dir).select(
        "row_no", *[parse_measure(c).alias(c) for c in ("area", "length", "width", "floors")]
    )


def normalize_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw bedroom text as a whole count."""
    return raw_listings(spark, sf_dir).select("row_no", parse_count("bedrooms").alias("bedrooms"))


def keep_priced_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw listings whose price names million or billion."""
    return cleaning.keep_priced_rows(raw_listings(spark, sf_dir))


def clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned snapshot, as written and read back."""
    return cleaned_table(spark, sf_dir)


def quarantine_invalid_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected raw listings with the first rule they fail; the full rows go to a quarantine table."""
    rejected = cleaning.quarantine_invalid_listings(raw_listings(spark, sf_dir))
    path = new_run_dir(spark, "quarantine")
    write_snapshot(rejected, path)
    return spark.read.parquet(path).select(
        "row_no", "reason", F.col("parsed_price").alias("price_per_m2"), F.col("parsed_area").alias("area")
    )


def duplicate_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed listings that occur more than once, with their copy counts."""
    return cleaning.duplicate_listing_groups(raw_listings(spark, sf_dir)).select(
        *CLEANED_COLUMNS, F.col("copies").cast("long"), F.col("first_row_no").cast("long")
    )


def row_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows before and after the unit filter, validity rules, deduplication and price fence."""
    run = listing_run(spark, sf_dir, "prepare")
    c, p = run.cleaned, run.prepared
    steps = [
        ("unit_filter", c.raw_rows, c.priced_rows),
        ("validity", c.priced_rows, c.valid_rows),
        ("duplicates", c.valid_rows, c.cleaned_rows),
        ("outliers", p.rows_before, p.rows_after),
    ]
    return loss_frame(spark, steps)


def loss_frame(spark: SparkSession, steps) -> DataFrame:
    rows = [(s, int(b), int(a), int(b) - int(a)) for s, b, a in steps]
    return spark.createDataFrame(
        rows, "step string, rows_before bigint, rows_after bigint, rows_removed bigint"
    )


# ---------------------------------------------------------------------------
# Profiles of raw and cleaned rows


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row and column counts of the raw and cleaned listings."""
    return profiling.table_shape(raw_listings(spark, sf_dir), "raw").unionByName(
        profiling.table_shape(cleaned_table(spark, sf_dir), "cleaned")
    )


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.null_profile(cleaned_table(spark, sf_dir))


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.numeric_summary(cleaned_table(spark, sf_dir), NUMERIC_COLUMNS)


def raw_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.raw_null_profile(raw_listings(spark, sf_dir))


def unparsed_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.unparsed_value_report(raw_listings(spark, sf_dir))


def price_unit_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.price_unit_breakdown(raw_listings(spark, sf_dir))


def category_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.category_spelling_variants(raw_listings(spark, sf_dir))


def approx_distinct_wards(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.approx_distinct_wards(cleaned_table(spark, sf_dir)).select(
        "district", F.col("wards").cast("long")
    )


def category_cardinality_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.category_cardinality_check(processed_table(spark, sf_dir))


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unit-price quartiles within 1% rank error."""
    return quantiles.approx_quantiles(
        cleaned_table(spark, sf_dir), "price_per_m2", QUARTILES, DEFAULT_CONFIG.fence_relative_error
    )


def exact_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles of the six numeric cleaned columns."""
    return quantiles.exact_quantiles(cleaned_table(spark, sf_dir), NUMERIC_COLUMNS, QUARTILES)


def district_price_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate unit-price quartiles per district, merged from per-task sketches."""
    q = quantiles.grouped_approx_quantiles(
        cleaned_table(spark, sf_dir), ["district"], "price_per_m2", QUARTILES, DEFAULT_CONFIG.fence_relative_error
    )
    return q.select("district", F.col("n").cast("long"), F.col("q0").alias("q1"),
                    F.col("q1").alias("median"), F.col("q2").alias("q3"))


def imputation_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six fill values preparation fitted."""
    fills = listing_run(spark, sf_dir, "prepare").prepared.fitted.fills
    return spark.createDataFrame(
        [(c, fills.get(c)) for c in NUMERIC_COLUMNS], "column_name string, fill_value double"
    )


def price_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quartiles and fences preparation fitted; no row when there were no prices."""
    f = listing_run(spark, sf_dir, "prepare").prepared.fitted.fences
    rows = [] if f is None else [(f.q1, f.q3, f.lower, f.upper)]
    return spark.createDataFrame(rows, "q1 double, q3 double, lower double, upper double")


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.preview(cleaned_table(spark, sf_dir))


# ---------------------------------------------------------------------------
# Preparation and stored tables


def prepare_listing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The processed table, as written partitioned by district and read back."""
    return processed_table(spark, sf_dir)


def district_listing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten districts with the most processed listings and their mean unit price."""
    return reports.district_price_summary(processed_table(spark, sf_dir)).select(
        "district", F.col("listings").cast("long"), "avg_price_per_m2"
    )


def refresh_listing_tables(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                           config: ListingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleans and prepares from the raw rows, replacing both stored tables whole.

    The two tables live in one fixed folder per input (under the warehouse
    directory unless ``out_dir`` is given), so a run in a later session replaces
    them too.
    """
    if out_dir is None:
        digest = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        out_dir = f"{warehouse}/listing-tables-{digest}"
    cleaned = jobs.clean(raw_listings(spark, sf_dir), f"{out_dir}/cleaned", config)
    prepared = jobs.prepare(cleaned.table(spark), f"{out_dir}/processed", config)
    return prepared.table(spark)


def snapshot_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the cleaned rows twice to one location and reads the location back."""
    cleaned = cleaned_table(spark, sf_dir)
    path = new_run_dir(spark, "snapshot")
    write_snapshot(cleaned, path)
    write_snapshot(cleaned, path)
    back = read_snapshot(spark, path, CLEANED_LISTINGS)
    if back.count() != cleaned.count():
        raise jobs.ReadBackMismatch("snapshot read back with a different row count")
    return back


def partitioned_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the processed rows partitioned by district and reads them back by schema."""
    processed = processed_table(spark, sf_dir)
    path = new_run_dir(spark, "partitioned")
    write_partitioned(processed, path, "district")
    return read_partitioned(spark, path, PROCESSED_LISTINGS, "district")


def csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exports the analysis extract as CSV and loads it back with its types."""
    path = new_run_dir(spark, "analysis-csv")
    export_csv(analysis_rows(spark, sf_dir), path)
    return read_typed_csv(spark, path, ANALYSIS_EXTRACT)


# ---------------------------------------------------------------------------
# Reports over processed rows


def analysis_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eleven analysis columns of every processed row, also written as CSV."""
    rows = analysis_rows(spark, sf_dir)
    export_csv(rows, new_run_dir(spark, "analysis-csv"))
    return rows


def ward_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.ward_price_summary(processed_table(spark, sf_dir)).select(
        "district", "ward", F.col("listings").cast("long"), "avg_price_per_m2"
    )


def house_type_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.house_type_price_summary(processed_table(spark, sf_dir))


def legal_status_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing count, mean unit price and mean total price per legal status of the prepared rows."""
    return reports.legal_status_price_summary(processed_table(spark, sf_dir))


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.histogram(analysis_rows(spark, sf_dir))


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.box_stats(analysis_rows(spark, sf_dir), "legal_status")


def district_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.box_stats(analysis_rows(spark, sf_dir), "district")


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.correlation_matrix(analysis_rows(spark, sf_dir))


def monthly_district_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned listings and their mean unit price per district and listing month."""
    return reports.monthly_group_prices(cleaned_table(spark, sf_dir), "district", "date", "price_per_m2")


def top_groups_by_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_groups_by_mean(analysis_rows(spark, sf_dir))


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A seeded uniform sample of 3,000 analysis rows for the scatter chart."""
    rows = analysis_rows(spark, sf_dir).select("area", "total_price_million", "bedrooms")
    return draw_sample(rows, DEFAULT_CONFIG.sample_rows, DEFAULT_CONFIG.seed)


# ---------------------------------------------------------------------------
# Models


def trained(spark: SparkSession, sf_dir: str) -> jobs.TrainResult:
    return listing_run(spark, sf_dir, "train").trained


def train_compare_price_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.results_frame(spark, trained(spark, sf_dir))


def select_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = trained(spark, sf_dir)
    return jobs.results_frame(spark, t).where(F.col("model") == MODEL_NAMES[t.best_position])


def split_parts(spark: SparkSession, sf_dir: str) -> jobs.SplitResult:
    return listing_run(spark, sf_dir, "split").parts


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The processed rows with their stored 'train' or 'test' mark."""
    return spark.read.parquet(split_parts(spark, sf_dir).rows_path)


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    parts = split_parts(spark, sf_dir)
    return index_table(parts.indexer, spark.read.parquet(parts.rows_path).where(F.col("split") == "train"))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored feature vectors and labels of both parts of the split."""
    return features_as_array(spark.read.parquet(split_parts(spark, sf_dir).assembled_path).select("split", "features", "label"))


def linear_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ridge model's ten coefficients in vector order, then its intercept."""
    lr = trained(spark, sf_dir).models[MODEL_NAMES.index("Linear Regression")]
    rows = [(n, float(w)) for n, w in zip(FEATURE_COLUMNS, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = trained(spark, sf_dir)
    return jobs.score_best(t, jobs.test_rows(spark, t))


def regression_metrics_of_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """RMSE, R² and MAE of the best model on the held-out rows."""
    return regression_metrics(score_listings(spark, sf_dir)).select(
        F.col("n").cast("long"), "rmse", "r2", "mae"
    )


def residuals_by_district(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.residuals_by_district(score_listings(spark, sf_dir)).select(
        "district", F.col("n").cast("long"), "rmse", "mae", "bias"
    )


def prediction_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported best-model predictions (at most 1,000 held-out rows), read back."""
    t = trained(spark, sf_dir)
    return read_typed_csv(spark, t.exports["predictions"], jobs.REPORT_SCHEMAS["predictions"])


def prediction_extent(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.prediction_extent(prediction_extract(spark, sf_dir))


def feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exported forest importances, read back."""
    t = trained(spark, sf_dir)
    return read_typed_csv(spark, t.exports["importances"], jobs.REPORT_SCHEMAS["importances"])


def labelled_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "feature_labels")
    return reports.attach_labels(feature_importances(spark, sf_dir), labels, "feature").select(
        "feature", "importance", "label"
    )


CHART_ROWS = StructType([
    StructField("chart", StringType()), StructField("series", StringType()),
    StructField("label", StringType()), StructField("x", DoubleType()), StructField("y", DoubleType()),
])


def report_chart_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The data of the eight report charts, from the exported CSV tables, in one long table.

    chart: price_histogram (x = bin lower bound, y = count), district_mean_price,
    legal_status_box (one row per statistic), area_price_scatter (3,000 rows),
    correlation (label = column pair), model_comparison (one row per metric),
    actual_vs_predicted (the extract plus the identity line's two ends) and
    feature_importance (ascending, with display labels).
    """
    t = trained(spark, sf_dir)
    analysis = read_typed_csv(spark, t.exports["analysis"], jobs.REPORT_SCHEMAS["analysis"])
    predictions = read_typed_csv(spark, t.exports["predictions"], jobs.REPORT_SCHEMAS["predictions"])
    results = read_typed_csv(spark, t.exports["results"], jobs.REPORT_SCHEMAS["results"])
    importances = read_typed_csv(spark, t.exports["importances"], jobs.REPORT_SCHEMAS["importances"])
    labels = read_table(spark, sf_dir, "feature_labels")

    def rows(df, chart, series, label, x, y):
        return df.select(
            F.lit(chart).alias("chart"), series.cast("string").alias("series"), label.cast("string").alias("label"),
            x.cast("double").alias("x"), y.cast("double").alias("y"),
        )

    hist = reports.histogram(analysis)
    box = reports.box_stats(analysis, "legal_status")
    box_long = box.select("legal_status", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v"))
        for s in ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    ])))
    metrics = results.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in ("rmse", "r2", "mae")
    ])))
    extent = reports.prediction_extent(predictions)
    labelled = reports.attach_labels(importances, labels, "feature")
    parts = [
        rows(hist, "price_histogram", F.col("column_name"), F.col("bin"), F.col("lower"), F.col("count")),
        rows(reports.top_groups_by_mean(analysis), "district_mean_price", F.lit("total_price_million"),
             F.col("district"), F.lit(None), F.col("mean_total_price_million")),
        rows(box_long, "legal_status_box", F.col("stat"), F.col("legal_status"), F.lit(None), F.col("v")),
        rows(draw_sample(analysis.select("area", "total_price_million", "bedrooms")), "area_price_scatter",
             F.col("bedrooms"), F.lit(None), F.col("area"), F.col("total_price_million")),
        rows(reports.correlation_matrix(analysis), "correlation", F.col("col_a"), F.col("col_b"),
             F.lit(None), F.col("corr")),
        rows(metrics, "model_comparison", F.col("metric"), F.col("model"), F.lit(None), F.col("v")),
        rows(predictions, "actual_vs_predicted", F.col("district"), F.lit("prediction"),
             F.col("total_price_million"), F.col("prediction")),
        rows(extent, "actual_vs_predicted", F.lit("identity"), F.lit("extent"), F.col("lo"), F.col("hi")),
        rows(labelled.orderBy("importance"), "feature_importance", F.col("feature"), F.col("label"),
             F.lit(None), F.col("importance")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# CSV feed


def feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "listing_feed"))


def header_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "header_aliases")


def relisting_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Homes listed again on later days, with the time on offer and the price at both ends."""
    return market.relisting_history(cleaned_table(spark, sf_dir))


def merge_category_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned listings with one spelling per category label, and the replacements as a table beside them."""
    cleaned, path = cleaned_table(spark, sf_dir), new_run_dir(spark, "merged-spellings")
    write_snapshot(spellings.replaced_spellings(cleaned), f"{path}/replacements")
    write_snapshot(spellings.merge_spellings(cleaned, spark.read.parquet(f"{path}/replacements")), f"{path}/cleaned")
    return read_snapshot(spark, f"{path}/cleaned", CLEANED_LISTINGS)


def like_for_like_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unit prices month by month for homes of like kind and place, beside the plain mean."""
    return like_for_like_index(cleaned_table(spark, sf_dir))
