"""The end-to-end listing jobs: clean, prepare and train, in that order.

Each job reads what the previous one wrote, writes its own table and returns
small driver-side reports (counts, fill values, fences, metrics) gathered
while the data is written or from a cheap pass over stored columns.

Every table a job writes goes under one run folder, given by the caller or
made fresh under the session's checkpoint directory (a shared location on a
cluster).  Later stages read the written tables back, so a lost executor only
recomputes from stored files, never from a long lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dwellstat.config import (
    ANALYSIS_COLUMNS, CLEANED_COLUMNS, DEFAULT_CONFIG, EXTRACT_COLUMNS, FEATURE_COLUMNS,
    INDEXED_COLUMNS, MODEL_NAMES, RAW_HEADERS, ListingConfig,
)
from dwellstat.functions.parsing import price_unit_present
from dwellstat.operators.cleaning import (
    deduplicate, drop_index_column, loss_counts, parse_listing_columns, standardize_columns, validity_condition,
)
from dwellstat.operators.features import (
    FittedPreparation, PriceFences, apply_fills, apply_preparation, impute_medians,
)
from dwellstat.operators.models import (
    assemble_features, candidate_models, compare_models, feature_importances,
    fit_candidate, fit_category_indexer, placed_by_content, select_best_model,
)
from dwellstat.operators.quantiles import accuracy_for, clean_value
from dwellstat.operators.reports import analysis_extract, prediction_extract
from dwellstat.operators.sampling import train_test_split
from dwellstat.schemas import (
    ANALYSIS_EXTRACT, CLEANED_LISTINGS, FEATURE_IMPORTANCES, MODEL_RESULTS, PREDICTION_EXTRACT,
    PROCESSED_LISTINGS,
)
from dwellstat.sources.files import (
    export_csv, read_partitioned, read_raw_csv, read_snapshot, write_partitioned, write_snapshot,
)
from dwellstat.sources.storage import new_run_dir


log = logging.getLogger(__name__)


class ReadBackMismatch(RuntimeError):
    """A table read back holds a different number of rows than was written."""


@dataclass
class CleanResult:
    """The cleaned snapshot and what cleaning reported."""

    path: str
    raw_rows: int
    priced_rows: int
    valid_rows: int
    cleaned_rows: int
    null_counts: dict
    price_summary: dict

    def table(self, spark: SparkSession) -> DataFrame:
        return read_snapshot(spark, self.path, CLEANED_LISTINGS)


@dataclass
class PrepareResult:
    """The processed, district-partitioned table and what preparation reported."""

    path: str
    fitted: FittedPreparation
    rows_before: int
    rows_after: int

    def table(self, spark: SparkSession) -> DataFrame:
        return read_partitioned(spark, self.path, PROCESSED_LISTINGS, "district")


@dataclass
class TrainResult:
    """Fitted models, their held-out comparison and the exported report tables."""

    indexer: StringIndexerModel
    models: list
    results: list  # (model, position, rmse, r2, mae, n) in candidate order
    best_position: int
    split_path: str
    exports: dict = field(default_factory=dict)

    @property
    def best_model(self):
        return self.models[self.best_position]

    @property
    def forest(self):
        return self.models[MODEL_NAMES.index("Random Forest")]


def run_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder under the checkpoint directory."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, name)


def clean(raw: DataFrame, out_path: str, config: ListingConfig = DEFAULT_CONFIG) -> CleanResult:
    """Cleans raw listings into the Parquet snapshot at ``out_path``, replacing earlier output.

    One shuffle (the deduplication).  NULL counts and the unit-price summary are
    observed as the rows are written.  Row losses per step come from an aggregate
    over two raw columns: counters placed before a shuffle would count rows again
    when a lost executor's tasks are repeated.
    """
    spark = raw.sparkSession
    units = [u for u, _ in config.price_units]
    marked = raw.withColumn("__unit_ok", F.coalesce(price_unit_present("price_per_m2", units), F.lit(False)))
    parsed = parse_listing_columns(marked, config)
    valid = F.col("__unit_ok") & validity_condition(F.col("price_per_m2"), F.col("area"), config)
    cleaned = deduplicate(parsed.where(valid).select(*CLEANED_COLUMNS))
    out_obs = Observation("cleaned_rows")
    price = F.col("price_per_m2")
    observed = cleaned.observe(
        out_obs,
        F.count(F.lit(1)).alias("cleaned_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CLEANED_COLUMNS],
        F.count(price).alias("price_n"), F.avg(price).alias("price_mean"),
        F.stddev_samp(price).alias("price_stddev"), F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
    )
    write_snapshot(observed, out_path)
    r, o = loss_counts(raw, config).first(), out_obs.get
    read_back = read_snapshot(spark, out_path, CLEANED_LISTINGS).count()
    if read_back != o["cleaned_rows"]:
        raise ReadBackMismatch(f"wrote {o['cleaned_rows']} cleaned rows, read back {read_back}")
    return CleanResult(
        path=out_path, raw_rows=r["raw_rows"], priced_rows=r["priced_rows"], valid_rows=r["valid_rows"],
        cleaned_rows=o["cleaned_rows"],
        null_counts={c: o[f"null_{c}"] for c in CLEANED_COLUMNS},
        price_summary={k: o[f"price_{k}"] for k in ("n", "mean", "stddev", "min", "max")},
    )


def clean_csv(spark: SparkSession, csv_path: str, out_path: str, config: ListingConfig = DEFAULT_CONFIG) -> CleanResult:
    """Cleans a scraped CSV export: drops its index column, renames its headers, then as ``clean``.

    Empty fields are missing values.  The shape of the file as read is logged.
    """
    raw = read_raw_csv(spark, csv_path)
    log.info("read %d rows and %d columns from %s", raw.count(), len(raw.columns), csv_path)
    named = standardize_columns(drop_index_column(raw), {header: name for name, header in RAW_HEADERS.items()})
    return clean(named, out_path, config)


def fit_preparation_one_pass(cleaned: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> FittedPreparation:
    """The six median fill values and the unit-price fences from one aggregate.

    The fences belong to the filled table.  Filling changes the price column
    only where it is NULL, which cleaned rows never are; should there be any,
    the quartiles are taken again over the filled column.
    """
    numeric = ("area", "length", "width", "floors", "bedrooms", "price_per_m2")
    med_acc = accuracy_for(config.median_relative_error)
    fence_acc = accuracy_for(config.fence_relative_error)
    row = cleaned.agg(
        *[F.percentile_approx(clean_value(c), [0.5], med_acc).alias(c) for c in numeric],
        F.percentile_approx(clean_value("price_per_m2"), [0.25, 0.75], fence_acc).alias("_quartiles"),
        F.count_if(F.col("price_per_m2").isNull()).alias("_null_prices"),
    ).first()
    fills = {c: (None if row[c] is None or row[c][0] is None else float(row[c][0])) for c in numeric}
    quartiles = row["_quartiles"]
    if row["_null_prices"] and fills["price_per_m2"] is not None:
        filled = impute_medians(cleaned.select("price_per_m2"), {"price_per_m2": fills["price_per_m2"]})
        quartiles = filled.agg(
            F.percentile_approx(clean_value("price_per_m2"), [0.25, 0.75], fence_acc)
        ).first()[0]
    fences = None
    if quartiles is not None and quartiles[0] is not None:
        q1, q3 = float(quartiles[0]), float(quartiles[1])
        iqr = q3 - q1
        fences = PriceFences(q1=q1, q3=q3, lower=q1 - config.fence_k * iqr, upper=q3 + config.fence_k * iqr)
    return FittedPreparation(fills=fills, fences=fences)


def prepare(
    cleaned: DataFrame, out_path: str, config: ListingConfig = DEFAULT_CONFIG,
    fitted: FittedPreparation | None = None,
) -> PrepareResult:
    """Fills, fences and derives the model columns; writes the table partitioned by district.

    Fitting is one aggregate; applying is one projection and filter written
    straight out, rebalanced on district so a large district spreads over
    several tasks and files.
    """
    spark = cleaned.sparkSession
    fitted = fitted or fit_preparation_one_pass(cleaned, config)
    write_partitioned(apply_preparation(cleaned, fitted, config), out_path, "district")
    rows_after = read_snapshot(spark, out_path, PROCESSED_LISTINGS).count()
    return PrepareResult(path=out_path, fitted=fitted, rows_before=cleaned.count(), rows_after=rows_after)


@dataclass
class SplitResult:
    """The stored split rows, their stored feature vectors and the fitted category indexes."""

    rows_path: str
    assembled_path: str
    indexer: StringIndexerModel


def split(processed: DataFrame, out_path: str, config: ListingConfig = DEFAULT_CONFIG) -> SplitResult:
    """Marks every row with a total price as training or held-out, then assembles the vectors.

    The written table fixes the split: every model and report reads the same
    rows however often a stage is recomputed.
    """
    rows = analysis_extract(processed, processed.columns)
    return assemble(train_test_split(rows, config.split_weights, config.seed), out_path, config)


def assemble(marked: DataFrame, out_path: str, config: ListingConfig = DEFAULT_CONFIG) -> SplitResult:
    """Stores rows marked 'train' or 'test' and their feature vectors; indexes come from training rows."""
    spark = marked.sparkSession
    rows_path, assembled_path = f"{out_path}/split", f"{out_path}/assembled"
    write_snapshot(marked, rows_path)
    rows = spark.read.parquet(rows_path)
    indexer = fit_category_indexer(rows.where(F.col("split") == "train"), INDEXED_COLUMNS, config.max_bins)
    keep = ["split", *[c for c in EXTRACT_COLUMNS if c != "prediction"]]
    write_snapshot(assemble_features(rows, indexer, keep=keep), assembled_path)
    return SplitResult(rows_path=rows_path, assembled_path=assembled_path, indexer=indexer)


def fit_and_compare(assembled: DataFrame, config: ListingConfig = DEFAULT_CONFIG) -> tuple[list, list]:
    """The three fitted candidates and their held-out results (model, position, rmse, r2, mae, n).

    All three read one persisted copy of the training rows; the held-out rows are
    scored by all three in one pass and the metrics come from one grouped aggregate.
    """
    train_rows = placed_by_content(assembled.where(F.col("split") == "train"), config.training_partitions).persist(StorageLevel.DISK_ONLY)
    try:
        models = [fit_candidate(est, train_rows, config.forest_trees_at_once) for _, est in candidate_models(config)]
    finally:
        train_rows.unpersist()
    scored = score_all(models, assembled.where(F.col("split") == "test"))
    return models, [tuple(r) for r in compare_models(scored).orderBy("position").collect()]


def train(
    parts: SplitResult, processed: DataFrame, out_dir: str, config: ListingConfig = DEFAULT_CONFIG,
    export: bool = True,
) -> TrainResult:
    """Fits the three candidates on one split of ``processed`` and compares them on the held-out rows.

    With ``export``, the model results, the best model's predictions, the forest's
    importances and the analysis extract are written as CSV under ``out_dir``.
    """
    spark = processed.sparkSession
    models, results = fit_and_compare(spark.read.parquet(parts.assembled_path), config)
    best = select_best_model(spark.createDataFrame(results, "model string, position int, rmse double, r2 double, mae double, n bigint"))
    out = TrainResult(indexer=parts.indexer, models=models, results=results, best_position=best.first()["position"],
                      split_path=parts.assembled_path)
    if export:
        out.exports = export_reports(spark, out, processed, out_dir)
    return out


def score_all(models: list, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction_<i>`` for each model, all in one projection chain."""
    scored = rows
    for i, model in enumerate(models):
        model = model.copy()
        model.setPredictionCol(f"prediction_{i}")
        scored = model.transform(scored)
    return scored


def score_best(trained: TrainResult, rows: DataFrame) -> DataFrame:
    """Assembled rows scored by the best model, in the eight extract columns."""
    scored = trained.best_model.transform(rows)
    return scored.select(*[c if c != "total_price_million" else F.col("label").alias(c) for c in EXTRACT_COLUMNS])


def test_rows(spark: SparkSession, trained: TrainResult) -> DataFrame:
    """The assembled held-out rows."""
    return spark.read.parquet(trained.split_path).where(F.col("split") == "test")


def results_frame(spark: SparkSession, trained: TrainResult) -> DataFrame:
    """Model comparison rows (model, rmse, r2, mae) in candidate order."""
    return spark.createDataFrame([(m, rmse, r2, mae) for m, _, rmse, r2, mae, _ in trained.results], MODEL_RESULTS)


def importances_frame(spark: SparkSession, trained: TrainResult) -> DataFrame:
    """The forest's importances, highest first."""
    rows = feature_importances(trained.forest, FEATURE_COLUMNS)
    return spark.createDataFrame(rows, FEATURE_IMPORTANCES).orderBy(F.desc("importance"), "feature")


def export_reports(spark: SparkSession, trained: TrainResult, processed: DataFrame, out_dir: str) -> dict:
    """Writes the four report inputs as CSV with a header; returns their paths."""
    paths = {
        "results": f"{out_dir}/model_results_csv",
        "predictions": f"{out_dir}/predictions_csv",
        "importances": f"{out_dir}/feature_importances_csv",
        "analysis": f"{out_dir}/analysis_extract_csv",
    }
    export_csv(results_frame(spark, trained), paths["results"])
    export_csv(prediction_extract(score_best(trained, test_rows(spark, trained))), paths["predictions"])
    export_csv(importances_frame(spark, trained), paths["importances"])
    export_csv(analysis_extract(processed, ANALYSIS_COLUMNS), paths["analysis"])
    return paths


def prepare_new_rows(
    cleaned: DataFrame, fitted: FittedPreparation, config: ListingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cleaned rows filled with fitted values and given the model columns, without the fence."""
    return apply_fills(cleaned, fitted, config)


def predict_new_rows(trained: TrainResult, prepared: DataFrame) -> DataFrame:
    """Prices rows with the best model, using the indexes fitted on the training rows."""
    assembled = assemble_features(prepared, trained.indexer, keep=["district", "ward", "house_type", "area", "price_per_m2"])
    scored = trained.best_model.transform(assembled)
    return scored.select(
        "district", "ward", "house_type", "area", "price_per_m2",
        F.col("label").alias("total_price_million"), "prediction",
    )


REPORT_SCHEMAS = {
    "analysis": ANALYSIS_EXTRACT, "predictions": PREDICTION_EXTRACT,
    "results": MODEL_RESULTS, "importances": FEATURE_IMPORTANCES,
}
