"""Price models: category indexes, feature vectors, three regressors and their comparison.

The three candidates are fitted on one split with Spark ML, which trains
distributed (normal equations for the ridge fit, binned histograms for the
trees).  Category indexes are fitted once and shared by the three models;
their nominal metadata rides on the feature vector, so the trees split on
categories rather than on index order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor, LinearRegression, RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellstat.config import DEFAULT_CONFIG, FEATURE_COLUMNS, INDEXED_COLUMNS, MODEL_NAMES, ListingConfig
from dwellstat.operators.forest import grow_forest

MANY_ROWS = 500_000


class CategoryCardinalityError(ValueError):
    """A category has more labels than the tree models' bins can hold."""


def fit_category_indexer(
    train: DataFrame, cols: Sequence[str] = INDEXED_COLUMNS, max_bins: int = DEFAULT_CONFIG.max_bins
) -> StringIndexerModel:
    """Indexes labels by training frequency (0 = most frequent, ties by label).

    Unseen and NULL labels are scored as the label count.  Fails with a clear
    error when a column has more labels than trees with ``max_bins`` bins allow:
    they are counted up to that limit before any of them is gathered.
    """
    for c in cols:
        if train.select(c).where(F.col(c).isNotNull()).distinct().limit(max_bins).count() == max_bins:
            raise CategoryCardinalityError(f"column {c!r} has {max_bins} labels or more; trees with maxBins={max_bins} take at most {max_bins - 1}")
    indexer = StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )
    return indexer.fit(train)


def index_table(model: StringIndexerModel, train: DataFrame, cols: Sequence[str] = INDEXED_COLUMNS) -> DataFrame:
    """Rows (column_name, label, label_index, train_count) of a fitted indexer."""
    spark = train.sparkSession
    rows = [
        (c, label, float(i)) for c, labels in zip(cols, model.labelsArray) for i, label in enumerate(labels)
    ]
    labels = spark.createDataFrame(rows, "column_name string, label string, label_index double")
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in cols
    ])).alias("s")).select("s.column_name", "s.label").where(F.col("label").isNotNull())
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("train_count"))
    return labels.join(counts, ["column_name", "label"], "left").select(
        "column_name", "label", "label_index", F.coalesce("train_count", F.lit(0)).cast("long").alias("train_count")
    )


def feature_assembler(cols: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """Assembles the feature vector, skipping rows with a NULL or NaN slot."""
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="skip")


def assemble_features(
    df: DataFrame, indexer: StringIndexerModel, keep: Sequence[str] = (), label: str = "total_price_million"
) -> DataFrame:
    """Indexed categories, the feature vector and ``label``, plus the ``keep`` columns."""
    indexed = indexer.transform(df)
    assembled = feature_assembler().transform(indexed)
    return assembled.select(*keep, "features", F.col(label).alias("label"))


def placed_by_content(rows: DataFrame, partitions: int) -> DataFrame:
    """Assembled rows, each placed and sorted by its features and label.

    The trees' random draws go by partition and place, so equal rows then give equal trees,
    however the table was stored.
    """
    content = (vector_to_array("features"), F.col("label"))
    placed = rows.withColumn("_place", F.xxhash64(*content)).repartition(partitions, "_place")
    return placed.sortWithinPartitions("_place", *content).drop("_place")


def features_as_array(df: DataFrame) -> DataFrame:
    """Replaces the vector column by an array of doubles."""
    return df.withColumn("features", vector_to_array("features"))


def candidate_models(config: ListingConfig = DEFAULT_CONFIG) -> list[tuple[str, object]]:
    """The three estimators in tie-break order."""
    return [
        (MODEL_NAMES[0], LinearRegression(
            featuresCol="features", labelCol="label", maxIter=config.linear_max_iter,
            regParam=config.linear_reg_param, elasticNetParam=0.0, fitIntercept=True, standardization=True,
        )),
        (MODEL_NAMES[1], DecisionTreeRegressor(
            featuresCol="features", labelCol="label", maxDepth=config.tree_max_depth,
            maxBins=config.max_bins, seed=config.seed, maxMemoryInMB=config.tree_max_memory_mb,
            cacheNodeIds=config.tree_cache_node_ids,
        )),
        (MODEL_NAMES[2], RandomForestRegressor(
            featuresCol="features", labelCol="label", numTrees=config.forest_num_trees,
            maxDepth=config.forest_max_depth, maxBins=config.max_bins, seed=config.seed,
            maxMemoryInMB=config.tree_max_memory_mb, cacheNodeIds=config.tree_cache_node_ids,
        )),
    ]


def fit_candidate(estimator, rows: DataFrame, trees_at_once: int = DEFAULT_CONFIG.forest_trees_at_once, many_rows: int = MANY_ROWS):
    """Fits one candidate on assembled rows; a forest grows a few trees at a time.

    A growing forest of Spark ML holds three numbers per row and tree.  With all trees at once they soon exceed the
    executors' memory, and every pass over the rows reads them from disk.  From ``many_rows`` on its passes take
    too long in any case, and all trees grow together over binned rows.
    """
    if not isinstance(estimator, RandomForestRegressor):
        return estimator.fit(rows)
    if rows.count() >= many_rows:
        return grow_forest(estimator, rows)
    total, parts = estimator.getNumTrees(), []
    for part, first in enumerate(range(0, total, trees_at_once)):
        # Spark adds the partition number to the seed, so the parts' seeds lie far apart.
        options = {estimator.numTrees: min(trees_at_once, total - first), estimator.seed: estimator.getSeed() + part * 1_000_003}
        parts.append(estimator.copy(options).fit(rows))
    return parts[0] if len(parts) == 1 else joined_forest(parts, rows.sparkSession)


def joined_forest(parts: Sequence[RandomForestRegressionModel], spark: SparkSession) -> RandomForestRegressionModel:
    """One forest with the trees of all ``parts``."""
    gateway, java = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.spark.ml.regression
    trees = [tree for part in parts for tree in part._java_obj.trees()]
    array = gateway.new_array(java.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = tree
    model = java.RandomForestRegressionModel(parts[0].uid, array, parts[0].numFeatures)
    joined = parts[0]._copyValues(RandomForestRegressionModel(model), {parts[0].numTrees: len(trees)})
    joined._transfer_params_to_java()
    return joined


def regression_metrics(scored: DataFrame, label: str = "total_price_million", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, R² and MAE over rows where both values are present, optionally per group.

    R² = 1 - MSE / population variance of the label, NULL when that variance is 0.
    """
    both = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    y = F.when(both, F.col(label).cast("double"))
    e = F.when(both, F.col(prediction).cast("double") - F.col(label).cast("double"))
    mse = F.avg(e * e)
    var = F.var_pop(y)
    r2 = F.when(var > 0, F.lit(1.0) - mse / var)
    aggs = [F.count(e).alias("n"), F.sqrt(mse).alias("rmse"), r2.alias("r2"), F.avg(F.abs(e)).alias("mae")]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def compare_models(test_scored: DataFrame, names: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Metrics of every model from one grouped aggregate over its prediction column.

    ``test_scored`` holds ``label`` and ``prediction_<i>`` for the i-th model.
    """
    stacked = test_scored.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(i).alias("position"),
                 F.col(f"prediction_{i}").alias("prediction"))
        for i, name in enumerate(names)
    ])).alias("s"), F.col("label")).select("s.model", "s.position", "s.prediction", "label")
    metrics = regression_metrics(stacked, label="label", by=["model", "position"])
    return metrics.select("model", "position", "rmse", "r2", "mae", "n")


def select_best_model(results: DataFrame) -> DataFrame:
    """The row with the highest r2; NULL ranks last and ties go to the earlier candidate."""
    return results.orderBy(F.desc_nulls_last("r2"), F.asc("position")).limit(1)


def feature_importances(forest, names: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    """The forest's impurity importances by feature name, in vector order."""
    values = forest.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, values)]
