"""The forest for tables of many rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from dwellstat.operators.forest import best_split, fit_binning, grow_forest
from dwellstat.operators.models import fit_candidate, placed_by_content


@pytest.fixture(scope="module")
def homes(spark):
    rows = spark.range(6000).select(
        (F.xxhash64("id") % 100 / 10.0).alias("area"), F.pmod("id", F.lit(7)).cast("double").alias("floors"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9)).cast("string").alias("ward"),
    ).withColumn("label", F.col("area") * 30 + F.when(F.col("ward").isin("1", "4", "8"), 900.0).otherwise(F.col("floors")) + 5000)
    indexed = StringIndexer(inputCol="ward", outputCol="ward_idx", handleInvalid="keep").fit(rows).transform(rows)
    return VectorAssembler(inputCols=["area", "floors", "ward_idx"], outputCol="features").transform(indexed).select("features", "label")


def error(model, rows):
    return model.transform(rows).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]


def test_forest_predicts_as_well_as_sparks_own(spark, tmp_path, homes):
    estimator = RandomForestRegressor(numTrees=60, maxDepth=6, maxBins=64, seed=42)
    forest, own = grow_forest(estimator, placed_by_content(homes, 4)), estimator.fit(homes)
    assert forest.getNumTrees == 60 and forest.getMaxDepth() == 6 and max(t.depth for t in forest.trees) == 6
    assert error(forest, homes) < 1.15 * error(own, homes)
    assert forest.featureImportances.toArray() == pytest.approx(own.featureImportances.toArray(), abs=0.1)
    # Placed by content, equal rows give equal trees, however the table was stored.
    again = grow_forest(estimator, placed_by_content(homes.orderBy("label").repartition(3), 4))
    assert again.toDebugString.partition("\n")[2] == forest.toDebugString.partition("\n")[2]
    forest.write().save(f"{tmp_path}/forest")
    row = homes.first()
    assert RandomForestRegressionModel.load(f"{tmp_path}/forest").predict(row.features) == forest.predict(row.features)


def test_nodes_hold_the_rows_that_reach_them(homes):
    """With one tree each leaf predicts the mean label of its bootstrap rows, so the root's mean is kept."""
    tree = grow_forest(RandomForestRegressor(numTrees=1, maxDepth=3, maxBins=64, seed=1), placed_by_content(homes, 4)).trees[0]
    root = tree._java_obj.rootNode()
    left, right = root.leftChild(), root.rightChild()
    counts = [n.impurityStats().count() for n in (root, left, right)]
    assert counts[0] == counts[1] + counts[2] and counts[0] == pytest.approx(6000, rel=0.05)
    assert root.prediction() * counts[0] == pytest.approx(left.prediction() * counts[1] + right.prediction() * counts[2])


@pytest.mark.parametrize("nominal", [False, True])
def test_best_split_equals_trying_all(nominal):
    random = np.random.default_rng(3)
    for _ in range(30):
        weight = random.integers(0, 4, 7).astype(float)
        total = weight * random.normal(size=7)
        present = np.flatnonzero(weight).tolist()
        sides = [list(c) for k in range(1, 7) for c in combinations(range(7), k)] if nominal else [list(range(k)) for k in range(1, 7)]

        def gain(left):
            w, t = weight[left].sum(), total[left].sum()
            rest = weight.sum() - w
            return 0 if not w or not rest else t**2 / w + (total.sum() - t) ** 2 / rest - total.sum() ** 2 / weight.sum()

        found, right = best_split(weight, total, nominal)
        assert found == pytest.approx(max(map(gain, sides), default=0) if present else 0, abs=1e-9)
        if found:
            assert gain(np.flatnonzero(~right).tolist()) == pytest.approx(found)


def test_only_large_tables_leave_sparks_own_forest(homes, monkeypatch):
    fitted, fit = [], RandomForestRegressor._fit
    monkeypatch.setattr(RandomForestRegressor, "_fit", lambda self, df: fitted.append(self.getMaxDepth()) or fit(self, df))
    estimator = RandomForestRegressor(numTrees=2, maxDepth=2, maxBins=64, seed=42)
    assert fit_candidate(estimator, homes, many_rows=6001).getNumTrees == 2
    assert fit_candidate(estimator, homes, many_rows=6000).getNumTrees == 2
    assert fitted == [2, 0]


def test_long_tails_keep_their_bins(spark):
    """A few huge values must not draw the last threshold away from the ordinary ones."""
    rows = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id") / 10.0).otherwise(F.col("id") * 1e6).alias("area"), (F.col("id") % 3).alias("floors"))
    binning = fit_binning(VectorAssembler(inputCols=["area", "floors"], outputCol="features").transform(rows), 50)
    area, floors = binning.thresholds
    assert len(area) == 49 and np.diff(area) == pytest.approx(2, abs=0.2) and area[-1] < 99
    assert floors.tolist() == [0.5, 1.5]
