"""A forest that grows a few trees at a time."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from dwellstat.operators.models import fit_candidate


def test_forest_in_parts_has_all_trees(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(Vectors.dense([i % 17, i % 5]), float(i % 17 * 3 + i % 5)) for i in range(400)], ["features", "label"])
    grown, fit = [], RandomForestRegressor._fit
    monkeypatch.setattr(RandomForestRegressor, "_fit", lambda self, df: grown.append(self.getNumTrees()) or fit(self, df))
    forest = fit_candidate(RandomForestRegressor(numTrees=7, maxDepth=4, seed=42), rows, trees_at_once=3)
    assert grown == [3, 3, 1]
    assert forest.getNumTrees == len(forest.trees) == 7
    assert len({tree.toDebugString.partition("\n")[2] for tree in forest.trees}) == 7
    row = forest.transform(rows).first()
    assert row.prediction == pytest.approx(sum(tree.predict(row.features) for tree in forest.trees) / 7)
    assert sum(forest.featureImportances.toArray()) == pytest.approx(1)
    forest.write().save(f"{tmp_path}/forest")
    assert RandomForestRegressionModel.load(f"{tmp_path}/forest").predict(row.features) == pytest.approx(row.prediction)
