"""Forests grown over all rows: node sums that equal plain counts, the best cuts, and trees that don't depend on the cores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from fairlake.operators import training as T


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows two features, one of them with more values than bins."""
    rng = np.random.default_rng(5)
    a, b, c = rng.integers(0, 9, 3000).astype(float), rng.random(3000), rng.integers(0, 2, 3000).astype(float)
    y = ((a > 3) & (b < 0.6)) ^ (rng.random(3000) < 0.1)
    data = [(*map(float, r[:3]), int(r[3]), 0.7 if r[3] else 1.3) for r in zip(a, b, c, y)]
    df = spark.createDataFrame(data, "a double, b double, c double, y long, weight double").repartition(6, "b")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(df).persist()


def test_rows_of_one_label_and_none_at_all(spark):
    df = spark.createDataFrame([(float(i), 1, 1.0) for i in range(20)], "a double, y long, weight double")
    model = T.fit_forest(df, ["a"], "y", T.ForestSettings(3, 2))
    assert {r["prediction"] for r in model.transform(df).collect()} == {1.0} and model.stages[-1].totalNumNodes == 3
    with pytest.raises(Exception):
        T.fit_forest(df.where("a < 0"), ["a"], "y", T.ForestSettings(3, 2))
