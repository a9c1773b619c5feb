"""Repaired river measures, their interactions and out-of-fold predictions against pandas and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutkit.plans import water_models


def test_measures_are_repaired_and_filled(spark):
    rows = [(1, 1.0, 4.0, None), (2, 2.0, None, None), (3, 3.0, 5000.0, 2.0), (4, 4.0, 16.0, -1.0), (5, 5.0, 1.0, None)]
    found = water_models.water_features(spark.createDataFrame(rows, "id int, target double, a double, b double")).orderBy("id").collect()
    assert [r["a"] for r in found] == [4.0, 9.25, 16.0, 16.0, 1.0]
    assert [r["a_missing"] for r in found] == [0, 1, 0, 0, 0] and [r["a_sqrt"] for r in found][2:] == [4.0, 4.0, 1.0]
    assert [r["b"] for r in found] == [0.5, 0.5, 2.0, -1.0, 0.5] and found[3]["b_sqrt"] is None


def test_interactions_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(water_models, "RUN", 7)
    draw = np.random.default_rng(0)
    x = draw.gamma(2, 3, (90, 4)) + [0, 1000, 0, 0]
    x[draw.random(x.shape) < 0.1] = np.nan
    x[::9, 2], x[:, 3] = 0, 5
    y = np.where(np.isnan(x[:, 0]), 3, x[:, 0]) + draw.normal(size=90)
    rows = [(i, float(t), *[None if np.isnan(v) else float(v) for v in r]) for i, (t, r) in enumerate(zip(y, x))]
    table = spark.createDataFrame(rows, "id int, target double, a double, b double, zeros double, same double").repartition(5)
    found = {(r["left"], r["operation"], r["right"]): r for r in water_models.interaction_correlations(table, ["a", "b", "zeros", "same"]).collect()}
    names = ["a", "b", "zeros", "same"]
    pairs = [(i, "product", j) for i in range(4) for j in range(i + 1, 4)] + [(i, "ratio", j) for i in range(4) for j in range(4) if i != j]
    assert found.keys() == {(names[i], o, names[j]) for i, o, j in pairs}
    for i, operation, j in pairs:
        with np.errstate(divide="ignore", invalid="ignore"):
            z = x[:, i] * x[:, j] if operation == "product" else np.where(x[:, j] == 0, np.nan, x[:, i] / x[:, j])
        known = ~np.isnan(z)
        row = found[names[i], operation, names[j]]
        assert row["samples"] == known.sum()
        assert row["correlation"] == pytest.approx(np.corrcoef(z[known], y[known])[0, 1], abs=1e-10)
    few = water_models.interaction_correlations(table.filter("id = 1"), ["b", "same"]).collect()
    assert len(few) == 3 and all(r["correlation"] is None for r in few)
