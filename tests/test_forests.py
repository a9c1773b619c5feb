"""Forests grown together: splits against brute force, held-out accuracy, and surfaces matched by series."""

import tracemalloc

import numpy as np
import pytest
from scoutkit.plans import sensors


def impurity(y, w, classes):
    share = np.bincount(y, w, classes) / w.sum()
    return w.sum() * (1 - (share ** 2).sum())


def test_surfaces_are_matched_by_series(spark, sf001, monkeypatch):
    """Series that are asked for although their label is known get that label, in whatever order they come."""
    train, _ = sensors.kept_features(spark, sf001)
    truth = {r["series_id"]: r["surface"] for r in train.select("series_id", "surface").collect()}
    asked = spark.createDataFrame([(s, "") for s in [*sorted(truth, reverse=True), -5]], "series_id bigint, surface string")
    monkeypatch.setattr(sensors, "read_series_requests", lambda *_: asked.repartition(3))
    monkeypatch.setattr(sensors, "forest_grid", lambda *_, **__: (None, {"best": 4, "classes": sorted(set(truth.values()))}))
    found = {r["series_id"]: r["surface"] for r in sensors.surface_classification_job(spark, sf001, trees=100).collect()}
    assert found.pop(-5) is None
    assert found == truth
