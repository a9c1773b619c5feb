"""Fold networks: gradients against differences, a curved rule, and how many passes over the rows they take."""

import numpy as np
import pytest

from scoutkit.operators import networks

SIZES = [3, 5, 4, 2]


def test_gradient_equals_differences():
    draw = np.random.default_rng(1)
    x, label, weights = draw.normal(size=(20, 3)), draw.integers(0, 2, 20), networks.first_weights(SIZES, 2)
    gradient = networks.loss_and_gradient(x, label, weights, SIZES)[1]
    for i in range(0, len(weights), 7):
        step = np.where(np.arange(len(weights)) == i, 1e-5, 0)
        above, below = (networks.loss_and_gradient(x, label, w, SIZES)[0] for w in (weights + step, weights - step))
        assert gradient[i] == pytest.approx((above - below) / 2e-5, abs=1e-5)


@pytest.fixture(scope="module")
def curved(spark):
    """Made-up rows whose label no straight line finds, in five folds."""
    x = np.random.default_rng(3).normal(size=(600, 3))
    y = x[:, 0] * x[:, 1] > 0
    rows = [(i, i % 5, int(t), *map(float, r)) for i, (t, r) in enumerate(zip(y, x))]
    return x, y, spark.createDataFrame(rows, "id int, fold int, y int, a double, b double, c double")


def test_each_network_predicts_its_own_fold(curved, monkeypatch):
    x, y, rows = curved
    monkeypatch.setattr(networks, "PARTITION_ROWS", (200, 1_000_000))
    found = networks.fit_fold_networks(rows, ["a", "b", "c"], "y", "fold", ["id"], [3, 12, 8, 2])
    assert len(found) == 5
    for fold, weights in enumerate(found):
        held = np.arange(600) % 5 == fold
        p = networks.mean_probability(x[held], weights[None], [3, 12, 8, 2], 0, 1)
        assert ((p > 0.5) == y[held]).mean() > 0.85


def test_all_folds_share_each_pass_over_the_rows(spark, curved):
    def jobs(rows, name):
        spark.sparkContext.setJobGroup(name, name)
        networks.fit_fold_networks(rows, ["a", "b", "c"], "y", "fold", ["id"], SIZES, max_rounds=2, iters_per_round=3)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(curved[2], "five folds") <= jobs(curved[2].filter("fold < 2"), "two folds") + 6
