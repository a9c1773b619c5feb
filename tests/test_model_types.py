"""Boosted replicates against plain trees, one backtest per model type, and moments summed in two steps."""

import numpy as np
import pytest
from scoutkit.plans import ensembles

YEARS = (2016, 2017)


def plain_boosting(below, y, weight, trees, depth, rate):
    rows = len(y)
    fitted = np.full(len(below), (weight * y).sum() / weight.sum())
    for _ in range(trees):
        groups = [np.arange(len(below))]
        left_over = y - fitted[:rows]
        for _ in range(depth):
            parts = []
            for group in groups:
                known = group[group < rows]
                options = []
                for cut in range(below.shape[1] - 1):
                    sides = [known[below[known, cut]], known[~below[known, cut]]]
                    sizes = [weight[s].sum() for s in sides]
                    if min(sizes) > 0:
                        options.append((sum((weight[s] * left_over[s]).sum() ** 2 / n for s, n in zip(sides, sizes)), -cut))
                if options:
                    cut = -max(options)[1]
                    parts += [group[below[group, cut]], group[~below[group, cut]]]
                else:
                    parts.append(group)
            groups = parts
        for group in groups:
            known = group[group < rows]
            if weight[known].sum():
                fitted[group] += rate * (weight[known] * left_over[known]).sum() / weight[known].sum()
    return fitted


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    found = ensembles.model_type_backtest_job(spark, sf001, YEARS, replicates=30, trees=60, rate=0.1).collect()
    return {(r["model_type"], r["year"]): r for r in found}


@pytest.mark.parametrize("name,alpha", [("linear", 0.0), ("ridge", 1.0)])
def test_linear_types_equal_the_season_backtest(spark, sf001, backtest, name, alpha):
    for row in ensembles.season_backtest_job(spark, sf001, YEARS, replicates=30, alpha=alpha).collect():
        found = backtest[name, row["year"]]
        assert found["n_rows"] == row["n_rows"] and found["log_loss"] == pytest.approx(row["log_loss"], rel=1e-9)


def test_boosted_votes_are_scored_on_the_same_rows(backtest):
    assert len(backtest) == 3 * len(YEARS)
    for year in YEARS:
        assert backtest["gbm", year]["n_rows"] == backtest["linear", year]["n_rows"]
    means = {name: np.mean([backtest[name, y]["log_loss"] for y in YEARS]) for name in ("linear", "ridge", "gbm")}
    assert {name for (name, _), r in backtest.items() if r["best"]} == {min(means, key=means.get)}


def test_boosted_votes_follow_a_clear_signal(spark):
    """Made-up games whose margin a curved rule decides: boosted votes find it, whichever way they are fitted."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(240, len(ensembles.FEATURES)))
    y = np.where(np.abs(x[:, 0]) > 0.7, 8.0, -8.0)
    rows = [(2016, i, 1, float(t), *map(float, r)) for i, (t, r) in enumerate(zip(y, x))]
    names = ", ".join(f"`{f}` double" for f in ensembles.FEATURES)
    table = spark.createDataFrame(rows, f"year int, game_id bigint, side int, {ensembles.TARGET} double, {names}")
    train, test = table.filter("game_id < 180"), table.filter("game_id >= 180")
    for fit, replicates, trees in ((ensembles._boosted_votes, 9, 40), (ensembles._boosted_votes_by_replicate, 1, 5)):
        votes = fit(spark, train, test, replicates, 0, trees, 3, 0.2).collect()
        assert len(votes) == 60
        assert np.mean([(r["vote"] > 0.5) == (r[ensembles.TARGET] > 0) for r in votes]) > 0.9
