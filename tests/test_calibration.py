"""Calibrated win probabilities against a plain search for the best curve that never falls."""

import numpy as np
import pytest

from scoutkit.plans import calibration


def plain_curve(x, y):
    """Adjacent margins pooled until the means ascend."""
    points = sorted(set(x))
    blocks = [[[p], [b for a, b in zip(x, y) if a == p]] for p in points]
    at = 0
    while at < len(blocks) - 1:
        if np.mean(blocks[at][1]) > np.mean(blocks[at + 1][1]):
            blocks[at: at + 2] = [[blocks[at][0] + blocks[at + 1][0], blocks[at][1] + blocks[at + 1][1]]]
            at = max(at - 1, 0)
        else:
            at += 1
    return points, [float(np.mean(b[1])) for b in blocks for _ in b[0]]


def test_chances_follow_the_best_curve(spark):
    draw = np.random.default_rng(0)
    x = [float(v) for v in draw.integers(-20, 20, 300) / 2]
    y = [int(draw.random() < 1 / (1 + np.exp(-v / 4))) for v in x]
    rows = [(v + 1e-9 * (i % 3), w) for i, (v, w) in enumerate(zip(x, y))]  # noise that isn't a difference
    asked = [-99.0, 99.0, *np.linspace(-11, 11, 45).tolist(), None]
    past = spark.createDataFrame([*rows, (None, 1)], "margin double, won int").repartition(5)
    found = calibration.calibrate(past, spark.createDataFrame([(v,) for v in asked], "margin double")).collect()
    points, chances = plain_curve(x, y)
    for row in found:
        expected = None if row["margin"] is None else pytest.approx(np.interp(row["margin"], points, chances), abs=1e-6)
        assert row["chance"] == expected
    nothing = calibration.calibrate(past.limit(0), spark.createDataFrame([(1.0,)], "margin double")).collect()
    assert nothing[0]["chance"] is None


def test_submission_scores_all_known_matchups(spark, sf001, tmp_path):
    found = calibration.calibrated_predictions_job(spark, sf001, str(tmp_path / "out"))
    scored = [r["Pred"] for r in found.collect() if r["Pred"] is not None]
    assert found.count() > 9000 and scored and all(0.025 <= p <= 0.975 for p in scored)
    assert len(set(scored)) > 10 and (tmp_path / "out" / "submission").exists()
