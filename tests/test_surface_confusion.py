"""Held-out confusion counts of the tuned forest account for every labelled series once per repeat."""

import pytest

from scoutkit.plans import sensors


def test_confusion_marginals_are_the_label_counts(spark, sf001):
    repeats = 2
    got = sensors.surface_confusion_job(spark, sf001, trees=5, depth=3, folds=3, repeats=repeats).toPandas()
    train, _ = sensors.kept_features(spark, sf001)
    labels = train.groupBy("surface").count().toPandas().set_index("surface")["count"]
    assert got["mtry"].nunique() == 1
    classes = sorted(labels.index)
    assert sorted(got["surface"].unique()) == classes
    assert sorted(got["predicted"].unique()) == classes
    assert len(got) == len(classes) ** 2
    by_truth = got.groupby("surface")["series"].sum()
    for surface, n in labels.items():
        assert by_truth[surface] == repeats * n
    assert (got["series"] >= 0).all()


@pytest.mark.parametrize("job", [sensors.forest_grid_search_job, sensors.surface_confusion_job, sensors.surface_classification_job])
def test_jobs_tune_whole_forests(spark, monkeypatch, job):
    class Asked(Exception):
        pass

    def grid(spark, data_dir, trees=1000, folds=10, repeats=3, seed=0, depth=sensors.MOST_DEPTH):
        raise Asked(trees, depth, folds, repeats)

    monkeypatch.setattr(sensors, "forest_grid", grid)
    with pytest.raises(Asked) as asked:
        job(spark, "")
    assert asked.value.args == (1000, 30, 10, 3)
