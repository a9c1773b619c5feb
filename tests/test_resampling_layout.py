"""Folds, positions and trimmed labels don't depend on how Spark is set up or on which white space was typed."""

import pytest
from pyspark.sql import functions as F

from scoutkit.functions.labels import matchup_parts, normalise_label, normalise_venue
from scoutkit.operators import resampling
from scoutkit.operators.aggregate import column_cardinality


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("place", [
    lambda df: resampling.kfold(df, 5, 3).select("game_id", "side", "fold"),
    lambda df: resampling.stratified_kfold(df, "label", 5, 3).select("game_id", "side", "fold"),
    lambda df: resampling.repeated_stratified_kfold(df, "label", 5, 2, 3, group="game_id").select("repeat", "game_id", "side", "fold"),
    lambda df: resampling.seeded_permutation(df, 3, ["game_id", "side"]).select("game_id", "side", "position")])
def test_places_depend_on_seed_and_keys_alone(spark, partitions, place):
    rows = spark.range(2000).select(F.col("id").alias("game_id"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("side"))
    rows = rows.withColumn("label", (F.col("game_id") % 3 + 1) * F.col("side"))
    found = []
    for n in (8, 200):
        partitions(n)
        found.append(sorted(tuple(r) for r in place(rows.repartition(n // 4)).collect()))
    assert found[0] == found[1]


def test_draws_are_made_for_few_rows_at_a_time(spark, monkeypatch):
    drawn = resampling.draw_counts

    def few(seed, reps, keys, lam):
        if len(reps) * len(keys[0]) > 2_000_000:
            raise MemoryError("too many draws at once")
        return drawn(seed, reps, keys, lam)

    monkeypatch.setattr(resampling, "draw_counts", few)
    rows = spark.range(0, 5000, 1, 1).select(F.col("id").alias("game_id"), F.lit(1).alias("side"))
    found = resampling.bootstrap_weights(rows, 3, 1000).agg(F.count("*"), F.count_distinct("rep", "game_id"), F.avg("weight")).first()
    assert found[:2] == (5_000_000, 5_000_000) and abs(found[2] - 1) < 0.01


def test_columns_are_counted_one_by_one(spark, capsys):
    rows = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, None), (None, float("nan"), None), (None, None, "a")], "id int, `x.y` double, name string")
    found = column_cardinality(rows)
    assert {r["column_name"]: r["distinct_values"] for r in found.collect()} == {"id": 3, "x.y": 3, "name": 2}
    found.explain()
    assert "Expand" not in capsys.readouterr().out  # no row is copied for every column


def test_all_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t2025_1104 _\r\n1212", "\tVinyl\n", "\n neutral")], "id string, label string, venue string")
    parts = matchup_parts(F.col("id"))
    found = row.select(*[c.alias(n) for n, c in parts.items()], normalise_label(F.col("label")), normalise_venue(F.col("venue"))).first()
    assert tuple(found) == (True, 2025, 1104, 1212, "vinyl", "N")
