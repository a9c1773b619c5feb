"""Worked examples of the column formulas and small operators on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from scoutkit.functions.labels import matchup_parts, seed_number
from scoutkit.functions.numeric import clip
from scoutkit.plans import matchups, sensors
from scoutkit.sources.schemas import BOX_SCORE

ONE_GAME = {"W": dict(Score=80, FGM=28, FGA=60, FGM3=8, FTA=25, OR=10, DR=25, Ast=15, TO=14),
            "L": dict(Score=70, FGM=25, FGA=55, FGM3=5, FTA=25, OR=5, DR=20, Ast=10, TO=19)}

EXPECTED = {  # metric: (W, L)
    "Pos": (74.4, 74.4), "OffRtg": (107.526882, 94.086022), "DefRtg": (94.086022, 107.526882),
    "NetRtg": (13.440860, -13.440860), "AstR": (15.0, 10.526316), "TOR": (14.0, 20.0),
    "TSP": (56.338028, 53.030303), "eFGP": (0.533333, 0.5), "FTAR": (0.416667, 0.454545),
    "ORP": (0.333333, 0.166667), "DRP": (0.833333, 0.666667), "RP": (0.583333, 0.416667),
}


def _game_frame(spark, games):
    rows = []
    for gid, sides in games:
        row = {f.name: None for f in BOX_SCORE.fields}
        row.update(game_id=gid, Season=2001, DayNum=10, WTeamID=1101, LTeamID=1102, WLoc="N", NumOT=0)
        for s, vals in sides.items():
            for k, v in vals.items():
                row[("W" if s == "W" else "L") + ("Score" if k == "Score" else k)] = v
        rows.append(row)
    df = spark.createDataFrame(rows, BOX_SCORE)
    return df.withColumn("source", F.lit("regular"))


def test_box_score_metrics_worked_example(spark):
    out = {r["side"]: r for r in matchups.box_score_metrics(_game_frame(spark, [(1, ONE_GAME)])).collect()}
    for metric, (w, lo) in EXPECTED.items():
        assert math.isclose(out["W"][metric], w, abs_tol=1e-6), metric
        assert math.isclose(out["L"][metric], lo, abs_tol=1e-6), metric


def test_rebound_share_as_written_option(spark):
    out = {r["side"]: r for r in matchups.box_score_metrics(_game_frame(spark, [(1, ONE_GAME)]),
                                                             as_written=True).collect()}
    assert math.isclose(out["L"]["RP"], 0.5, abs_tol=1e-9)


def test_zero_attempts_give_null_ratios(spark):
    zero = {"W": dict(ONE_GAME["W"], FGA=0, FTA=0), "L": ONE_GAME["L"]}
    out = {r["side"]: r for r in matchups.box_score_metrics(_game_frame(spark, [(1, zero)])).collect()}
    assert out["W"]["eFGP"] is None and out["W"]["FTAR"] is None
    assert out["L"]["eFGP"] is not None


def test_mirrored_differences_cancel(spark, sf001):
    pairs = matchups.training_pairs_job(spark, sf001)
    sums = pairs.groupBy("game_id").agg(F.sum("ScoreDiff").alias("s"), F.sum("NetRtg_meanDiff").alias("n"),
                                        F.count(F.lit(1)).alias("c"))
    bad = sums.filter((F.col("s") != 0) | (F.abs(F.col("n")) > 1e-9) | (F.col("c") != 2)).count()
    assert bad == 0


def test_seed_and_id_parsers(spark):
    df = spark.createDataFrame([("W01", "2001_1101_1102"), ("W16a", " 2025_1104_1212"), ("X11b", "2025-1_2"),
                                ("Y02", ""), ("Z03", "2023_1140_x"), ("W04", None)], "seed string, id string")
    parts = matchup_parts(F.col("id"))
    rows = df.select(seed_number(F.col("seed")).alias("n"), parts["valid"].alias("v"), parts["Season"].alias("s"),
                     parts["Team2"].alias("t2")).collect()
    assert [r["n"] for r in rows] == [1, 16, 11, 2, 3, 4]
    assert [r["v"] for r in rows] == [True, True, False, False, False, False]
    assert rows[0]["s"] == 2001 and rows[1]["t2"] == 1212 and rows[2]["s"] is None


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (None,)], "p double")
    assert [r[0] for r in df.select(clip(F.col("p"), 0.02, 0.98)).collect()] == [0.02, 0.5, 0.98, None]


@pytest.mark.parametrize("quat,expected", [
    ((0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0)),
    ((0.0, math.sin(math.radians(15)), 0.0, math.cos(math.radians(15))), (0.0, math.pi / 6, 0.0)),
])
def test_euler_angles(spark, quat, expected):
    cols = ["orientation_X", "orientation_Y", "orientation_Z", "orientation_W"]
    df = spark.createDataFrame([quat + (0.0,) * 6], ", ".join(f"{c} double" for c in cols + [
        "angular_velocity_X", "angular_velocity_Y", "angular_velocity_Z",
        "linear_acceleration_X", "linear_acceleration_Y", "linear_acceleration_Z"]))
    r = sensors.with_derived_channels(df).collect()[0]
    got = (r["orientation_euler_X"], r["orientation_euler_Y"], r["orientation_euler_Z"])
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, expected))


def test_motion_features_worked_example(spark):
    h = math.sqrt(0.5)
    row = (h, 0.0, 0.0, h, 0.0, 0.0, 2.0, 3.0, 4.0, 0.0)
    names = ["orientation_X", "orientation_Y", "orientation_Z", "orientation_W", "angular_velocity_X",
             "angular_velocity_Y", "angular_velocity_Z", "linear_acceleration_X", "linear_acceleration_Y",
             "linear_acceleration_Z"]
    r = sensors.with_derived_channels(spark.createDataFrame([row], ", ".join(f"{c} double" for c in names))).first()
    assert math.isclose(r["orientation_euler_X"], math.pi / 2, abs_tol=1e-9)
    assert math.isclose(r["abs_acceleration"], 5.0) and math.isclose(r["abs_velocity"], 2.0)
    assert math.isclose(r["acc_over_vel"], 2.5)
    assert math.isclose(r["acc_dot_orient"], 4.712389, abs_tol=1e-6)
    assert math.isclose(r["acc_orient_ang"], 0.927295, abs_tol=1e-6)


def test_zero_velocity_and_null_channels(spark):
    names = ["orientation_X", "orientation_Y", "orientation_Z", "orientation_W", "angular_velocity_X",
             "angular_velocity_Y", "angular_velocity_Z", "linear_acceleration_X", "linear_acceleration_Y",
             "linear_acceleration_Z"]
    rows = [(0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0, None, None, None)]
    out = sensors.with_derived_channels(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))).collect()
    assert out[0]["acc_over_vel"] is None and out[0]["acc_orient_ang"] is None
    assert out[1]["abs_acceleration"] is None and out[1]["acc_dot_orient"] is None
