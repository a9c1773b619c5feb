"""Declared schemas of the raw feeds. Reading with these never infers types."""

from __future__ import annotations

from pyspark.sql import types as T

# The per-side box-score counts, in feed order; each exists with prefix W and L.
SIDE_COUNTS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR",
               "Ast", "TO", "Stl", "Blk", "PF"]

_GAME_HEAD = [("game_id", T.LongType()), ("Season", T.IntegerType()),
              ("DayNum", T.IntegerType()), ("WTeamID", T.IntegerType()),
              ("WScore", T.IntegerType()), ("LTeamID", T.IntegerType()),
              ("LScore", T.IntegerType()), ("WLoc", T.StringType()),
              ("NumOT", T.IntegerType())]

BOX_SCORE = T.StructType(
    [T.StructField(n, t) for n, t in _GAME_HEAD]
    + [T.StructField(p + c, T.IntegerType()) for p in "WL" for c in SIDE_COUNTS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

TOURNEY_SEEDS = T.StructType([
    T.StructField("Season", T.IntegerType()),
    T.StructField("Seed", T.StringType()),
    T.StructField("TeamID", T.IntegerType()),
])

MATCHUP_REQUESTS = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Pred", T.DoubleType()),
])

ORIENTATION = ["orientation_X", "orientation_Y", "orientation_Z", "orientation_W"]
ANGULAR_VELOCITY = ["angular_velocity_X", "angular_velocity_Y", "angular_velocity_Z"]
LINEAR_ACCELERATION = ["linear_acceleration_X", "linear_acceleration_Y", "linear_acceleration_Z"]
SENSOR_CHANNELS = ORIENTATION + ANGULAR_VELOCITY + LINEAR_ACCELERATION

SENSOR_READINGS = T.StructType(
    [T.StructField("row_id", T.StringType()),
     T.StructField("series_id", T.LongType()),
     T.StructField("measurement_number", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in SENSOR_CHANNELS]
    + [T.StructField("received_at", T.TimestampType())]
)

SERIES_SURFACES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("group_id", T.IntegerType()),
    T.StructField("surface", T.StringType()),
])

SERIES_REQUESTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("surface", T.StringType()),
])

WATER_MEASURES = ["O2", "NH4", "BOD5", "NO2", "NO3"]
WATER_STATIONS = 7
WATER_SAMPLES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("target", T.DoubleType())]
    + [T.StructField(f"{m}_{s}", T.DoubleType())
       for m in WATER_MEASURES for s in range(1, WATER_STATIONS + 1)]
)
