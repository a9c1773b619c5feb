"""Reference SQL (DuckDB dialect) for the sensor jobs, over the raw tables."""

from __future__ import annotations

from scoutkit.functions.labels import WHITE_SPACE
from scoutkit.sources.schemas import SENSOR_CHANNELS

_DERIVED = ["orientation_euler_X", "orientation_euler_Y", "orientation_euler_Z", "abs_acceleration",
            "abs_velocity", "acc_over_vel", "acc_dot_orient", "acc_orient_ang"]
_SUMMARY_CHANNELS = ["measurement_number"] + SENSOR_CHANNELS + _DERIVED
_STATS = ["min", "max", "mean", "sd", "abs_range"]


def _clamp(e: str) -> str:
    return f"(CASE WHEN ({e}) < -1 THEN -1.0e0 WHEN ({e}) > 1 THEN 1.0e0 ELSE ({e}) END)"


READINGS_CTE = "readings AS (SELECT DISTINCT * FROM sensor_readings)"

FEATURES_CTE = (
    "q AS (SELECT *, orientation_X AS x, orientation_Y AS y, orientation_Z AS z, orientation_W AS w FROM readings),\n"
    "e AS (SELECT *, atan2(2.0e0 * (w * x + y * z), 1.0e0 - 2.0e0 * (x * x + y * y)) AS orientation_euler_X, "
    f"asin({_clamp('2.0e0 * (w * y - z * x)')}) AS orientation_euler_Y, "
    "atan2(2.0e0 * (w * z + x * y), 1.0e0 - 2.0e0 * (y * y + z * z)) AS orientation_euler_Z, "
    "sqrt(linear_acceleration_X * linear_acceleration_X + linear_acceleration_Y * linear_acceleration_Y "
    "+ linear_acceleration_Z * linear_acceleration_Z) AS abs_acceleration, "
    "sqrt(angular_velocity_X * angular_velocity_X + angular_velocity_Y * angular_velocity_Y "
    "+ angular_velocity_Z * angular_velocity_Z) AS abs_velocity FROM q),\n"
    "d AS (SELECT *, orientation_euler_X * linear_acceleration_X + orientation_euler_Y * linear_acceleration_Y "
    "+ orientation_euler_Z * linear_acceleration_Z AS acc_dot_orient, "
    "sqrt(orientation_euler_X * orientation_euler_X + orientation_euler_Y * orientation_euler_Y "
    "+ orientation_euler_Z * orientation_euler_Z) AS euler_norm FROM e),\n"
    "features AS (SELECT *, abs_acceleration / nullif(abs_velocity, 0) AS acc_over_vel, "
    f"acos({_clamp('acc_dot_orient / nullif(euler_norm * abs_acceleration, 0)')}) AS acc_orient_ang FROM d)")

LOAD_SENSOR_READINGS = f"WITH {READINGS_CTE}\nSELECT * FROM readings"

SENSOR_FEATURES = (f"WITH {READINGS_CTE},\n{FEATURES_CTE}\nSELECT row_id, series_id, "
                   + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _DERIVED) + " FROM features")


def _stat(stat: str, c: str) -> str:
    return {"min": f"min({c})", "max": f"max({c})", "mean": f"avg({c})", "sd": f"stddev_samp({c})",
            "abs_range": f"max({c}) - min({c})"}[stat]


def _stat_type(stat: str, c: str) -> str:
    if c == "measurement_number" and stat in ("min", "max", "abs_range"):
        return "INTEGER"
    return "DOUBLE"


SUMMARY_CTE = ("summary AS (SELECT series_id, " + ", ".join(
    f"CAST({_stat(s, c)} AS {_stat_type(s, c)}) AS {c}_{s}" for c in _SUMMARY_CHANNELS for s in _STATS)
    + " FROM features GROUP BY series_id)")

SERIES_SUMMARY = f"WITH {READINGS_CTE},\n{FEATURES_CTE},\n{SUMMARY_CTE}\nSELECT * FROM summary"

CONSTANT_SUMMARY_COLUMNS = (
    f"WITH {READINGS_CTE},\n{FEATURES_CTE},\n{SUMMARY_CTE},\n"
    "train AS (SELECT s.* FROM summary s WHERE s.series_id IN (SELECT series_id FROM series_surfaces))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}_{s}' AS column_name FROM train HAVING count({c}_{s}) = 0 OR "
        f"(count({c}_{s}) = count(*) AND min({c}_{s}) = max({c}_{s}))"
        for c in _SUMMARY_CHANNELS for s in _STATS))

LABELS_CTE = f"labels AS (SELECT series_id, group_id, lower(trim(surface, '{WHITE_SPACE}')) AS surface FROM series_surfaces)"

LOAD_SERIES_LABELS = (f"WITH {LABELS_CTE}\nSELECT CAST(series_id AS BIGINT) AS series_id, "
                      "CAST(group_id AS INTEGER) AS group_id, surface, "
                      "series_id IN (SELECT series_id FROM sensor_readings) AS has_readings FROM labels")

SERIES_COUNTS = (
    "SELECT 'sensor_readings' AS table_name, CAST(count(DISTINCT series_id) AS BIGINT) AS series FROM sensor_readings\n"
    "UNION ALL SELECT 'series_surfaces', count(DISTINCT series_id) FROM series_surfaces\n"
    "UNION ALL SELECT 'series_requests', count(DISTINCT series_id) FROM series_requests\n"
    "UNION ALL SELECT 'unassigned', count(DISTINCT series_id) FROM sensor_readings WHERE series_id NOT IN "
    "(SELECT series_id FROM series_surfaces) AND series_id NOT IN (SELECT series_id FROM series_requests)")

_READING_COLUMNS = ["row_id", "series_id", "measurement_number"] + SENSOR_CHANNELS + ["received_at"]

COLUMN_CARDINALITY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END "
    f"AS BIGINT) AS distinct_values FROM sensor_readings" for c in _READING_COLUMNS)

LABEL_CROSSTAB = (
    f"WITH {LABELS_CTE},\n"
    "g AS (SELECT DISTINCT group_id FROM labels), s AS (SELECT DISTINCT surface FROM labels),\n"
    "c AS (SELECT group_id, surface, count(*) AS n FROM labels GROUP BY 1, 2)\n"
    "SELECT CAST(g.group_id AS INTEGER) AS group_id, s.surface, CAST(coalesce(c.n, 0) AS BIGINT) AS series "
    "FROM g CROSS JOIN s LEFT JOIN c ON c.group_id IS NOT DISTINCT FROM g.group_id AND c.surface = s.surface")

SURFACE_ACCURACY = (
    f"WITH {LABELS_CTE},\n"
    "c AS (SELECT group_id, surface, count(*) AS n FROM labels GROUP BY 1, 2),\n"
    "best AS (SELECT group_id, surface AS prediction FROM (SELECT *, row_number() OVER "
    "(PARTITION BY group_id ORDER BY n DESC, surface) AS rn FROM c) WHERE rn = 1),\n"
    "p AS (SELECT l.surface, CASE WHEN b.prediction = l.surface THEN 1.0e0 ELSE 0.0e0 END AS hit "
    "FROM labels l JOIN best b ON b.group_id IS NOT DISTINCT FROM l.group_id)\n"
    "SELECT surface, CAST(count(*) AS BIGINT) AS series, CAST(avg(hit) AS DOUBLE) AS accuracy FROM p GROUP BY surface\n"
    "UNION ALL SELECT 'all', count(*), avg(hit) FROM p")
