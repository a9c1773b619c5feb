"""Reference SQL (DuckDB dialect) for the water-quality jobs, over the raw
``water_samples`` table. NaN readings are read as NULL first."""

from __future__ import annotations

from scoutkit.sources.schemas import WATER_SAMPLES

_COLS = [f.name for f in WATER_SAMPLES.fields if f.name != "id"]
_MEASURES = [c for c in _COLS if c != "target"]

WATER_CTE = ("water AS (SELECT CAST(id AS BIGINT) AS id, "
             + ", ".join(f'CAST(CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS DOUBLE) AS "{c}"' for c in _COLS)
             + " FROM water_samples)")

LOAD_WATER_SAMPLES = f"WITH {WATER_CTE}\nSELECT * FROM water"

TABLE_SUMMARY = (f"WITH {WATER_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(\"{c}\") AS BIGINT) AS non_null, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, CAST(min(\"{c}\") AS DOUBLE) AS min, "
    f"CAST(max(\"{c}\") AS DOUBLE) AS max, CAST(avg(\"{c}\") AS DOUBLE) AS mean FROM water" for c in _COLS))

VALUE_HISTOGRAM = (
    f"WITH {WATER_CTE},\n"
    "vals AS (SELECT O2_1 AS x FROM water WHERE O2_1 IS NOT NULL),\n"
    "b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0e0 AS w FROM vals),\n"
    "binned AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((x - b.lo) / b.w) AS INTEGER), 29) END AS bin "
    "FROM vals, b),\n"
    "counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),\n"
    "bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i), b WHERE b.lo IS NOT NULL AND (i = 0 OR b.hi <> b.lo))\n"
    "SELECT bins.bin, CAST(b.lo + bins.bin * b.w AS DOUBLE) AS lo, CAST(b.lo + (bins.bin + 1) * b.w AS DOUBLE) AS hi, "
    "CAST(coalesce(counts.c, 0) AS BIGINT) AS count FROM bins CROSS JOIN b LEFT JOIN counts ON counts.bin = bins.bin")

_LONG_MEASURES = "UNPIVOT water ON COLUMNS(* EXCLUDE (id, target)) INTO NAME variable VALUE v"
_LONG_ALL = "UNPIVOT water ON COLUMNS(* EXCLUDE (id)) INTO NAME variable VALUE v"
_LONG_ALL_NULLS = ("SELECT * FROM water UNPIVOT INCLUDE NULLS (v FOR variable IN ("
                   + ", ".join(f'"{c}"' for c in _COLS) + "))")

HISTOGRAM_BY_VARIABLE = (
    f"WITH {WATER_CTE},\nlong AS ({_LONG_MEASURES}),\n"
    "vals AS (SELECT variable, v FROM long WHERE v IS NOT NULL),\n"
    "b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0e0 AS w FROM vals)\n"
    "SELECT variable, CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((v - b.lo) / b.w) AS INTEGER), 29) END AS bin, "
    "CAST(count(*) AS BIGINT) AS count FROM vals, b GROUP BY 1, 2")

BOXPLOT_STATS = (
    f"WITH {WATER_CTE},\nlong AS ({_LONG_ALL}),\n"
    "vals AS (SELECT variable, v FROM long WHERE v IS NOT NULL),\n"
    "q AS (SELECT variable, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    "quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY variable),\n"
    "f AS (SELECT *, q1 - 1.5e0 * (q3 - q1) AS lo_f, q3 + 1.5e0 * (q3 - q1) AS hi_f FROM q)\n"
    "SELECT f.variable, CAST(f.q1 AS DOUBLE) AS q1, CAST(f.median AS DOUBLE) AS median, CAST(f.q3 AS DOUBLE) AS q3, "
    "CAST(min(CASE WHEN v >= lo_f THEN v END) AS DOUBLE) AS whisker_low, "
    "CAST(max(CASE WHEN v <= hi_f THEN v END) AS DOUBLE) AS whisker_high, "
    "CAST(count(CASE WHEN v < lo_f OR v > hi_f THEN 1 END) AS BIGINT) AS outliers "
    "FROM vals JOIN f USING (variable) GROUP BY f.variable, f.q1, f.median, f.q3")

MELT_MEASUREMENTS = (f"WITH {WATER_CTE}\nSELECT CAST(id AS BIGINT) AS id, variable, CAST(v AS DOUBLE) AS value "
                     f"FROM ({_LONG_ALL_NULLS})")

OUTLIER_CELLS = (f"WITH {WATER_CTE}\nSELECT CAST(id AS BIGINT) AS id, variable, CAST(v AS DOUBLE) AS value "
                 f"FROM ({_LONG_ALL}) WHERE v > 1000")

FIRST_ROWS = f"WITH {WATER_CTE}\nSELECT * FROM water ORDER BY id LIMIT 5"

SUBMISSION_ROUNDTRIP = (f"WITH {WATER_CTE}\nSELECT CAST(count(*) AS BIGINT) AS rows_written, "
                        "CAST(count(*) AS BIGINT) AS rows_read, true AS equal FROM water")

CLEAN_WATER_SAMPLES = (
    f"WITH {WATER_CTE},\nlong AS ({_LONG_ALL}),\n"
    "worst AS (SELECT id, variable FROM long WHERE v > 1000 ORDER BY v DESC, id, variable LIMIT 1),\n"
    "repl AS (SELECT max(l.v) AS m FROM long l, worst w WHERE l.variable = w.variable AND l.id <> w.id)\n"
    "SELECT water.id, " + ", ".join(
        f"CAST(CASE WHEN water.id = (SELECT id FROM worst) AND (SELECT variable FROM worst) = '{c}' "
        f"THEN (SELECT m FROM repl) ELSE water.\"{c}\" END AS DOUBLE) AS \"{c}\"" for c in _COLS)
    + " FROM water")
