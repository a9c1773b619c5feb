"""Motion readings -> per-series features -> floor-surface class.

Readings are deduplicated by ``row_id`` (resent readings are exact copies),
enriched with orientation and motion features, and summarised per recording
session (``series_id``) with min, max, mean, sample deviation and range of
every channel. Labels and predictions are always matched by ``series_id``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.functions import geometry
from scoutkit.functions.labels import normalise_label
from scoutkit.functions.numeric import col
from scoutkit.operators import forest
from scoutkit.operators.aggregate import column_cardinality, crosstab, summarise_all
from scoutkit.operators.power import apply_yeo_johnson, fit_yeo_johnson, log_likelihood, yeo_johnson
from scoutkit.operators.resampling import repeated_stratified_kfold
from scoutkit.operators.spectra import power_spectra
from scoutkit.session import fresh_dir
from scoutkit.sources.readers import (read_sensor_readings, read_series_requests, read_series_surfaces,
                                      read_text_table, write_text_table)
from scoutkit.sources.schemas import (ANGULAR_VELOCITY, LINEAR_ACCELERATION, ORIENTATION,
                                      SENSOR_CHANNELS, SENSOR_READINGS)

EULER = ["orientation_euler_X", "orientation_euler_Y", "orientation_euler_Z"]
DERIVED = EULER + ["abs_acceleration", "abs_velocity", "acc_over_vel", "acc_dot_orient", "acc_orient_ang"]
# Channels summarised per series: the reading counter, the raw channels and the derived ones.
SUMMARY_CHANNELS = ["measurement_number"] + SENSOR_CHANNELS + DERIVED


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``row_id``; resent readings are copies and collapse."""
    return readings.dropDuplicates(["row_id"])


def with_derived_channels(readings: DataFrame, as_written: bool = False) -> DataFrame:
    """Add Euler angles, vector norms, their ratio, and the dot product and angle
    between the Euler vector and the acceleration, in one projection."""
    x, y, z, w = [col(c) for c in ORIENTATION]
    roll, pitch, yaw = geometry.euler_angles(x, y, z, w, as_written)
    acc = [col(c) for c in LINEAR_ACCELERATION]
    vel = [col(c) for c in ANGULAR_VELOCITY]
    eul = [F.col(c) for c in EULER]
    step1 = readings.select("*", roll.alias(EULER[0]), pitch.alias(EULER[1]), yaw.alias(EULER[2]))
    abs_acc = geometry.norm(*acc)
    dot = geometry.dot(eul, acc)
    return step1.select(
        "*",
        abs_acc.alias("abs_acceleration"),
        geometry.norm(*vel).alias("abs_velocity"),
        F.try_divide(abs_acc, geometry.norm(*vel)).alias("acc_over_vel"),
        dot.alias("acc_dot_orient"),
        geometry.angle_between(dot, geometry.norm(*eul), abs_acc).alias("acc_orient_ang"))


def series_summary(readings: DataFrame, as_written: bool = False) -> DataFrame:
    """One row per series: ``<channel>_<stat>`` for min, max, mean, sd and abs_range.

    A single grouped aggregation with map-side partial aggregation, so a runaway
    series holding a large share of all readings is combined per task before the
    shuffle rather than sent whole to one task.
    """
    enriched = with_derived_channels(distinct_readings(readings), as_written)
    return summarise_all(enriched, ["series_id"], SUMMARY_CHANNELS)


def summary_columns(summary: DataFrame) -> list[str]:
    return [c for c in summary.columns if c != "series_id"]


def normalised_labels(labels: DataFrame) -> DataFrame:
    return labels.select("series_id", "group_id", normalise_label(F.col("surface")).alias("surface"))


def constant_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns with at most one distinct value, NULL counting as a value.

    One aggregation of min, max, and non-NULL count per column: a column is
    constant when it is all NULL, or has no NULL and min equals max.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.min(col(c)).alias(f"{c}__lo"), F.max(col(c)).alias(f"{c}__hi"), F.count(col(c)).alias(f"{c}__nn")]
    wide = df.agg(*aggs)
    flags = F.array(*[
        F.when((col(f"{c}__nn") == 0) | ((col(f"{c}__nn") == col("_n")) & (col(f"{c}__lo") == col(f"{c}__hi"))),
               F.lit(c)) for c in columns])
    return wide.select(F.explode(F.filter(flags, lambda v: v.isNotNull())).alias("column_name"))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of labelled series (with readings), label attached by series_id."""
    summary = series_summary(read_sensor_readings(spark, data_dir))
    labels = normalised_labels(read_series_surfaces(spark, data_dir))
    return summary.join(labels, "series_id", "inner")


def kept_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Training summary and the feature columns that are not constant over it."""
    train = training_summary(spark, data_dir).persist()
    cols = summary_columns(train.drop("group_id", "surface"))
    dropped = {r[0] for r in constant_columns(train, cols).collect()}
    return train, [c for c in cols if c not in dropped]


# ---------------------------------------------------------------- jobs of (spark, data_dir)

def load_sensor_readings_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Declared-schema read, resent copies dropped, curated table written and read back."""
    table_dir = table_dir or fresh_dir(spark, "curated_readings")
    distinct_readings(read_sensor_readings(spark, data_dir)).write.mode("errorifexists").parquet(table_dir)
    return spark.read.schema(SENSOR_READINGS).parquet(table_dir)


def load_series_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised labels, each marked with whether its series sent readings."""
    labels = normalised_labels(read_series_surfaces(spark, data_dir))
    seen = read_sensor_readings(spark, data_dir).select("series_id").distinct().withColumn("_seen", F.lit(True))
    return (labels.join(seen, "series_id", "left")
                  .select("series_id", "group_id", "surface",
                          F.coalesce(F.col("_seen"), F.lit(False)).alias("has_readings")))


def sensor_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: Euler angles, norms, ratio, dot product and angle."""
    enriched = with_derived_channels(distinct_readings(read_sensor_readings(spark, data_dir)))
    return enriched.select("row_id", "series_id", *DERIVED)


def series_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series min, max, mean, deviation and range of every channel."""
    return series_summary(read_sensor_readings(spark, data_dir))


def series_spectra_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vibration spectrum of every series and motion channel. Copies of a reading fill the same place of a window."""
    return power_spectra(read_sensor_readings(spark, data_dir), "series_id", "measurement_number", ANGULAR_VELOCITY + LINEAR_ACCELERATION)


def constant_summary_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary columns holding a single value over the labelled training series."""
    train = training_summary(spark, data_dir)
    return constant_columns(train, summary_columns(train.drop("group_id", "surface")))


def series_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per table, and readings sessions with neither label nor request."""
    readings = read_sensor_readings(spark, data_dir).select("series_id").distinct()
    labels = read_series_surfaces(spark, data_dir).select("series_id").distinct()
    requests = read_series_requests(spark, data_dir).select("series_id").distinct()
    unassigned = readings.join(labels, "series_id", "left_anti").join(requests, "series_id", "left_anti")
    parts = [("sensor_readings", readings), ("series_surfaces", labels), ("series_requests", requests),
             ("unassigned", unassigned)]
    out = None
    for name, frame in parts:
        row = frame.agg(F.count(F.lit(1)).alias("series")).select(F.lit(name).alias("table_name"), "series")
        out = row if out is None else out.unionByName(row)
    return out


def column_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every reading column over all rows, NULL counted once."""
    return column_cardinality(read_sensor_readings(spark, data_dir))


def label_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per (recording batch, surface), zeros included."""
    labels = normalised_labels(read_series_surfaces(spark, data_dir))
    return crosstab(labels, "group_id", "surface", "series")


def surface_accuracy(predictions: DataFrame, labels: DataFrame, pred_col: str = "prediction") -> DataFrame:
    """Series and accuracy per true surface plus an overall row ``all``."""
    joined = predictions.join(labels.select("series_id", F.col("surface").alias("_truth")), "series_id")
    hit = (F.col(pred_col) == F.col("_truth")).cast("double")
    per = joined.groupBy(F.col("_truth").alias("surface")).agg(F.count(F.lit(1)).alias("series"),
                                                               F.avg(hit).alias("accuracy"))
    overall = joined.agg(F.lit("all").alias("surface"), F.count(F.lit(1)).alias("series"),
                         F.avg(hit).alias("accuracy"))
    return per.unionByName(overall)


def surface_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a per-batch majority-label predictor, overall and per surface."""
    labels = normalised_labels(read_series_surfaces(spark, data_dir))
    counts = labels.groupBy("group_id", "surface").agg(F.count(F.lit(1)).alias("n"))
    # most frequent label per batch, ties to the alphabetically first
    best = counts.groupBy("group_id").agg(
        F.min_by(F.col("surface"), F.struct(-F.col("n"), F.col("surface"))).alias("prediction"))
    preds = labels.join(best, "group_id").select("series_id", "prediction")
    return surface_accuracy(preds, labels)


def write_surface_submission(spark: SparkSession, predictions: DataFrame, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, "surface_submission")
    write_text_table(predictions.select("series_id", "surface"), out_dir, sort_by=["series_id"])
    return read_text_table(spark, out_dir, predictions.select("series_id", "surface").schema)


# ---------------------------------------------------------------- power transform and forest

def surface_yeo_johnson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yeo-Johnson lambda per non-constant summary feature, fitted on labelled series."""
    train, feats = kept_features(spark, data_dir)
    return fit_yeo_johnson(train, feats)


def repeated_stratified_kfold_job(spark: SparkSession, data_dir: str, folds: int = 10, repeats: int = 3,
                                  seed: int = 0) -> DataFrame:
    """Three repeats of ten stratified folds over the labelled series."""
    labels = normalised_labels(read_series_surfaces(spark, data_dir))
    out = repeated_stratified_kfold(labels, "surface", folds, repeats, seed, group="series_id")
    return out.select("repeat", "series_id", "surface", "fold")


def fold_lambdas(rows: DataFrame, features: list[str], grid_step: float = 0.1, lo: float = -5.0,
                 hi: float = 5.0) -> dict[tuple[int, int], dict[str, float]]:
    """Yeo-Johnson lambdas fitted on the training part of every (repeat, fold).

    Likelihood sums are additive, so one grouped pass computes them per held-out
    fold and each training part is the repeat's total minus its fold. The grid
    is evaluated at ``grid_step`` spacing.
    """
    count = int(round((hi - lo) / grid_step))
    grid = F.array(*[F.lit(lo + i * grid_step) for i in range(count + 1)])
    long = rows.select("repeat", "fold", *[col(c).cast("double").alias(c) for c in features]) \
               .unpivot(["repeat", "fold"], features, "variable", "x").filter(F.col("x").isNotNull())
    cand = long.select("repeat", "fold", "variable", "x", F.explode(grid).alias("lam"))
    psi = yeo_johnson(F.col("x"), F.col("lam"))
    psi = F.when(F.isnan(psi) | (F.abs(psi) == float("inf")), F.lit(None)).otherwise(psi)
    per_fold = cand.groupBy("repeat", "fold", "variable", "lam").agg(
        F.count(F.lit(1)).alias("n"), F.count(psi).alias("n_ok"), F.sum(psi).alias("s1"),
        F.sum(psi * psi).alias("s2"), F.sum(F.signum(F.col("x")) * F.log1p(F.abs(F.col("x")))).alias("sl"))
    totals = per_fold.groupBy("repeat", "variable", "lam").agg(
        *[F.sum(c).alias(f"t_{c}") for c in ["n", "n_ok", "s1", "s2", "sl"]])
    tr = per_fold.join(totals, ["repeat", "variable", "lam"]).select(
        "repeat", "fold", "variable", "lam",
        *[(F.col(f"t_{c}") - F.col(c)).alias(c) for c in ["n", "n_ok", "s1", "s2", "sl"]])
    var = (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / F.col("n")
    llf = log_likelihood(F.col("n").cast("double"), F.when(var > 0, var), F.col("sl"), F.col("lam"))
    best = (tr.filter(F.col("n_ok") == F.col("n")).withColumn("llf", llf)
              .groupBy("repeat", "fold", "variable").agg(F.max_by("lam", "llf").alias("lam")))
    out: dict[tuple[int, int], dict[str, float]] = {}
    for r in best.collect():
        if r["lam"] is not None:
            out.setdefault((r["repeat"], r["fold"]), {})[r["variable"]] = float(r["lam"])
    return out


#: Trees grow until their leaves are pure; this is the greatest depth that MLlib allows.
MOST_DEPTH = 30


def _forest(trees: int, mtry: int, seed: int, depth: int) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                  featureSubsetStrategy=str(mtry), maxDepth=depth, minInstancesPerNode=1,
                                  maxBins=32, seed=seed)


def _labelled_features(df: DataFrame, features: list[str], classes: list[str]) -> DataFrame:
    label = (F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("surface")) - 1).cast("double")
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(
        df.select("*", label.alias("label")))
    return assembled


def fold_feature_table(rows: DataFrame, features: list[str], lambdas: dict, classes: list[str],
                       folds: int) -> DataFrame:
    """Every (repeat, fold model) with its rows tagged train/test and features
    transformed by that model's lambdas, assembled once for all fits.

    Lambdas enter as a map column joined per (repeat, model), so the projection
    is one compiled expression for all models rather than one per model.
    """
    spark = rows.sparkSession
    lam_rows = [(r, k, {c: float(v) for c, v in lam.items()}) for (r, k), lam in lambdas.items()]
    lam_df = spark.createDataFrame(lam_rows, "repeat int, model int, lams map<string,double>")
    fanned = rows.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    fanned = fanned.join(lam_df, ["repeat", "model"], "left")
    transformed = fanned.select(
        "repeat", "model", (F.col("fold") != F.col("model")).alias("is_train"), "surface",
        *[F.coalesce(yeo_johnson(col(c).cast("double"), F.col("lams")[c]), col(c).cast("double")).alias(c)
          for c in features])
    return _labelled_features(transformed, features, classes).select("repeat", "model", "is_train", "features",
                                                                      "label")


def fits_in_memory(rows: int, columns: int) -> bool:
    """Whether a table of numbers is small enough to share it with every task."""
    return rows * columns * 8 <= forest.SHARED_BYTES


def _matrix(table: pd.DataFrame, features: list[str]) -> np.ndarray:
    return table[features].to_numpy(np.float64, na_value=np.nan)


def _shared_fold_predictions(spark: SparkSession, rows: DataFrame, feats: list[str], classes: list[str], grid: list[int],
                             trees: int, seed: int, depth: int) -> DataFrame:
    """Held-out predictions with all forests grown together over one shared table."""
    table = rows.select("series_id", "repeat", "fold", "surface", *feats).toPandas()
    series = table.drop_duplicates("series_id").set_index("series_id")
    models = list(table[["repeat", "fold"]].drop_duplicates().sort_values(["repeat", "fold"]).itertuples(index=False, name=None))
    held = {model: part.index for model, part in table.set_index("series_id").groupby(["repeat", "fold"])}
    scored = np.stack([series.index.isin(held[model]) for model in models])
    label = series["surface"].map({c: i for i, c in enumerate(classes)}).to_numpy(np.int64)
    votes = forest.forest_votes(spark, _matrix(series, feats), label, scored, grid, trees, seed, depth)
    repeats = F.array(*[F.lit(int(r)) for r, _ in models])
    folds = F.array(*[F.lit(int(f)) for _, f in models])
    truth = spark.createDataFrame([(i, int(t)) for i, t in enumerate(label)], "row int, truth int")
    return (forest.predictions(votes).join(truth, "row")
            .select(F.get(repeats, F.col("model")).alias("repeat"), F.get(folds, F.col("model")).alias("fold"), "mtry", "truth",
                    F.col("label").alias("predicted")))


def _distributed_fold_predictions(spark: SparkSession, rows: DataFrame, feats: list[str], classes: list[str], grid: list[int],
                                  trees: int, seed: int, depth: int, workers: int = 8) -> DataFrame:
    """Held-out predictions of one MLlib forest per fold and setting, for tables too large to share.

    The fits run side by side over one persisted table of all folds.
    """
    folds = rows.agg(F.max("fold")).first()[0] + 1
    table = fold_feature_table(rows, feats, fold_lambdas(rows, feats), classes, folds).persist()

    def fit(task: tuple[int, int, int]) -> DataFrame | None:
        rep, fold, mtry = task
        part = table.filter((F.col("repeat") == rep) & (F.col("model") == fold))
        held = part.filter(~F.col("is_train"))
        if held.isEmpty():
            return None
        model = _forest(trees, mtry, seed, min(depth, MOST_DEPTH)).fit(part.filter(F.col("is_train")))
        return model.transform(held).select("repeat", F.col("model").alias("fold"), F.lit(mtry).alias("mtry"),
                                            F.col("label").cast("int").alias("truth"), F.col("prediction").cast("int").alias("predicted"))

    repeats = [r[0] for r in rows.select("repeat").distinct().collect()]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        found = list(pool.map(fit, [(r, f, m) for r in repeats for f in range(folds) for m in grid]))
    return reduce(DataFrame.union, [f for f in found if f is not None])


def forest_grid(spark: SparkSession, data_dir: str, trees: int = 1000, folds: int = 10, repeats: int = 3,
                seed: int = 0, depth: int = MOST_DEPTH):
    """Mean held-out accuracy per mtry over repeated stratified folds, with the
    power transform fitted inside each training fold. Returns (table, context).

    The labelled series' features are shared with all tasks, and all forests are
    grown together; a table too large for that is fitted forest by forest.
    """
    train, feats = kept_features(spark, data_dir)
    classes = sorted(r[0] for r in train.select("surface").distinct().collect())
    assign = repeated_stratified_kfold_job(spark, data_dir, folds, repeats, seed).drop("surface")
    rows = train.join(assign, "series_id").persist()
    grid = list(range(3, int(math.floor(math.sqrt(len(feats) + 1))) + 1)) or [min(3, len(feats))]
    predict = _shared_fold_predictions if fits_in_memory(train.count(), len(feats)) else _distributed_fold_predictions
    # folds x settings x classes^2 counts at most
    cells = (predict(spark, rows, feats, classes, grid, trees, seed, depth)
             .groupBy("repeat", "fold", "mtry", "truth", "predicted").count().toPandas())
    rows.unpersist()
    train.unpersist()
    cells["hit"] = cells["count"] * (cells["truth"] == cells["predicted"])
    per_fold = cells.groupby(["mtry", "repeat", "fold"])[["hit", "count"]].sum()
    means = (per_fold["hit"] / per_fold["count"]).groupby("mtry").mean()
    best = max(grid, key=lambda m: (means[m], -m))
    confusion = cells[cells["mtry"] == best].groupby(["truth", "predicted"])["count"].sum().to_dict()
    out = spark.createDataFrame([(m, float(means[m]), m == best) for m in grid], "mtry int, accuracy double, best boolean")
    return out, {"best": best, "classes": classes, "confusion": confusion}


def forest_grid_search_job(spark: SparkSession, data_dir: str, trees: int = 1000, seed: int = 0) -> DataFrame:
    """Repeated cross-validated accuracy of the random forest per mtry."""
    return forest_grid(spark, data_dir, trees=trees, seed=seed)[0]


def surface_confusion_job(spark: SparkSession, data_dir: str, trees: int = 1000, seed: int = 0,
                          depth: int = MOST_DEPTH, folds: int = 10, repeats: int = 3) -> DataFrame:
    """True against predicted surface on the held-out folds of the tuned forest.

    For the mtry the grid search picks, the counts of (surface, predicted) over
    every repeat and fold, with zeros for pairs never seen; each labelled series
    with readings is counted once per repeat. The per-fold counts come from the
    same fits as the search's accuracies, so no forest is fitted twice.
    """
    _, ctx = forest_grid(spark, data_dir, trees=trees, folds=folds, repeats=repeats, seed=seed, depth=depth)
    classes, best, cells = ctx["classes"], ctx["best"], ctx["confusion"]
    data = [(best, classes[t], classes[p], int(cells.get((t, p), 0)))
            for t in range(len(classes)) for p in range(len(classes))]
    return spark.createDataFrame(data, "mtry int, surface string, predicted string, series bigint")


def surface_classification_job(spark: SparkSession, data_dir: str, trees: int = 1000, seed: int = 0,
                               depth: int = MOST_DEPTH, out_dir: str | None = None) -> DataFrame:
    """Classify every requested series with the tuned forest and write the submission.

    Constant summary columns are dropped from both sets, the power transform is
    fitted on all labelled series, and predictions are matched by series_id;
    requested series without readings get a NULL surface.
    """
    _, ctx = forest_grid(spark, data_dir, trees=trees, seed=seed, depth=depth)
    train, feats = kept_features(spark, data_dir)
    requests = read_series_requests(spark, data_dir).select("series_id").dropDuplicates(["series_id"])
    summary = series_summary(read_sensor_readings(spark, data_dir))
    scoring = requests.join(summary, "series_id", "inner").persist()
    predict = _shared_predictions if fits_in_memory(train.count() + scoring.count(), len(feats)) else _distributed_predictions
    preds = predict(spark, train, scoring, feats, ctx["classes"], ctx["best"], trees, seed, depth)
    out = requests.join(preds, "series_id", "left").select("series_id", "surface")
    submission = write_surface_submission(spark, out, out_dir)
    scoring.unpersist()
    train.unpersist()
    return submission


def _shared_predictions(spark: SparkSession, train: DataFrame, scoring: DataFrame, feats: list[str], classes: list[str],
                        mtry: int, trees: int, seed: int, depth: int) -> DataFrame:
    """The surface of each series to score, from a forest whose trees are spread over the cluster."""
    learn, ask = train.select("surface", *feats).toPandas(), scoring.select("series_id", *feats).toPandas()
    label = np.append(learn["surface"].map({c: i for i, c in enumerate(classes)}).to_numpy(np.int64), np.full(len(ask), -1))
    values = np.concatenate([_matrix(learn, feats), _matrix(ask, feats)])
    votes = forest.forest_votes(spark, values, label, (label < 0)[None], [mtry], trees, seed, depth)
    series = spark.createDataFrame([(len(learn) + i, int(s)) for i, s in enumerate(ask["series_id"])], "row int, series_id bigint")
    names = F.array(*[F.lit(c) for c in classes])
    return forest.predictions(votes).join(series, "row").select("series_id", F.get(names, F.col("label")).alias("surface"))


def _distributed_predictions(spark: SparkSession, train: DataFrame, scoring: DataFrame, feats: list[str], classes: list[str],
                             mtry: int, trees: int, seed: int, depth: int) -> DataFrame:
    """The surface of each series to score, from one MLlib forest."""
    lam = {r["column_name"]: r["lambda"] for r in fit_yeo_johnson(train, feats).collect()}
    model = _forest(trees, mtry, seed, min(depth, MOST_DEPTH)).fit(_labelled_features(apply_yeo_johnson(train, lam), feats, classes))
    scored = model.transform(_labelled_features(apply_yeo_johnson(scoring.withColumn("surface", F.lit(None).cast("string")), lam), feats, classes))
    names = F.array(*[F.lit(c) for c in classes])
    return scored.select("series_id", F.get(names, F.col("prediction").cast("int")).alias("surface"))
