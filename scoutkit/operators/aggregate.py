"""Grouped and whole-table summaries, each built as a single aggregation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col


def group_mean_std(df: DataFrame, keys: list[str], values: list[str],
                   count_col: str | None = "games") -> DataFrame:
    """Per key: ``<v>_mean`` (mean of non-NULL values) and ``<v>_std`` (sample deviation).

    One ``groupBy().agg()``: partial sums are combined map-side, so a key holding
    a large share of the rows still sends one partial row per task.
    """
    aggs = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [F.avg(col(v)).alias(f"{v}_mean") for v in values]
    aggs += [F.stddev_samp(col(v)).alias(f"{v}_std") for v in values]
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def abs_range(c: Column) -> Column:
    return F.max(c) - F.min(c)


SERIES_STATS: dict[str, Callable[[Column], Column]] = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "sd": F.stddev_samp,
    "abs_range": abs_range,
}


def summarise_all(df: DataFrame, keys: list[str], values: list[str],
                  stats: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Apply every statistic to every value column: ``<value>_<stat>``, one aggregation."""
    stats = stats or SERIES_STATS
    aggs = [fn(col(v)).alias(f"{v}_{name}") for v in values for name, fn in stats.items()]
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def table_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: non-NULL and NULL counts, min, max, mean, from one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.count(col(c)).alias(f"{c}__nn"), F.min(col(c)).cast("double").alias(f"{c}__min"),
                 F.max(col(c)).cast("double").alias(f"{c}__max"), F.avg(col(c)).alias(f"{c}__mean")]
    wide = df.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 col(f"{c}__nn").alias("non_null"),
                 (col("_rows") - col(f"{c}__nn")).alias("nulls"),
                 col(f"{c}__min").alias("min"), col(f"{c}__max").alias("max"),
                 col(f"{c}__mean").alias("mean"))
        for c in columns]))
    return wide.select(stack)


def column_cardinality(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct values per column, a NULL counting as one more value when present.

    Each column is read and made distinct by itself: one aggregation of all columns
    would copy every row once per column, and a task would hold the distinct values
    of all of them at a time.
    """
    counts = [df.select(col(c)).distinct().agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"))
              for c in columns or df.columns]
    return reduce(DataFrame.unionAll, counts)


def crosstab(df: DataFrame, row: str, column: str, count_name: str = "count") -> DataFrame:
    """Counts for every (row value, column value) pair present anywhere, zeros included.

    ``groupBy(row).pivot(column).count()`` fills the grid (Spark gathers the
    distinct column values, bounded by the number of categories), NULL cells
    become 0 and the grid is turned back into long form.
    """
    values = [r[0] for r in df.select(col(column)).distinct().orderBy(col(column)).collect()
              if r[0] is not None]
    wide = df.groupBy(col(row)).pivot(column, values).count()
    long = wide.unpivot([row], [col(v) for v in values], column, count_name)
    return long.select(col(row), col(column),
                       F.coalesce(col(count_name), F.lit(0)).cast("bigint").alias(count_name))


def trailing_mean_std(df: DataFrame, key: str, period: str, values: list[str], span: int,
                      count_col: str | None = "games") -> DataFrame:
    """Per period P present in the data and per key: ``<v>_mean`` and ``<v>_std``
    (sample deviation) of each value over the rows whose period lies in
    ``[P - span, P]``, plus the row count.

    The rows never fan out. They are first reduced to one partial row per
    (period, key) - count, mean and sum of squared deviations of each value, a
    map-side combined aggregation - and only those partial rows are copied to
    the ``span + 1`` windows they belong to. There the partials are merged with
    the parallel-variance update (Chan, Golub and LeVeque), which stays exact
    where a raw sum of squares would cancel.
    """
    parts = df.groupBy(col(period).alias("_p"), col(key).alias(key)).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(col(v)).alias(f"_n{i}") for i, v in enumerate(values)],
        *[F.avg(col(v)).alias(f"_m{i}") for i, v in enumerate(values)],
        *[(F.var_pop(col(v)) * F.count(col(v))).alias(f"_q{i}") for i, v in enumerate(values)])
    present = df.select(col(period).alias(period)).distinct()
    fanned = (parts.select("*", F.explode(F.sequence(F.col("_p"), F.col("_p") + F.lit(span))).alias(period))
                   .join(present, period, "left_semi"))
    grp = Window.partitionBy(period, key)
    with_mean = fanned.select(
        period, key, "_rows",
        *[F.col(f"_n{i}") for i in range(len(values))],
        *[F.col(f"_m{i}") for i in range(len(values))],
        *[F.col(f"_q{i}") for i in range(len(values))],
        *[F.try_divide(F.sum(F.col(f"_n{i}") * F.col(f"_m{i}")).over(grp),
                       F.sum(F.col(f"_n{i}")).over(grp)).alias(f"_g{i}") for i in range(len(values))])
    aggs = []
    if count_col:
        aggs.append(F.sum("_rows").alias(count_col))
    for i, v in enumerate(values):
        aggs.append(F.max(F.col(f"_g{i}")).alias(f"{v}_mean"))
    for i, v in enumerate(values):
        n = F.sum(F.col(f"_n{i}"))
        m2 = F.sum(F.col(f"_q{i}") + F.col(f"_n{i}") * F.pow(F.col(f"_m{i}") - F.col(f"_g{i}"), 2))
        aggs.append(F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), m2) / (n - 1).cast("double"))).alias(f"{v}_std"))
    return with_mean.groupBy(period, key).agg(*aggs)
