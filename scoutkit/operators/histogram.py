"""Equal-width histograms, as the tables behind histogram plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col


def bin_index(x: F.Column, lo: F.Column, hi: F.Column, n: int) -> F.Column:
    """floor((x - lo) / w) with w = (hi - lo) / n; the maximum lands in bin n - 1.
    A constant range puts every value in bin 0."""
    w = (hi - lo) / F.lit(float(n))
    raw = F.floor(F.try_divide(x - lo, w)).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(n - 1)))


def histogram(df: DataFrame, column: str, n: int = 30) -> DataFrame:
    """(bin, lo, hi, count) for bins 0..n-1 of one column, empty bins included.

    NULLs are left out. Bounds are scalar subqueries of the same plan; the
    counts are one grouped aggregation joined onto the n bins. A constant
    column gives a single bin 0 with lo = hi.
    """
    vals = df.select(col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo = vals.select(F.min("x")).scalar()
    hi = vals.select(F.max("x")).scalar()
    counts = vals.groupBy(bin_index(F.col("x"), lo, hi, n).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    bins = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    bins = bins.filter((F.col("bin") == 0) | (hi != lo)).filter(lo.isNotNull())
    w = (hi - lo) / F.lit(float(n))
    return (bins.join(counts, "bin", "left")
                .select("bin", (lo + F.col("bin") * w).alias("lo"), (lo + (F.col("bin") + 1) * w).alias("hi"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histogram_by_group(long: DataFrame, group: str, value: str, n: int = 30,
                       shared_axis: bool = True) -> DataFrame:
    """(group, bin, count) for every non-empty bin. ``shared_axis`` takes one
    minimum and maximum over all groups; otherwise each group has its own."""
    vals = long.select(col(group), col(value).cast("double").alias("x")).filter(F.col("x").isNotNull())
    if shared_axis:
        lo = vals.select(F.min("x")).scalar()
        hi = vals.select(F.max("x")).scalar()
        binned = vals.select(col(group), bin_index(F.col("x"), lo, hi, n).alias("bin"))
    else:
        bounds = vals.groupBy(col(group)).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        binned = vals.join(bounds, group).select(
            col(group), bin_index(F.col("x"), F.col("lo"), F.col("hi"), n).alias("bin"))
    return binned.groupBy(col(group), "bin").agg(F.count(F.lit(1)).alias("count"))
