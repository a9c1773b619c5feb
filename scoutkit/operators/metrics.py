"""Model scores as grouped aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.functions.numeric import binary_log_loss_term, clip, col


def log_loss(df: DataFrame, label: str, prob: str, group: str | None = None,
             lo: float = 0.02, hi: float = 0.98) -> DataFrame:
    """Rows and mean binary log loss of clipped probabilities, per group."""
    y = col(label).cast("double")
    term = binary_log_loss_term(y, clip(col(prob).cast("double"), lo, hi))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.avg(term).alias("log_loss")]
    return df.groupBy(col(group)).agg(*aggs) if group else df.agg(*aggs)


def r_squared(df: DataFrame, truth: str, pred: str, group: str | None = None, count_name: str = "n") -> DataFrame:
    """1 - SSE/SST of truth against prediction (not the squared correlation); NULL when truth is constant."""
    y, x = col(truth).cast("double"), col(pred).cast("double")
    n = F.count(F.lit(1))
    sse = F.sum((y - x) * (y - x))
    sst = F.sum(y * y) - F.sum(y) * F.sum(y) / n
    aggs = [n.alias(count_name), (F.lit(1.0) - F.try_divide(sse, F.when(sst != 0, sst))).alias("r2")]
    return df.groupBy(col(group)).agg(*aggs) if group else df.agg(*aggs)


def accuracy(df: DataFrame, label: str, pred: str, group: str | None = None) -> DataFrame:
    hit = (col(label) == col(pred)).cast("double")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy")]
    return df.groupBy(col(group)).agg(*aggs) if group else df.agg(*aggs)
