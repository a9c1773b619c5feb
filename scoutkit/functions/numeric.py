"""Null-safe arithmetic, clipping and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A column reference that tolerates names such as ``OR`` and ``TO``."""
    return F.col(f"`{name}`")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi], keeping NULL and NaN as they are (Spark ranks NaN above every number)."""
    return F.when(F.isnan(c), c).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def clamp_unit(c: Column) -> Column:
    """Clip into [-1, 1] for ``asin`` / ``acos`` arguments."""
    return clip(c, -1.0, 1.0)


def win_label(margin: Column) -> Column:
    """1 when the margin is positive, else 0 (a zero margin is not a win)."""
    return F.when(margin.isNull(), F.lit(None)).otherwise((margin > 0).cast("int"))


def binary_log_loss_term(y: Column, p: Column) -> Column:
    """``-(y ln p + (1-y) ln(1-p))``; clip ``p`` first, ln(0) is NULL in Spark."""
    return -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1.0) - p))
