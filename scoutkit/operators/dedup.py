"""Version resolution: keep the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    Rows equal in key and ``order_col`` are assumed to be copies, so the choice
    between them does not matter. This is a single grouped aggregation with a
    map-side partial step: copies and versions collapse before the shuffle, and a
    hot key costs one partial row per map task, not one task holding all its rows.
    Each column is picked by itself, so that columns nobody reads are never picked.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(*[F.max_by(F.col(f"`{c}`"), F.col(order_col)).alias(c) for c in rest])
    return picked.select(*df.columns)
