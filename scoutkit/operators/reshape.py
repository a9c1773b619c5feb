"""Reshaping: stacking paired sides, mirroring pairs, wide-to-long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutkit.functions.numeric import col

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns that aren't excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def paired_columns(df: DataFrame, first: str = "W", second: str = "L",
                   exclude=()) -> list[str]:
    """Stems ``x`` such that both ``<first>x`` and ``<second>x`` exist and are numeric.

    Only numeric pairs count, so a string column such as ``WLoc`` is never a side
    column even when a partner happens to exist.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    stems = []
    for name, dtype in types.items():
        if not name.startswith(first) or not isinstance(dtype, _NUMERIC):
            continue
        stem = name[len(first):]
        other = second + stem
        if stem and stem not in exclude and other in types and isinstance(types[other], _NUMERIC):
            stems.append(stem)
    return stems


def stack_sides(df: DataFrame, stems: list[str], keep: list[str],
                first: str = "W", second: str = "L", side_col: str = "side",
                opponent: tuple[str, str] | None = None) -> DataFrame:
    """One row per (input row, side): strip the side prefix from each stem.

    Built as ``inline(array(struct(first...), struct(second...)))`` so the input
    is scanned once and no union or shuffle is introduced. ``opponent`` is
    ``(stem, out_name)``: the other side's ``stem`` is copied as ``out_name``.
    """
    def side_struct(own: str, other: str) -> F.Column:
        fields = [F.lit(own).alias(side_col)]
        if opponent is not None:
            fields.append(col(other + opponent[0]).alias(opponent[1]))
        fields += [col(own + s).alias(s) for s in stems]
        return F.struct(*fields)

    stacked = df.select(*[col(k) for k in keep],
                        F.inline(F.array(side_struct(first, second), side_struct(second, first))))
    return stacked


def mirror_pairs(df: DataFrame, negate: list[str], swap: list[tuple[str, str]],
                 side_col: str = "side", extra=None) -> DataFrame:
    """Append to each row its mirror: ``side`` 1 keeps the row, -1 negates and swaps.

    ``negate`` columns are multiplied by the side; each ``(a, b)`` in ``swap`` is
    exchanged on the mirror row. Other columns are copied unchanged. ``extra`` maps
    output names to functions of the side column. A single generator, no union.
    """
    side = F.col(side_col)
    exploded = df.withColumn(side_col, F.explode(F.array(F.lit(1), F.lit(-1))))
    swapped = {}
    for a, b in swap:
        swapped[a] = F.when(side == 1, col(a)).otherwise(col(b)).alias(a)
        swapped[b] = F.when(side == 1, col(b)).otherwise(col(a)).alias(b)
    out = []
    for name in exploded.columns:
        if name in swapped:
            out.append(swapped[name])
        elif name in negate:
            dtype = exploded.schema[name].dataType
            out.append((col(name) * side).cast(dtype).alias(name))
        else:
            out.append(col(name))
    for name, fn in (extra or {}).items():
        out.append(fn(side).alias(name))
    return exploded.select(*out)


def melt(df: DataFrame, ids: list[str], values: list[str] | None = None,
         variable: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and value column, values cast to double, NULLs kept."""
    values = values if values is not None else [c for c in df.columns if c not in ids]
    cast = df.select(*[col(i) for i in ids], *[col(v).cast("double").alias(v) for v in values])
    return cast.unpivot(ids, values, variable, value)
