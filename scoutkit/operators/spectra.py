"""Power spectra of long multichannel series, cut into windows of equal length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutkit.functions.numeric import col

#: Powers below this are rounding noise and count as 0.
NOISE = 1e-12


def window_powers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers at frequencies 1 to n/2 of windows (windows x n), and which windows hold any value.

    The mean of a window's values is taken off first; what is missing then counts as 0.
    """
    known = ~np.isnan(values)
    count = known.sum(axis=1)
    mean = np.where(known, values, 0).sum(axis=1) / np.maximum(count, 1)
    level = np.where(known, values - mean[:, None], 0)
    return np.abs(np.fft.rfft(level, axis=1)[:, 1:]) ** 2 / values.shape[1], count > 0


def power_spectra(readings: DataFrame, series: str, position: str, channels: list[str], window: int = 128) -> DataFrame:
    """Mean power per series, channel and frequency 1..window/2: also ``windows``, the number of windows with a value.

    A reading at ``position`` p lies in window ``p // window`` at place ``p % window``; NULL, NaN and absent readings count
    as missing. Windows are gathered and transformed one by one wherever they are, so a series of any length spreads
    over all tasks; only sums over windows meet. A series without any value in a channel has no rows for it.
    """
    cells = F.array(*[col(c).cast("double") for c in channels])
    windows = (readings.filter(col(position).isNotNull())
               .select(col(series).alias("_series"), F.floor(col(position) / window).alias("_window"),
                       F.pmod(col(position), F.lit(window)).cast("int").alias("place"), cells.alias("cells"))
               .groupBy("_series", "_window").agg(F.collect_list("place").alias("places"), F.flatten(F.collect_list("cells")).alias("cells")))

    @F.arrow_udf("array<array<double>>")
    def transform(places: pa.Array, cells: pa.Array) -> pa.Array:
        sizes = np.diff(places.offsets.to_numpy())
        at, place = np.repeat(np.arange(len(places)), sizes), places.flatten().to_numpy()
        values = np.full((len(places), len(channels), window), np.nan)
        values[at, :, place] = cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(channels))
        power, known = window_powers(values.reshape(-1, window))
        ends = np.concatenate([[0], np.cumsum(np.where(known, window // 2, 0))]).astype(np.int32)
        spectra = pa.ListArray.from_arrays(pa.array(ends), pa.array(power[known].ravel()))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(known) + 1, len(channels), dtype=np.int32)), spectra)

    names = F.array(*[F.lit(c) for c in channels])
    spectra = windows.select("_series", F.posexplode(transform("places", "cells")).alias("channel", "powers"))
    powers = spectra.select("_series", "channel", F.posexplode("powers").alias("frequency", "power"))
    mean = powers.groupBy("_series", "channel", "frequency").agg(F.count(F.lit(1)).alias("windows"), F.avg("power").alias("power"))
    return mean.select(F.col("_series").alias(series), F.get(names, F.col("channel")).alias("channel"), (F.col("frequency") + 1).alias("frequency"),
                       "windows", F.when(F.col("power") < NOISE, F.lit(0.0)).otherwise(F.col("power")).alias("power"))
