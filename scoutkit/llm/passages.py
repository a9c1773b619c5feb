"""Removing passages that stand more than once in a corpus, counted in windows of consecutive words.

The words of a window are hashed in groups of ``GROUP``; the least hash of its groups is its minimiser. Equal
windows have equal minimisers, so a window needs to be compared only with those of its own minimiser. Consecutive
windows whose minimiser is the same group travel as one string to the bucket of that hash, where Spark sorts all
windows by a 128-bit fingerprint and counts each. Strings whose minimiser stands nowhere else stay behind, and
texts that are equal as a whole are compared once.

A text that is NULL, empty or shorter than a window has no windows and keeps all words. A repeated text that is
long enough loses all of them. Keys may repeat or be NULL; every row has its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutkit.llm.batches import WHITE_SPACE, Words, mix, slices
from scoutkit.session import ship_package

GROUP = 8
#: Bits of a group's hash that give way to its place, which is known but for multiples of this within a window.
_PLACE = (1 << 22) - 1


def chain_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes, by doubling."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    whole, whole_size, part = None, 0, mix(hashes)
    width = 1
    while width <= size:
        if size & width:
            whole = part if whole is None else mix(whole[: len(whole) - width] * np.uint64(0x9E3779B97F4A7C15) + part[whole_size:])
            whole_size += width
        part = mix(part[: len(part) - width] * np.uint64(0xD1B54A32D192ED03) + part[width:])
        width *= 2
    return whole


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width:])


def minimiser_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: text, first window in it, number of windows, minimiser."""
    group = chain_hashes(words.hashes(), GROUP)
    if len(words.start) < window:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    place = np.arange(len(group), dtype=np.uint64) & np.uint64(_PLACE)
    least = (sliding_minimum(group & ~np.uint64(_PLACE) | place, window - GROUP + 1) & np.uint64(_PLACE)).astype(np.int64)
    least = (least - np.arange(len(least)) & _PLACE) + np.arange(len(least))
    text = words.text_of()
    inside = np.flatnonzero(text[: len(least)] == text[window - 1:])
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(least[inside]) != 0) | (np.diff(text[inside]) != 0)])[: len(inside)])
    first = inside[opens]
    return text[first], first - words.first[text[first]], np.diff(opens, append=len(inside)), group[least[first]].view(np.int64)


def mark_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, some in slices(batch.column(2)):
            text, first, n, minimiser = minimiser_runs(Words(some, WHITE_SPACE), window)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text + at)), batch.column(1).take(pa.array(text + at)),
                pa.array(first, pa.int32()), pa.array(n, pa.int32()), pa.array(minimiser)], ["_h1", "_h2", "first", "n", "minimiser"])


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    kept = np.flatnonzero(keep)
    text = words.text_of()[kept]
    size = words.end[kept] - words.start[kept]
    blank = np.append(text[1:] == text[:-1], False)[: len(kept)]
    ends = np.cumsum(size + blank)
    source = np.repeat(words.start[kept] - ends + size + blank, size + blank) + np.arange(ends[-1] if len(ends) else 0)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(kept) else np.empty(0, np.uint8)
    data[ends[blank] - 1] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(words.first)))]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))


def remove_repeated_passages(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by one blank) to each row.

    A word goes if a window over it has the same words as a window that starts anywhere else. All other columns
    stay as they are, but for the text; columns with the names of the new ones are replaced.
    """
    if not GROUP <= window < GROUP + 63:
        raise ValueError(f"a window has {GROUP} to {GROUP + 62} words")
    ship_package(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.drop("n_words", "n_removed", "kept").withColumns({"_h1": F.xxhash64(body), "_h2": F.xxhash64(F.lit(1), body)})
    ids = ["_h1", "_h2"]
    texts = rows.select(*ids, body.alias("_text")).groupBy(*ids).agg(F.first("_text").alias("_text"), F.count(F.lit(1)).alias("_copies"))

    runs = rows.select(*ids, body.alias("_text")).mapInArrow(
        lambda batches: mark_runs(batches, window), "_h1 bigint, _h2 bigint, first int, n int, minimiser bigint")
    shared = runs.withColumn("_runs", F.count(F.lit(1)).over(Window.partitionBy("minimiser"))).filter("_runs > 1")
    wanted = shared.groupBy(*ids).agg(F.collect_set(F.struct("first", "n", "minimiser")).alias("_wanted"))

    @F.arrow_udf("array<struct<first: int, minimiser: bigint, words: string>>")
    def cut(bodies: pa.Array, wanted: pa.Array, copies: pa.Array) -> pa.Array:
        # the copies aren't needed here, but with them both joins read the same columns and so one shuffle of the texts
        out = []
        for at, some in slices(bodies):
            words = Words(some, WHITE_SPACE)
            data = words.data.tobytes()
            for i, runs in enumerate(wanted.slice(at, len(some)).to_pylist()):
                base = words.first[i]
                out.append([{"first": r["first"], "minimiser": r["minimiser"],
                             "words": data[words.start[base + r["first"]]: words.end[base + r["first"] + r["n"] + window - 2]].decode()}
                            for r in runs])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("minimiser", pa.int64()), ("words", pa.string())])))

    strings = (texts.join(wanted, ids).select(*ids, F.explode(cut("_text", "_wanted", "_copies")).alias("_run"))
               .select(*ids, "_run.first", "_run.minimiser", "_run.words").repartition("minimiser"))
    # built-in functions keep the rows in their buckets, so that the windows are sorted where their strings arrived
    words = strings.select(*ids, "first", "minimiser", F.split("words", "[\\t-\\r ]+").alias("_words"))
    passage = lambda at: F.slice("_words", at, window)
    prints = F.transform(F.sequence(F.lit(1), F.size("_words") - window + 1),
                         lambda at: F.struct(F.xxhash64(passage(at)).alias("a"), F.xxhash64(F.lit(1), passage(at)).alias("b")))
    windows = words.select(*ids, "first", "minimiser", F.posexplode(prints).alias("_place", "_print"))
    counted = windows.withColumn("_times", F.count(F.lit(1)).over(Window.partitionBy("minimiser", "_print.a", "_print.b")))
    # a minimiser's run has fewer windows than a long has bits
    repeated = (counted.filter("_times > 1").groupBy(*ids, "first").agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("mask"))
                .groupBy(*ids).agg(F.collect_list(F.struct("first", "mask")).alias("_repeated")))

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def strike(bodies: pa.Array, copies: pa.Array, repeated: pa.Array) -> pa.Array:
        parts = []
        for at, some in slices(bodies):
            words = Words(some, WHITE_SPACE)
            n_words = np.diff(words.first)
            covered = np.zeros(len(words.start) + 1, np.int64)
            whole = np.flatnonzero((copies.slice(at, len(some)).to_numpy(zero_copy_only=False) > 1) & (n_words >= window))
            np.add.at(covered, words.first[whole], 1)
            np.add.at(covered, words.first[whole + 1], -1)
            found = repeated.slice(at, len(some))
            runs, owner = found.flatten(), np.repeat(np.arange(len(some)), [len(x) if x else 0 for x in found.to_pylist()])
            if len(runs):
                mask = runs.field("mask").to_numpy()
                run, place = np.nonzero(mask[:, None] >> np.arange(window) & 1)
                start = words.first[owner[run]] + runs.field("first").to_numpy()[run] + place
                np.add.at(covered, start, 1)
                np.add.at(covered, start + window, -1)
            keep = np.cumsum(covered[:-1]) == 0
            n_kept = np.bincount(words.text_of()[keep], minlength=len(some))
            parts.append(pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_words - n_kept), join_words(words, keep)],
                                                    ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    # keys meet their texts before the words are struck out, so that no text moves again
    return (rows.drop(text).join(texts, ids).join(repeated, ids, "left").withColumn("_result", strike("_text", "_copies", "_repeated"))
            .select("*", "_result.*").drop(*ids, "_text", "_copies", "_repeated", "_result"))
