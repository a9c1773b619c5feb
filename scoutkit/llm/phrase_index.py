"""Finding benchmark passages in training texts with a positional inverted index.

The index has one row per block of documents: its distinct words (as 64-bit hashes, sorted) and for each
the ascending positions where it stands. All words of all texts are in it, so that it serves any benchmark.
A phrase is looked up from its rarest word in the block: that word's positions, less its place in the phrase,
are the candidates, and the next rarest words strike out those that they don't follow. With ``slop`` words may
stand that many places off (a proximity match).

Words are runs of ASCII letters and digits and of non-ASCII characters, in lower case for A-Z. NULL and empty
texts have no words and match nothing. Repeated documents and items count each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scoutkit.llm.batches import NOT_ALPHANUMERIC, Words, lists, slices, write_blocks
from scoutkit.session import fresh_dir, ship_package

#: Most characters of benchmark texts in one search, as they are broadcast; more are searched in parts.
BENCHMARK_BYTES = 64 << 20
#: Positions between documents, more than any slop.
GAP = 64


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional postings of all words, in numbered blocks of documents."""
    ship_package(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, some in slices(batch.column(1)):
                words = Words(some, NOT_ALPHANUMERIC, lower=True)
                hashes = words.hashes().view(np.int64)
                position = np.arange(len(hashes)) + GAP * words.text_of()
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] - 1)) if len(hashes) else order
                block += 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).slice(at, len(some)).to_pylist()], pa.list_(batch.column(0).type)),
                    lists(np.diff(words.first), [len(some)], pa.int32()),
                    lists(hashes[first], [len(first)], pa.int64()),
                    lists(np.diff(first, append=len(hashes)), [len(first)], pa.int32()),
                    lists(position[order], [len(order)], pa.int32()), pa.array([block]),
                ], ["keys", "n_words", "terms", "counts", "positions", "block"])

    return documents.select(F.col(key), F.col(text)).mapInArrow(
        index, f"keys array<{kind}>, n_words array<int>, terms array<bigint>, counts array<int>, positions array<int>, block bigint")


class Phrases:
    """All windows of some benchmark items, over one array of the items' word hashes."""

    def __init__(self, items: list[tuple[object, str]], window: int):
        found = Words(pa.array([text or "" for _, text in items], pa.large_string()), NOT_ALPHANUMERIC, lower=True)
        n_words = np.diff(found.first)
        self.hashes = np.append(found.hashes().view(np.int64), np.zeros(window, np.int64))
        windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
        self.owner = np.repeat(np.arange(len(items)), windows)
        self.start = np.arange(len(self.owner)) + np.repeat(found.first[:-1] - np.cumsum(windows) + windows, windows)
        self.size = np.minimum(n_words, window)[self.owner]
        self.window = window


def find(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """All (phrase, position of its first word) in one block of the index."""
    found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    counts = counts.astype(np.int64)
    begin = np.cumsum(counts) - counts
    for some in range(0, len(phrases.start) if len(terms) else 0, 1 << 17):
        _find(phrases, np.arange(some, min(some + (1 << 17), len(phrases.start))), terms, counts, begin, positions, slop, found)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _find(phrases, some, terms, counts, begin, positions, slop, found) -> None:
    words = phrases.hashes[phrases.start[some][:, None] + np.arange(phrases.window)]
    used = np.arange(phrases.window) < phrases.size[some][:, None]
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    live = np.flatnonzero(((terms[at] == words) | ~used).all(1))
    rare_first = np.argsort(np.where(used[live], counts[at[live]], np.iinfo(np.int64).max), 1, kind="stable")
    for phrase, order in zip(live, rare_first):
        starts = None
        for place in order[: phrases.size[some[phrase]]]:
            term = at[phrase, place]
            here = positions[begin[term]: begin[term] + counts[term]]
            if starts is None:
                starts = here - place
                continue
            wanted = starts + place
            after = np.searchsorted(here, wanted - slop)
            starts = starts[(after < len(here)) & (here[np.minimum(after, len(here) - 1)] <= wanted + slop)]
            if not len(starts):
                break
        found[0].append(np.full(len(starts), some[phrase]))
        found[1].append(starts)


def search_index(index: DataFrame, items: list[tuple[object, str]], window: int, slop: int, kind: str, item_kind: DataType) -> DataFrame:
    """One row per document with its matches with the given items; see ``match_benchmark``."""
    phrases = index.sparkSession.sparkContext.broadcast(Phrases(items, window))
    names, item_type = [key for key, _ in items], to_arrow_type(item_kind)
    item_kind = item_kind.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = phrases.value
        for batch in batches:
            for i in range(batch.num_rows):
                keys, n_words, terms, counts, positions = (batch.column(c)[i].values for c in range(5))
                n_words, terms, counts, positions = (x.to_numpy(zero_copy_only=False) for x in (n_words, terms, counts, positions))
                phrase, start = find(own, terms, counts, positions, slop)
                first = np.cumsum(n_words) - n_words + GAP * np.arange(len(n_words))
                document = np.searchsorted(first, start + slop, "right") - 1
                hit_items, hit_spans = [[] for _ in n_words], [[] for _ in n_words]
                for d in np.unique(document):
                    its = document == d
                    hit_items[d] = [names[x] for x in np.unique(own.owner[phrase[its]])]
                    begins = np.maximum(start[its] - first[d] - slop, 0)
                    ends = np.minimum(start[its] - first[d] + own.size[phrase[its]] + slop, n_words[d])
                    order = np.argsort(begins, kind="stable")
                    begins, ends = begins[order], np.maximum.accumulate(ends[order])
                    opens = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]]))
                    hit_spans[d] = [{"start": int(a), "end": int(b)} for a, b in zip(begins[opens], ends[np.append(opens[1:], len(ends)) - 1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n_words), batch.column(5)[i].as_py())), pa.array(np.arange(len(n_words))),
                    keys, pa.array(n_words, pa.int64()), pa.array(hit_items, pa.list_(item_type)), pa.array(hit_spans, SPANS)],
                    ["block", "place", "key", "n_words", "items", "spans"])

    return index.mapInArrow(search, f"block bigint, place bigint, key {kind}, n_words bigint, items array<{item_kind}>, spans array<struct<start: int, end: int>>")


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def match_benchmark(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                    text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Where benchmark items occur in documents: ``window`` consecutive words, or all words of a shorter item.

    Returns one row per document: its key, ``n_words``, ``items`` (keys of the matched items) and ``spans`` (word
    ranges that matches cover, merged). The index is written to the shared folder once.
    """
    if slop >= GAP:
        raise ValueError(f"slop must be below {GAP}")
    path = fresh_dir(spark, "phrase-index")
    write_blocks(build_index(documents, key, text), path)
    kind, item_kind = documents.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType
    index, parts = spark.read.parquet(path), benchmark_parts(benchmark.select(F.col(item_key), F.col(text)).toLocalIterator())
    items, more = next(parts, []), next(parts, None)
    found = search_index(index, items, window, slop, kind, item_kind)
    if more is not None:
        path = fresh_dir(spark, "benchmark-parts")
        found.write.parquet(path)
        for items in chain([more], parts):
            search_index(index, items, window, slop, kind, item_kind).filter(F.size("spans") > 0).write.mode("append").parquet(path)
        found = spark.read.parquet(path).groupBy("block", "place").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"),
            F.flatten(F.collect_list("spans")).alias("spans"))
        found = found.withColumn("spans", F.arrow_udf(merge_spans, found.schema["spans"].dataType)("spans"))
    return found.drop("block", "place").withColumnRenamed("key", key)


def benchmark_parts(rows: Iterator[tuple[object, str]]) -> Iterator[list[tuple[object, str]]]:
    """Items in lists of ``BENCHMARK_BYTES`` characters at most; a longer item is alone."""
    items, size = [], 0
    for key, text in rows:
        if items and size + len(text or "") > BENCHMARK_BYTES:
            yield items
            items, size = [], 0
        items.append((key, text))
        size += len(text or "")
    if items:
        yield items


def merge_spans(spans: pa.Array) -> pa.Array:
    """Word ranges in ascending order, with those that touch made one."""
    merged = []
    for row in spans.to_pylist():
        merged.append([])
        for span in sorted(row, key=lambda s: s["start"]):
            if merged[-1] and span["start"] <= merged[-1][-1]["end"]:
                merged[-1][-1]["end"] = max(merged[-1][-1]["end"], span["end"])
            else:
                merged[-1].append(span)
    return pa.array(merged, SPANS)
