"""Token files: the ids of whole texts, packed by a static range asymmetric numeral system.

A token file is a Parquet dataset whose rows are *segments* of some millions of ids, in the
order of the documents. A segment has

* the keys and id counts of its documents, which no segment shares,
* one frequency table, shared by its blocks,
* blocks that are decoded independently. A block deals its ids out to ``LANES`` interleaved
  coder states which share one stream of 32-bit words. ``SECTIONS`` checkpoints per block hold
  all states and the place in the stream, so that sections are decoded side by side.
* a CRC-32 of each block's ids, checked on reading, as is that each section ends in the states the next starts from.

NULL and empty texts have only the end id. Rows with equal or NULL keys all stay; NULLs come first.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scoutkit.llm.batches import slices
from scoutkit.llm.bpe import WordSplitter, broadcast_file, byte_letters

SEGMENT_IDS = 4 << 20
BLOCK_IDS = 1 << 19
LANES = 256
SECTIONS = 8
#: Frequencies add up to two to this power.
PRECISION = 18
LOWEST = np.uint64(1 << 31)

BLOCKS = T.ArrayType(T.StructType([
    T.StructField("crc32", T.LongType()), T.StructField("size", T.IntegerType()),
    T.StructField("states", T.BinaryType()), T.StructField("places", T.BinaryType()), T.StructField("words", T.BinaryType()),
]))


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, scaled to a total of 2**PRECISION, none below 1."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    counts, total = counts[used].astype(np.int64), 1 << PRECISION
    if len(used) > total // 2:
        raise ValueError(f"more than {total // 2} distinct ids in a segment")
    scaled = np.maximum(1, counts * (total - len(used)) // counts.sum())
    scaled[counts.argmax()] += total - scaled.sum()
    return used.astype(np.uint32), scaled.astype(np.uint32)


def pack(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """The frequency table and the blocks of one segment's ids."""
    if not len(ids):
        return b"", []
    used, scaled = frequency_table(ids)
    symbol = np.zeros(int(used[-1]) + 1, np.int64)
    symbol[used] = np.arange(len(used))
    blocks = -(-len(ids) // BLOCK_IDS)
    each = -(-len(ids) // blocks)
    steps = -(-each // (LANES * SECTIONS)) * SECTIONS
    padded = np.full((blocks, steps * LANES), scaled.argmax())
    sizes = [min(each, len(ids) - b * each) for b in range(blocks)]
    for b, size in enumerate(sizes):
        padded[b, :size] = symbol[ids[b * each: b * each + size]]
    rows = padded.reshape(blocks, steps, LANES).transpose(1, 0, 2)

    frequency = scaled.astype(np.uint64)
    begin = np.cumsum(frequency) - frequency
    state = np.full((blocks, LANES), LOWEST)
    words, emitted = np.zeros(rows.shape, np.uint32), np.zeros(rows.shape, bool)
    checkpoints = np.zeros((SECTIONS, blocks, LANES), np.uint64)
    section = steps // SECTIONS
    for t in range(steps - 1, -1, -1):
        f = frequency[rows[t]]
        full = state >= f << np.uint64(63 - PRECISION)
        emitted[t], words[t] = full, state.astype(np.uint32)
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(PRECISION)) + state - quotient * f + begin[rows[t]]
        if t % section == 0:
            checkpoints[t // section] = state
    places = np.cumsum(emitted.sum(2), 0)[section - 1:: section]
    out = [{
        "crc32": zlib.crc32(ids[b * each: b * each + size].astype("<u4").tobytes()), "size": size,
        "states": checkpoints[:, b].astype("<u8").tobytes(),
        "places": np.concatenate([[0], places[:-1, b]]).astype("<u4").tobytes(),
        "words": words[:, b][emitted[:, b]].astype("<u4").tobytes(),
    } for b, size in enumerate(sizes)]
    return zlib.compress(np.concatenate([used, scaled]).astype("<u4").tobytes()), out


def unpack(table: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of one segment; raises ValueError where a checksum doesn't hold."""
    if not blocks:
        return np.empty(0, np.uint32)
    used, scaled = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, -1)
    frequency = scaled.astype(np.uint64)
    begin = np.cumsum(frequency) - frequency
    symbol_at = np.repeat(np.arange(len(used)), scaled)
    stream = np.concatenate([np.frombuffer(b["words"], "<u4") for b in blocks] + [np.zeros(1, np.uint32)]).astype(np.uint64)
    ends = np.cumsum([len(b["words"]) // 4 for b in blocks])
    place = np.concatenate([np.frombuffer(b["places"], "<u4") + e - len(b["words"]) // 4 for b, e in zip(blocks, ends)]).astype(np.int64)
    state = np.concatenate([np.frombuffer(b["states"], "<u8") for b in blocks]).reshape(-1, LANES)
    last = np.roll(state.reshape(len(blocks), SECTIONS, LANES), -1, 1)
    last[:, -1] = LOWEST
    each = blocks[0]["size"]
    section = -(-each // (LANES * SECTIONS))
    found = np.empty((section, *state.shape), np.uint32)
    low = np.uint64((1 << PRECISION) - 1)
    for t in range(section):
        slot = state & low
        symbol = symbol_at[slot.astype(np.int64)]
        found[t] = symbol
        state = frequency[symbol] * (state >> np.uint64(PRECISION)) + slot - begin[symbol]
        empty = state < LOWEST
        after = np.cumsum(empty, 1)
        word = stream[np.minimum(place[:, None] + after - 1, len(stream) - 1)]
        state = np.where(empty, state << np.uint64(32) | word, state)
        place += after[:, -1]
    sound = (state.reshape(last.shape) == last).all((1, 2))
    found = used[found.transpose(1, 0, 2).reshape(len(blocks), -1)]
    parts = [row[: b["size"]] for row, b in zip(found, blocks)]
    for i, (ids, b) in enumerate(zip(parts, blocks)):
        if not sound[i] or zlib.crc32(ids.astype("<u4").tobytes()) != b["crc32"]:
            raise ValueError(f"block {i} of a token file is damaged")
    return np.concatenate(parts)


class LibraryWords(WordSplitter):
    """Tokenizes each distinct piece of a word with the model of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.model, self.letters = self.library.model, dict(enumerate(byte_letters()))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokenize, letters = self.model.tokenize, self.letters  # visible ASCII characters stand for their own bytes
        tokens = (tokenize(p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(letters)) for p in pieces)
        return [array("I", [t.id for t in ts]).tobytes() for ts in tokens]


_WORDS: dict[str, LibraryWords] = {}


def write_token_file(spark: SparkSession, documents: DataFrame, tokenizer: str, path: str, key: str = "doc_id",
                     text: str = "text", end_id: int = 1) -> None:
    """Tokenize all texts, end each with ``end_id`` and write them in the order of ``key`` to a new folder."""
    definition = broadcast_file(spark, tokenizer)
    kind = documents.schema[key].dataType

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition.value not in _WORDS:
            _WORDS[definition.value] = LibraryWords(definition.value)
        words, part = _WORDS[definition.value], TaskContext.get().partitionId()
        keys, rows, size, before = [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(rows), "<u4")
            table, blocks = pack(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": before, "size": len(ids), "keys": keys, "sizes": [len(r) // 4 for r in rows],
                "frequencies": table, "blocks": blocks}], arrow)

        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at, some in slices(batch.column(1)):
                encoded = words.encode(some.to_pylist())
                for k, ids in zip(batch.column(0).slice(at, len(some)).to_pylist(), encoded):
                    keys.append(k)
                    rows.append(ids + end)
                    size += len(rows[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield close()
                        before, keys, rows, size = before + size, [], [], 0
        if keys:
            yield close()

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("keys", T.ArrayType(kind)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("frequencies", T.BinaryType()), T.StructField("blocks", BLOCKS)])
    arrow = to_arrow_schema(schema)
    (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(segments, schema).write.option("compression", "none").parquet(path))


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the end id included.
    """
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("size").alias("ids"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part file
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(so_far), F.lit(0)).alias("offset"))
    kind = stored.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField(key, kind), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = unpack(row["frequencies"], row["blocks"]).astype("<u4").tobytes()
                ends = np.cumsum(row["sizes"], dtype=np.int64)
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], arrow.field(0).type), pa.array(starts + row["start"] + row["offset"]),
                    pa.array([data[4 * a: 4 * b] for a, b in zip(starts, ends)], arrow.field(2).type)], schema=arrow)

    return stored.join(offsets, "part").mapInArrow(documents, schema)
