"""Log probabilities of whole texts by logistic context mixing over a corpus's word counts.

Texts are sequences of words, in lower case for A-Z, that end with an end token. Each token is predicted in its place:

* whether it is new to the training texts, from how many new words the text had so far;
* for a known word, the bits of its hash, by the gated mixer of :mod:`scoutkit.llm.contexts`: from word counts by group (a
  language, say) and from the words before. Words that share these bits are told apart by their counts;
* for a new word, the bits of its spelling. Each is predicted from hashed contexts of the bytes before it (one for each of
  ``ORDERS``), whose predictions are added up in the logistic domain, with weights picked by how many contexts were seen;
* the document's own earlier words. Several shares for them run side by side, and the part of each in the mixture
  follows how well it has predicted the document so far.

A text's own group isn't used in scoring it.

All counts cover all training texts. Word counts stay spread out: a block of texts sends its distinct words to meet
their counts, and only the tables of contexts, of a fixed size, are sent to every executor.

NULL and empty texts hold only the end token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutkit.llm import contexts
from scoutkit.llm.batches import WHITE_SPACE, Words, lists, slices, write_blocks
from scoutkit.session import fresh_dir, ship_package

ORDERS = (1, 2, 3, 5)
SLOTS = 1 << 18
SHARES = (0.0, 0.04, 0.12, 0.3)
GROUPS = contexts.GROUPS
#: Rows that the table of context counts is summed in.
PARTS = 512
BLOCK_BYTES = 8 << 20
END = "\n"  # no word holds it


def distinct_words(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a run of texts, most frequent first, the place of each word among them, and their names."""
    hashes, first, code, times = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first, code, names = first[order], rank[code], (hashes[order] >> np.uint64(32)).astype(np.uint32)
    size = (words.end - words.start)[first]
    ends = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(words.start[first] - ends[:-1], size) + np.arange(ends[-1])
    data = words.data[source]
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())), code, names


def pack_codes(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes: the lowest byte of all, then the next, as the higher ones are mostly zero."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_codes(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.empty(0, np.int64)
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of texts as codes of their distinct words, with each word's count in the training texts."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, some in slices(batch.column(3), BLOCK_BYTES):
            words = Words(some, WHITE_SPACE, lower=True)
            distinct, code, names = distinct_words(words)
            learn = batch.column(1).slice(at, len(some)).to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(code[learn[words.text_of()]], minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([batch.column(0).slice(at, len(some)).to_pylist()], pa.list_(batch.column(0).type)),
                lists(learn, [len(some)], pa.bool_()), lists(batch.column(2).slice(at, len(some)), [len(some)], None),
                lists(np.diff(words.first), [len(some)], pa.int32()), pa.array([pack_codes(code)], pa.binary()),
                pa.array([names.tobytes()], pa.binary()), lists(distinct, [len(distinct)], None), lists(counts, [len(distinct)], pa.int32())],
                ["block", "keys", "learn", "groups", "sizes", "codes", "names", "words", "counts"])
            number += 1


def unpack_block(sizes: pa.ListScalar, codes: pa.Scalar, names: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens per text, and code and name of every token. The end token's code follows those of all words."""
    sizes, names = sizes.values.to_numpy().astype(np.int64), np.frombuffer(names.as_py(), np.uint32)
    codes = np.insert(unpack_codes(codes.as_py(), int(sizes.sum())), np.cumsum(sizes), len(names))
    return sizes + 1, codes, np.append(names, contexts.END)[codes]


def training_texts(batch: pa.RecordBatch) -> Iterator[tuple[contexts.Sequence, np.ndarray]]:
    """The training texts of each block, and their groups."""
    for learn, groups, *packed in zip(*batch.columns):
        learn = learn.values.to_numpy(zero_copy_only=False)
        sizes, _, names = unpack_block(*packed)
        yield contexts.texts_of(names, sizes, learn), groups.values.to_numpy()[learn]


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The context counts of one task's training texts, in ``PARTS`` parts after those of words alone."""
    counter = contexts.Counter()
    for batch in batches:
        for words, group in training_texts(batch):
            counter.add(words, group)
    for part, counts in enumerate([counter.common, *np.split(counter.counts.ravel(), PARTS)]):
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pack_codes(counts)], pa.binary()), pa.array([len(counts)])], ["part", "counts", "size"])


def add_counts(key: tuple[pa.Scalar, ...], tasks: pa.Table) -> pa.Table:
    total = sum(unpack_codes(counts.as_py(), size.as_py()) for counts, size in zip(tasks["counts"], tasks["size"]))
    if key[0].as_py():
        total = contexts.pack_counts(total)
    return pa.table({"part": pa.array([key[0].as_py()]), "counts": pa.array([total.tobytes()], pa.binary())})


def fit_mixer(blocks: DataFrame) -> contexts.Mixer:
    """Count the bits of all words of the training texts by their contexts, then average the weights these texts end with."""
    texts = blocks.select("learn", "groups", "sizes", "codes", "names")
    # each task sends tables of the same size, however few texts it has read: so few tasks, each with many texts
    found = texts.coalesce(2 * blocks.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        count_contexts, "part bigint, counts binary, size bigint").groupBy("part").applyInArrow(add_counts, "part bigint, counts binary").toArrow()
    common = np.zeros((GROUPS, 1 << contexts.BITS, 2), np.int64)
    packed = np.zeros((PARTS, (contexts.BACK << contexts.SLOT_BITS) // PARTS), np.uint16)
    for part, counts in zip(found["part"].to_pylist(), found["counts"]):
        if part:
            packed[part - 1] = np.frombuffer(counts.as_py(), np.uint16)
        else:
            common = np.frombuffer(counts.as_py(), np.int64).reshape(common.shape)
    mixer = contexts.Mixer(common, packed.reshape(contexts.BACK, -1))
    shared = blocks.sparkSession.sparkContext.broadcast(mixer)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in training_texts(batch):
                weights = (shared.value.read(words, own=True)[1] @ words.sizes.astype(float)).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights), pa.array(np.full(len(weights), len(words.text)))], ["at", "w", "n"])

    learned = texts.mapInArrow(learn, "at bigint, w double, n bigint").groupBy("at").agg(F.try_divide(F.sum("w"), F.sum("n")).alias("w")).filter("w IS NOT NULL").toArrow()
    mixer.weights.ravel()[learned["at"].to_numpy()] = learned["w"].to_numpy()
    return mixer


class Bits:
    """The bits of some words and an end mark, with the table slots of their contexts."""

    def __init__(self, words: pa.Array):
        joined = "\n".join([*words.to_pylist(), ""]).replace(END * 2, END) if len(words) else ""
        self.data = np.frombuffer(joined.encode(), np.uint8)
        self.end = np.flatnonzero(self.data == 10) + 1
        self.size = np.diff(self.end, prepend=0)
        place = np.arange(len(self.data)) - np.repeat(self.end - self.size, self.size)
        before, context, self.contexts = np.zeros(len(self.data), np.uint32), np.zeros(len(self.data), np.uint32), []
        for back in range(1, max(ORDERS) + 1):
            before[back:] = self.data[:-back] if back < len(self.data) else 0
            context = np.where(place >= back, context * np.uint32(0x2C1B3C6D) + before + np.uint32(1), context * np.uint32(0x2C1B3C6D))
            if back in ORDERS:
                self.contexts.append(context ^ (context >> np.uint32(15)))

    def __iter__(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For each of 8 bits: the bit of every byte, and its slot in each context's table."""
        for b in range(8):
            so_far = (np.uint32(1 << b) | self.data.astype(np.uint32) >> np.uint32(8 - b)) * np.uint32(0x9E3779B1)
            slots = []
            for context in self.contexts:
                h = (context + so_far) * np.uint32(0x85EBCA6B)
                slots.append(((h ^ (h >> np.uint32(16))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - 18)).astype(np.int64))
            yield (self.data >> (7 - b)) & 1, slots


class Speller:
    """Probabilities of words by their spelling, from counts of 0 and 1 bits in hashed contexts."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.float32)  # context, slot, bit
        self.weights = np.full((len(ORDERS) + 1, len(ORDERS)), 1.5 / len(ORDERS), np.float32)

    def inputs(self, slots: list[np.ndarray], bit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The contexts' predictions in the logistic domain and the gate; ``bit`` is what to leave out of the counts."""
        x, seen = np.empty((len(ORDERS), len(slots[0])), np.float32), np.zeros(len(slots[0]), np.int64)
        for i, slot in enumerate(slots):
            zeros, ones = self.counts[i, slot, 0], self.counts[i, slot, 1]
            if bit is not None:
                zeros, ones = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
            x[i] = np.log((ones + 0.2) / (zeros + 0.2))
            seen += zeros + ones > 0
        return x, seen

    def learn(self, words: pa.Array, rate: float = 0.02, run: int = 1 << 14) -> None:
        """One online pass over words that the counts hold, each left out of them."""
        for bit, slots in Bits(words):
            x, gate = self.inputs(slots, bit)
            for at in range(0, len(bit), run):
                part, g = x[:, at: at + run], gate[at: at + run]
                p = 1 / (1 + np.exp(-np.clip((self.weights[g].T * part).sum(0), -15, 15)))
                error = bit[at: at + run] - p
                n = np.maximum(np.bincount(g, minlength=len(self.weights)), 1)
                for i in range(len(ORDERS)):
                    self.weights[:, i] += rate * np.bincount(g, error * part[i], minlength=len(n)) / n

    def log2(self, words: pa.Array) -> np.ndarray:
        """The base-2 log probability of each word among all strings."""
        spelled = Bits(words)
        total = np.zeros(len(spelled.data))
        for bit, slots in spelled:
            x, gate = self.inputs(slots)
            z = np.clip((self.weights[gate].T * x).sum(0), -15, 15)
            total -= np.log2(1 + np.exp(np.where(bit == 1, -z, z)))
        return np.add.reduceat(total, spelled.end - spelled.size) if len(total) else np.empty(0)


def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each slot was followed by 0 and by 1, over one task's words."""
    counts = np.zeros((len(ORDERS), 2 * SLOTS), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 50_000):
            for bit, slots in Bits(batch.column(0).slice(at, 50_000)):
                for i, slot in enumerate(slots):
                    counts[i] += np.bincount(slot * 2 + bit, minlength=2 * SLOTS)
    at = np.flatnonzero(counts.ravel())
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["slot", "n"])


def fit_speller(words: DataFrame) -> Speller:
    """Count the bits of all distinct training words, then average the weights that tasks learn online."""
    spark = words.sparkSession
    found = words.mapInArrow(count_bits, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(ORDERS) * SLOTS * 2)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    speller = Speller(counts.reshape(len(ORDERS), SLOTS, 2))
    shared = spark.sparkContext.broadcast(speller)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = Speller(shared.value.counts), 0
        for batch in batches:
            own.learn(batch.column(0))
            n += batch.num_rows
        weights = own.weights.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights.astype(float) * n), pa.array(np.full(len(weights), n))], ["at", "w", "n"])

    learned = words.mapInArrow(learn, "at bigint, w double, n bigint").groupBy("at").agg(F.try_divide(F.sum("w"), F.sum("n")).alias("w")).toArrow()
    for at, w in zip(learned["at"].to_pylist(), learned["w"].to_pylist()):
        if w is not None:
            speller.weights.ravel()[at] = w
    return speller


def score_block(mixer: contexts.Mixer, sizes: np.ndarray, codes: np.ndarray, names: np.ndarray, counts: np.ndarray, spelled: np.ndarray,
                total: int, distinct: int, once: int) -> dict[str, np.ndarray]:
    """Scores of one block's texts. ``counts`` and ``spelled`` (log2) are by code; ``once`` is how many words training texts have once."""
    words = contexts.Sequence(names, sizes)
    text, place = words.text, words.place
    base = np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1)))
    new = counts[codes] == 0
    before = np.cumsum(new) - new
    before -= np.repeat(before[np.cumsum(sizes) - sizes], sizes)
    surprise = (before + 20 * (once + 0.5) / (total + 1)) / (place + 20)
    alike = np.maximum(mixer.known()[words.mark], 1)
    found = np.where(new, surprise * 2.0 ** spelled[codes], (1 - surprise) * np.exp(mixer.read(words)[0]) * counts[codes] / alike)

    order = np.lexsort((codes, text))
    opens = np.concatenate([[True], (np.diff(codes[order]) != 0) | (np.diff(text[order]) != 0)])[: len(codes)]
    earlier = np.empty(len(codes))
    earlier[order] = np.arange(len(codes)) - np.maximum.accumulate(np.where(opens, np.arange(len(codes)), 0))
    own, trust = earlier / np.maximum(place, 1), place / (place + 20.0)
    sums = np.stack([np.bincount(text, np.log10((1 - s * trust) * found + s * trust * own), minlength=len(sizes)) for s in SHARES])
    best = sums.max(0)
    return {"n_tokens": sizes, "n_known": np.bincount(text, ~new, minlength=len(sizes)).astype(np.int64),
            "base_score": np.bincount(text, base[codes], minlength=len(sizes)), "score": best + np.log10((10 ** (sums - best)).mean(0))}


def score_texts(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text", group: str | None = None) -> DataFrame:
    """Score every text by a model of those for which ``training`` is true.

    ``group`` names a column that parts the training texts; beyond its ``GROUPS - 1`` most frequent values, all others
    and NULL make one group.

    Returns key, ``learned`` (the training flag), ``n_tokens`` and ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and ``score`` (the log10 probability).
    """
    spark = documents.sparkSession
    ship_package(spark)
    kind = documents.schema[key].dataType.simpleString()
    common = [] if group is None else [
        r[0] for r in documents.filter(F.col(group).isNotNull()).groupBy(group).count().orderBy(F.desc("count"), group).limit(GROUPS - 1).collect()]
    number = F.lit(GROUPS - 1)
    for i, value in enumerate(common):
        number = F.when(F.col(group) == value, i).otherwise(number)
    path = fresh_dir(spark, "word-blocks")
    write_blocks(documents.select(F.col(key), F.coalesce(training, F.lit(False)).alias("learn"), number.alias("group"), F.col(text).alias("text")).mapInArrow(
        make_blocks, f"block bigint, keys array<{kind}>, learn array<boolean>, groups array<int>, sizes array<int>, codes binary, names binary, "
                     "words array<string>, counts array<int>"), path, per_file=1)
    blocks = spark.read.parquet(path)

    ends = blocks.agg(F.sum(F.size(F.filter("learn", lambda learn: learn)))).first()[0] or 0
    own = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select("block", "code", "w.words", "w.counts")
    path = fresh_dir(spark, "word-counts")
    own.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    learned = vocabulary.filter("n > 0")
    total, distinct, once = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    total, distinct = total + ends, distinct + bool(ends)
    speller = spark.sparkContext.broadcast(fit_speller(learned.select("word")))
    mixer = spark.sparkContext.broadcast(fit_mixer(blocks))

    @F.arrow_udf("float")
    def spell_new(words: pa.Array, n: pa.Array) -> pa.Array:
        new = n.to_numpy() == 0
        spelled = np.zeros(len(words), np.float32)
        spelled[new] = speller.value.log2(words.filter(pa.array(new)))
        return pa.array(spelled)

    known = vocabulary.select("word", "n", spell_new("word", "n").alias("spelled"))
    found = own.select(F.col("block").alias("of"), "code", F.col("words").alias("word")).join(known, "word").drop("word")

    def apply(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, learn, *packed = (block[name][0] for name in ("keys", "learn", "sizes", "codes", "names"))
        at, counts, spelled = found["code"].to_numpy(), np.zeros(len(found) + 1), np.zeros(len(found) + 1)
        counts[at], spelled[at] = found["n"].to_numpy(), found["spelled"].to_numpy()
        counts[-1], spelled[-1] = ends, speller.value.log2(pa.array([""]))[0]
        out = score_block(mixer.value, *unpack_block(*packed), counts, spelled, total, distinct, once)
        return pa.table([keys.values, learn.values, *map(pa.array, out.values())], ["key", "learned", *out])

    # a block's words meet in sorted order, which Spark spills, not in lists that a task holds for all its blocks
    scored = blocks.select("block", "keys", "learn", "sizes", "codes", "names").groupBy("block").cogroup(found.groupBy("of")).applyInArrow(
        apply, f"key {kind}, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumnRenamed("key", key).withColumn("train_tokens", F.lit(int(total)).cast("long"))
