"""A text classifier by averaged subword embeddings, trained with NumPy and applied by Spark.

A document is the mean of learned vectors of its words and of the 3 to 5 bytes long pieces of words, all hashed
into ``BUCKETS`` rows. Words that repeat the one before them count for a row of their own too, since a mean doesn't
show the order of words. A softmax layer gives the probability of label 1. As both steps are linear, scoring adds up
one number per feature. Training reads a bounded sample of labelled texts (``sample_rows``), scoring all texts.

NULL and empty texts have no features and get the score of the bias alone. Rows without a label aren't learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutkit.llm.batches import WHITE_SPACE, Words, lists, slices
from scoutkit.session import ship_package

BUCKETS = 1 << 18
PIECES = (3, 4, 5)
WIDTH = 8
#: The bucket of words that repeat the word before them.
REPEATED = 0
#: Documents that are less likely than this to have label 1 are predicted to have label 0.
LEAST_SCORE = 0.7


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of text row and bucket, once for each occurrence: words, repeated words, then pieces of each length."""
    words = Words(texts, WHITE_SPACE)
    data = np.where(WHITE_SPACE[words.data], 0x20, words.data).astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    own, hashes = words.text_of(), words.hashes()
    again = own[1:][(hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])]
    out = [(own, (hashes % np.uint64(BUCKETS)).astype(np.int64)), (again, np.full(len(again), REPEATED))]
    blank = data == 0x20
    rolled, inner = data * np.uint32(0x9E3779B1), np.ones(len(data), bool)
    for n in range(2, max(PIECES) + 1):  # blanks may stand at either end of a piece, not within
        if len(data) < n:
            break
        if n > 2:
            inner = inner[:-1] & ~blank[n - 2: len(data) - 1]
        else:
            inner = inner[:-1]
        rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + data[n - 1:]
        if n in PIECES:
            at = np.flatnonzero(inner & (text[: len(inner)] == text[n - 1:]))
            h = rolled[at]
            h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
            out.append((text[at], (h >> np.uint32(14)).astype(np.int64)))
    return out


class Classifier:
    """Scores of buckets and a bias; the folded form of the trained layers."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for text, bucket in features(texts):
            total += np.bincount(text, self.weights[bucket], minlength=len(texts))
            count += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 20.0, seed: int = 0) -> Classifier:
    """Fit vectors and softmax layer by stochastic gradient descent to (label, buckets, their shares) rows."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias, step, steps = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32), 0, max(1, epochs * len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            label, buckets, share = rows[i]
            own = vectors[buckets]
            mean = share @ own
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            now = rate * (1 - step / steps)
            vectors[buckets] = own - now * share[:, None] * (layer @ error)
            layer -= 0.05 * now * np.outer(mean, error)
            bias -= 0.005 * now * error
            step += 1
    return Classifier(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 4000) -> Classifier:
    """Train on ``sample_rows`` labelled texts at most, picked by a hash of the text; labels are 0 and 1.

    Only hashes meet the labels; the texts of the sample, which is small, are then looked up. Equal texts count once.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("struct<buckets: array<int>, shares: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        out = []
        for _, some in slices(texts, 1 << 20):
            found = features(some)
            both, n = np.unique(np.concatenate([t * BUCKETS + b for t, b in found]), return_counts=True)
            row, sizes = both // BUCKETS, np.bincount(both // BUCKETS, minlength=len(some))
            share = n / np.maximum(np.bincount(row, n, minlength=len(some)), 1)[row]
            out.append(pa.StructArray.from_arrays([lists((both % BUCKETS).astype(np.int32), sizes, pa.int32()),
                                                   lists(share.astype(np.float32), sizes, pa.float32())], ["buckets", "shares"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))

    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_at"))
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    picked = texts.select("_key", "_at").join(known, "_key").select("_at", "label").distinct().orderBy("_at", "label").limit(sample_rows)
    sample = texts.select("_at", "_text").join(F.broadcast(picked), "_at").dropDuplicates(["_at", "label"]).orderBy("_at", "label")
    found = sample.select("label", count("_text").alias("found")).select("label", "found.*").toArrow()
    rows = [(y, b.values.to_numpy(), s.values.to_numpy()) for y, b, s in zip(found["label"].to_pylist(), found["buckets"], found["shares"])]
    return train(rows)


def score(documents: DataFrame, model: Classifier, text: Column) -> Column:
    """The probability of label 1 for each text of a column of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([shared.value.score(some) for _, some in slices(texts, 1 << 20)] or [np.empty(0)]))

    return apply(text)
