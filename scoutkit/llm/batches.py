"""Helpers of the operators that work on Arrow batches of texts with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Separators of words as bytes: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: What does not belong to a word of lower-cased letters and digits; all bytes of non-ASCII letters do.
NOT_ALPHANUMERIC = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_SALT = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)

#: Distinct words that a worker remembers the token ids of; it starts anew beyond that.
REMEMBERED_WORDS = 400_000
#: Rows of several MB in one file. Parquet holds a hundred rows before it first looks at their size, and reads as many at once.
BLOCKS_PER_FILE = 4


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of about ``max_bytes`` (one text at least), with their first row.

    NULL becomes the empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def write_blocks(blocks: DataFrame, path: str, per_file: int = BLOCKS_PER_FILE) -> None:
    """Store rows that each hold a run of texts, so that a task's memory doesn't grow with the rows it writes or reads."""
    blocks.write.option("maxRecordsPerFile", per_file).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Words:
    """The words of a run of texts: where they lie, which text they are of, and a 64-bit hash of each.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte offsets into ``data``, in which
    text ``i`` takes ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.empty(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.bounds = bounds = offsets - offsets[0]
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~separators[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = ~inside
        closes[0] = False
        closes[1:] &= inside[:-1]
        cut = bounds[:-1][np.diff(bounds) > 0]  # a text's end also ends a word
        opens[cut] |= inside[cut]
        cut = cut[cut > 0]
        closes[cut] |= inside[cut - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes)
        self.first = np.searchsorted(self.start, bounds)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal in every task for equal words."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        size = self.end - self.start
        used = np.repeat(self.start - np.cumsum(size) + size, size) + np.arange(size.sum())
        place = used - np.repeat(self.start, size)
        power = np.cumprod(np.full(int(size.max()), 0x9E3779B97F4A7C15, np.uint64))
        sums = np.add.reduceat(_SALT[self.data[used]] * power[place], np.cumsum(size) - size)
        return mix(sums + size.astype(np.uint64))

    def text_of(self) -> np.ndarray:
        """The row of the text that each word is of."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def lists(values: np.ndarray | pa.Array, sizes: np.ndarray, kind: pa.DataType | None) -> pa.Array:
    """An Arrow list column from the values of all rows and the number of values in each."""
    ends = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), values if isinstance(values, pa.Array) else pa.array(values, kind))


class WordMemory:
    """Encodes texts word by word, for tokenizers that drop white space; each distinct word as rarely as memory allows.

    Subclasses say how words are encoded. A word here is what lies between blanks and line feeds. When half of
    ``REMEMBERED_WORDS`` are known they become the older half; those that occur again move on, so frequent words stay.
    """

    def __init__(self):
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.batch: tuple[pa.Array, pa.Array] | None = None  # the last texts and their ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set(chain.from_iterable(words)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS // 2:
            self.older, self.known = self.known, {"": b""}
            new = set(chain.from_iterable(words)) - {""}
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        if len(again) < len(new):
            new = list(new - again)
            self.known.update(zip(new, self.encode_words(new)))
        get = self.known.__getitem__
        return [b"".join(map(get, ws)) for ws in words]
