"""Byte-pair encoding of whole texts by speculation, and decoding.

Every distinct word is encoded once per worker. A greedy longest match through the
vocabulary proposes its tokens. Two neighbouring tokens are *compatible* if no merge could
have joined parts of both before each was complete; a word all of whose neighbours are
compatible is encoded right, as merges work on neighbours only. The other words are merged
pair by pair. All three steps run on arrays over all new words of a batch.

Tokenizer files are those of the ``tokenizers`` library with a BPE model that marks word
ends and a pre-tokenizer that drops white space; its own normalizer and pre-tokenizer split
unusual words, so that any text gives that library's ids.

NULL and empty texts have no ids; they decode to the empty text.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutkit.llm.batches import WordMemory, lists, slices
from scoutkit.session import ship_package

NEVER = 1 << 40
MARKS = frozenset(".,;:!?")
LAST_LATIN = "\u024f"


def byte_letters() -> list[str]:
    """The letter that byte-level tokenizers write for each byte: itself if it is visible, else the next from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class IntTable:
    """A fixed map from non-negative integers to integers with array lookups; -1 where a key is absent."""

    def __init__(self, items: dict[int, int]):
        self.bits = max(4, int(len(items) * 4).bit_length())
        keys, values = np.array([*items], np.int64), np.array([*items.values()], np.int64)
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int64)
        self.probes, slot = 0, self._slot(keys)
        while len(keys):
            self.probes += 1
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]  # of several keys for a slot, the last gets it
            got = self.keys[slot] == keys
            self.values[slot[got]] = values[got]
            keys, values, slot = keys[~got], values[~got], (slot[~got] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        shape, keys = keys.shape, keys.ravel()
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], -1)
        left = np.flatnonzero((out < 0) & (self.keys[slot] >= 0))
        for _ in range(1, self.probes):
            if not len(left):
                break
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            out[left[hit]] = self.values[slot[left[hit]]]
            left = left[~hit & (held >= 0)]
        return out.reshape(shape)


class WordSplitter(WordMemory):
    """Splits words into pieces as the tokenizer file says; subclasses say how pieces are encoded."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.spec = json.loads(definition)
        model = self.spec["model"]
        self.suffix = model.get("end_of_word_suffix")
        self.library = Tokenizer.from_str(definition)
        if model["type"] != "BPE" or not self.suffix or self.library.pre_tokenizer.pre_tokenize_str("a b")[-1][0] != "b":
            raise ValueError("needs a BPE tokenizer that marks word ends and drops white space")
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.unusual = re.compile("|".join([r"\s", *map(re.escape, self.special)]))
        self.size = 1 + max(chain(model["vocab"].values(), self.special.values()))
        self.latin = self._split(["A\u00c9\u00df,"]) == [["a\u00e9\u00df", ","]]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The file's ids of each piece, as little-endian 32-bit integers."""
        raise NotImplementedError

    def pieces(self, words: list[str]) -> list[tuple[str | int, ...]]:
        """The pre-tokenizer's pieces of each word; special tokens as their ids.

        Latin letters with at most one mark behind them, by far the most words, are split here.
        """
        out, rest = [], []
        for w in words:
            if self.latin and w.isalpha() and w.isascii():
                out.append((w.lower(),))
                continue
            core = w[:-1] if w[-1] in MARKS else w
            if self.latin and core.isalpha() and (core.isascii() or max(core) <= LAST_LATIN and "\u0130" not in core):
                out.append((core.lower(),) if core is w else (core.lower(), w[-1]))
            else:
                rest.append((len(out), w))
                out.append(())
        plain = [(i, w) for i, w in rest if not self.unusual.search(w)]
        for i, w in rest:
            if self.unusual.search(w):
                parts = self.special_pattern.split(w) if self.special_pattern else [w]
                out[i] = tuple(chain.from_iterable([self.special[p]] if p in self.special else self._split([p])[0] for p in parts))
        for (i, _), split in zip(plain, self._split([w for _, w in plain])):
            out[i] = tuple(split)
        return out

    def _split(self, words: list[str]) -> list[list[str]]:
        """As ``pieces``, by the library, for one word, or any number without white space in them."""
        text = " ".join(words)
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        spans = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)]
        if len(words) == 1:
            return [[text[a:b] for a, b in spans]]
        at = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        out: list[list[str]] = [[] for _ in words]
        for (a, b), i in zip(spans, np.searchsorted(at, [a for a, _ in spans]).tolist()):
            out[i].append(text[a:b])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        collects = gc.isenabled()
        gc.disable()  # millions of small tuples come and go here, none of them in cycles
        try:
            return self._encode_words(words)
        finally:
            if collects:
                gc.enable()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = self.pieces(words)
        distinct = set(chain.from_iterable(split))
        ids = {p: p.to_bytes(4, "little") for p in distinct if isinstance(p, int)}
        distinct = list(distinct - ids.keys())
        ids.update(zip(distinct, self.encode_pieces(distinct) if distinct else []))
        return [ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps]) for ps in split]


class Encoder(WordSplitter):
    """Encodes pieces by proposing tokens and verifying them; see the module's text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocab = self.spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in self.spec["model"]["merges"]]

        # tokens are numbered in the order of their merges within this class; `ids` has the file's ids
        made = {a + b for a, b in merges}
        names = [t for t in vocab if t not in made] + list(dict.fromkeys(a + b for a, b in merges))
        number = {t: i for i, t in enumerate(names)}
        self.ids = np.array([vocab[t] for t in names], np.uint32)
        self.left, self.right = np.full(len(names), -1), np.full(len(names), -1)
        pairs = {}
        for a, b in merges:
            a, b, whole = number[a], number[b], number[a + b]
            if self.left[whole] < 0:
                self.left[whole], self.right[whole] = a, b
                pairs[a << 32 | b] = whole
        self.merged = IntTable(pairs)
        letters = byte_letters()
        self.inner = np.array([number[c] for c in letters])
        self.last = np.array([number[c + self.suffix] for c in letters])
        leaves, steps, self.token_at = {}, {}, [-1]
        for i, t in enumerate(names):  # the tokens as paths of symbols from a root
            a = self.left[i]
            leaves[i] = (i,) if a < 0 else leaves[a] + leaves[self.right[i]]
            node = 0
            for symbol in leaves[i]:
                key = node << 32 | symbol
                if key not in steps:
                    steps[key] = len(self.token_at)
                    self.token_at.append(-1)
                node = steps[key]
            self.token_at[node] = i
        self.step, self.token_at = IntTable(steps), np.array(self.token_at)

    def longest_match(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy tokens of the pieces ``symbols[start:end]``: (piece, token) in order."""
        piece, at, pieces, tokens = np.arange(len(start)), start.copy(), [], []
        while len(piece):
            token, stop = symbols[at], at + 1
            lane, node, place = np.arange(len(piece)), np.zeros(len(piece), np.int64), at
            while len(lane):
                node = self.step(node << 32 | symbols[place])
                going = node >= 0
                lane, node, place = lane[going], node[going], place[going] + 1
                found = self.token_at[node]
                hit = found >= 0
                token[lane[hit]], stop[lane[hit]] = found[hit], place[hit]
                going = place < end[piece[lane]]
                lane, node, place = lane[going], node[going], place[going]
            pieces.append(piece)
            tokens.append(token)
            going = stop < end[piece]
            piece, at = piece[going], stop[going]
        pieces, tokens = np.concatenate(pieces), np.concatenate(tokens)
        order = np.argsort(pieces, kind="stable")
        return pieces[order], tokens[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined symbols of tokens a and b gives just these two.

        Looks back in time at the two parts that touch: a merge of both would have happened if
        it came before the merges that took them up. Of equal merges, the left one comes first.
        """
        right = np.ones(len(a), bool)
        lane, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(lane):
            joined = self.merged(a << 32 | b)
            crossed = (joined >= 0) & (joined < a_until) & (joined <= b_until)
            right[lane[crossed]] = False
            a_whole, b_whole = self.left[a] >= 0, self.left[b] >= 0
            undo_a = a_whole & ((a > b) | ~b_whole)
            undo_b = b_whole & ~undo_a
            a_until, b_until = np.where(undo_a, a, a_until), np.where(undo_b, b, b_until)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            going = ~crossed & (undo_a | undo_b)
            lane, a, b, a_until, b_until = lane[going], a[going], b[going], a_until[going], b_until[going]
        return right

    def merge(self, rows: np.ndarray) -> np.ndarray:
        """Exact merging of short pieces: a row of symbols each, filled up with -1."""
        rows, going = rows.copy(), np.arange(len(rows))
        while len(going):
            now = rows[going]
            joined = np.where(now[:, 1:] >= 0, self.merged(np.maximum(now[:, :-1], 0) << 32 | np.maximum(now[:, 1:], 0)), -1)
            joined[joined < 0] = NEVER
            at = joined.argmin(1)
            token = joined[np.arange(len(now)), at]
            some = token < NEVER
            going, now, at, token = going[some], now[some], at[some], token[some]
            column = np.arange(rows.shape[1])
            source = column + (column > at[:, None])
            now = np.where(source < rows.shape[1], np.take_along_axis(now, np.minimum(source, rows.shape[1] - 1), 1), -1)
            now[np.arange(len(now)), at] = token
            rows[going] = now
        return rows

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Exact merging of one piece of any length, by a heap of the merges that are possible."""
        pair = lambda i, j: self.pairs.get(symbols[i] << 32 | symbols[j])
        if not hasattr(self, "pairs"):
            self.pairs = {int(k): int(v) for k, v in zip(self.merged.keys, self.merged.values) if k >= 0}
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        heap = [(t, i, i + 1) for i in range(len(symbols) - 1) if (t := pair(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            token, i, j = heapq.heappop(heap)
            if symbols[i] < 0 or after[i] != j or pair(i, j) != token:
                continue
            symbols[i], symbols[j], after[i] = token, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (t := pair(x, y)) is not None:
                    heapq.heappush(heap, (t, x, y))
        return [s for s in symbols if s >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        data = np.frombuffer("\n".join([*pieces, ""]).encode(), np.uint8)
        end = np.flatnonzero(data == 10)
        start = np.concatenate([[0], end[:-1] + 1])
        symbols = self.inner[data]
        symbols[end - 1] = self.last[data[end - 1]]
        owner, tokens = self.longest_match(symbols, start, end)
        same = owner[1:] == owner[:-1]
        wrong = np.zeros(len(pieces), bool)
        wrong[owner[1:][same][~self.compatible(tokens[:-1][same], tokens[1:][same])]] = True
        keep = ~wrong[owner]
        owners, parts = [owner[keep]], [tokens[keep]]
        size = end - start
        for low, high in ((0, 12), (12, 24), (24, 64)):
            some = np.flatnonzero(wrong & (size > low) & (size <= high))
            if len(some):
                place = start[some][:, None] + np.arange(high)
                inside = place < end[some][:, None]
                rows = self.merge(np.where(inside, symbols[np.minimum(place, len(symbols) - 1)], -1))
                owners.append(np.repeat(some, (rows >= 0).sum(1)))
                parts.append(rows[rows >= 0])
        for i in np.flatnonzero(wrong & (size > 64)):
            parts.append(np.array(self.merge_long(symbols[start[i]: end[i]].tolist())))
            owners.append(np.full(len(parts[-1]), i))
        owner, tokens = np.concatenate(owners), np.concatenate(parts)
        order = np.argsort(owner, kind="stable")
        data = self.ids[tokens[order]].astype("<u4").tobytes()
        cut = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4]).tolist()
        return [data[a:b] for a, b in zip(cut, cut[1:])]


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition) -> Encoder:
    """This worker's encoder of a broadcast tokenizer file."""
    if definition.value not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition.value] = Encoder(definition.value)
    return _ENCODERS[definition.value]


_NAMES: dict[str, pa.Array] = {}


def token_names(definition) -> pa.Array:
    """The token of each id in a broadcast tokenizer file."""
    if definition.value not in _NAMES:
        spec = json.loads(definition.value)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        _NAMES.clear()
        _NAMES[definition.value] = pa.array([names.get(i) for i in range(1 + max(names))], pa.string())
    return _NAMES[definition.value]


def broadcast_file(spark: SparkSession, path: str):
    """A tokenizer's definition file, for all executors; a few MB whatever the corpus."""
    ship_package(spark)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_batch(own: WordMemory, texts: pa.Array) -> pa.Array:
    """The ids of each text. Spark asks for a batch's ids again where it decodes them, so the last ones are kept."""
    if own.batch is None or not own.batch[0].equals(texts):
        own.batch = None
        own.batch = texts, pa.concat_arrays([
            lists(np.frombuffer(b"".join(rows), "<u4").astype(np.int32), np.array([len(r) // 4 for r in rows]), pa.int32())
            for _, some in slices(texts) for rows in [own.encode(some.to_pylist())]
        ] or [pa.array([], pa.list_(pa.int32()))])
    return own.batch[1]


def token_ids(definition, text: Column) -> Column:
    """The ids of a text column as ``array<int>``; ``definition`` comes from ``broadcast_file``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_batch(encoder(definition), texts)

    return encode(text)


def token_text(definition, ids: Column) -> Column:
    """The text of an id array, as a tokenizer without a decoder gives it: tokens joined by blanks."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        tokens, out, step = token_names(definition), [], 100
        for at in range(0, len(rows), step):
            some = pc.fill_null(rows.slice(at, step), pa.scalar([], rows.type))
            sizes = pc.list_value_length(some).to_numpy(zero_copy_only=False).astype(np.int64)
            names = tokens.take(some.flatten())
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            out.append(pc.binary_join(pa.ListArray.from_arrays(ends, names), " "))
        return pa.concat_arrays(out or [pa.array([], pa.string())])

    return decode(ids)


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column, without the tokenizer's frame tokens; other columns stay.

    A column that is already named as ``ids`` says is replaced.
    """
    return documents.withColumn(ids, token_ids(broadcast_file(spark, tokenizer), F.col(text)))


def decode_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that an id column decodes to, special tokens included; other columns stay."""
    return documents.withColumn(text, token_text(broadcast_file(spark, tokenizer), F.col(ids)))
