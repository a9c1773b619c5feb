"""Words in running text, predicted bit by bit from hashed contexts by a gated mixer.

A word's *name* is a hash of it, and the first ``BITS`` bits of its name are predicted one after another. Each bit has
these predictors: how often the words of each group of training texts went on with 0 and with 1, and the same after the
word before, and after the two words before. Their predictions are added up in the logistic domain. A gate picks the
weights by the bit's place in the name. Every text starts with the weights that suited the training texts, and changes
them by its own errors as it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 14
GROUPS = 4
BACK = 2
SLOT_BITS = 21
INPUTS = GROUPS + BACK
RATE = 0.2
#: Weights change after this many words of a text, then after twice as many, and so on.
RUN = 16
#: Runs stop growing after so many, at about 65,000 words, which bounds a task's memory.
LONG_RUNS = 12
#: Names of the end of a text, and of what stands before its first word.
END, START = np.uint32(0x5BD1E995), np.uint32(0)

_SPREAD, _TURN = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_ZEROS, _ONES = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
_BELIEF = np.log((_ONES + 0.4) / (_ZEROS + 0.4)).astype(np.float32)


def pack_counts(counts: np.ndarray) -> np.ndarray:
    """Pairs of counts of 0 and 1 as 16-bit numbers; large ones are scaled down together, and none becomes 0."""
    counts = counts.reshape(-1, 2)
    scale = np.maximum(counts.max(1, initial=1), 255) / 255
    small = np.ceil(counts / scale[:, None] - 1e-9).astype(np.uint16)
    return small[:, 0] | small[:, 1] << 8


class Sequence:
    """The bits of all words of some texts, and the slots of their contexts.

    ``names`` are the words' names, text after text, and ``sizes`` the number of words in each text. Arrays of bits have
    a row per bit and a column per word.
    """

    def __init__(self, names: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(names)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.mark = names >> np.uint32(32 - BITS)
        self.contexts, context = [], np.zeros(len(names), np.uint32)
        for back in range(1, BACK + 1):
            before = np.full(len(names), START)
            before[back:] = names[:-back]
            before[self.place < back] = START
            context = (context ^ before) * _TURN + np.uint32(back)
            context ^= context >> np.uint32(15)
            self.contexts.append(context * _SPREAD)

    def nodes(self, at: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The bits so far, with a 1 before them, and the next bit."""
        row = np.arange(BITS, dtype=np.uint32)[:, None]
        mark = self.mark[at]
        return np.uint32(1) << row | mark >> (BITS - row), mark >> (BITS - 1 - row) & np.uint32(1)

    def slots(self, nodes: np.ndarray, at: np.ndarray | slice = slice(None)) -> Iterator[np.ndarray]:
        spread = nodes * _TURN
        for context in self.contexts:
            yield (context[at] + spread) >> np.uint32(32 - SLOT_BITS)


class Mixer:
    """Word probabilities from ``common`` (group, node, bit), counts of words alone, and ``packed`` (context, slot)."""

    def __init__(self, common: np.ndarray, packed: np.ndarray):
        self.common, self.packed = common, packed
        self.belief = np.log((common[:, :, 1] + 0.4) / (common[:, :, 0] + 0.4)).astype(np.float32)
        self.weights = np.full((INPUTS, BITS), 1 / INPUTS, np.float32)

    def known(self) -> np.ndarray:
        """How many words of all training texts have each mark."""
        return self.common[:, 1 << (BITS - 1):].sum(0).ravel()

    def read(self, words: Sequence, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The natural log probability of each word's mark, and the weights (input, bit, text) after each text.

        ``own`` says that the counts hold these texts, which are then left out of the contexts' counts.
        """
        found, texts = np.empty(len(words.text)), len(words.sizes)
        weights = np.repeat(self.weights[:, :, None], texts, axis=2)
        last = RUN * ((1 << LONG_RUNS) - 1)
        run = np.where(words.place < last, np.log2(words.place // RUN + 1).astype(np.int64), LONG_RUNS + (words.place - last) // (RUN << LONG_RUNS))
        # texts don't touch each other's weights, so a run is read for as many texts at once as memory likes
        step = (run + (np.cumsum(words.sizes) // (RUN << LONG_RUNS))[words.text] * (run.max(initial=0) + 1))
        order = np.argsort(step, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            found[at] = self._read_run(words, at, weights, own)
        return found, weights

    def _read_run(self, words: Sequence, at: np.ndarray, weights: np.ndarray, own: bool) -> np.ndarray:
        nodes, bits = words.nodes(at)
        x = [belief.take(nodes) for belief in self.belief]
        for packed, slots in zip(self.packed, words.slots(nodes, at)):
            pair = packed.take(slots)
            x.append(_BELIEF.take(pair - (bits * np.uint16(255) + np.uint16(1)).astype(np.uint16) if own else pair))
        text = words.text[at]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        size, text = np.diff(first, append=len(text)), text[first]
        sign = bits.astype(np.float32) * 2 - 1
        z = np.zeros(bits.shape, np.float32)
        for i in range(INPUTS):
            z += np.repeat(weights[i][:, text], size, axis=1) * x[i]
        right = 1 / (1 + np.exp(-np.clip(z * sign, -15, 15)))
        error = sign * (1 - right)
        for i in range(INPUTS if len(text) else 0):
            weights[i][:, text] += RATE / np.sqrt(size) * np.add.reduceat(error * x[i], first, axis=1)
        return np.log(right.prod(0, dtype=np.float64))


def texts_of(names: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> Sequence:
    """The chosen ones of some texts."""
    return Sequence(names[np.repeat(chosen, sizes)], sizes[chosen])


class Counter:
    """Counts of 0 and 1 for a :class:`Mixer`, summed over texts."""

    def __init__(self):
        self.common = np.zeros(GROUPS * 2 << BITS, np.int64)
        self.counts = np.zeros((BACK, 2 << SLOT_BITS), np.int64)

    def add(self, words: Sequence, group: np.ndarray) -> None:
        for start in range(0, len(words.text), 1 << 18):
            at = slice(start, start + (1 << 18))
            nodes, bits = words.nodes(at)
            self.common += np.bincount((((group[words.text[at]] << BITS) + nodes) * 2 + bits).ravel(), minlength=len(self.common))
            for counts, slots in zip(self.counts, words.slots(nodes, at)):
                counts += np.bincount((slots * np.uint32(2) + bits).ravel(), minlength=len(counts))
