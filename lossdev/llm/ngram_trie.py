"""An n-gram trie of two levels in Elias-Fano form, read from memory-mapped files.

Level one lists the predicted words, level two the words seen before each of them. Where a
word's entries begin is a monotone sequence of pointers, kept in Elias-Fano form: the low
bytes plainly, the high parts as gaps between set bits. Entries of one word are sorted, so a
pair is found by a search for its successor inside that word's range, and only there. Each
entry has an eight-bit code for a smoothed probability, stated as its logarithmic gain over
the unseen pair.
"""

from __future__ import annotations

import os

import numpy as np

#: Words of the second level are told apart by 40 bits, below one predicted word.
CODE_BITS = 40
IN_BYTE = np.array([[([i for i in range(8) if b >> (7 - i) & 1] + [0] * 8)[k] for k in range(8)] for b in range(256)], np.int64)


class EliasFano:
    """A monotone sequence of whole numbers with access by position."""

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.high, self.low = high, low
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @staticmethod
    def parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The high bits, packed, and the low bytes of each value."""
        each = int(values[-1]) // len(values) if len(values) else 0
        width = each.bit_length() // 8
        high = np.zeros((int(values[-1]) >> 8 * width) + len(values) + 1 if len(values) else 1, bool)
        high[(values >> 8 * width) + np.arange(len(values))] = True
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return np.packbits(high), np.ascontiguousarray(low)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, at, "right") - 1
        value = 8 * byte + IN_BYTE[self.high[byte], at - self.before[byte]] - at
        for k in range(self.low.shape[1] - 1, -1, -1):
            value = value << 8 | self.low[at, k]
        return value


def save(folder: str, words: np.ndarray, counts: np.ndarray, children: np.ndarray, codes: np.ndarray, gains: np.ndarray) -> None:
    """``children[i]``: how many entries word i has; ``codes``, ``gains``: their words and log gains, sorted by word, then code."""
    high, low = EliasFano.parts(np.concatenate([[0], np.cumsum(children)]).astype(np.int64))
    step = max(float(gains.max(initial=0)), 1e-9) / 255
    levels = {
        "words": words, "counts": counts, "high": high, "low": low, "step": np.array([step]),
        "code_low": codes.astype(np.uint32), "code_high": (codes >> np.uint64(32)).astype(np.uint8),
        "gain": np.rint(gains / step).astype(np.uint8),
    }
    for name, values in levels.items():
        np.save(os.path.join(folder, name), values)


class NgramTrie:
    """The trie in ``folder``, mapped into memory."""

    def __init__(self, folder: str):
        get = lambda name: np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
        self.words, self.counts, self.step = get("words"), get("counts"), float(get("step")[0])
        self.pointers = EliasFano(get("high"), get("low"))
        self.code_low, self.code_high, self.gain = get("code_low"), get("code_high"), get("gain")

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in level one, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def gains(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The log gain of each pair (place of the predicted word, code of the word before), 0 for an unseen pair."""
        start, end = self.pointers[parents], self.pointers[parents + 1]
        last, open_ = end.copy(), np.flatnonzero(start < end)
        while len(open_):  # successor: the first entry of the range that isn't below the code
            middle = (start[open_] + end[open_]) >> 1
            below = (self.code_high[middle].astype(np.uint64) << np.uint64(32) | self.code_low[middle]) < codes[open_]
            start[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[start[open_] < end[open_]]
        found = np.flatnonzero(start < last)
        at = start[found]
        same = (self.code_high[at].astype(np.uint64) << np.uint64(32) | self.code_low[at]) == codes[found]
        gains = np.zeros(len(parents))
        gains[found[same]] = self.gain[at[same]] * self.step
        return gains
