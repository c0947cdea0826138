"""An FM-index over the words of one shard of texts: find and locate phrases without scanning.

The words of all texts of the shard form one sequence, each text closed by its
own end mark. Its suffixes are sorted; the word before each suffix, in that
order, is the Burrows-Wheeler transform. A wavelet matrix over it counts how
often a word occurs before any place, which is all that backward search needs
to narrow a phrase, last word first, to the rows of the suffixes that begin
with it. Every ``SAMPLED``-th place and every text's first word keep their
suffix position; from other rows the search steps back word by word until it
meets one.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

SAMPLED = 16


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``codes`` start, in sorted order; the last code must occur once.

    Sorts by as many codes as fit into one integer, then doubles that length,
    each time only among suffixes that still tie.
    """
    n, bits = len(codes), max(1, int(codes.max()).bit_length())
    width = max(1, 62 // bits)
    padded = np.concatenate([codes, np.zeros(width, dtype=np.int64)])
    key = padded[:n]
    for k in range(1, width):
        key = key << bits | padded[k : n + k]
    order, rank = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    slots = at = np.arange(n)
    while len(slots):
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(first, append=len(key))
        order[slots] = at
        rank[at] = np.repeat(slots[first], size)
        tied = np.repeat(size > 1, size)
        slots, at = slots[tied], at[tied]
        key = rank[at] << 32 | rank[at + width]
        width *= 2
    return order


@dataclass
class WordIndex:
    """The index of one shard; all parts are plain arrays."""

    vocabulary: np.ndarray  # distinct word hashes, sorted; a word's symbol is its place here plus 1
    starts: np.ndarray  # by symbol: the first row whose suffix begins with it (and the end)
    bits: np.ndarray  # wavelet matrix: one row of 64-bit blocks per bit of a symbol, highest first
    marked: np.ndarray  # rows that keep their suffix position, as 64-bit blocks
    positions: np.ndarray  # those positions, in row order
    text_starts: np.ndarray  # where each text starts in the sequence

    @classmethod
    def build(cls, texts: list[np.ndarray]) -> WordIndex:
        """Index texts given as arrays of 64-bit word hashes."""
        sizes = np.array([len(x) for x in texts])
        text_starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        vocabulary, symbols = np.unique(np.concatenate(texts), return_inverse=True)
        n, ends = int(sizes.sum()) + len(texts), text_starts + sizes
        is_word = np.ones(n, dtype=bool)
        is_word[ends] = False
        codes = np.empty(n, dtype=np.int64)
        codes[ends] = np.arange(len(texts))
        codes[is_word] = symbols + len(texts)
        order = suffix_order(codes)
        before = np.maximum(codes[order - 1] - len(texts) + 1, 0)
        levels = []
        for bit in range(len(vocabulary).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            levels.append(_blocks(ones))
            before = np.concatenate([before[~ones], before[ones]])
        keeps = np.zeros(n, dtype=bool)
        keeps[::SAMPLED] = keeps[text_starts] = True
        marked = keeps[order]
        counts = np.bincount(symbols, minlength=len(vocabulary))
        starts = np.concatenate([[0, len(texts)], len(texts) + np.cumsum(counts)])
        bits = np.array(levels, dtype=np.uint64).reshape(len(levels), n // 64 + 1)
        return cls(vocabulary, starts.astype(np.uint32), bits, _blocks(marked), order[marked].astype(np.uint32), text_starts.astype(np.uint32))

    def __post_init__(self):
        self._ones = _counts_before(self.bits)
        self._zeros = int(self.starts[-1]) - self._ones[:, -1] - np.bitwise_count(self.bits[:, -1])
        self._marked_before = _counts_before(self.marked[None, :])[0]
        # Where the wavelet matrix puts the first occurrence of each symbol, against where its suffixes start.
        symbols = np.arange(len(self.vocabulary) + 1)
        self._shift = self.starts[:-1].astype(np.int64) - self._through(symbols, np.zeros(len(symbols), dtype=np.int64))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{x.name: getattr(self, x.name) for x in fields(self)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> WordIndex:
        with np.load(io.BytesIO(data)) as parts:
            return cls(**parts)

    def _through(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the wavelet matrix leads from ``rows`` when it follows the bits of ``symbols``."""
        for level, blocks in enumerate(self.bits):
            ones = self._ones[level, rows >> 6] + np.bitwise_count(blocks[rows >> 6] & _below(rows))
            rows = np.where(symbols >> (len(self.bits) - 1 - level) & 1, self._zeros[level] + ones, rows - ones)
        return rows

    def _symbols_at(self, rows: np.ndarray) -> np.ndarray:
        """The word before the suffix of each row."""
        symbols = np.zeros(len(rows), dtype=np.int64)
        for level, blocks in enumerate(self.bits):
            block, within = blocks[rows >> 6], _below(rows)
            one = (block & (within + np.uint64(1))) > 0
            ones = self._ones[level, rows >> 6] + np.bitwise_count(block & within)
            rows = np.where(one, self._zeros[level] + ones, rows - ones)
            symbols = symbols << 1 | one
        return symbols

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of phrases of equal length, one per row of word hashes: (phrase, text, first word)."""
        places = np.minimum(np.searchsorted(self.vocabulary, phrases), max(0, len(self.vocabulary) - 1))
        if not len(self.vocabulary) or not phrases.size:
            return (np.empty(0, dtype=np.int64),) * 3
        found = np.flatnonzero((self.vocabulary[places] == phrases).all(axis=1))
        symbols = places[found].astype(np.int64) + 1
        low, high = self.starts[symbols[:, -1]].astype(np.int64), self.starts[symbols[:, -1] + 1].astype(np.int64)
        for k in range(phrases.shape[1] - 2, -1, -1):
            word = symbols[:, k]
            low, high = self._shift[word] + self._through(word, low), self._shift[word] + self._through(word, high)
            some = low < high
            found, symbols, low, high = found[some], symbols[some], low[some], high[some]
        size = high - low
        rows = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        at = self._locate(rows)
        text = np.searchsorted(self.text_starts, at, side="right") - 1
        return np.repeat(found, size), text, at - self.text_starts[text]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """The suffix position of each row."""
        out, going, steps = np.empty(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(going):
            block, within = self.marked[rows >> 6], _below(rows)
            known = (block & (within + np.uint64(1))) > 0
            out[going[known]] = self.positions[(self._marked_before[rows >> 6] + np.bitwise_count(block & within))[known]].astype(np.int64) + steps
            going, rows = going[~known], rows[~known]
            symbols = self._symbols_at(rows)
            rows, steps = self._shift[symbols] + self._through(symbols, rows), steps + 1
        return out


def _blocks(flags: np.ndarray) -> np.ndarray:
    """Flags as 64-bit blocks, with room for one place more."""
    packed = np.packbits(flags, bitorder="little")
    return np.concatenate([packed, np.zeros((len(flags) // 64 + 1) * 8 - len(packed), dtype=np.uint8)]).view("<u8")


def _below(rows: np.ndarray) -> np.ndarray:
    """Masks of the bits of a block before each row's own."""
    return (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)


def _counts_before(blocks: np.ndarray) -> np.ndarray:
    """How many bits are set before each block."""
    counts = np.bitwise_count(blocks).astype(np.int64)
    return np.cumsum(counts, axis=1) - counts
