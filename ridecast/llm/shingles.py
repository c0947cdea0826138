"""Word shingles of whole texts as 64-bit hashes, computed on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mapping of unsigned 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
# A-Z count as a-z.
CODES[65:91] = CODES[97:123]
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, a megabyte or one longer text at a time; null becomes empty."""
    part, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if part and size + len(raw) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield part


def word_hashes(texts: list[bytes], is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them (with the end).

    ``is_space`` tells for each of the 256 byte values whether it parts words; a blank must.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    space = is_space[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 2**64), len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=total[1:])
    first_byte = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
    return scramble((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, first_byte)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text as a sorted array.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    factors = scramble(np.arange(1, width + 1, dtype=np.uint64))
    for part in chunks(texts):
        words, at = word_hashes(part)
        rolled = sum(words[k : len(words) - width + 1 + k] * (factors[k] | np.uint64(1)) for k in range(width)) if len(words) >= width else words[:0]
        rolled = scramble(rolled)
        for start, end in zip(at[:-1], at[1:], strict=True):
            if end - start >= width:
                yield np.unique(rolled[start : end - width + 1])
            elif end > start:
                short = words[start:end] * (factors[: end - start] | np.uint64(1))
                yield scramble(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
            else:
                yield words[:0]
