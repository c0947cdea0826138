"""Token ids of whole texts by a tokenizer file, quick enough for a corpus.

A ``.json`` file is read by the ``tokenizers`` library, a ``.model`` file by
``sentencepiece``. Tokenizers with word ends drop white space and encode each
word by itself, so the ids of a text are those of its words in order. Each
Python worker then remembers the ids of the words it has met, up to a bound.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

CACHED_WORDS = 600_000
WORD_END = "</w>"


class TextEncoder:
    """Ids or token counts of texts, without special tokens being added."""

    def __init__(self, path: str):
        self._ids: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {"": b""}
        self._pieces = None
        self._by_word = False
        if path.endswith(".model"):
            import sentencepiece

            self._pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            return
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._by_word = spec["model"].get("end_of_word_suffix") == WORD_END
        if self._by_word:
            self._merger = _word_merger(spec["model"]["vocab"])

    def ids(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for a null or empty text."""
        texts = [x or "" for x in texts]
        if self._by_word:
            return [np.frombuffer(b"".join(self._words(x)), dtype="<u4") for x in texts]
        if self._pieces:
            return [np.array(x, dtype="<u4") for x in self._pieces.encode(texts, num_threads=1)]
        return [np.array(x.ids, dtype="<u4") for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        """How many tokens each text has."""
        if self._by_word:
            return [sum(map(len, self._words(x or ""))) // 4 for x in texts]
        return [len(x) for x in self.ids(texts)]

    def _words(self, text: str) -> list[bytes]:
        known = self._ids
        parts = text.replace("\n", " ").split(" ")
        try:
            return [known[x] for x in parts]
        except KeyError:
            pass
        if len(known) > CACHED_WORDS:
            known.clear()
        for x in parts:
            if x not in known:
                known[x] = self._encode(x)
        return [known[x] for x in parts]

    def _encode(self, part: str) -> bytes:
        word = part.rstrip(".,")
        # Plain Latin words need no Unicode normalisation; all else goes through the whole tokenizer.
        if word.isalpha() and max(word) < "İ":
            end = part[len(word) :]
            if end not in self._ends:
                self._ends[end] = self._library(end)
            return self._merger(word.lower()) + self._ends[end]
        return self._library(part)

    def _library(self, part: str) -> bytes:
        return array("I", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()


def _word_merger(vocab: dict[str, int]):
    """Byte-pair merging of one lower-case word by the vocabulary's ranks.

    Vocabulary entries spell each byte as a printable character. A word's end
    is marked by the byte 0xFF, which UTF-8 never uses.
    """
    import tiktoken

    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {}
    for entry, rank in vocab.items():
        ended = entry.endswith(WORD_END) and entry != WORD_END
        spelled = entry[: -len(WORD_END)] if ended else entry
        if all(c in byte_of for c in spelled):
            ranks[bytes(byte_of[c] for c in spelled) + b"\xff" * ended] = rank
    merge = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    return lambda word: array("I", merge(word.encode() + b"\xff")).tobytes()


@lru_cache(maxsize=1)
def encoder_of(path: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task with the words it has met."""
    return TextEncoder(path)
