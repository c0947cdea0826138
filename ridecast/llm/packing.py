"""Packing tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.tokenizing import encoder_of
from ridecast.session import materialize

GROUP_PIECES = 6000


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document followed by ``end_id``, cut only where longer than ``max_tokens``.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (ids
    before it in the document), ``length`` and ``ids_crc32`` over its ids as
    little-endian unsigned 32-bit integers. A null or empty text is the end
    id alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"].array, encoder_of(tokenizer_path).ids(batch["text"]), strict=True):
                raw = ids.tobytes() + end
                for piece, at in enumerate(range(0, len(raw), 4 * max_tokens)):
                    part = raw[at : at + 4 * max_tokens]
                    rows.append((key, piece, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"]).astype({"id": batch["id"].dtype})

    # Nullable integers would reach pandas as floats, so ids travel as text.
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInPandas(cut, "id string, piece int, start bigint, length bigint, ids_crc32 bigint")
    return pieces.select(F.col("id").cast(kind).alias(id_col), "piece", "start", "length", "ids_crc32")


def best_fit(sizes: np.ndarray, capacity: np.ndarray, weights: np.ndarray, measure: str) -> tuple[np.ndarray, int]:
    """Bins for items with several sizes each: ``(bin of each item, number of bins)``.

    Items go largest first (by their largest share of a capacity). Among the
    open bins with room in every dimension, ``measure`` picks the smallest
    weighted norm of what would stay free ("norm"), or the largest weighted
    product of item and free room ("dot"). Without such a bin, one is opened.
    """
    sizes = sizes / capacity
    order = np.argsort(-sizes.max(axis=1), kind="stable")
    least = sizes.min(axis=0)
    bins = np.empty(len(sizes), dtype=np.int64)
    # The first n rows of room are the open bins' free shares.
    room, numbers = np.empty((256, sizes.shape[1])), np.empty(256, dtype=np.int64)
    n = opened = 0
    slack = 1e-9
    for i in order:
        size = sizes[i]
        left = room[:n] - size
        fits = (left >= -slack).all(axis=1)
        if fits.any():
            score = -(left * left) @ weights if measure == "norm" else room[:n] @ (weights * size)
            at = int(np.argmax(np.where(fits, score, -np.inf)))
            room[at] = left[at]
        else:
            if n == len(room):
                room, numbers = np.concatenate([room, room]), np.concatenate([numbers, numbers])
            at, n = n, n + 1
            room[at], numbers[at] = 1.0 - size, opened
            opened += 1
        bins[i] = numbers[at]
        if (room[at] < least - slack).any():  # nothing fits any more
            n -= 1
            room[at], numbers[at] = room[n], numbers[n]
    return bins, opened


def pack(
    pieces: DataFrame,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    measure: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset`` (its first token's place there).

    A sequence holds at most ``max_tokens`` tokens, ``max_documents`` pieces
    and an attention cost (sum of squared lengths) of ``max_attention``; None
    means that tokens alone bind. ``weights`` weigh these three in the choice
    of a bin. Pieces are dealt at random into groups of about
    ``group_pieces``, each packed by one task; a group leaves about one
    sequence partly empty. ``length`` must be from 1 to ``max_tokens``.
    """
    if measure not in ("norm", "dot"):
        raise ValueError("measure must be 'norm' or 'dot'")
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], dtype=float)
    written = materialize(pieces, "token-pieces")
    groups = max(1, math.ceil(written.count() / group_pieces))
    # Row numbers of a written table stay the same when a task is run again; equal rows still get different ones.
    dealt = written.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = written.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["length"].to_numpy(dtype=float)
        if length.min() < 1 or length.max() > max_tokens:
            raise ValueError(f"a piece must have 1 to {max_tokens} tokens")
        bins, _ = best_fit(np.stack([length, np.ones(len(length)), length**2], axis=1), capacity, np.array(weights), measure)
        rows = rows.assign(sequence_id=key[0] * 2**32 + bins)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="_group")

    return dealt.groupBy("_group").applyInPandas(place, schema)
