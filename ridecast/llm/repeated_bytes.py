"""Exact removal of byte strings that occur twice or more anywhere in the corpus.

A suffix array would hold one row per byte. Here each string of ``length``
bytes is represented by one sampled position inside it, picked by content, so
equal strings are represented at equal places. Only around positions that
share their following bytes are whole strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.shingles import BASE, CODES, powers, scramble
from ridecast.session import discard, materialize

LENGTH = 200
SPAN = 96
GRAM = 12
# Unlike the word table, this one tells capitals apart.
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE) + np.uint64(1))
PIECE = 1 << 20
SAMPLES = "id bigint, first int, last int, near bigint, whole bigint"


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` for many strings at once."""
    up, down = powers(BASE, len(data) + 1), powers(pow(BASE, -1, 2**64), len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:-1], out=total[1:])
    return scramble((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def samples(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions and the first and last start of the strings that each represents.

    A string starting at p is represented by the place of the smallest
    ``GRAM``-byte hash among p .. p + SPAN - 1, the leftmost of equal ones.
    """
    n = len(data) - length + 1
    if n < 1:
        return (np.empty(0, dtype=np.int64),) * 3
    starts = np.arange(n + SPAN - 1)
    least = string_hashes(data[: n + SPAN - 1 + GRAM], starts, starts + GRAM)
    at, width = starts.astype(np.int32), 1
    while width < SPAN:
        step = min(width, SPAN - width)
        left = least[:-step] <= least[step:]
        least, at = np.where(left, least[:-step], least[step:]), np.where(left, at[:-step], at[step:])
        width += step
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first].astype(np.int64), first, np.append(first[1:], n) - 1


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are UTF-8; strings never cross documents, may overlap, and are all
    judged on the input, so every copy goes. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256`` of what is
    left. Null texts are empty. Ids must be distinct integers; other columns
    are ignored. ``length`` must exceed ``SPAN + GRAM``.
    """
    if length <= SPAN + GRAM:
        raise ValueError(f"length must be more than {SPAN + GRAM}")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("raw"))
    right = length - SPAN + 1

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, raw in zip(batch["id"], batch["raw"], strict=True):
                for base in range(0, max(1, len(raw) - length + 1), PIECE):
                    data = np.frombuffer(raw, dtype=np.uint8, offset=base, count=min(len(raw) - base, PIECE + length - 1))
                    at, first, last = samples(data, length)
                    if len(at):
                        both = string_hashes(data, np.concatenate([at, first]), np.concatenate([at + right, last + length])).view(np.int64)
                        yield pd.DataFrame({"id": key, "first": first + base, "last": last + base, "near": both[: len(at)], "whole": both[len(at) :]})

    found = materialize(texts.mapInPandas(_gathered(scan), SAMPLES), "samples")
    again = found.groupBy("near").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("near")
    shared = materialize(found.join(again, "near", "left_semi"), "shared-samples")
    discard(found)

    # Stretches that are equal as a whole need no closer look; each distinct one is kept once for comparison with the others.
    # Equal stretches have the same sampled position, so ``whole`` alone tells them apart.
    kinds = shared.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("near").alias("near"), F.min(F.struct("id", "first", "last")).alias("one"))
    kinds = materialize(kinds, "stretches")
    several = kinds.groupBy("near").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("near")
    unclear = kinds.join(several, "near", "left_semi").select("whole", "one.*")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for raw, stretches in zip(batch["raw"], batch["stretches"], strict=True):
                for x in stretches:
                    data = np.frombuffer(raw, dtype=np.uint8, offset=x["first"], count=x["last"] - x["first"] + length)
                    starts = np.arange(len(data) - length + 1)
                    yield pd.DataFrame({"whole": x["whole"], "place": starts, "string": string_hashes(data, starts, starts + length).view(np.int64)})

    by_doc = unclear.groupBy("id").agg(F.collect_list(F.struct("whole", "first", "last")).alias("stretches"))
    opened = texts.join(by_doc.hint("shuffle_hash"), "id").select("raw", "stretches")
    opened = materialize(opened.mapInPandas(_gathered(strings), "whole bigint, place int, string bigint"), "strings")
    again = opened.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    partly = opened.join(again, "string", "left_semi").groupBy("whole").agg(F.sort_array(F.collect_set("place")).alias("places"))
    partly = materialize(partly, "repeated-places")
    discard(opened)

    wholly = shared.join(kinds.filter("n > 1").select("whole"), "whole", "left_semi")
    runs = wholly.select("id", "first", (F.col("last") + length).alias("end"))
    single = shared.join(kinds.filter("n = 1").select("whole"), "whole", "left_semi").join(partly, "whole")
    places = single.select("id", "first", F.explode("places").alias("place"))
    runs = runs.union(places.select("id", F.col("first") + F.col("place"), F.col("first") + F.col("place") + length))
    runs = materialize(runs.groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("runs")), "repeated-runs")
    discard(shared, kinds, partly)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, raw, runs in zip(batch["id"], batch["raw"], batch["runs"], strict=True):
                gone = np.zeros(len(raw) + 1, dtype=np.int64)
                for run in runs if runs is not None else ():
                    gone[run["first"]] += 1
                    gone[run["end"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                left = np.frombuffer(raw, dtype=np.uint8)[~gone]
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((key, len(raw), int(gone.sum()), spans, hashlib.sha256(left.tobytes()).hexdigest()))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    out = texts.join(runs.hint("shuffle_hash"), "id", "left")
    out = out.mapInPandas(remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)


def _gathered(scan, rows: int = 100_000):
    """``scan`` with its many small frames joined into larger ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for part in scan(batches):
            held.append(part)
            size += len(part)
            if size > rows:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    return run
