"""Benchmark passages in a training corpus, found through one stored word index per shard.

``index_texts`` reads the corpus once and writes an FM-index for every shard
of about ``SHARD_WORDS`` words. ``find_passages`` searches those for all runs
of words of a benchmark. A new benchmark needs only the second step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.shingles import chunks, word_hashes
from ridecast.llm.word_index import WordIndex
from ridecast.session import discard, materialize

SHARD_WORDS = 1 << 18
WINDOW = 10
BLOCK_PHRASES = 1 << 17
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
INDEX = "row bigint, id string, n_words bigint, rows binary, firsts binary, index binary"


def index_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Write the word indexes of a corpus; letters A-Z count as a-z.

    The table has one row per document (``row``, a number that tells rows with
    equal or null ids apart, ``id`` as text and ``n_words``) and one per shard
    (``index``, and for each text in it the ``rows`` number and the place in
    the document of its ``firsts`` word). A document longer than a shard is cut
    into parts that share ``window - 1`` words, so no passage of up to
    ``window`` words is lost. Null and empty texts have no words.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        texts, rows, firsts, held = [], [], [], 0

        def shard() -> pd.DataFrame:
            parts = [np.array(x, dtype=np.int64).tobytes() for x in (rows, firsts)]
            return pd.DataFrame([(None, None, None, *parts, WordIndex.build(texts).to_bytes())], columns=["row", "id", "n_words", "rows", "firsts", "index"])

        for batch in batches:
            ids = iter(batch["id"])
            for part in chunks(batch["text"]):
                words, at = word_hashes(part, IS_BREAK)
                numbers = np.arange(row, row + len(part))
                listed = pd.DataFrame({"row": numbers, "id": [next(ids) for _ in part], "n_words": np.diff(at)})
                yield listed.assign(rows=None, firsts=None, index=None)
                row += len(part)
                for number, start, end in zip(numbers, at[:-1], at[1:], strict=True):
                    for first in range(start, max(start, end - window + 1) + (end > start), SHARD_WORDS):
                        texts.append(words[first : min(end, first + SHARD_WORDS + window - 1)])
                        rows.append(number)
                        firsts.append(first - start)
                        held += len(texts[-1])
                        if held >= SHARD_WORDS:
                            yield shard()
                            texts, rows, firsts, held = [], [], [], 0
        if texts:
            yield shard()

    return materialize(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(build, INDEX), "word-indexes")


def phrases_of(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """All runs of ``window`` words of every item as hashes: ``item``, ``phrase``. A shorter item is one phrase."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = iter(batch["item"])
            for part in chunks(batch["text"]):
                words, at = word_hashes(part, IS_BREAK)
                found = [
                    (item, words[k : min(end, k + window)].tobytes())
                    for start, end, item in zip(at[:-1], at[1:], ids, strict=False)
                    for k in range(start, max(start, end - window) + (end > start))
                ]
                yield pd.DataFrame(found, columns=["item", "phrase"])

    texts = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, "item string, phrase binary").distinct()


def _blocks(phrases: DataFrame) -> DataFrame:
    """Distinct phrases packed into rows of ``BLOCK_PHRASES`` at most: their hashes in a row, and each one's length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK_PHRASES):
                part = batch["phrase"].iloc[k : k + BLOCK_PHRASES]
                yield pd.DataFrame({"phrases": [b"".join(part)], "lengths": [np.array([len(x) // 8 for x in part], dtype=np.uint8).tobytes()]})

    return phrases.mapInPandas(pack, "phrases binary, lengths binary")


def find_passages(index: DataFrame, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Where passages of ``items`` occur in the texts of ``index``, a table of ``index_texts``.

    A passage is a run of ``window`` words of an item, or all words of a
    shorter item; ``window`` must not be above that of the index. Passages
    never cross from one document to the next. One row per row of the corpus:
    ``id`` (text), ``n_words``, ``spans`` (stretches of words, numbered from 0,
    to remove: ``start``, ``stop``; those that touch or overlap are one),
    ``n_hit`` (words in them) and ``items`` (ids of the items found, sorted as
    text). Items without an id mark words, but are not listed. Items with
    equal ids count as one. Without items or texts nothing is found.

    The set of passages goes to every index in blocks of a fixed size.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x in batch.itertuples(index=False):
                index = WordIndex.from_bytes(x.index)
                rows, firsts = (np.frombuffer(part, dtype=np.int64) for part in (x.rows, x.firsts))
                lengths, words = np.frombuffer(x.lengths, dtype=np.uint8), np.frombuffer(x.phrases, dtype=np.uint64)
                ends = np.cumsum(lengths, dtype=np.int64)
                for length in np.unique(lengths):
                    phrases = words[(ends[lengths == length] - length)[:, None] + np.arange(length)]
                    phrase, text, at = index.search(phrases)
                    start = firsts[text] + at
                    yield pd.DataFrame({"row": rows[text], "start": start, "stop": start + length, "phrase": [phrases[k].tobytes() for k in phrase]})

    phrases = materialize(phrases_of(items, item_id_col, item_text_col, window), "phrases")
    distinct = phrases.select("phrase").distinct()
    blocks = materialize(_blocks(distinct.repartition(-(-distinct.count() // BLOCK_PHRASES) or 1)), "phrase-blocks")
    shards = index.filter("index is not null").select("rows", "firsts", "index")
    found = materialize(shards.crossJoin(blocks).mapInPandas(search, "row bigint, start bigint, stop bigint, phrase binary"), "passages")

    # A span begins where no earlier passage of the document reaches.
    by_start = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    passages = found.select("row", "start", "stop").distinct().withColumn("begins", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    spans = passages.withColumn("span", F.sum("begins").over(by_start)).groupBy("row", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"), F.sum(F.col("stop") - F.col("start")).alias("n_hit"))
    named = found.select("row", "phrase").distinct().join(phrases, "phrase").select("row", "item").distinct()
    named = named.groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))

    texts = index.filter("index is null").select("row", "id", "n_words")
    out = texts.join(spans, "row", "left").join(named, "row", "left")
    out = out.select(
        "id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,stop:bigint>>")).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
    discard(blocks)
    return out
