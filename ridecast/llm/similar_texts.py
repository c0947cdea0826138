"""Near-duplicate texts: a Jaccard similarity join on word shingles with grouped prefix filtering.

Two sets that are similar enough share an element among the first few of
either, in any fixed order of all elements. With rare elements first these
prefixes seldom meet by chance. Texts with the same prefix and size form one
group; groups are matched first, and only members of matching groups are
compared shingle by shingle. Before that, small histograms of both sets rule
out most pairs that only have a passage in common, so few texts are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.components import components
from ridecast.llm.shingles import shingle_sets
from ridecast.session import discard, materialize

COUNTER_BITS = 22
COUNTER_BLOCKS = 64
ID_BUCKETS = 1 << 20
HISTOGRAM_BINS = 128


def linked_texts(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Documents are linked when ``100 * common >= percent * united`` for their
    sets of distinct ``width``-word shingles. A text with fewer words is one
    shingle; a null text or one without words is linked with nothing. Ids must
    be integers; rows that repeat an id are one document and come out once
    per row, and rows without an id are left out. Other columns are ignored.

    ``counter_bits`` sets the size of the table of shingle counts that every
    task gets (2**counter_bits bytes). It orders shingles from rare to common,
    which decides how much work is saved, never the result.
    """
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    digests, levels = _digests_and_levels(texts, width, counter_bits)
    # Texts with equal sets are one class; its smallest id stands for all.
    classes = digests.filter("n > 0").groupBy("n", "digest").agg(F.min("id").alias("id"))

    prefixes = _prefixes(texts, levels, width, percent).join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])
    prefixes = materialize(prefixes.withColumn("alike", F.xxhash64("prefix")), "prefixes")
    heads = prefixes.groupBy("n", "alike").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("members"))
    members = prefixes.select("id", "n", "alike").join(heads, ["n", "alike"]).select("id", "head", "members")
    members = materialize(members, "prefix-groups")
    posted = prefixes.join(members.filter("id = head").select("id"), "id", "left_semi").select("id", "n", F.posexplode("prefix").alias("at", "shingle"))

    # Most shingles are in one list only; they go before anything else is done with the rest.
    # The list with the fewest rare shingles before a common one is the likeliest centre of those that share it.
    # Both uses of the lists read the same shuffle.
    posted = posted.repartition("shingle")
    several = posted.groupBy("shingle").agg(F.count(F.lit(1)).alias("lists"), F.min(F.struct("at", "id", "n")).alias("centre"))
    several = several.filter("lists > 1").select("shingle", "centre").hint("merge")
    shared = materialize(posted.join(several, "shingle"), "shared-shingles")

    # First each group against one centre and each member against its group's head: this joins most copies.
    near = shared.filter((F.col("id") != F.col("centre.id")) & _prefixes_meet("at", "n", "centre.at", "centre.n", percent))
    votes = near.groupBy("id", F.col("centre.id").alias("b")).count()
    first = votes.groupBy("id").agg(F.max_by("b", F.struct("count", "b")).alias("b")).select(F.col("id").alias("a"), "b")
    first = first.union(members.filter("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")))
    linked = _verified(first, prefixes, texts, width, percent)
    joined = components(linked)

    # Then every remaining pair that may link two components.
    placed = members.join(joined, "id", "left").select("id", "head", F.coalesce("component", "id").alias("component"))
    lists = shared.select("shingle", "at", "n", F.col("id").alias("head"))
    inside = members.filter("members > 1 and id = head").select("head").join(prefixes.withColumnRenamed("id", "head"), "head")
    inside = inside.select(F.get("prefix", F.lit(0)).alias("shingle"), F.lit(0).alias("at"), "n", "head")
    lists = materialize(lists.union(inside).distinct().join(placed, "head").select("shingle", "at", "n", "id", "component"), "shared-members")
    discard(members, shared)
    x, y = lists.alias("x"), lists.alias("y")
    may_link = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & _prefixes_meet("x.at", "x.n", "y.at", "y.n", percent)
    )
    second = x.join(y, may_link).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    linked = linked.union(_verified(second, prefixes, texts, width, percent))
    discard(prefixes)

    component = F.coalesce("component", "class_id")
    whole = classes.select("n", "digest", F.col("id").alias("class_id")).join(
        components(linked).withColumnRenamed("id", "class_id"), "class_id", "left"
    )
    whole = whole.select("n", "digest", component.alias("component_id"))
    out = digests.join(whole, ["n", "digest"], "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _prefixes_meet(x_at: str, x_n: str, y_at: str, y_n: str, percent: int) -> Column:
    """Whether a shared shingle lies early enough in both sets to be the first one of a linked pair."""
    least = F.ceil(percent * (F.col(x_n) + F.col(y_n)) / F.lit(100 + percent))
    return (F.col(x_at) <= F.col(x_n) - least) & (F.col(y_at) <= F.col(y_n) - least)


def _digests_and_levels(texts: DataFrame, width: int, bits: int) -> tuple[DataFrame, np.ndarray]:
    """Set size and digest of every text, and how common the shingles of each hash bucket are (in 256 levels).

    Each task counts all of its shingles into one table of fixed size and
    hands it on in compressed blocks, so the counts of the whole corpus
    cost a few megabytes per task.
    """
    block = 2**bits // COUNTER_BLOCKS

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(2**bits, dtype=np.uint32)
        for batch in batches:
            rows, found, held = [], [], 0
            for key, shingles in zip(batch["id"], shingle_sets(batch["text"], width), strict=True):
                digest = int(np.bitwise_xor.reduce(shingles)) if len(shingles) else 0
                total = int(shingles.sum(dtype=np.uint64))
                rows.append((key, len(shingles), digest.to_bytes(8, "little") + total.to_bytes(8, "little"), None, None))
                found.append(shingles)
                held += len(shingles)
                if held > 1 << 20:
                    counts += np.bincount((np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits).astype(np.uint32)
                    found, held = [], 0
            if found:
                counts += np.bincount((np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits).astype(np.uint32)
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "block", "counts"]).astype({"block": "Int32"})
        if counts.any():
            parts = [(None, None, None, i, zlib.compress(counts[i * block : (i + 1) * block].tobytes(), 1)) for i in range(COUNTER_BLOCKS)]
            yield pd.DataFrame(parts, columns=["id", "n", "digest", "block", "counts"]).astype({"id": "Int64", "n": "Int64"})

    scanned = materialize(texts.mapInPandas(scan, "id bigint, n bigint, digest binary, block int, counts binary"), "shingle-digests")

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(block, dtype=np.uint64)
        for packed in rows["counts"]:
            total += np.frombuffer(zlib.decompress(packed), dtype=np.uint32)
        level = np.minimum(255, 8 * np.log2(total + 1.0)).astype(np.uint8)
        return pd.DataFrame({"block": [key[0]], "levels": [level.tobytes()]})

    blocks = scanned.filter("block is not null").select("block", "counts").groupBy("block").applyInPandas(add, "block int, levels binary")
    # Exactly COUNTER_BLOCKS rows, 2**bits bytes together.
    rows = {row["block"]: bytes(row["levels"]) for row in blocks.collect()}
    levels = np.frombuffer(b"".join(rows.get(i, bytes(block)) for i in range(COUNTER_BLOCKS)), dtype=np.uint8)
    return scanned.filter("id is not null").select("id", "n", "digest"), levels


def _prefixes(texts: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``id``, ``n``, the first ``n - ceil(n * percent / 100) + 1`` shingles, rare ones first, and a ``histogram`` of all.

    The histogram counts shingles by hash in HISTOGRAM_BINS bytes, modulo 256.
    """
    shift = np.uint64(64 - int(np.log2(len(levels))))
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, shingles in zip(batch["id"], shingle_sets(batch["text"], width), strict=True):
                n = len(shingles)
                if n:
                    order = np.argsort(shared.value[shingles >> shift], kind="stable")[: n + (-n * percent // 100) + 1]
                    bins = np.bincount((shingles % np.uint64(HISTOGRAM_BINS)).astype(np.int64), minlength=HISTOGRAM_BINS)
                    rows.append((key, n, shingles[order].view(np.int64), bins.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n", "prefix", "histogram"])

    return texts.mapInPandas(first, "id bigint, n bigint, prefix array<bigint>, histogram binary")


def _may_be_similar(pairs: DataFrame, histograms: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose histograms leave room for enough common shingles.

    Two sets differ in at least as many shingles as their histograms do, and
    similar sets differ in few, so no similar pair is lost.
    """

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(-1, HISTOGRAM_BINS) for c in ("x", "y"))
            # Counts are known modulo 256: the shorter way round is never longer than their true distance.
            differ = np.abs((x - y).view(np.int8).astype(np.int64)).sum(axis=1)
            yield batch.loc[(100 + percent) * differ <= (100 - percent) * batch["both"].to_numpy(), ["a", "b"]]

    x = histograms.select(F.col("id").alias("a"), F.col("n").alias("x_n"), F.col("histogram").alias("x"))
    y = histograms.select(F.col("id").alias("b"), F.col("n").alias("y_n"), F.col("histogram").alias("y"))
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", (F.col("x_n") + F.col("y_n")).alias("both"))
    return both.mapInPandas(close, "a bigint, b bigint")


def _verified(pairs: DataFrame, histograms: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough, by their whole sets.

    The texts are first thinned by a hash of the id. At most ID_BUCKETS small
    rows are sent to every task for that, and few other texts are shuffled.
    """
    pairs = materialize(_may_be_similar(pairs, histograms, percent), "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket")
    thinned = texts.withColumn("bucket", bucket).join(F.broadcast(ids.select(bucket).distinct()), "bucket", "left_semi")
    wanted = thinned.select("id", "text").join(ids.hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"])

    def sets(ids: pd.Series, texts: pd.Series) -> dict[int, np.ndarray]:
        # A text that is in many pairs of a batch is taken apart once.
        once = ~ids.duplicated()
        return dict(zip(ids[once], shingle_sets(texts[once], width), strict=True))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = sets(batch["a"], batch["x"]), sets(batch["b"], batch["y"])
            keep = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                both = len(x[a]) + len(y[b])
                common = both - len(np.union1d(x[a], y[b]))
                keep.append(100 * common >= percent * (both - common))
            yield batch.loc[keep, ["a", "b"]]

    a = wanted.select(F.col("id").alias("a"), F.col("text").alias("x"))
    b = wanted.select(F.col("id").alias("b"), F.col("text").alias("y"))
    linked = pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInPandas(compare, "a bigint, b bigint")
    linked = materialize(linked, "links")
    discard(pairs)
    return linked
