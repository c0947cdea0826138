"""The trie of all conversation prefixes, with totals of every subtree.

It shows which openings conversations share, and so what a prefix cache or a
packed training batch saves. The trie is built the way van Emde Boas trees are
laid out. Sequences are cut at half of the trie's height. Equal upper halves
get one name, the smallest conversation that has them; it is also the root of
the lower halves below. The upper trie and all lower ones are then built at
once by the same step at half the height. On the way back, the totals of the
lower tries are grafted to the place where they were cut off and to all places
above it. A trie of height h takes log(h) such steps, each a few joins over
turns, so no conversation, prefix or subtree has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.session import discard, materialize

TOTALS = ["ends", "ended_path", "cost", "leaves"]


def numbered_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns with their ``depth`` in the conversation, from 1: ``id_col``, ``depth``, ``role``, ``text``.

    They follow ``turn``, null first, then role and text; repeated rows count
    each. Null roles and texts become empty. Rows without an id are left out.
    """
    turns = conversations.filter(F.col(id_col).isNotNull()).select(
        id_col, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy(id_col).orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select(id_col, F.row_number().over(order).alias("depth"), "role", "text")


def prefix_trie(ids: DataFrame, turns: DataFrame, content: Sequence[str] = ("role", "text"), cost: Column | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``ids`` lists the conversations (integers; repeats and nulls don't count), those without turns
    too. ``turns`` has their turns with ``depth``, from 1 without gaps. Two
    turns are equal if all ``content`` columns are, null and null as well.
    ``cost`` is what a turn costs, by default the length of its text in characters.

    A prefix is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``. The other columns are ``parent_conv_id`` (null at
    the root), ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (prefixes below, or itself, that nothing continues),
    ``saved_cost`` (cost of all turns in the subtree that repeat an earlier
    conversation's) and ``ends_sha256`` (of the ids of the conversations that
    are exactly this prefix, ascending and joined by commas). Without
    conversations there are no rows.
    """
    ids = materialize(ids.select(F.col(id_col).cast("bigint").alias("seq")).filter("seq is not null").distinct(), "conversation-ids")
    first = ids.agg(F.min("seq")).first()[0]
    cost = F.coalesce(F.length("text") if cost is None else cost, F.lit(0)).cast("bigint")
    # Two hashes of 64 bits each, with different seeds, stand for a turn.
    marks = [F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), F.col(c)) for c in content]).alias(f"mark{seed}") for seed in (1, 2)]
    rows = turns.select(F.col(id_col).cast("bigint").alias("seq"), F.col("depth").cast("int"), *marks, cost.alias("cost"))
    whole = Window.partitionBy("seq")
    rows = rows.withColumns(
        {"root": F.lit(first).cast("bigint"), "path": F.sum("cost").over(whole.orderBy("depth")), "length": F.max("depth").over(whole)}
    )
    rows = materialize(rows.withColumn("ends", (F.col("depth") == F.col("length")).cast("bigint")), "turn-marks")
    deepest = rows.agg(F.max("depth")).first()[0] or 1
    names, nodes = _build(rows, 1 << (deepest - 1).bit_length())

    last = rows.filter("ends = 1").select("seq", "depth").join(names, ["seq", "depth"])
    ended = ids.join(last, "seq", "left").select(F.coalesce("conv", F.lit(first)).alias("conv"), F.coalesce("depth", F.lit(0)).alias("depth"), "seq")
    digests = _digests(ended)
    top = nodes.filter("depth = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS])
    top = top.select(
        F.lit(first).cast("bigint").alias("conv"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent"), F.lit(0).cast("bigint").alias("before"),
        ids.agg(F.count("seq")).scalar().alias("ends"), "ended_path", "cost", F.greatest("leaves", F.lit(1)).cast("bigint").alias("leaves"),
    ).filter("conv is not null")
    children = nodes.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    complete = nodes.unionByName(top).join(children, ["conv", "depth"], "left").join(digests, ["conv", "depth"], "left")
    return complete.select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("bigint"),
        F.col("parent").alias("parent_conv_id"),
        F.col("ends").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        # Every conversation below pays its whole path; each turn is paid once.
        (F.col("ended_path") - F.col("ends") * F.col("before") - F.col("cost")).alias("saved_cost"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _build(rows: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Build all tries of ``height`` levels at once, one below each ``root`` and depth that is a multiple of ``height``.

    Returns the name of every row's prefix (``seq``, ``depth``, ``conv``), and
    the prefixes with their totals inside their own trie.
    """
    if height == 1:
        key = ["root", "depth", "mark1", "mark2"]
        found = rows.groupBy(*key).agg(F.min("seq").alias("conv"), F.max("cost").alias("cost"), F.max("path").alias("path"), F.sum("ends").alias("ends"))
        found = materialize(found, "prefixes")
        nodes = found.select(
            "conv", "depth", F.col("root").alias("parent"), (F.col("path") - F.col("cost")).alias("before"),
            "ends", (F.col("ends") * F.col("path")).alias("ended_path"), "cost", F.lit(1).cast("bigint").alias("leaves"),
        )
        return rows.join(found.select(*key, "conv"), key).select("seq", "depth", "conv"), nodes

    half = height // 2
    level = (F.col("depth") - 1) % height
    block = F.floor((F.col("depth") - 1) / height).cast("int")

    # Only sequences that go on below the cut are cut; the others already fit into the upper trie.
    rows = rows.withColumn("block", block)
    goes_on = F.col("length") > F.col("block") * height + half
    # Order does not matter to the digest of an upper half, since each hash holds the turn's depth.
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "mark1", "mark2")).alias(f"digest{seed}") for seed in (1, 2)]
    uppers = rows.filter(goes_on & (level < half)).groupBy("root", "seq", "block").agg(*digest)
    key = ["root", "block", "digest1", "digest2"]
    cuts = materialize(uppers.join(uppers.groupBy(*key).agg(F.min("seq").alias("first")), key).select("seq", "block", "first"), "cuts")

    cut = rows.filter(goes_on).join(cuts, ["seq", "block"]).filter((level >= half) | (F.col("seq") == F.col("first")))
    cut = cut.withColumn("root", F.when(level >= half, F.col("first")).otherwise(F.col("root"))).drop("first")
    kept = materialize(rows.filter(~goes_on).unionByName(cut).drop("block"), "half-sequences")
    names, nodes = _build(kept, half)
    names = materialize(names, "prefix-names")
    upper_names = names.withColumn("block", block).filter(level < half)

    # A place where sequences were cut is no leaf once it has a trie below.
    below = nodes.filter(level == half).groupBy(F.col("parent").alias("seq"), block.alias("block")).agg(*[F.sum(c).alias(c) for c in TOTALS])
    above = upper_names.join(below.withColumn("leaves", F.col("leaves") - 1), ["seq", "block"])
    grafts = above.groupBy("conv", "depth").agg(*[F.sum(c).alias(f"more_{c}") for c in TOTALS])
    # A lower trie hangs below the name that its cut prefix got in the upper one.
    tops = names.filter(level == half - 1).select(F.col("seq").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv").alias("under"))
    grown = nodes.join(grafts, ["conv", "depth"], "left").join(tops, ["parent", "depth"], "left").select(
        "conv", "depth", F.coalesce("under", "parent").alias("parent"), "before", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in TOTALS]
    )
    grown = materialize(grown, "prefixes")
    discard(kept)

    # Upper halves that were taken together have the names of the first.
    others = cuts.filter("seq != first").join(upper_names.withColumnRenamed("seq", "first"), ["first", "block"])
    return names.union(others.select("seq", "depth", "conv")), grown


def _digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``seq`` of each (``conv``, ``depth``).

    Any share of all conversations may be equal. Their ids are first sorted and
    joined in pieces, in many tasks; one task then runs through the pieces of
    a prefix and holds no more than one batch of them.
    """
    key = ["conv", "depth"]

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch.assign(ids=batch["seq"].astype(str)).groupby(key, sort=False)
            yield pieces.agg(seq=("seq", "first"), ids=("ids", ",".join)).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, depth, ids in zip(batch["conv"], batch["depth"], batch["ids"], strict=True):
                if (conv, depth) == current:
                    running.update(b",")
                else:
                    if current:
                        done.append((*current, running.hexdigest()))
                    current, running = (conv, depth), hashlib.sha256()
                running.update(ids.encode())
            yield pd.DataFrame(done, columns=[*key, "sha256"])
        if current:
            yield pd.DataFrame([(*current, running.hexdigest())], columns=[*key, "sha256"])

    ended = materialize(ended, "ended-conversations")
    pieces = ended.repartitionByRange(*key, "seq").sortWithinPartitions(*key, "seq").mapInPandas(join_ids, "conv bigint, depth int, seq bigint, ids string")
    return pieces.repartition(*key).sortWithinPartitions(*key, "seq").mapInPandas(digest, "conv bigint, depth int, sha256 string")
