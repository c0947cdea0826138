"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.centroids import cluster, first_by_hash, whole_vectors
from ridecast.llm.contamination import find_passages, index_texts
from ridecast.llm.expressions import word_count
from ridecast.llm.line_repeats import drop_repeated_lines
from ridecast.llm.line_rules import clean_lines
from ridecast.llm.mixing import mix, weighted_targets
from ridecast.llm.nearest import nearest
from ridecast.llm.packing import pack, token_pieces
from ridecast.llm.repeated_bytes import remove_repeated_bytes
from ridecast.llm.similar_texts import linked_texts
from ridecast.llm.surrogates import replace_entities
from ridecast.llm.token_counts import count_tokens
from ridecast.operators.sampling import prefix_offsets
from ridecast.session import lasting_path, materialize

SEQUENCE_TOKENS = 2048
# Free room for tokens, documents and attention counts alike in the choice of a sequence.
PACKING_WEIGHTS = (1.0, 1.0, 1.0)
SOURCE_WEIGHTS = (3, 1, 2)
VECTOR_DIMS, VECTOR_SCALE = 64, 64.0
CENTROIDS, CENTROID_ROUNDS, CENTROID_SEED = 16, 3, 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it stays after line cleaning."""
    judged = clean_lines(table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "statistics.*", "base_failed", "kept")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence.

    Counts are stored below the shared folder; later runs encode only texts that are new.
    """
    docs = table(spark, root, "documents")
    counted = count_tokens(docs, word_tokenizer(), lasting_path(spark, "stored-token-counts"), ignore_space=True)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in as few training sequences as best fit finds."""
    pieces = token_pieces(table(spark, root, "documents"), word_tokenizer(), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS, weights=PACKING_WEIGHTS)


def sized_sources(docs: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Documents with their ``size`` in words, and one row per source with its size, weight and target.

    Sources in code-point order, null last, weigh 3, 1, 2, 3, 1, 2 and so on.
    """
    sized = materialize(docs.select(*keys, "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    ranked = prefix_offsets(sources, ["last", "source"], None, "place")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    return sized, materialize(weighted_targets(ranked.select("source", "source_size", weight.alias("weight"))), "source-targets")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes so that every source meets its target."""
    sized, targets = sized_sources(table(spark, root, "documents"), ["doc_id"])
    mixed = mix(sized, targets, ["doc_id"]).alias("m")
    of_source = F.col("m.source").eqNullSafe(F.col("t.source"))
    return mixed.join(targets.alias("t"), of_source).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return linked_texts(table(spark, root, "documents"), width=3, percent=90)


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of whole lines that an earlier one already has."""
    return drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed_lines")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data and secrets replaced.

    The key comes from REPLACEMENT_KEY. Without it every run draws its own, so stand-ins differ between runs.
    """
    key = os.environ.get("REPLACEMENT_KEY", "").encode() or secrets.token_bytes(32)
    return replace_entities(table(spark, root, "documents"), key).select("doc_id", "text", "n_replaced")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeated_bytes(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark, and of which items."""
    docs = table(spark, root, "documents")
    found = find_passages(index_texts(docs), table(spark, root, "benchmark"))
    return found.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector among sixteen, its distance to the centre, and how tight the clusters are."""
    vectors = materialize(whole_vectors(table(spark, root, "embeddings"), VECTOR_DIMS, VECTOR_SCALE), "whole-vectors")
    placed, centroids = cluster(vectors, first_by_hash(vectors, CENTROIDS, CENTROID_SEED), CENTROID_ROUNDS, "vec_id")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    # One row per centroid.
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    total = placed.agg(F.sum("distance")).scalar()
    return placed.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
