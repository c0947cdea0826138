"""Token counts with a cache of digests, so that a text is only ever encoded once per tokenizer."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.expressions import SPACE
from ridecast.llm.tokenizing import encoder_of
from ridecast.session import materialize

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file: any change of the vocabulary is a new version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:16]


def read_cache(spark, cache_path: str, version: str) -> DataFrame:
    """Stored (digest, n_tokens) of one tokenizer version; empty before the first run."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "digest binary, n_tokens bigint")
    # Two runs at the same time may both have stored a digest.
    return cache.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignore_space: bool = False,
) -> DataFrame:
    """The number of tokens of every text: one row per input row with ``id_col``, ``n_bytes`` and ``n_tokens``.

    Texts are looked up in the cache by a digest of their content and the
    tokenizer's version. One copy of each text that is not stored yet is
    encoded and appended, so the next run finds it. ``ignore_space`` maps
    runs of white space to one space before taking the digest; use it only
    for tokenizers that drop white space. ``tokenizer_path`` must exist on every
    executor, ``cache_path`` must be shared. A null text counts as empty (0
    tokens). Null ids and repeated rows are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.btrim(F.regexp_replace(text, SPACE, " ")) if ignore_space else text
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(content)).alias("digest"))
    keyed = materialize(texts.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "text-digests")

    missing = keyed.groupBy("digest").agg(F.min("id").alias("id")).join(read_cache(spark, cache_path, version), "digest", "left_anti")
    # One copy of each missing text is encoded. The ids are the small side, so the texts are not sorted for the join.
    one_each = texts.alias("t").join(
        missing.hint("shuffle_hash").alias("m"),
        F.col("t.id").eqNullSafe(F.col("m.id")) & (F.col("t.digest") == F.col("m.digest")),
        "left_semi",
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": encoder_of(tokenizer_path).counts(batch["text"])})

    encoded = one_each.select("digest", "text").mapInPandas(encode, "digest binary, n_tokens bigint")
    encoded.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    counted = keyed.join(read_cache(spark, cache_path, version), "digest", "left")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
