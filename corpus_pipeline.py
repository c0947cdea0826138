"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.jobs import PACKING_WEIGHTS, SEQUENCE_TOKENS, sized_sources, table, word_tokenizer
from ridecast.llm.line_repeats import drop_repeated_lines
from ridecast.llm.line_rules import clean_lines
from ridecast.llm.mixing import mix
from ridecast.llm.packing import pack, token_pieces
from ridecast.llm.similar_texts import linked_texts
from ridecast.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SEQUENCE_DOCUMENTS = 64


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that are not running text; documents that are too short, repetitive or lose too much go."""
    kept = clean_lines(docs).filter("kept").withColumn("text", F.col("clean_text"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has; documents with nothing left go."""
    left = drop_repeated_lines(docs).filter(F.col("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that of the smallest id, of every group of similar ones.

    Rows that share an id stay or go together; rows without one stay.
    """
    first = linked_texts(docs, width=5, percent=80).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.filter("doc_id is not null").join(first.hint("shuffle_hash"), "doc_id", "left_semi")
    return kept.select(*COLUMNS).union(docs.filter("doc_id is null").select(*COLUMNS))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the target of its source asks for; one row per copy.

    Rows that share an id, or have none, are each taken as often as the one of them that is taken most.
    """
    sized, targets = sized_sources(docs, ["doc_id"])
    copies = mix(sized, targets, ["doc_id"]).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = docs.join(copies.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of all documents in training sequences of a limited number of documents."""
    pieces = token_pieces(docs, word_tokenizer(), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS, max_documents=SEQUENCE_DOCUMENTS, weights=PACKING_WEIGHTS)


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", mixture),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents table after all stages."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
