"""Line repeats and pipeline stages with repeated and missing ids, overlapping repeats and clashing columns."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from ridecast.llm.line_repeats import drop_repeated_lines

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def kept(spark, rows):
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    return sorted((r.doc_id or -1, r.text) for r in drop_repeated_lines(table).collect())


def test_texts_with_one_id_are_told_apart(spark):
    rng = random.Random(1)
    shared, unique = words(rng, 60), "\n".join(words(rng, 60) for _ in range(3))
    rows = [(1, shared), (2, shared), (2, unique), (2, unique), (None, shared)]
    assert kept(spark, rows) == sorted([(1, shared), (2, ""), (2, unique), (2, unique), (-1, shared)])


def test_first_occurrence_stays_whole_where_repeats_overlap(spark):
    line = words(random.Random(2), 10)
    assert kept(spark, [(1, "\n".join([line] * 20))]) == [(1, "\n".join([line] * 5))]


def test_columns_of_any_name_stay(spark):
    text = words(random.Random(3), 60)
    rows = spark.createDataFrame([(1, text, "a", 1, 2, 3), (2, text, "b", 1, 2, 3)], "doc_id int, text string, gone string, id int, digest int, doc int")
    found = drop_repeated_lines(rows)
    assert found.columns == [*rows.columns, "n_lines", "n_removed_lines"]
    assert [tuple(r)[2:] for r in found.orderBy("doc_id").collect()] == [("a", 1, 2, 3, 1, 0), ("b", 1, 2, 3, 1, 1)]


def test_stages_neither_lose_nor_multiply_documents(spark):
    rng = random.Random(4)
    texts = [words(rng, 80) for _ in range(6)]
    rows = [(k, t, "en", "web", 1) for k, t in zip([1, 2, 2, 2, None, None], texts, strict=True)]
    docs = spark.createDataFrame([*rows, (9, texts[0], "en", "web", 1)], COLUMNS)
    found = [r.text for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert sorted(found) == sorted(texts)
    taken = [r.text for r in corpus_pipeline.mixture(spark, spark.createDataFrame(rows, COLUMNS), "").collect()]
    assert all(1 <= taken.count(t) <= 2 for t in texts)
