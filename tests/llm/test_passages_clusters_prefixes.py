"""Benchmark passages, centroid clusters and conversation prefixes against plain versions."""

import hashlib
import random
import re

import numpy as np
import pytest

from ridecast.llm import contamination
from ridecast.llm.centroids import cluster, first_by_hash, whole_vectors
from ridecast.llm.contamination import find_passages, index_texts
from ridecast.llm.prefix_trie import numbered_turns, prefix_trie
from ridecast.llm.word_index import WordIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("seed", range(20))
def test_word_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    texts = [rng.integers(5, 9, rng.integers(0, 40)).astype(np.uint64) for _ in range(6)]
    texts += texts[:2]
    length = 1 + seed % 4
    phrases = np.unique(rng.integers(4, 10, (30, length)).astype(np.uint64), axis=0)
    found = WordIndex.from_bytes(WordIndex.build(texts).to_bytes()).search(phrases)
    expected = [
        (i, t, k) for i, p in enumerate(phrases) for t, x in enumerate(texts) for k in range(len(x) - length + 1) if (x[k : k + length] == p).all()
    ]
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == expected


def plain_passages(docs, items, window=10):
    """Per document: words, words hit, and items found."""
    cut = {}
    for item, text in items:
        words = WORD.findall((text or "").lower())
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            cut.setdefault(tuple(words[k : k + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for size in {len(x) for x in cut}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in cut:
                    hit |= set(range(k, k + size))
                    found |= cut[tuple(words[k : k + size])]
        out.append((doc, len(words), len(hit), sorted(x for x in found if x)))
    return sorted(out, key=str)


def test_passages_equal_a_plain_scan(spark, monkeypatch):
    # Texts made up for the test, from few words so that passages recur; small shards cut the long one.
    monkeypatch.setattr(contamination, "SHARD_WORDS", 64)
    monkeypatch.setattr(contamination, "BLOCK_PHRASES", 50)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "Ä", "c3"]) for _ in range(n))
    items = [("i1", text(30)), ("i2", text(14)), ("i2", text(12)), ("i3", "b, B! a"), ("i4", None), ("i5", ""), (None, text(12))]
    docs = [(k, text(rng.choice([0, 5, 40]))) for k in range(20)]
    docs += [(90, text(500) + " " + items[0][1] + " " + text(200)), (91, items[1][1]), (91, items[1][1].upper()), (92, None), (None, items[0][1]), (93, ".,;")]
    rows = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id bigint, text string, row int, items string").repartition(3)
    found = find_passages(index_texts(rows), spark.createDataFrame(items, "item_id string, text string")).collect()
    got = [(None if r.id is None else int(r.id), r.n_words, r.n_hit, r["items"]) for r in found]
    assert sorted(got, key=str) == plain_passages(docs, items)
    for r in found:
        assert r.n_hit == sum(s.stop - s.start for s in r.spans)
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:], strict=False))


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    items = spark.createDataFrame([("i", "one two")], "item_id string, text string")
    assert find_passages(index_texts(docs), items.limit(0)).first().n_hit == 0
    assert find_passages(index_texts(docs.limit(0)), items).count() == 0


def plain_clusters(vectors, centroids, rounds):
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for v in vectors if near(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((near(v)[1], near(v)[0]) for v in vectors), centroids


@pytest.mark.parametrize("size", [3, 2**40])
def test_clusters_equal_plain_ones(spark, size):
    # Few distinct values give ties and repeats; large ones need numbers beyond 64 bits.
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) for _ in range(3)] for _ in range(60)]
    start = [vectors[0], vectors[0], vectors[1], [9 * size] * 3]
    placed, centroids = cluster(spark.createDataFrame([(k % 50, v) for k, v in enumerate(vectors)], "id int, vector array<bigint>"), start, 3)
    expected, middle = plain_clusters(vectors, start, 3)
    assert centroids == middle
    assert sorted((r.cluster, r.distance or 0) for r in placed.collect()) == sorted((c, d if d < 2**63 else 0) for c, d in expected)


def test_only_whole_vectors_take_part(spark):
    rows = [(1, [0.5, -0.26]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [0.0, 0.0])]
    kept = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 2, 4.0)
    assert {r.vec_id: r.vector for r in kept.collect()} == {1: [2, -2], 7: [0, 0]}
    order = sorted([1, 7], key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    assert first_by_hash(kept, 9, 1) == [{1: [2, -2], 7: [0, 0]}[k] for k in order]
    empty = kept.limit(0)
    assert cluster(empty, first_by_hash(empty, 3, 1), 2, "vec_id")[0].count() == 0
    assert cluster(empty, [[1, 2]], 2, "vec_id")[1] == [[1, 2]]


def plain_trie(talks):
    """Every prefix with its totals, by plain counting."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaf = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        ends = sorted(c for c in convs if len(talks[c]) == len(prefix))
        out.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), len(leaf),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out)


def test_prefixes_equal_plain_counting(spark):
    # Conversations made up for the test: shared openings, copies, null fields, repeated turn numbers and one long one.
    rng = random.Random(5)
    rows = [(c, None if k == 0 and c % 3 else k, rng.choice(["user", None]), rng.choice(["yes", "no", "", None])) for c in range(40) for k in range(rng.randint(1, 6))]
    rows += [(50, k, "user", "more") for k in range(21)] + [(51, k, "user", "more") for k in range(17)] + [(52, 3, "user", "b"), (52, 3, "user", "a"), (52, 3, "user", "a")]
    rows += [(c, k, "user", f"copy {k}") for c in range(60, 90) for k in range(4)]
    talks = {60 + 40: []}
    for conv in {r[0] for r in rows}:
        turns = sorted((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conv)
        talks[conv] = [x[2:] for x in turns]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*talks, 50, None]], "conv_id bigint")
    assert sorted(map(tuple, prefix_trie(ids, numbered_turns(table)).collect())) == plain_trie(talks)


def test_prefixes_without_turns_or_conversations(spark):
    turns = numbered_turns(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"))
    ids = spark.createDataFrame([(7,), (3,)], "conv_id bigint")
    assert [tuple(r)[:7] for r in prefix_trie(ids, turns).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert prefix_trie(ids.limit(0), turns).count() == 0
