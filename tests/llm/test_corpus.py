"""Near duplicates, repeated bytes, mixing, packing, URL rules and vector search against plain versions."""

import hashlib
import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from ridecast.llm.mixing import mix, weighted_targets
from ridecast.llm.nearest import nearest
from ridecast.llm.packing import pack, token_pieces
from ridecast.llm.repeated_bytes import remove_repeated_bytes
from ridecast.llm.similar_texts import linked_texts
from ridecast.llm.url_filter import filter_urls, train_url_classifier


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def varied_texts():
    """Copies with a few changed words, texts that share a passage, and odd ones."""
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = list(random.choice(words, 120))
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(base)
            for at in random.integers(0, 120, edits):
                copy[at] = str(random.choice(words)).upper()
            texts.append(" ".join(copy))
    passage = " ".join(random.choice(words, 60))
    texts += [f"{passage} {' '.join(random.choice(words, 40))}" for _ in range(20)]
    return [*texts, None, "", " \n", "a b", "A  b", "a", "ab " * 200, "ab " * 150]


def brute_links(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return [(len(x), r) for x, r in zip(sets, root, strict=True)]


def test_links_equal_those_of_comparing_all_pairs(spark):
    texts = varied_texts()
    for width, percent in ((3, 90), (5, 80)):
        rows = linked_texts(frame(spark, texts), width, percent).orderBy("doc_id").collect()
        assert [(r["n_shingles"], r["component_id"]) for r in rows] == brute_links(texts, width, percent)
    assert linked_texts(frame(spark, texts).limit(0)).count() == 0


def test_removed_bytes_equal_those_of_comparing_all_strings(spark):
    texts = [*varied_texts()[:40], None, "", "a" * 500, "ab" * 300, "x" + "ab" * 150, "é" * 150, "q" * 199, "abc" * 100 + "zz" + "abc" * 70]
    raw = [(x or "").encode() for x in texts]
    count = Counter(x[i : i + 200] for x in raw for i in range(len(x) - 199))
    for row in remove_repeated_bytes(frame(spark, texts)).collect():
        data = raw[row["doc_id"]]
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 199):
            if count[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        assert (row["n_removed"], row["kept_sha256"]) == (gone.sum(), hashlib.sha256(left).hexdigest())
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_targets_stop_at_twice_the_size_and_the_mix_meets_them(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.choice(["a", "b", "c"], p=[0.8, 0.15, 0.05]).item(), int(random.integers(0, 300))) for i in range(3000)]
    rows += [(3000 + i, None, 50) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    weights = F.create_map(F.lit("a"), F.lit(3), F.lit("b"), F.lit(1), F.lit("c"), F.lit(2))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = weighted_targets(sources.withColumn("weight", F.coalesce(weights[F.coalesce("source", F.lit(""))], F.lit(3))))
    target = {r["source"]: (r["source_size"], r["target"]) for r in targets.collect()}
    assert abs(sum(t for _, t in target.values()) - 1.5 * sum(s for s, _ in target.values())) < 1e-6
    assert all(t <= 2 * s for s, t in target.values()) and target["c"][1] == 2 * target["c"][0]
    mixed = mix(docs, targets, ["doc_id"]).collect()
    assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 2 for r in mixed)
    taken = defaultdict(int)
    for r in mixed:
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, (_, t) in target.items())
    assert sorted(mixed) == sorted(mix(docs.repartition(7), targets, ["doc_id"]).collect())


def test_packed_pieces_are_whole_and_gapless(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*varied_texts(), "long text " * 900]
    rows = pack(token_pieces(frame(spark, texts), path, 512), 512, max_documents=6).collect()
    ids = [[*x.ids, 0] for x in Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)]
    expected = {(i, k): crc32(np.array(x[at : at + 512], dtype="<u4").tobytes()) for i, x in enumerate(ids) for k, at in enumerate(range(0, len(x), 512))}
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512 and len(parts) <= 6


def test_a_training_sequence_holds_a_limited_number_of_documents(spark):
    from corpus_pipeline import SEQUENCE_DOCUMENTS, sequences

    placed = sequences(spark, frame(spark, ["a few words"] * 200), "").collect()
    assert len(placed) == 200
    assert max(Counter(r["sequence_id"] for r in placed).values()) == SEQUENCE_DOCUMENTS


def test_longest_rule_wins_and_other_urls_are_classified(spark):
    good = [(f"https://site{i}.test/news/{i}", 0) for i in range(60)]
    bad = [(f"https://casino{i}.test/win/{i}", 1) for i in range(60)]
    model = train_url_classifier(spark.createDataFrame(good + bad, "url string, blocked int"))
    rules = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow")]
    cases = {
        "https://A.shop.COM/en/x?q": ("a.shop.com", "/en/x", "shop.com/en/", "block"),
        "http://www.shop.com/en/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://myshop.com/EN/#a": ("myshop.com", "/EN/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, None),
        "https://casino777.test/win/9": ("casino777.test", "/win/9", None, "block"),
        "https://site777.test/news/9": ("site777.test", "/news/9", None, "allow"),
        "shop.com/en/": ("", "", None, None),
    }
    urls = spark.createDataFrame([(u,) for u in [*cases, None]], "url string")
    for r in filter_urls(urls, model, rules).collect():
        host, path, rule, verdict = cases.get(r["url"], ("", "", None, None))
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in ({verdict} if verdict else {"allow", "block"})


def test_urls_are_allowed_where_nothing_can_be_learnt(spark):
    pages = spark.createDataFrame([("https://site.test/a", 0), ("https://shop.com/b", 0)], "url string, blocked int")
    for labelled in (pages, pages.limit(0)):
        model = train_url_classifier(labelled)
        assert model is None
        assert filter_urls(labelled.select("url"), model, [("com/", "block")]).count() == labelled.count()
    assert {r["host"]: r["verdict"] for r in filter_urls(pages, None, [("com/", "block")]).collect()} == {"site.test": "allow", "shop.com": "block"}


def test_search_finds_nine_in_ten_of_the_nearest(spark):
    random = np.random.default_rng(9)
    data = random.standard_normal((2000, 64)) + 2 * random.standard_normal((20, 64))[random.integers(0, 20, 2000)]
    odd = [(2000, None), (2001, [0.0] * 64), (2050, [float("nan")] * 64), (2051, [None] * 64)]
    rows = [(i, x.tolist()) for i, x in enumerate(data)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = data / np.linalg.norm(data, axis=1)[:, None]
    hits = 0
    for i in range(0, 2000, 50):
        score = unit @ unit[i]
        score[i] = -9
        own = sorted((r for r in found if r["query_id"] == i), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], score[[r["vec_id"] for r in own]])
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 200 and hits >= 180
