"""Line rules, token counts, surrogates and repeated lines on small tables with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.llm.expressions import word_count
from ridecast.llm.line_repeats import drop_repeated_lines
from ridecast.llm.line_rules import clean_lines, text_statistics
from ridecast.llm.surrogates import entities, replace_entities
from ridecast.llm.token_counts import count_tokens
from ridecast.llm.tokenizing import TextEncoder

SENTENCE = "The old bridge over the river was closed for repairs until late in spring."


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_text_statistics(spark):
    texts = ["a b c\nx\na b c", None, "", " \t\n", "one two one two one two", "é# $x"]
    got = [tuple(r[0]) for r in frame(spark, texts).orderBy("doc_id").select(text_statistics(F.col("text"))).collect()]
    # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    assert got == [(7, 7, 0, 1, 6), (0,) * 5, (0,) * 5, (0,) * 5, (6, 18, 0, 0, 6), (2, 4, 2, 0, 0)]


def test_clean_lines_drops_furniture_and_rejects_what_is_mostly_that(spark):
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(6))
    menu = " | ".join(f"item{i}" for i in range(80))
    rows = by_id(clean_lines(frame(spark, [prose, prose + "\nAll rights reserved.", menu, prose + "\n" + menu * 3, "Too short.", None])))
    assert [rows[i]["kept"] for i in range(6)] == [True, True, False, False, False, False]
    assert rows[0]["clean_text"] == rows[1]["clean_text"] == rows[3]["clean_text"] == prose


def test_clean_lines_replaces_columns_of_its_own_names(spark):
    docs = frame(spark, [SENTENCE]).withColumns({"kept": F.lit("x"), "statistics": F.lit(1)})
    assert by_id(clean_lines(docs))[0]["kept"] is False
    assert clean_lines(docs.limit(0)).count() == 0


def test_ids_equal_those_of_the_tokenizer_library(tokenizer):
    from tokenizers import Tokenizer

    letters = list("abcdeéèßüñÀÉ .,'’s1２\t\n\x0b\x1c\x85\xa0́İſΣς中😀-_!?") + ["<|endoftext|>", "'LL "]
    random = np.random.default_rng(1)
    texts = ["".join(random.choice(letters, random.integers(0, 40))) for _ in range(3000)] + ["", "<|ENDOFTEXT|>x", SENTENCE * 50]
    expected = [x.ids for x in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in TextEncoder(tokenizer).ids(texts)] == expected


def test_counts_come_from_the_cache_once_stored(spark, tokenizer, tmp_path):
    cache = str(tmp_path / "cache")
    docs = frame(spark, [SENTENCE, SENTENCE, "  " + SENTENCE.replace(" ", "\n"), None, ""])
    first = by_id(count_tokens(docs, tokenizer, cache, ignore_space=True))
    assert first[0]["n_tokens"] == first[1]["n_tokens"] == first[2]["n_tokens"] > 10
    assert first[3]["n_tokens"] == first[4]["n_bytes"] == 0
    assert spark.read.parquet(cache).count() == 2
    # A stored count is taken as it is: the text is not encoded again.
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(7).cast("bigint")).write.parquet(str(tmp_path / "marked"))
    again = by_id(count_tokens(docs, tokenizer, str(tmp_path / "marked"), ignore_space=True))
    assert {row["n_tokens"] for row in again.values()} == {7}


def test_entities_get_distinct_stand_ins_of_the_same_form(spark):
    # All values are made up for the test.
    texts = [
        "Write to ann.lee7@mail.test or call +1 (212) 555-0143.",
        "ann.lee7@mail.test from 10.1.2.3, card 4111 1111 1111 1111.\nNothing here.",
        "Mrs Jane Smith met Herr Weber.",
        None,
        "",
        "no entity",
    ]
    rows = by_id(replace_entities(frame(spark, texts).withColumn("n", F.lit(1)), b"key"))
    assert [rows[i]["n_replaced"] for i in range(6)] == [2, 3, 2, 0, 0, 0]
    assert [rows[i]["text"] for i in (3, 4, 5)] == [None, "", "no entity"]
    mail = rows[0]["text"].split()[2]
    assert mail.endswith(".example") and mail in rows[1]["text"] and "ann" not in mail
    assert rows[0]["text"].split("call ")[1].startswith("+1 (") and "555-0143" not in rows[0]["text"]
    assert rows[1]["text"].endswith(".\nNothing here.") and "4111 1111" not in rows[1]["text"]
    assert rows[2]["text"].startswith("Mrs ") and " met Herr " in rows[2]["text"] and "Smith" not in rows[2]["text"]


def test_phone_numbers_of_several_countries_are_found_whole():
    # All numbers are made up for the test.
    phones = "01 23 45 67 89|01.23.45.67.89|0123456789|+33 1 23 45 67 89|0033 1 23 45 67 89|(212)555-0143|1-800-555-0143|2125550143"
    phones += "|+1 (212) 555-0143|030/1234567|+49 (0)151 12345678|(020) 7946 0958|91 234 56 78|912 345 678|8 (495) 123-45-67|+45 12 34 56 78"
    for phone in phones.split("|"):
        assert [(m.lastgroup, m[0]) for m in entities(f"Call ({phone}), or {phone}.")] == [("phone", phone)] * 2
    for other in ("2024-01-15 10:30", "15.01.2024 10:30", "01/02/24 10:30", "1990-2000", "1 000 000", "0.123456789", "12 15 18 20 22 25"):
        assert not list(entities(other))


def test_one_person_or_number_keeps_one_stand_in_however_written(spark):
    # All values are made up for the test.
    texts = [
        "Mr Smith|Mr. Smith|Mr John Smith|Mrs Smith|Mr James Smith|MR",
        "+33 1 23 45 67 89|01.23.45.67.89|0123456789",
        "4111 1111 1111 1111|4111-1111-1111-1111|4111111111111111",
        "Ann.Lee@Mail.test|ann.lee@mail.test",
    ]
    rows = by_id(replace_entities(frame(spark, texts), b"key"))
    assert [rows[i]["n_replaced"] for i in range(4)] == [5, 3, 3, 2]
    people = rows[0]["text"].split("|")
    assert len({x.split()[-1] for x in people[:5]}) == 1 and "Smith" not in rows[0]["text"]
    assert people[1].startswith("Mr. ") and people[2] != people[4]
    digits = [["".join(filter(str.isdigit, x)) for x in rows[i]["text"].split("|")] for i in (1, 2)]
    assert len({x[-9:] for x in digits[0]}) == len(set(digits[1])) == 1
    assert rows[1]["text"].startswith("+33 ") and rows[2]["text"][4] == " "
    assert len(set(rows[3]["text"].split("|"))) == 1


def test_names_and_identifiers_are_found_whole():
    # All values are made up for the test.
    found = {
        "Mr Jean-Paul Sartre": "name",
        "Mr O'Brien": "name",
        "Dr. Weber": "name",
        "Herr Prof. Dr. Weber": "name",
        "2001:db8:0:1:1:1:1:1": "address6",
        "2001:db8::8a2e:370": "address6",
        "GB82 WEST 1234 5698 7654 32": "iban",
        "DE89370400440532013000": "iban",
        "token=abc123xyz789": "labelled",
        'api_key: "Zx81-qq-0012"': "labelled",
    }
    for value, kind in found.items():
        assert [(m.lastgroup, m[0].rstrip('"')) for m in entities(f"See {value} today")] == [(kind, value.rstrip('"'))]
    for other in ("order 4155550143", "Invoice no. 4155550143", "#4155550143", "std::vector", "a::b", "at 10:30:15", "the secret: kindness", "Dr. who"):
        assert not list(entities(other)), other


def test_new_identifiers_keep_their_form(spark):
    # All values are made up for the test.
    texts = ["GB82 WEST 1234 5698 7654 32|GB82WEST12345698765432", "token=abc123xyz789|password: abc123xyz789", "Dr. Anna O'Brien|Mrs O'Brien", "order 4155550143, call 4155550143"]
    rows = by_id(replace_entities(frame(spark, texts), b"key"))
    spaced, plain = rows[0]["text"].split("|")
    assert spaced.replace(" ", "") == plain != texts[0].split("|")[1] and spaced[4] == " "
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    token, password = rows[1]["text"].split("|")
    assert token.removeprefix("token=") == password.removeprefix("password: ") != "abc123xyz789"
    assert "Anna" not in rows[2]["text"] and "Brien" not in rows[2]["text"]
    assert len({x.split()[-1] for x in rows[2]["text"].split("|")}) == 1
    assert rows[3]["text"].startswith("order 4155550143, call ") and rows[3]["n_replaced"] == 1


def test_stand_ins_stay_apart_where_there_is_little_room(spark):
    from ridecast.llm.surrogates import _distinct_stand_ins

    # Two hundred three-digit values leave about a thousand stand-ins, so many draws collide.
    values = spark.createDataFrame([("phone", f"{i:03d}") for i in range(200)], "kind string, value string")
    rows = _distinct_stand_ins(values, b"key").collect()
    assert len({r["stand_in"] for r in rows}) == 200
    assert not {r["stand_in"] for r in rows} & {r["value"] for r in rows}


def test_later_copies_of_long_passages_go(spark):
    passage = [f"{SENTENCE} Number {i}." for i in range(5)]
    own = ["Own first line.", "Own last line."]
    texts = ["\n".join(passage), "\n".join([own[0], *passage, own[1]]), passage[0], None, "", "\n".join(passage * 2)]
    rows = by_id(drop_repeated_lines(frame(spark, texts)))
    assert rows[0]["text"] == texts[0]
    assert rows[1]["text"] == "\n".join(own) and rows[1]["n_removed_lines"] == 5
    assert [rows[i]["text"] for i in (2, 3, 4)] == [passage[0], None, ""]
    assert rows[5]["text"] == ""
    assert drop_repeated_lines(frame(spark, texts).limit(0)).count() == 0


def test_repeated_passages_go_up_to_their_first_and_last_line(spark):
    for lengths in ((60, 15, 15, 15), (15, 15, 15, 60), (15, 60, 15), (20, 20, 20, 5)):
        passage = [" ".join(f"w{i}x{j}" for j in range(n)) for i, n in enumerate(lengths)]
        texts = ["\n".join(passage), "\n".join(["Own first line.", *passage, "Own last line."]), "\n".join(passage)]
        rows = by_id(drop_repeated_lines(frame(spark, texts)))
        assert [rows[i]["text"] for i in range(3)] == [texts[0], "Own first line.\nOwn last line.", ""]


def test_word_count(spark):
    texts = ["a\x0bb\x0cc", None, "  ", "a\xa0b c"]
    assert [r[0] for r in frame(spark, texts).orderBy("doc_id").select(word_count(F.col("text"))).collect()] == [3, 0, 0, 2]
