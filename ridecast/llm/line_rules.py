"""Line-first text cleaning: judge every line, drop the failing ones, then judge what is left.

Everything here is built from Spark SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.expressions import has_word, let, without, words

SYMBOLS = "[#*$%&|<>]+"
# Sentence ends, also before closing quotes and brackets.
SENTENCE_END = r"[.!?;:…。！？][\"'”’»)\]]*(\s|$)"
# Menu separators between short labels.
MENU_SEPARATORS = "[|»›·•]+"
# Phrases of page furniture; a line that holds one is not part of the text.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "accept cookies",
    "accept all cookies",
    "enable javascript",
    "lorem ipsum",
    "licensed under",
    "released under the",
    "click here",
    "skip to content",
    "subscribe to our",
)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Words lying in windows of ``width`` words that occur twice or more in the text, first occurrence included.

    Windows are compared by a 64-bit hash. Sorting them brings equal ones
    together, so a text of n words takes n log n steps; texts without a
    repeat skip the second sort.
    """

    def by_hash(hashes: Column) -> Column:
        def positions(pairs: Column) -> Column:
            alike = F.filter(
                pairs,
                lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]).eqNullSafe(True) | (p["h"] == F.get(pairs, i + 1)["h"]).eqNullSafe(True),
            )
            return F.sort_array(F.transform(alike, lambda p: p["i"]))

        def covered(starts: Column) -> Column:
            return F.aggregate(
                F.transform(starts, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width)))),
                F.lit(0),
                lambda total, x: total + x,
            )

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(let(pairs, positions), covered))

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))

    return let(let(tokens, windows), by_hash).cast("bigint")


def text_statistics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text.

    It fails when it is page furniture (a boilerplate phrase), a menu (one
    separator or more for every three words), littered with symbols (more
    than one for every four words), shouted (capitals only), or a label
    of fewer than ten words without any sentence punctuation. Blank lines pass.
    """
    size = F.length(line)
    n = size - F.length(without(line, " ")) + 1
    separators = size - F.length(F.regexp_replace(line, MENU_SEPARATORS, ""))
    symbols = size - F.length(F.regexp_replace(line, SYMBOLS, ""))
    shouted = (size > 3) & (line == F.upper(line)) & (line != F.lower(line))
    furniture = let(F.lower(line), lambda lower: reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE]))
    fails = (3 * separators >= n) | (4 * symbols > n) | shouted | ((n < 10) & ~line.rlike(SENTENCE_END)) | furniture
    return ~(has_word(line) & fails)


def clean_lines(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_lost_share: float = 0.4,
) -> DataFrame:
    """Drop failing lines from every text and say which documents stay.

    Adds ``clean_text`` (the passing lines in order), ``statistics`` (a struct,
    see ``text_statistics``), ``base_failed`` (fewer than ``min_words`` words,
    or more than ``max_repeat_share`` of them in repeated windows) and ``kept``
    (not ``base_failed``, and failing lines hold at most ``max_lost_share`` of
    the characters). A null or empty text has no words, so it is
    never kept. Equal rows get equal verdicts; input columns with the names
    added here are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    passing = F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")
    judged = docs.withColumns({"clean_text": passing, "statistics": text_statistics(F.col(text_col))})
    s = F.col("statistics")
    left, before = F.length(F.col("clean_text")), F.length(F.col(text_col))
    failed = (s["n_words"] < min_words) | (s["n_repeat_words"] > max_repeat_share * s["n_words"])
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= (1 - max_lost_share) * before)
    )
