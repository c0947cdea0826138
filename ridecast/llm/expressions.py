"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(text: Column, chars: str, instead: str = "") -> Column:
    """``text`` with each of ``chars`` replaced; plain replacement is several times quicker than a pattern."""
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def words(text: Column) -> Column:
    """The words of a text in order; empty for a null, empty or blank text."""
    spaced = without(F.coalesce(text, F.lit("")), SPACE_CHARS[1:], " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has (0 for null)."""
    return F.size(words(text)).cast("bigint")


def has_word(line: Column) -> Column:
    """Whether a line has anything but white space. Looking at its first character settles nearly all lines."""
    return (F.ascii(F.ltrim(line)) > 32) | line.rlike(WORD)
