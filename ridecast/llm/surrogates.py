"""Replacing personal data and secrets by keyed stand-ins of the same kind and form.

A value always gets the same stand-in, however it is written, so references
across documents keep together, and two values never share one, so they stay apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.session import materialize

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
OTHER_TITLES = ("Mx", "Dr", "Dra", "Doctor", "Docteur", "Doktor", "Prof", "Professor", "Professeur", "Profesor", "Доктор", "Профессор")
TITLES = {**dict.fromkeys(FEMALE_TITLES, "female"), **dict.fromkeys(MALE_TITLES, "male"), **dict.fromkeys(OTHER_TITLES, "any")}
NAMES = {
    ("female", "latin"): "Ada Alma Berta Carla Clara Diana Edith Elena Emma Erika Flora Greta Hanna Irene Julia Karin Laura Lena Maria Marta Nina Nora Olga Paula Rita Rosa Sara Tina Vera Wanda",
    ("male", "latin"): "Adam Anton Bruno Carlo David Emil Erik Felix Frank Georg Hugo Ivan Jonas Karl Leon Louis Marco Max Oscar Otto Paul Peter Ralf Robert Simon Stefan Theo Tom Victor Walter",
    ("female", "cyrillic"): "Алла Анна Вера Галина Дарья Елена Зоя Инна Ирина Лариса Мария Нина Ольга Рита Софья Тамара",
    ("male", "cyrillic"): "Антон Борис Вадим Виктор Глеб Денис Егор Иван Игорь Кирилл Лев Максим Олег Павел Роман Тимур",
}
NAMES |= {("any", script): f"{NAMES['female', script]} {NAMES['male', script]}" for script in ("latin", "cyrillic")}
TITLE = rf"(?:{'|'.join(TITLES)})\b\.?"
CAPITAL = r"[^\W\d_a-zа-я]"
# One part of a name, such as Weber, O'Brien or Jean-Paul.
PART = rf"{CAPITAL}(?:[^\W\d_]+(?:['’-][^\W\d_]+)*|(?:['’-][^\W\d_]+)+)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
SPACES = " \u00a0\u202f"
# What may stand between two digit groups of a phone number, and between any two of its digits.
GAP = rf"(?:[./-]|[{SPACES}](?!{ADDRESS}))"
JOINT = rf"(?:[{SPACES}-]?\(|\)?{GAP}?)"
AREA = r"(?:\((?=\d{2,5}\)))?"
DATE = r"\d{1,2}[./-]\d{1,2}[./-](?:\d{4}(?!\d)|\d\d(?![./-]?\d))"
INTERNATIONAL = "|".join(
    (
        # Countries with numbers of one length come first, so that a number next to them is not taken in.
        rf"[17](?:{JOINT}\d){{10}}(?!\d)",
        rf"3[34](?:{JOINT}\d){{9}}(?!\d)",
        rf"[1-9]\d{{0,2}}[{SPACES}]?\(0\)(?:{JOINT}\d){{6,11}}(?!\d)",
        rf"[1-9](?:{JOINT}\d){{7,12}}(?!\d)",
        r"[1-9]\d{7,14}(?!\d)",
    )
)
NATIONAL = "|".join(
    (
        rf"(?<!\d[.,/:-])0[1-9](?:{GAP}?\d\d){{4}}(?!\d)",  # 01 23 45 67 89
        rf"(?<!\d[.,/:-]){AREA}0[1-9](?:{JOINT}\d){{7,10}}(?!\d)",  # 030/1234567, (020) 7946 0958
        rf"(?:1{JOINT})?{AREA}[2-9]\d\d\)?{GAP}?[2-9]\d\d{GAP}?\d{{4}}(?!\d)",  # (212)555-0143
        rf"8{JOINT}[3489](?:{JOINT}\d){{9}}(?!\d)",  # 8 (495) 123-45-67
        rf"\(\d{{2,5}}\)(?:{JOINT}\d){{6,9}}(?!\d)",  # (11) 91234-5678
        rf"(?:\d{{3}}{GAP}\d{{2,3}}|\d\d{GAP}\d{{3}})(?:{GAP}\d\d){{2}}(?![./:-]?\d)",  # 91 234 56 78
        rf"(?<!\d[{SPACES}.,/:-])\d\d(?:{GAP}\d\d){{3}}(?!{GAP}?\d|:\d)",  # 12 34 56 78, but no longer list
        rf"{AREA}\d{{2,4}}\)?(?!/){GAP}\d{{3,4}}(?:(?!/){GAP})?\d{{3,4}}(?!\d)",  # 912 345 678
    )
)
LABEL = r"(?i:passwor[dt]|passwd|pwd|token|secret|(?:api|access|secret|private)[ _-]?key)[\"']? ?[=:] ?[\"']?"
PATTERNS = {
    # A secret that a label gives away: at least eight characters with a digit.
    "labelled": rf"(?<![^\W_]){LABEL}(?=[^\s\"'<>,;&|]*\d)[^\s\"'<>,;&|]{{8,}}",
    "iban": r"(?<!\w)[A-Z]{2}\d\d ?(?=(?:[ A-Z]*\d){8})(?:[A-Z]{4}|\d{4}|[A-Z]\d{3})(?: ?[A-Z\d]{4}){2,6}(?: ?[A-Z\d]{1,3})?(?!\w)",
    # Eight groups, or fewer around "::"; with a digit, which tells it from names in program code.
    "address6": r"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    "email": r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![A-Za-z0-9_-])(?:(?:sk|pk|ghp|AKIA)[A-Za-z0-9_-]{16,}|[0-9a-fA-F]{32,})(?![A-Za-z0-9_-])",
    "address": ADDRESS,
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d+])(?!00\d{11,13}(?!\d))\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": rf"(?<![\d+])(?=[+(\d])(?:(?:\+|00)(?:{INTERNATIONAL})|(?!{DATE})(?:{NATIONAL}))",
    "name": rf"(?<!\w)(?:{TITLE} )+(?!{TITLE}){PART}(?: {PART})?",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Numbers that are called something else than a phone number.
OTHER_NUMBER = re.compile(r"(?i)(?:#|\b(?:order|invoice|ticket|item|article|bestellung|rechnung|commande|facture|pedido|factura)(?: (?:no|nr|number|id|n°)\.?)?:? )$")
# A line without a digit, "@" or title holds no entity; Spark makes this test before any row goes to Python.
MAY_HOLD_ENTITY = rf"[0-9@]|\b(?:{'|'.join(TITLES)})\b"
LABEL_FIRST = re.compile(LABEL)
HINT = re.compile(MAY_HOLD_ENTITY)
DIALLED_BEFORE = re.compile(
    r"^(?:(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[1-9]\d\d)0?|0|[18](?=\d{10}$))(?=\d{4})"
)
MOST_TRIES = 50


def entities(text: str) -> Iterator[re.Match]:
    """All entities of a text in order, searched for line by line."""
    for line in text.split("\n"):
        if HINT.search(line):
            yield from filter(is_entity, ENTITY.finditer(line))


def is_entity(m: re.Match) -> bool:
    """False for a plain run of digits that the words before it call an order, an invoice or the like."""
    return not (m.lastgroup == "phone" and m[0].isdigit() and OTHER_NUMBER.search(m.string, max(0, m.start() - 30), m.start()))


def name_parts(mention: str) -> tuple[list[str], list[str]]:
    """The titles of a person and the names after them."""
    words = mention.split(" ")
    n = sum(x.rstrip(".") in TITLES for x in words)
    return words[:n], words[n:]


def named(kind: str, mention: str) -> list[tuple[str, str]]:
    """What a mention names, however it is written: ``(kind, value)`` of each of its parts.

    Numbers are their digits, those of phones without country code and the 0, 1
    or 8 dialled before an area code. Names fall into given names, by gender, and
    a family name; the title is no part of them. Case counts in secrets only.
    """
    if kind in ("card", "social", "phone"):
        digits = "".join(c for c in mention if c.isdigit())
        return [(kind, DIALLED_BEFORE.sub("", "+" * mention.startswith("+") + digits) if kind == "phone" else digits)]
    if kind == "name":
        titles, (*given, family) = name_parts(mention)
        gender = next((TITLES[x.rstrip(".")] for x in titles if TITLES[x.rstrip(".")] != "any"), "any")
        script = "cyrillic" if re.search("[А-Яа-я]", family) else "latin"
        return [*((f"{gender} {script}", x.lower()) for x in given), (f"family {script}", family.lower())]
    if kind == "labelled":
        return [("secret", LABEL_FIRST.sub("", mention, count=1))]
    if kind == "iban":
        return [(kind, mention.replace(" ", ""))]
    return [(kind, mention.lower() if kind in ("email", "address6") else mention)]


def written_like(kind: str, mention: str, stand_ins: list[str]) -> str:
    """The stand-ins of a mention's parts with its title, separators, prefixes and capitals."""
    if kind == "name":
        titles, parts = name_parts(mention)
        return " ".join([*titles, *(new.upper() if old.isupper() else new.title() for old, new in zip(parts, stand_ins, strict=True))])
    new = stand_ins[0]
    if kind == "labelled":
        return LABEL_FIRST.match(mention)[0] + new
    if kind in ("card", "social", "phone", "iban"):
        places = [i for i, c in enumerate(mention) if c.isalnum()][-len(new) :]
        out = list(mention)
        for i, c in zip(places, new, strict=True):
            out[i] = c
        return "".join(out)
    return new.upper() if kind == "email" and mention.isupper() else new


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The stand-in of one value: letters and digits are drawn anew, all else keeps its place.

    E-mail domains end in ``.example``, numbers of an address stay below 255,
    card numbers keep their first digit and whether their check digit is right,
    and names keep their script and gender. Names grow with every attempt, so
    there is room for any number of them.
    """
    drawn = hashlib.shake_256(key + f"|{kind}|{attempt}|{value}".encode("utf-8", "surrogatepass")).digest(len(value) + 16 + attempt)

    def redraw(text: str, at: int = 0) -> str:
        out = []
        for c, x in zip(text, drawn[at:], strict=False):
            if c.isdigit():
                out.append(str(x % 10))
            elif "a" <= c.lower() <= "z":
                letter = (("abcdef" * 5) if kind in ("secret", "address6") and c in "abcdefABCDEF" else "abcdefghijklmnopqrstuvwxyz")[x % 26]
                out.append(letter if c.islower() else letter.upper())
            else:
                out.append(c)
        return "".join(out)

    if kind == "email":
        user, _, domain = value.partition("@")
        return f"{redraw(user)}@{redraw(domain.rpartition('.')[0], len(user))}.example"
    if kind == "address":
        return ".".join(str(1 + x % 254) for x in drawn[:4])
    if kind == "iban":
        # The country stays, and the check digits fit the new number.
        rest = redraw(value[4:])
        return f"{value[:2]}{98 - int(''.join(str(int(c, 36)) for c in rest + value[:2] + '00')) % 97:02d}{rest}"
    if kind == "card":
        new = value[0] + redraw(value[1:-1])
        right = _luhn(value)
        return next(x for x in (new + str(d) for d in range(10)) if _luhn(x) == right)
    who, _, script = kind.partition(" ")
    if who == "family":
        # Drawn letter by letter: a few names could not keep many people apart.
        vowels, consonants = ("аеиоу", "внрлм") if script == "cyrillic" else ("aeiou", "nrlmt")
        return "".join(vowels[x % 5] + consonants[x // 5 % 5] for x in drawn[: 4 + attempt])
    if script:
        names = NAMES[who, script].lower().split()
        return "-".join(names[x % len(names)] for x in drawn[: 1 + attempt])
    return redraw(value)


def _luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def replace_entities(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, card, account and social security numbers, secrets and titled names.

    Names without a title stay.

    Returns all columns, with the text changed and ``n_replaced`` added.
    Stand-ins depend on ``key`` and the value alone, not on how it is written. If two values would get
    the same one, or one that occurs as a value itself, the later is drawn
    again until all differ. Texts without an entity, empty and null texts
    come back unchanged. Rows may repeat.
    """
    may_hold = F.coalesce(F.col(text_col).rlike(MAY_HOLD_ENTITY), F.lit(False))
    digest = F.unhex(F.md5(text_col))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (x, i, part, *value)
                for x, text in zip(batch["digest"], batch["text"], strict=True)
                for i, m in enumerate(entities(text))
                for part, value in enumerate(named(m.lastgroup, m[0]))
            ]
            yield pd.DataFrame(found, columns=["digest", "nth", "part", "kind", "value"])

    texts = docs.filter(may_hold).select(digest.alias("digest"), F.col(text_col).alias("text"))
    mentions = texts.mapInPandas(find, "digest binary, nth int, part int, kind string, value string").distinct()
    mentions = materialize(mentions, "entity-mentions")
    stand_ins = _distinct_stand_ins(mentions.select("kind", "value").distinct(), key)
    in_order = F.sort_array(F.collect_list(F.struct("nth", "part", "stand_in")))["stand_in"]
    replacements = mentions.join(stand_ins, ["kind", "value"]).groupBy("digest")
    replacements = replacements.agg(in_order.alias("_stand_ins"), (F.max("nth") + 1).alias("_n"))

    @F.pandas_udf("string")
    def replace(text: pd.Series, stand_ins: pd.Series) -> pd.Series:
        rows = []
        for x, new in zip(text, stand_ins, strict=True):
            new = iter(new)

            def stand_in(m: re.Match, new: Iterator[str] = new) -> str:
                if not is_entity(m):
                    return m[0]
                return written_like(m.lastgroup, m[0], [next(new) for _ in named(m.lastgroup, m[0])])

            lines = [ENTITY.sub(stand_in, line) if HINT.search(line) else line for line in x.split("\n")]
            rows.append("\n".join(lines))
        return pd.Series(rows)

    hit = docs.filter(may_hold).withColumn("digest_", digest).join(
        replacements.withColumnRenamed("digest", "digest_").hint("shuffle_hash"), "digest_", "left"
    )
    none = F.array().cast("array<string>")
    hit = hit.withColumns({"n_replaced": F.coalesce("_n", F.lit(0)), text_col: replace(text_col, F.coalesce("_stand_ins", none))})
    return hit.drop("digest_", "_stand_ins", "_n").unionByName(docs.filter(~may_hold).withColumn("n_replaced", F.lit(0)))


def _distinct_stand_ins(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value``, ``stand_in``: within a kind no two values share a stand-in, and none is a value that occurs."""
    schema = "kind string, value string, attempt int, stand_in string"

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(stand_in=[surrogate(key, *x) for x in zip(batch["kind"], batch["value"], batch["attempt"], strict=True)])

    drawn = materialize(values.withColumn("attempt", F.lit(0)).mapInPandas(draw, schema), "stand-ins")
    for attempt in range(1, MOST_TRIES):
        owners = drawn.groupBy("kind", "stand_in").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = drawn.join(owners.filter("n > 1"), ["kind", "stand_in"]).filter((F.col("value") != F.col("owner.value")))
        real = drawn.join(drawn.select("kind", F.col("value").alias("stand_in")).distinct(), ["kind", "stand_in"], "left_semi")
        clashing = materialize(shared.select("kind", "value").union(real.select("kind", "value")).distinct(), "clashes")
        if clashing.isEmpty():
            return drawn.select("kind", "value", "stand_in")
        redrawn = clashing.withColumn("attempt", F.lit(attempt)).mapInPandas(draw, schema)
        drawn = materialize(drawn.join(clashing, ["kind", "value"], "left_anti").unionByName(redrawn), "stand-ins")
    raise ValueError("stand-ins could not be told apart: too many values of a form that leaves too little room")
