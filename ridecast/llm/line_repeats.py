"""Removal of passages that were already seen, found line by line with winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.expressions import let
from ridecast.session import materialize

LEAST_WORDS = 50
WINDOWS = "id string, digest bigint, fingerprint bigint, passage binary, first int, last int"


def passages(text: str | None, least_words: int) -> list[tuple[int, bytes, int, int]]:
    """The shortest runs of lines with ``least_words`` words from each line on and up to each line: ``(fingerprint, passage, first, last)``.

    Together these cover every line of any longer run, whatever the lengths of
    its lines: near its end, the runs up to a line do, elsewhere those from a line on.
    The fingerprint is the smallest line hash in the run, so equal runs have
    equal fingerprints. Blank lines are passed over; lines are compared
    without white space at either end.
    """
    lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x and not x.isspace()]
    hashes = [xxhash.xxh3_64_intdigest(x.strip().encode("utf-8", "surrogatepass")) for _, x in lines]
    through = np.concatenate([[0], np.cumsum([len(x.split()) for _, x in lines])])
    ends = np.searchsorted(through, through[:-1] + least_words).tolist()
    starts = (np.searchsorted(through, through[1:] - least_words, side="right") - 1).tolist()
    runs = {(start, end) for start, end in enumerate(ends) if end <= len(lines)}
    runs |= {(start, end) for end, start in enumerate(starts, 1) if start >= 0}
    out = []
    for start, end in sorted(runs):
        run = hashes[start:end]
        digest = xxhash.xxh3_128_digest(np.array(run, dtype=np.uint64).tobytes())
        out.append((min(run) - 2**63, digest, lines[start][0], lines[end - 1][0]))
    return out


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete runs of whole lines with ``least_words`` words or more that occur earlier in the table.

    "Earlier" is by id, then by place in the text: the first occurrence stays, also
    where a later one in the same text overlaps it.
    Each document slides a window of ``least_words`` words over its lines and
    keeps the smallest line hash as fingerprint. Only windows whose fingerprint
    occurs more than once are compared further. Windows start at every line and
    end at every line, so a match extends both ways as far as the lines agree.

    Adds ``n_lines`` and ``n_removed_lines`` and replaces the text, keeping
    all other columns; a document may end up empty. Null, empty and short
    texts and rows without an id come back unchanged. Rows with one id and
    different texts are different documents; rows with one id and one text
    count once and do not make each other repeats.
    """
    id_text = F.col(id_col).cast("string")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*key, *x) for *key, text in zip(batch["id"], batch["digest"], batch["text"], strict=True) for x in passages(text, least_words)]
            yield pd.DataFrame(rows, columns=["id", "digest", "fingerprint", "passage", "first", "last"])

    # Tells texts with the same id apart.
    digest = F.xxhash64(text_col)
    texts = docs.select(id_text.alias("id"), digest.alias("digest"), F.col(text_col).alias("text"))
    windows = materialize(texts.filter("text is not null and id is not null").mapInPandas(scan, WINDOWS), "passages")
    again = windows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("fingerprint")
    again = materialize(windows.join(again, "fingerprint", "left_semi"), "fingerprinted")

    # Ids compare as numbers where they are numbers.
    place = F.struct(F.col("id").try_cast("bigint").alias("n"), *[F.col(c) for c in ("id", "digest", "first", "last")])
    earliest = again.groupBy("passage").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same_text = (F.col("id") == F.col("kept.id")) & (F.col("digest") == F.col("kept.digest"))
    # In the text of the first occurrence, only lines after it are repeats.
    start = F.when(same_text, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    repeats = again.join(earliest, "passage").withColumn("start", start).filter("start <= last")
    gone = repeats.select("id", "digest", F.explode(F.sequence("start", "last")).alias("line"))
    gone = gone.groupBy("id", "digest").agg(F.collect_set("line").alias("gone"))

    # The documents' own columns stay inside a struct until the end, so that no name can clash.
    row = "_" * max(map(len, docs.columns)) + "row"
    text = F.col(f"{row}.`{text_col}`")
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    shortened = let(lines, lambda x: F.array_join(F.transform(stay, lambda i: F.get(x, i)), "\n"))
    whole = docs.select(id_text.alias("id"), digest.alias("digest"), F.struct("*").alias(row))
    # The hint keeps the texts from being sorted for the join.
    joined = whole.join(gone.hint("shuffle_hash"), ["id", "digest"], "left")
    added = {
        text_col: F.when(F.col("gone").isNotNull(), shortened).otherwise(text),
        "n_lines": F.when(text.isNotNull(), F.size(lines)).otherwise(0),
        "n_removed_lines": F.when(F.col("gone").isNotNull(), F.size("gone")).otherwise(0),
    }
    out = joined.select(row, *[value.alias(f"{row}_{name}") for name, value in added.items()])
    return out.select(*[F.col(f"{row}_{c}" if c in added else f"{row}.`{c}`").alias(c) for c in dict.fromkeys([*docs.columns, *added])])
