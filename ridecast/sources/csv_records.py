"""CSV files with line breaks in quoted cells, read by many tasks per file.

A file is read line by line in splits. Whether a line starts a record depends
on all quotes before it, so a first pass counts the quotes of each split; a
running total over the splits (one small row each) tells which of them start
inside a quoted cell. The second pass then joins the lines of each record
within its split, and records that cross splits are put together from their parts.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.session import materialize

SPLIT_COUNT = "spark.sql.files.minPartitionNum"
PARTS = "file bigint, split bigint, opens boolean, header boolean, record string"
ARROW_PARTS = pa.schema({"file": pa.int64(), "split": pa.int64(), "opens": pa.bool_(), "header": pa.bool_(), "record": pa.string()})


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a record joined. ``opens`` is null for whole records, true for the start of one that goes on in the next split, false for the rest.

    Records of one line, nearly all in most files, stay in Arrow's memory and never become Python strings.
    """
    place, quoted, held, opens = None, False, [], None

    def part(lines: list[str], opens: bool | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file": place[0], "split": place[1], "opens": opens, "header": False, "record": "\n".join(lines)}], ARROW_PARTS)

    for batch in batches:
        files, splits = batch["file"].to_numpy(), batch["split"].to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        for begin, end in pairwise([0, *changes.tolist(), len(files)] if len(files) else []):
            lines = batch.slice(begin, end - begin)
            here = (int(files[begin]), int(splits[begin]))
            first = here != place
            if first:
                if held:
                    yield part(held, opens is None)
                place, quoted = here, lines["quoted"][0].as_py()
                held, opens = [], False if quoted else None
            values = lines["value"]
            after = np.logical_xor.accumulate(np.concatenate([[quoted], lines["odd"].to_numpy(zero_copy_only=False)]))
            starts = np.flatnonzero(~after[:-1])
            quoted = bool(after[-1])
            # Lines before the first start belong to the record that is being held.
            until = int(starts[0]) if len(starts) else len(values)
            held.extend(values[:until].to_pylist())
            if not len(starts):
                continue
            if held:
                yield part(held, opens)
            # The last record stays open if its quotes do.
            ends = np.append(starts[1:], len(values))
            held, opens = (values[int(starts[-1]) :].to_pylist(), None) if quoted else ([], None)
            if quoted:
                starts, ends = starts[:-1], ends[:-1]
            records, several = values.take(pa.array(starts)), ends - starts > 1
            if several.any():
                joined = ["\n".join(values[a:b].to_pylist()) for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True)]
                records = pc.replace_with_mask(records, pa.array(several), pa.array(joined, pa.string()))
            header = np.zeros(len(starts), dtype=bool)
            header[:1] = first and place[1] == 0
            same = [pa.repeat(pa.scalar(x, kind), len(starts)) for x, kind in ((place[0], pa.int64()), (place[1], pa.int64()), (None, pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*same, pa.array(header), records], schema=ARROW_PARTS)
    if held:
        yield part(held, opens is None)


def _header_line(spark: SparkSession, path: str) -> str:
    first = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0").first()
    if first is None:
        raise ValueError(f"{path} holds no header line")
    return first["value"]


def _names(header_line: str) -> list[str]:
    return next(csv.reader([header_line.removeprefix("\ufeff").removesuffix("\r")]))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a CSV file, or of any file of a folder."""
    return _names(_header_line(spark, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The cells of a CSV file or folder as text, one column per name in the header; null where a cell is empty.

    Cells are parted by commas; a quoted cell may hold commas, line breaks and
    doubled quotes. Every file starts with the same header line; the job stops
    if one differs. Cells keep outer white space and backslashes. Blank lines
    outside quotes are no records. The result is written to the work folder.
    """
    lines = spark.read.text(path, lineSep="\n")
    source = lines.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
        ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
    )
    header_line = _header_line(spark, path)

    # Both passes must cut the files alike, also if the cluster grows between them.
    before = spark.conf.get(SPLIT_COUNT, None)
    spark.conf.set(SPLIT_COUNT, before or str(spark.sparkContext.defaultParallelism))
    try:
        earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        splits = source.groupBy("file", "split").agg(F.count_if("odd").alias("odd_lines"))
        splits = splits.select("file", "split", (F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)) % 2 == 1).alias("quoted"))
        splits = materialize(splits.filter("quoted"), "quoted-splits")
        # At most one row per split of the input; a shuffle would mix up the lines.
        marked = source.join(F.broadcast(splits), ["file", "split"], "left").withColumn("quoted", F.coalesce("quoted", F.lit(False)))
        parts = materialize(marked.mapInArrow(_join_lines, PARTS), "csv-records")
    finally:
        if before is None:
            spark.conf.unset(SPLIT_COUNT)
        else:
            spark.conf.set(SPLIT_COUNT, before)

    in_order = Window.partitionBy("file").orderBy("split", "opens")
    crossing = parts.filter("opens is not null").withColumn("number", F.count_if("opens").over(in_order))
    pieces = F.sort_array(F.collect_list(F.struct("split", "opens", "record")))
    crossing = crossing.groupBy("file", "number").agg(F.array_join(F.transform(pieces, lambda x: x["record"]), "\n").alias("record"))
    same = F.col("record") == header_line
    whole = parts.filter("opens is null").filter(F.when(~F.col("header"), True).when(same, False).otherwise(F.raise_error(F.lit(f"files in {path} have different header lines"))))
    records = whole.select("record").union(crossing.select("record"))
    records = records.select(F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record")).alias("record"))
    columns = ", ".join(f"`{name.replace('`', '``')}` string" for name in _names(header_line))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    return records.filter("record != ''").select(F.from_csv("record", columns, options).alias("cells")).select("cells.*")
