"""CSV cells with line breaks, quotes and commas, cut by splits at any byte."""

import csv
import io
import random
import re

import pytest

from ridecast.sources.csv_records import read_records
from ridecast.sources.tables import RIDES_SCHEMA, read_rides_csv

CELLS = ["", "a", " b ", "x,y", 'say "hi"', '"', "two\nlines", '\n"\n,"', "\\", "\\\"", "tab\t", "é", "a\r\nb", "\n\n\n" * 20]


def written(rows, path, end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows(rows)
    path.write_bytes(out.getvalue().encode())
    return str(path)


@pytest.mark.parametrize("split_bytes", [40, 150, 100_000])
def test_records_survive_any_split(spark, tmp_path, split_bytes):
    # Cells made up for the test: line breaks and quotes in all places.
    rng = random.Random(split_bytes)
    rows = [[str(i), *(rng.choice(CELLS) for _ in range(3))] for i in range(150)]
    (tmp_path / "files").mkdir()
    for part in range(3):
        written([["id", "x", "y`z", "last"], *rows[part * 50 : part * 50 + 50]], tmp_path / "files" / f"{part}.csv", "\r\n" if split_bytes == 150 else "\n")
    changed = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "64"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        found = [["" if c is None else c for c in r] for r in read_records(spark, str(tmp_path / "files")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(found, key=lambda r: int(r[0])) == rows


def test_files_must_agree_on_the_header(spark, tmp_path):
    (tmp_path / "files").mkdir()
    written([["a", "b"], ["1", "2"]], tmp_path / "files" / "1.csv")
    written([["b", "a"], ["1", "2"]], tmp_path / "files" / "2.csv")
    with pytest.raises(Exception, match="different header lines"):
        read_records(spark, str(tmp_path / "files")).collect()


def test_rides_need_a_station_and_a_time(spark, tmp_path):
    with pytest.raises(ValueError, match="start_station_id"):
        read_rides_csv(spark, written([["row_seq", "hour_ts"], ["1", "x"]], tmp_path / "a.csv"))
    with pytest.raises(ValueError, match="neither"):
        read_rides_csv(spark, written([["row_seq", "start_station_id"], ["1", "x"]], tmp_path / "b.csv"))
    with pytest.raises(ValueError, match="no header"):
        read_rides_csv(spark, written([], tmp_path / "c.csv"))


def test_ride_cells_by_name_and_missing_tokens(spark, tmp_path):
    rows = [["hour_ts", "row_seq", "start_station_id", "city", "start_lat"], ["24:00", "1.0", " 020417.0", "NA", "-nan"], ["null", "2", "NaT", " NA", "1e-3"]]
    found = read_rides_csv(spark, written(rows, tmp_path / "a.csv")).orderBy("row_seq").collect()
    assert [(r.row_seq, r.hour_ts, r.start_station_id, r.city, r.start_lat, r.started_at) for r in found] == [
        (1, "24:00", " 020417.0", None, None, None),
        (2, None, "NaT", " NA", 0.001, None),
    ]


def test_conversion_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    # Java never compiles methods of 8000 bytes or more; it interprets them, many times slower.
    names = RIDES_SCHEMA.names
    path = written([names, ["1"] * len(names)], tmp_path / "a.csv")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        read_rides_csv(spark, path).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_whole_numbers_in_any_form(spark, tmp_path):
    cells = ["7", "-7", "+7", " 7 ", "007", "7.0", "7.5", "7e2", "NA", "seven", "9223372036854775807", "9223372036854775808"]
    rows = [["row_seq", "weekday", "start_station_id", "hour_ts"], *([cell, cell, str(i), "x"] for i, cell in enumerate(cells))]
    found = sorted(read_rides_csv(spark, written(rows, tmp_path / "a.csv")).collect(), key=lambda r: int(r.start_station_id))
    assert [r.row_seq for r in found] == [7, -7, 7, 7, 7, 7, None, 700, None, None, 2**63 - 1, None]
    assert [r.weekday for r in found] == [7, -7, 7, 7, 7, 7, None, 700, None, None, None, None]
