from pyspark.sql import functions as F

from ridecast.functions.keys import add_station_key, city_key, ride_hour

STATION_CASES = {
    "31631": "31631",
    "31631.0": "31631",
    " 31631 ": "31631",
    " 20417\t": "20417",
    "020417": "20417",
    "007": "7",
    "1e3": "1000",
    "2e3": "2000",
    "1.5e1": "15",
    "-12.0": "-12",
    "5.10": "5.10",
    "12d": "12d",
    "inf": "inf",
    "station_123": "station_123",
    "Station_9": "Station_9",
    "15e-1": "15e-1",
    "9223372036854775807": "9223372036854775807",
    "9223372036854775808": "9223372036854775808",
    "90071992547409931": "90071992547409931",
    None: "__missing_station__",
}


def test_station_keys(spark):
    df = spark.createDataFrame([(k,) for k in STATION_CASES], "raw string")
    got = {r.raw: r.key for r in add_station_key(df, "raw", "key").collect()}
    assert got == STATION_CASES


def test_station_key_is_idempotent(spark):
    df = spark.createDataFrame([(k,) for k in STATION_CASES], "raw string")
    once = add_station_key(df, "raw", "key")
    twice = add_station_key(once.select(F.col("key").alias("raw2"), "key"), "raw2", "again")
    assert all(r.key == r.again for r in twice.collect())


def test_city_key(spark):
    df = spark.createDataFrame([("city 2 ",), (None,), ("City 1",)], "city string")
    assert [r[0] for r in df.select(city_key("city")).collect()] == ["city 2 ", "__missing_city__", "City 1"]


def test_ride_hour(spark):
    cases = {
        "2026-01-05 08:00:00": "2026-01-05 08:00:00",
        "2026-01-05T09:10:11": "2026-01-05 09:00:00",
        "2026-01-30 17:52:51": "2026-01-30 17:00:00",
        "2026-02-30 08:00:00": None,
        "2026-01-05 24:00:00": None,
        "24:00": None,
        "NaT": None,
        "not recorded": None,
        "": None,
        "2026-01-05": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    out = df.select("s", F.date_format(ride_hour("s"), "yyyy-MM-dd HH:mm:ss").alias("h")).collect()
    assert {r.s: r.h for r in out} == cases
