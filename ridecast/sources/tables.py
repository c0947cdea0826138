"""Declared schemas and readers for the ride export and the evaluation tables.

Every table is read with a declared schema, never with inferred types. Parquet
scans keep column pruning and filter pushdown; CSV files are read as text and
each column is converted with ``try_cast`` so one bad cell gives a null rather
than a failed job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.columns import STATION_COUNT_ATTRS, STATION_DOUBLE_ATTRS, WEATHER
from ridecast.sources.csv_records import read_header, read_records

_STATION_FIELDS = [T.StructField(c, T.DoubleType()) for c in STATION_DOUBLE_ATTRS] + [
    T.StructField(c, T.LongType()) for c in STATION_COUNT_ATTRS
]
_WEATHER_FIELDS = [T.StructField(c, T.DoubleType()) for c in WEATHER]
_CALENDAR_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("weekend", T.IntegerType()),
    T.StructField("holiday", T.IntegerType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("working_day", T.IntegerType()),
]

RIDES_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("hour_ts", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("usage_time_minutes", T.DoubleType()),
        T.StructField("distance_meters", T.DoubleType()),
        *_WEATHER_FIELDS,
        *_CALENDAR_FIELDS,
        *_STATION_FIELDS,
    ]
)

WEATHER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        *_WEATHER_FIELDS,
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("target_hour_start", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        *_STATION_FIELDS,
        *_WEATHER_FIELDS,
        *_CALENDAR_FIELDS,
        T.StructField("hour_ts", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("target_hour_start", T.TimestampNTZType()),
        T.StructField("demand", T.LongType()),
    ]
)

FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

SCHEMAS = {
    "rides": RIDES_SCHEMA,
    "weather_hours": WEATHER_FEED_SCHEMA,
    "target_rows": TARGETS_SCHEMA,
    "target_labels": LABELS_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}

# Cells that mean "no value" to the tools that write these exports.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the columns that its files have, for checks of the files themselves."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header line as text and convert each declared column, found by its name.

    Text stays as it is, so that a raw station id ``101.0`` is not turned into
    ``101``. A cell that is exactly a missing-value token becomes null, quoted
    or not; so does one that does not convert. Columns that the file lacks are null.
    """
    raw = read_records(spark, path)
    present = set(raw.columns)
    # Cells of one type go through one expression as an array. Written out for every
    # column, the conversions make a generated method that Java leaves uncompiled.
    arrays, cols = {}, {}
    for kind in dict.fromkeys(field.dataType for field in schema.fields):
        names = [field.name for field in schema.fields if field.dataType == kind and field.name in present]
        if names:
            array = f"_{len(arrays)}"
            arrays[array] = F.transform(F.array(*[F.col(f"`{name}`") for name in names]), _conversion(kind))
            cols |= {name: F.col(array)[i] for i, name in enumerate(names)}
    converted = raw.select(*[array.alias(name) for name, array in arrays.items()])
    return converted.select(*[cols.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def _conversion(kind: T.DataType) -> Callable[[Column], Column]:
    """From the text of a cell to a value of type ``kind``; null if it means "no value" or does not convert."""

    def convert(text: Column) -> Column:
        cleaned = F.when(~text.isin(MISSING_TOKENS), text)
        if isinstance(kind, T.StringType):
            return cleaned
        if isinstance(kind, (T.LongType, T.IntegerType)):
            plain = text.try_cast(kind)
            # Integer columns may be written as 3.0 by a float-typed writer.
            as_decimal = F.trim(cleaned).try_cast("decimal(38,10)")
            whole = F.when(as_decimal == F.floor(as_decimal), as_decimal)
            return F.when(plain.cast("string") == text, plain).otherwise(whole.try_cast(kind))
        return F.trim(cleaned).try_cast(kind)

    return convert


def read_rides_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ride export CSV with the declared ride schema.

    CSV has no stable row order across a cluster, so the export must carry a
    ``row_seq`` column; first-value dimensions order by it. Stops if there is
    no station column, or neither an hour nor a start time.
    """
    present = set(read_header(spark, path))
    if "start_station_id" not in present:
        raise ValueError("the ride export has no column start_station_id")
    if not present & {"hour_ts", "started_at"}:
        raise ValueError("the ride export has neither hour_ts nor started_at")
    return read_csv(spark, path, RIDES_SCHEMA)
