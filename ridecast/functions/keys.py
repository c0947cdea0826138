"""Key expressions shared by every panel job.

* ``add_station_key`` turns raw station ids such as ``20417``, ``20417.0``,
  `` 20417\\t`` or ``020417`` into one canonical text key.
* ``city_key`` replaces a missing city with a sentinel so join keys are never null.
* ``ride_hour`` reads an hour text and floors it to the hour, or gives null.

All three are plain Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.columns import MISSING_CITY, MISSING_STATION

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NUMBER_PARTS_PATTERN = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
# White space of any script, such as the no-break space, and the separator control characters.
OUTER_SPACE_PATTERN = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z"
# A wall-clock date-time with a space or a 'T' between date and time.
HOUR_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Exponents beyond this give no bigint; limiting them keeps the point's position in range.
MOST_EXPONENT = 1_000_000
BIGINT_MIN = -9223372036854775808
BIGINT_MAX = 9223372036854775807


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def _number_parts(text: Column) -> dict[str, Column]:
    """Sign, integer digits, fraction digits and exponent of a decimal number text."""
    exp_text = F.regexp_extract(text, NUMBER_PARTS_PATTERN, 4)
    return {
        "_sk_number": text.rlike(NUMBER_PATTERN),
        "_sk_sign": F.regexp_extract(text, NUMBER_PARTS_PATTERN, 1),
        "_sk_int": F.regexp_extract(text, NUMBER_PARTS_PATTERN, 2),
        "_sk_frac": F.regexp_extract(text, NUMBER_PARTS_PATTERN, 3),
        "_sk_exp": F.when(exp_text == "", F.lit(0)).otherwise(
            F.greatest(F.lit(-MOST_EXPONENT), F.least(F.lit(MOST_EXPONENT), exp_text.try_cast("int")))
        ),
    }


def add_station_key(df: DataFrame, raw: str = "start_station_id", out: str = "station_key") -> DataFrame:
    """Add the canonical station key of column ``raw`` as column ``out``.

    Outer white space is removed. If the rest is a finite decimal number with
    no fractional part that fits a bigint, the key is that integer in plain
    digits (``20417.0``, ``020417`` and ``2e3`` give ``20417``, ``20417`` and
    ``2000``). Any other text is kept as it is, and null becomes
    ``__missing_station__``.

    The test is exact arithmetic on the digit string, so ids beyond 2^53 are
    never rounded and text such as ``12d`` or ``inf`` is never read as a
    number. The work is split over a few projections so that each
    intermediate value is computed once per row and the generated code stays
    small.
    """
    text = strip_outer_space(F.col(raw).cast("string"))
    staged = df.withColumn("_sk_text", text)
    staged = staged.withColumns(_number_parts(F.col("_sk_text")))
    digits = F.concat(F.col("_sk_int"), F.col("_sk_frac"))
    staged = staged.withColumns({"_sk_digits": digits})
    staged = staged.withColumns({"_sk_sig": F.regexp_replace(F.col("_sk_digits"), "^0+", "")})
    # Decimal point position counted from the first significant digit.
    point = F.length("_sk_int") + F.col("_sk_exp") - (F.length("_sk_digits") - F.length("_sk_sig"))
    staged = staged.withColumns({"_sk_point": point, "_sk_core": F.regexp_replace(F.col("_sk_sig"), "0+$", "")})
    p = F.col("_sk_point")
    whole = F.col("_sk_number") & F.col("_sk_exp").isNotNull() & (F.length("_sk_core") <= p) & (p <= 19)
    padding = F.greatest(p - F.length("_sk_sig"), F.lit(0))
    int_text = F.concat(
        F.col("_sk_sign"),
        F.col("_sk_sig").substr(F.lit(1), F.least(p, F.lit(19))),
        F.repeat(F.lit("0"), F.least(padding, F.lit(19))),
    )
    staged = staged.withColumns(
        {"_sk_whole": whole, "_sk_value": F.when(whole, int_text).try_cast("decimal(20,0)")}
    )
    value = F.col("_sk_value")
    fits = value.between(F.lit(BIGINT_MIN).cast("decimal(20,0)"), F.lit(BIGINT_MAX).cast("decimal(20,0)"))
    key = (
        F.when(F.col(raw).isNull(), F.lit(MISSING_STATION))
        .when(F.col("_sk_number") & (F.col("_sk_core") == ""), F.lit("0"))
        .when(F.col("_sk_whole") & fits, value.cast("bigint").cast("string"))
        .otherwise(F.col("_sk_text"))
    )
    helpers = [c for c in staged.columns if c.startswith("_sk_")]
    # The key is never null; saying so lets the optimizer skip inferred
    # null filters that would re-evaluate the whole expression under joins.
    return staged.withColumn(out, F.coalesce(key, F.lit(MISSING_STATION))).drop(*helpers)


def city_key(city: Column | str) -> Column:
    """City text unchanged (no trimming, case kept); null becomes ``__missing_city__``."""
    return F.coalesce(_col(city).cast("string"), F.lit(MISSING_CITY))


def ride_hour(hour_text: Column | str) -> Column:
    """The wall-clock hour named by ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` text.

    The text must name a real calendar instant (``2026-02-30`` or hour 24
    give null); the result is floored to the hour as ``timestamp_ntz``.
    """
    c = _col(hour_text)
    text = c.cast("string")
    valid = text.rlike(HOUR_TEXT_PATTERN) & F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz").isNotNull()
    hour_text_floor = F.concat(F.substring(F.regexp_replace(text, "T", " "), 1, 13), F.lit(":00:00"))
    return F.when(valid, hour_text_floor.try_cast("timestamp_ntz"))


def floor_hour(ts: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to its hour without consulting any time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
