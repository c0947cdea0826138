"""Calendar parts of an hour and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def weekday_of(ts: Column | str) -> Column:
    """Weekday with Monday 0 ... Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def date_of(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def weekend_of(weekday: Column | str) -> Column:
    """1 on Saturday and Sunday, 0 on other days, null for a null weekday."""
    w = _col(weekday)
    return F.when(w.isNull(), F.lit(None).cast("int")).otherwise(w.isin(5, 6).cast("int"))


def cyclical_columns(hour: Column | str, weekday: Column | str) -> dict[str, Column]:
    """Sine and cosine of 2*pi*hour/24 and 2*pi*weekday/7; null stays null."""
    h = _col(hour).cast("double")
    w = _col(weekday).cast("double")
    return {
        "hour_sin": F.sin(F.lit(2 * math.pi) * h / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(2 * math.pi) * h / F.lit(24.0)),
        "weekday_sin": F.sin(F.lit(2 * math.pi) * w / F.lit(7.0)),
        "weekday_cos": F.cos(F.lit(2 * math.pi) * w / F.lit(7.0)),
    }
