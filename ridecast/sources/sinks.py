"""Writers for reports, evaluation tables and row-level detail.

Small summaries go out as one file; big detail tables are written in
parallel, partitioned by a low-cardinality column such as the model name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamps as ``yyyy-MM-dd HH:mm:ss`` and dates as ``yyyy-MM-dd``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss").alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a table in parallel; ``fmt`` is ``parquet`` or ``csv``."""
    writer_df = _text_timestamps(df) if fmt == "csv" else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return path


def write_single_file(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a small summary table as one file (one task; use only for reports)."""
    return write_table(df.coalesce(1), path, fmt=fmt)
