"""Flat, typed CSV tables with an event-time column, in batch or as a stream.

Files have no header and no quoting; the schema is always given, never
inferred. Bad records fail the read by default (``FAILFAST``); pass
``mode="PERMISSIVE"`` to get nulls instead. ``watermark`` declares the
allowed disorder on the event-time column, which a stream uses to close
windows and bound state (a batch read ignores it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   event_time: str | None = None, watermark: str | None = None,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss", stream: bool = False,
                   mode: str = "FAILFAST", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the CSV files at ``path`` with ``schema``."""
    reader = (spark.readStream if stream else spark.read).schema(schema) \
        .option("header", "false").option("quote", "\u0000") \
        .option("timestampFormat", timestamp_format).option("mode", mode)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(path)
    if event_time and watermark:
        df = df.withWatermark(event_time, watermark)
    return df


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as view ``name`` and return ``SELECT *`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM {name}")
