"""Console sink: print rows or stream updates, optionally with a label.

``console_lines`` gives the exact text each task prints, as a DataFrame,
so the printed form can be inspected or stored. ``print_rows`` prints from
the executors, one line per row prefixed by ``label`` and the task number,
without moving rows to the driver. ``print_stream`` is the streaming
console sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def console_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """One printable line per row: ``label:task> (v1,v2,...)``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    body = F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))
    prefix = F.concat(F.lit(f"{label}:" if label else ""),
                      (F.spark_partition_id() + 1).cast("string"), F.lit("> "))
    return df.select(F.concat(prefix, body).alias("line"))


def print_rows(df: DataFrame, label: str | None = None) -> None:
    """Print every row from the task that holds it."""
    def emit(rows):
        for r in rows:
            print(r[0])
    console_lines(df, label).foreachPartition(emit)


def print_stream(df: DataFrame, label: str | None = None, output_mode: str = "append",
                 checkpoint: str | None = None, trigger: dict | None = None):
    """Start a stream that prints each micro-batch's rows with ``label``."""
    def batch(bdf, batch_id):
        print(f"-- {label or 'batch'} {batch_id}")
        print_rows(bdf, label)
    w = df.writeStream.outputMode(output_mode).foreachBatch(batch)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
