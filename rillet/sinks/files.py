"""Text sinks: every record into one file, or spread over N files.

Records are written one per line with a line feed. The one-file sink is for
small results: a single task writes the file, while everything before the
write still runs in parallel (a shuffle to one partition, not a coalesce
that would pull the upstream work into that task). The sharded sink spreads
rows round-robin over at most N tasks, so no file holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_single(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write the one string column of ``df`` into exactly one text file."""
    w = df.repartition(1).write.mode("error")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_text_sharded(df: DataFrame, path: str, shards: int = 2) -> None:
    """Write the one string column of ``df`` into at most ``shards`` files."""
    df.repartition(shards).write.mode("error").text(path)


def write_text_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream writing each new row as a line of text files in ``path``.

    The file sink commits through a log beside the files, so with a
    checkpoint the output is exactly once across restarts.
    """
    w = df.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
