"""Message-queue sinks: publish one keyless message per row.

``publish_kafka`` writes a ``value`` column to a Kafka topic (the Kafka
connector must be on the classpath); delivery is at least once. ``publish``
appends the messages to a queue landing folder with the record layout of
:mod:`rillet.sources.queue`, assigning each message a partition (its task)
and an offset that rises within the partition, also over several publishes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.queue import RECORD


def publish_kafka(df: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Publish ``value`` (text, UTF-8) as keyless messages to ``topic``."""
    (df.select(F.col(value).cast("string").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def _next_offset(df: DataFrame, folder: str, topic: str) -> int:
    """The first offset that no message of ``topic`` in ``folder`` has reached."""
    try:
        stored = df.sparkSession.read.schema(RECORD).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = stored.where(F.col("topic") == topic).agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def publish(df: DataFrame, folder: str, topic: str, value: str = "value") -> None:
    """Append ``value`` as keyless messages of ``topic`` to a landing folder.

    The offset is the message's position within its task's output, counted from
    the topic's next free offset, so the write is a narrow, shuffle-free step.
    One job at a time may publish to a topic.
    """
    first = _next_offset(df, folder, topic)
    tagged = df.select(F.col(value).cast("string").alias("__v"),
                       F.spark_partition_id().alias("part_no"),
                       F.monotonically_increasing_id().alias("__mid"))
    out = tagged.select(
        F.lit(topic).alias("topic"), "part_no",
        (F.col("__mid") - F.shiftleft(F.col("part_no").cast("long"), 33) + first).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"), F.lit(None).cast("binary").alias("key"),
        F.encode("__v", "UTF-8").alias("value"))
    out.write.mode("append").parquet(folder)

