"""Message-queue sources.

``read_topics`` subscribes to topics of a Kafka cluster (the Kafka connector
must be on the classpath); consumed offsets live in the query's checkpoint,
not in a consumer group. ``read_topic_folder`` reads a queue landing folder
(Parquet files of records with topic, partition, offset, timestamp and
value, as written by :func:`rillet.sinks.queue.publish`), in batch or as a
stream of new files; it stands in for a broker where none is reachable.
Both return the columns (topic, part_no, msg_offset, msg_ts, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def read_topics(spark: SparkSession, servers: str, topics: list[str],
                starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Records of ``topics`` on the Kafka cluster at ``servers``."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return df.select("topic", F.col("partition").alias("part_no"),
                     F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
                     F.col("value").cast("string").alias("value"))


def read_topic_folder(spark: SparkSession, folder: str, topics: list[str] | None = None,
                      stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records from a queue landing folder, optionally of some topics only."""
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(RECORD)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df.select("topic", "part_no", "msg_offset", "msg_ts",
                     F.col("value").cast("string").alias("value"))
