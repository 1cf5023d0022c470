"""Source and sink jobs: literal and sequence sources, two-input maps,
text sinks, the console, queue publishing and synthetic feeds.

Jobs that write take their output folders from the checkpoint root (shared
storage), one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.routing import connect_map
from rillet.session import job_folder
from rillet.sinks import console, files as file_sinks, queue as queue_sink
from rillet.sources import files as file_sources, generate, queue as queue_source
from rillet.sources.tables import read_table


def collection_source(spark: SparkSession, values: list[str]) -> DataFrame:
    """A small bounded table of literal strings written in the job."""
    return spark.createDataFrame([(v,) for v in values], "value string")


def sequence_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Longs from ``first`` to ``last``, both inclusive, as column n."""
    return spark.range(first, last + 1).select(F.col("id").alias("n"))


def collection_and_sequence_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal rows (the non-null lines) and the sequence 1..rows(text_lines).

    The literal rows are taken from the table as a projection, not gathered
    into the driver; only the row count is.
    """
    lines = read_table(spark, tables_dir, "text_lines")
    literals = lines.where(F.col("line").isNotNull()).select(
        F.lit("literal").alias("kind"), F.col("line").alias("text"), F.lit(None).cast("long").alias("n"))
    seq = sequence_source(spark, 1, lines.count()).select(
        F.lit("sequence").alias("kind"), F.lit(None).cast("string").alias("text"), "n")
    return literals.unionByName(seq)


COLLECTION_SEQUENCE_SQL = """
SELECT 'literal' AS kind, line AS text, NULL::BIGINT AS n FROM text_lines WHERE line IS NOT NULL
UNION ALL
SELECT 'sequence' AS kind, NULL::VARCHAR AS text, range AS n
FROM range(1, (SELECT count(*) FROM text_lines) + 1)
"""


def connect_lines_and_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with suffix 'str' and order seq numbers with suffix 'int', merged."""
    lines = read_table(spark, tables_dir, "text_lines").where(F.col("line").isNotNull())
    orders = read_table(spark, tables_dir, "order_events")
    return connect_map(lines, F.concat("line", F.lit("str")),
                       orders, F.concat(F.col("seq").cast("string"), F.lit("int")))


CONNECT_SQL = """
SELECT line || 'str' AS value FROM text_lines WHERE line IS NOT NULL
UNION ALL
SELECT seq::VARCHAR || 'int' AS value FROM order_events
"""


def _non_null_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").where(F.col("line").isNotNull()) \
        .select(F.col("line").alias("value"))


LINES_READ_BACK_SQL = """
SELECT regexp_replace(line, '\\r$', '') AS value FROM text_lines WHERE line IS NOT NULL
"""


def text_sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the non-null lines into one text file and read them back."""
    path = job_folder(spark, "text_single")
    file_sinks.write_text_single(_non_null_lines(spark, tables_dir), path)
    return file_sources.read_text(spark, path)


def text_sink_sharded(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """Write the non-null lines over at most ``shards`` files and read them back."""
    path = job_folder(spark, "text_sharded")
    file_sinks.write_text_sharded(_non_null_lines(spark, tables_dir), path, shards)
    return file_sources.read_text(spark, path)


def console_sink(spark: SparkSession, tables_dir: str, label: str = "orders") -> DataFrame:
    """Print the order feed from its tasks, with a label, and return the printed lines."""
    orders = read_table(spark, tables_dir, "order_events")
    console.print_rows(orders, label)
    return console.console_lines(orders, label)


def kafka_publish_lines(spark: SparkSession, tables_dir: str, topic: str = "lines") -> DataFrame:
    """Publish the non-null lines as keyless messages and read the topic back.

    Uses the queue landing folder; ``publish_kafka`` is the broker path.
    """
    folder = job_folder(spark, "queue")
    queue_sink.publish(_non_null_lines(spark, tables_dir), folder, topic)
    return queue_source.read_topic_folder(spark, folder, [topic]).select("value")


PUBLISHED_SQL = "SELECT line AS value FROM text_lines WHERE line IS NOT NULL"


def generate_order_feed(spark: SparkSession, tables_dir: str, tasks: int = 2) -> DataFrame:
    """As many synthetic orders as the order feed has rows, from ``tasks`` tasks."""
    n = read_table(spark, tables_dir, "order_events").count()
    return generate.order_feed(spark, n, tasks)


def generate_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many late-order rows as the order feed has rows."""
    n = read_table(spark, tables_dir, "order_events").count()
    return generate.late_order_feed(spark, n)


# Declared schema of the generated order table; buyer is a nested row.
NESTED_ORDERS = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("price", T.DecimalType(32, 2)),
    T.StructField("buyer", T.StructType([
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType())])),
    T.StructField("order_time", T.TimestampType()),
])


def generate_table_nested(spark: SparkSession, tables_dir: str, seed: int = 42,
                          view: str = "generated_orders") -> DataFrame:
    """A generated table for the nested order schema, declared as a view,
    with as many rows as the order feed; the same seed gives the same rows."""
    n = read_table(spark, tables_dir, "order_events").count()
    generate.generate_table(spark, NESTED_ORDERS, n, seed,
                            sequences={"order_number": 1}).createOrReplaceTempView(view)
    return spark.table(view)


def read_text_sources(spark: SparkSession, tables_dir: str, shards: int = 3) -> DataFrame:
    """Write the non-null lines as one plain file, a folder of ``shards``
    files and one gzip file, then read each back line by line.

    Returns source ('file', 'folder' or 'gzip') and value.
    """
    lines = _non_null_lines(spark, tables_dir)
    single, folder, gz = (job_folder(spark, n) for n in ("text_file", "text_folder", "text_gzip"))
    file_sinks.write_text_single(lines, single)
    file_sinks.write_text_sharded(lines, folder, shards)
    file_sinks.write_text_single(lines, gz, compression="gzip")
    reads = [("file", file_sources.read_text(spark, single)),
             ("folder", file_sources.read_text(spark, folder)),
             ("gzip", file_sources.read_text(spark, f"{gz}/*.gz"))]
    out = None
    for name, df in reads:
        df = df.select(F.lit(name).alias("source"), "value")
        out = df if out is None else out.unionByName(df)
    return out


TEXT_SOURCES_SQL = """
SELECT s AS source, regexp_replace(line, '\\r$', '') AS value
FROM text_lines, (VALUES ('file'), ('folder'), ('gzip')) v(s) WHERE line IS NOT NULL
"""
