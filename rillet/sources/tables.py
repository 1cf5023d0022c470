"""Fixed schemas of the recorded input tables and a reader for them.

Nothing is inferred from data: every table is read with its declared schema,
so a changed file fails loudly instead of silently changing types. Each table
is one Parquet dataset named ``<name>.parquet`` under a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Order feed as received: one row per delivery, redeliveries included.
ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("money", T.IntegerType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("task_id", T.IntegerType()),
])

# Lines of text arriving on a socket, as files or on a topic.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Card activity exported as CSV.
CARD_SWIPES = T.StructType([
    T.StructField("swipe_ts", T.TimestampType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("action", T.StringType()),
])

# User clicks.
URL_VISITS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("click_url", T.StringType()),
    T.StructField("visit_ts", T.TimestampType()),
])

# Raw lines of date-partitioned user CSV files.
USER_CSV_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# A database table of persons.
PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Message-queue records as consumed.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Prior content of a key-value hash of word counts.
WORD_HASH = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_events": ORDER_EVENTS,
    "text_lines": TEXT_LINES,
    "card_swipes": CARD_SWIPES,
    "url_visits": URL_VISITS,
    "user_csv_lines": USER_CSV_LINES,
    "people": PEOPLE,
    "topic_records": TOPIC_RECORDS,
    "word_hash": WORD_HASH,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
