"""Message-queue jobs over consumed records: values as text, de-duplication
of redeliveries, merging with the line feed, and parsing of comma-separated
pairs and triples through SQL views, with quarantine of bad records.

Records have (topic, part_no, msg_offset, msg_ts, value). Values split on
commas with trailing empty fields dropped, so ``"a,"`` has one field and
``""`` one empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parse import fail_if, first_reason, is_integer, parse_integer
from rillet.functions.text import split_fields
from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.operators.routing import union_all
from rillet.sinks.tables import write_quarantine
from rillet.sources.tables import read_table

# Disorder tolerated on the event time of the triples.
TRIPLE_DELAY = "2 seconds"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def message_values(recs: DataFrame) -> DataFrame:
    """topic, part_no, msg_offset and the value as text (null stays null).

    Works on a queue stream (binary value) and on recorded records alike.
    """
    value = F.col("value")
    if dict(recs.dtypes).get("value") == "binary":
        value = value.cast("string")
    return recs.select("topic", "part_no", "msg_offset", value.alias("value"))


def kafka_read_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumed record's coordinates and value as text."""
    return message_values(records(spark, tables_dir))


READ_VALUES_SQL = "SELECT topic, part_no, msg_offset, value FROM topic_records"


def distinct_records(recs: DataFrame) -> DataFrame:
    """One row per (topic, part_no, msg_offset) with the number of deliveries.

    Redelivered copies are identical, so any copy's msg_ts and value will do.
    """
    return recs.groupBy("topic", "part_no", "msg_offset").agg(
        F.min("msg_ts").alias("msg_ts"), F.max("value").alias("value"),
        F.count(F.lit(1)).alias("deliveries"))


def kafka_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with redeliveries removed, counting deliveries."""
    return distinct_records(records(spark, tables_dir))


DEDUP_SQL = """
SELECT topic, part_no, msg_offset, min(msg_ts) AS msg_ts, max(value) AS value,
       count(*)::BIGINT AS deliveries
FROM topic_records GROUP BY topic, part_no, msg_offset
"""


def union_line_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines and queue values merged into one column, duplicates kept."""
    lines = read_table(spark, tables_dir, "text_lines").select(F.col("line").alias("value"))
    values = records(spark, tables_dir).select("value")
    return union_all(lines, values)


UNION_SQL = "SELECT line AS value FROM text_lines UNION ALL SELECT value FROM topic_records"


def with_fields(recs: DataFrame) -> DataFrame:
    return recs.withColumn("__f", split_fields("value", ","))


def pair_reason():
    return first_reason([("null", F.col("value").isNull()), ("fields", F.size("__f") < 2)])


def triple_reason(unit: str | None = None):
    """The first rule a triple breaks. With a ``unit`` ("ms" or "s"), its time must
    also be one that a timestamp can hold."""
    number = F.get("__f", F.lit(2))
    checks = [
        ("null", F.col("value").isNull()),
        ("fields", F.size("__f") < 3),
        ("number", ~is_integer(number, "bigint")),
    ]
    if unit:
        most = (2**63 - 1) // (1_000 if unit == "ms" else 1_000_000)
        checks.append(("range", ~parse_integer(number, "bigint").between(-most, most)))
    return first_reason(checks)


def parse_pairs(recs: DataFrame, strict: bool = False) -> DataFrame:
    """f0, f1 of every valid pair record; invalid ones are left out (or fail)."""
    df = with_fields(recs).withColumn("__r", pair_reason())
    if strict:
        df = df.where(fail_if(F.col("__r"), F.col("value")))
    return df.where(F.col("__r").isNull()).select(
        F.col("__f")[0].alias("f0"), F.col("__f")[1].alias("f1"))


def parse_triples(recs: DataFrame, unit: str, strict: bool = False) -> DataFrame:
    """f0, f1 and ts of every valid triple; the third field is epoch time in
    ``unit`` ("ms" or "s"). Invalid ones are left out (or fail)."""
    df = with_fields(recs).withColumn("__r", triple_reason(unit))
    if strict:
        df = df.where(fail_if(F.col("__r"), F.col("value")))
    n = F.when(F.col("__r").isNull(), parse_integer(F.get("__f", F.lit(2)), "bigint"))
    ts = F.timestamp_millis(n) if unit == "ms" else F.timestamp_seconds(n)
    return df.where(F.col("__r").isNull()).select(
        F.col("__f")[0].alias("f0"), F.col("__f")[1].alias("f1"), ts.alias("ts"))


def quarantine(recs: DataFrame, reason_fn) -> DataFrame:
    """Bad records with the first rule they break."""
    df = with_fields(recs).withColumn("reason", reason_fn())
    return df.where(F.col("reason").isNotNull()).select(
        "topic", "part_no", "msg_offset", "value", "reason")


#: Columns of :func:`typed_records`, without the table.
TYPED_RECORD = "topic string, part_no int, msg_offset bigint, value string, f0 string, f1 string, event_ts timestamp, reason string"
# First and last second of the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def typed_records(recs: DataFrame) -> DataFrame:
    """Records of the pair and triple topics with typed fields, and the table that each belongs to.

    A record that can't be parsed goes to table ``quarantine`` with its value and the first
    rule that it breaks: a null value, too few fields, a third field that is no number, or a time
    outside of the years 1 to 9999. Others go to the table of their topic. Works on streams.
    """
    df = with_fields(recs).withColumn("__n", parse_integer(F.get("__f", F.lit(2)), "bigint"))
    triple, scale = F.col("topic") != "pairs", F.when(F.col("topic") == "triples_ms", 1000).otherwise(1)
    low, high = F.lit(_FIRST_SECOND) * scale, F.lit(_LAST_SECOND) * scale + scale - 1
    df = df.withColumn("reason", first_reason([
        ("null", F.col("value").isNull()), ("fields", F.size("__f") < F.when(triple, 3).otherwise(2)),
        ("number", triple & F.col("__n").isNull()), ("time", triple & ~F.col("__n").between(low, high))]))
    good = lambda c: F.when(F.col("reason").isNull(), c)
    micros = F.when(triple & F.col("reason").isNull(), F.col("__n") * (F.lit(1_000_000) / scale).cast("long"))
    return df.select("topic", "part_no", "msg_offset", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        good(F.get("__f", F.lit(0))).alias("f0"),
        good(F.get("__f", F.lit(1))).alias("f1"), F.timestamp_micros(micros).alias("event_ts"), "reason",
        F.coalesce(good(F.col("topic")), F.lit("quarantine")).alias("table"))


TYPED_RECORDS_SQL = """
WITH once AS (SELECT DISTINCT topic, part_no, msg_offset, value FROM topic_records),
parsed AS (
  SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM once),
numbered AS (SELECT *, CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+') THEN try_cast(trim(f[3], ' ') AS BIGINT) END AS n FROM parsed),
judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
                 WHEN len(f) < CASE topic WHEN 'pairs' THEN 2 ELSE 3 END THEN 'fields'
                 WHEN topic <> 'pairs' AND n IS NULL THEN 'number'
                 WHEN topic = 'triples_s' AND n NOT BETWEEN -62135596800 AND 253402300799 THEN 'time'
                 WHEN topic = 'triples_ms' AND n NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'time' END AS reason FROM numbered)
SELECT topic, part_no, msg_offset, CASE WHEN reason IS NULL THEN f[1] END AS f0, CASE WHEN reason IS NULL THEN f[2] END AS f1,
       CASE WHEN reason IS NULL AND topic <> 'pairs' THEN make_timestamp(n * CASE topic WHEN 'triples_s' THEN 1000000 ELSE 1000 END) END AS event_ts, reason
FROM judged
"""


def parse_pairs_sql_view(spark: SparkSession, tables_dir: str,
                         view: str = "pairs") -> DataFrame:
    """Valid pairs exposed as view ``view`` and selected through SQL; the others go
    to a quarantine table."""
    recs = records(spark, tables_dir).where(F.col("topic") == "pairs")
    write_quarantine(quarantine(recs, pair_reason), "pairs")
    parse_pairs(recs).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


_FIELDS = """
WITH r AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM topic_records),
v AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
                 WHEN len(f) < {n} THEN 'fields'
                 {number}
                 ELSE NULL END AS reason
  FROM r)
"""
_NUMBER = ("WHEN NOT (regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+') "
           "AND TRY_CAST(trim(f[3], ' ') AS BIGINT) IS NOT NULL) THEN 'number'")

PAIRS_SQL = _FIELDS.format(n=2, number="") + """
SELECT f[1] AS f0, f[2] AS f1 FROM v WHERE topic = 'pairs' AND reason IS NULL
"""


def triples_millis_retract(spark: SparkSession, tables_dir: str,
                           view: str = "triples_ms") -> DataFrame:
    """Changelog (is_add, row) of the millisecond triples, projected by SQL; invalid
    ones go to a quarantine table."""
    recs = records(spark, tables_dir).where(F.col("topic") == "triples_ms")
    write_quarantine(quarantine(recs, lambda: triple_reason("ms")), "triples")
    parse_triples(recs, "ms").withWatermark("ts", TRIPLE_DELAY).createOrReplaceTempView(view)
    return spark.sql(f"SELECT true AS is_add, f0, f1, CAST(ts AS TIMESTAMP) AS ts FROM {view}")


TRIPLES_MS_SQL = _FIELDS.format(n=3, number=_NUMBER) + """
SELECT true AS is_add, f[1] AS f0, f[2] AS f1,
       make_timestamptz(TRY_CAST(trim(f[3], ' ') AS BIGINT) * 1000) AS ts
FROM v WHERE topic = 'triples_ms' AND reason IS NULL
"""


def triples_seconds_retract(spark: SparkSession, tables_dir: str,
                            view: str = "triples_s") -> DataFrame:
    """Changelog (is_add, row) of the second triples, projected by SQL; invalid ones
    go to a quarantine table."""
    recs = records(spark, tables_dir).where(F.col("topic") == "triples_s")
    write_quarantine(quarantine(recs, lambda: triple_reason("s")), "triples")
    parse_triples(recs, "s").withWatermark("ts", TRIPLE_DELAY).createOrReplaceTempView(view)
    return spark.sql(f"SELECT true AS is_add, f0, f1, ts FROM {view}")


TRIPLES_S_SQL = _FIELDS.format(n=3, number=_NUMBER) + """
SELECT true AS is_add, f[1] AS f0, f[2] AS f1,
       make_timestamptz(TRY_CAST(trim(f[3], ' ') AS BIGINT) * 1000000) AS ts
FROM v WHERE topic = 'triples_s' AND reason IS NULL
"""


def triples_tumble_rowtime(spark: SparkSession, tables_dir: str,
                           view: str = "triples_s_rowtime") -> DataFrame:
    """Rows per 10 s event-time window of the second triples, with the
    window's rowtime (end minus one millisecond), grouped in SQL."""
    recs = records(spark, tables_dir).where(F.col("topic") == "triples_s")
    parse_triples(recs, "s").withWatermark("ts", TRIPLE_DELAY).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT window.start AS window_start,
               window.end - INTERVAL 1 MILLISECOND AS rowtime,
               count(*) AS rows
        FROM {view} GROUP BY window(ts, '10 seconds')""")


TUMBLE_ROWTIME_SQL = _FIELDS.format(n=3, number=_NUMBER) + """,
t AS (SELECT TRY_CAST(trim(f[3], ' ') AS BIGINT) // 10 * 10 AS b
      FROM v WHERE topic = 'triples_s' AND reason IS NULL)
SELECT make_timestamptz(b * 1000000) AS window_start,
       make_timestamptz(b * 1000000 + 10000000 - 1000) AS rowtime, count(*)::BIGINT AS rows
FROM t GROUP BY b
"""


def parse_triples_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of both triple topics: bad records with their reason."""
    recs = records(spark, tables_dir).where(F.col("topic").isin("triples_ms", "triples_s"))
    return write_quarantine(quarantine(recs, triple_reason), "triples")


TRIPLES_QUARANTINE_SQL = _FIELDS.format(n=3, number=_NUMBER) + """
SELECT topic, part_no, msg_offset, value, reason FROM v
WHERE topic IN ('triples_ms', 'triples_s') AND reason IS NOT NULL
"""


def triples_with_latest_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every triple with the value that the pairs topic last published for its code.

    Pairs and triples of a code are scanned together in time order, so the latest pair is a
    running maximum, also where one code has a large share of all records.
    """
    recs = with_fields(distinct_records(records(spark, tables_dir)))
    pair = F.col("topic") == "pairs"
    rows = recs.where(F.size("__f") >= F.when(pair, 2).otherwise(3)).select(
        "topic", "part_no", "msg_offset", "msg_ts", F.col("__f")[0].alias("code"), F.col("__f")[1].alias("second"), (~pair).alias("triple"))
    latest = F.when(~F.col("triple"), F.struct("msg_ts", "part_no", "msg_offset", "second"))
    found = keyed_scan(rows, ["code"], ["msg_ts", "triple", "topic", "part_no", "msg_offset"], [Running("latest", "max", latest)],
                       time_chunk("msg_ts", 60))
    return found.where("triple").select("topic", "part_no", "msg_offset", "msg_ts", "code", F.col("latest.second").alias("value"),
                                        F.col("latest.msg_ts").alias("value_ts"))


LATEST_PAIR_SQL = """
WITH once AS (SELECT DISTINCT topic, part_no, msg_offset, msg_ts, value FROM topic_records WHERE value IS NOT NULL),
f AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM once),
r AS (SELECT *, f[1] AS code FROM f WHERE len(f) >= CASE topic WHEN 'pairs' THEN 2 ELSE 3 END),
l AS (SELECT *, max(CASE WHEN topic = 'pairs' THEN {'t': msg_ts, 'p': part_no, 'o': msg_offset, 'v': f[2]} END) OVER (
        PARTITION BY code ORDER BY msg_ts RANGE UNBOUNDED PRECEDING) AS x FROM r)
SELECT topic, part_no, msg_offset, msg_ts, code, x.v AS value, x.t AS value_ts FROM l WHERE topic <> 'pairs'
"""
