"""Word jobs over text lines: counts, tokens, blank and poison lines,
running counts, count windows and arrival-time windows.

Tokens are the pieces of a line split on each U+0020 space, with trailing
empty pieces dropped (see :mod:`rillet.functions.text`). Arrival order of
tokens is (arrival_ts, line_id, position in line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import has_visible_char, split_tokens, token_rows
from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.sinks.keyvalue import upsert_hash
from rillet.operators.windows import (
    count_window_sliding, count_window_tumbling, row_numbers, session_window_agg,
    time_window_agg)
from rillet.sinks.tables import write_quarantine
from rillet.sources.tables import read_table

# The token that marks a line as poison.
POISON_TOKEN = "word"
# The stop word dropped before the rolling reduce.
STOP_WORD = "spark"
ARRIVAL_ORDER = ["arrival_ts", "line_id", "pos"]
# Arrival-time chunks of the ordered operators.
CHUNK_SECONDS = 1.0



def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_counts(lines_df: DataFrame, line_col: str = "line") -> DataFrame:
    """word, count: occurrences of every token over all lines."""
    tokens = token_rows(lines_df, line_col, token_col="word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every space-separated token over all text lines."""
    return word_counts(lines(spark, tables_dir).select("line"))


WORD_COUNT_SQL = """
WITH toks AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE line IS NOT NULL)
SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word
"""


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, pos, token: one row per token of every line."""
    return token_rows(lines(spark, tables_dir), "line", keep=["line_id"])


TOKENS_SQL = """
WITH arr AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, (unnest(range(len(a))))::INTEGER AS pos, unnest(a) AS token FROM arr
"""


def filter_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, line: the lines holding a character above U+0020, untouched."""
    return lines(spark, tables_dir).where(has_visible_char("line")).select("line_id", "line")


NON_BLANK_LINES_SQL = """
SELECT line_id, line FROM text_lines WHERE regexp_matches(line, '[^\\x00-\\x20]')
"""


def poison_lines(lines_df: DataFrame, token: str = POISON_TOKEN) -> DataFrame:
    """line_id, line, first_pos for every line holding ``token`` exactly."""
    pos = F.array_position(split_tokens("line"), token)
    return (lines_df.select("line_id", "line", (pos - 1).cast("int").alias("first_pos"))
            .where(F.col("first_pos") >= 0))


def clean_lines(lines_df: DataFrame, token: str = POISON_TOKEN) -> DataFrame:
    """The lines that are not poison (null lines included), unchanged."""
    hit = F.coalesce(F.array_contains(split_tokens("line"), token), F.lit(False))
    return lines_df.where(~hit)


def fail_on_poison(lines_df: DataFrame, token: str = POISON_TOKEN) -> DataFrame:
    """The lines, unchanged; any job that reads a poison line fails with an error naming it."""
    hit = F.coalesce(F.array_contains(split_tokens("line"), token), F.lit(False))
    msg = F.concat(F.lit(f"poison token '{token}' in line_id "), F.col("line_id").cast("string"))
    return lines_df.where(F.when(hit, F.raise_error(msg).cast("boolean")).otherwise(True))


def quarantine_poison_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: the lines holding the poison token."""
    return write_quarantine(poison_lines(lines(spark, tables_dir)), "poison_lines")


POISON_LINES_SQL = """
WITH arr AS (
  SELECT line_id, line, CASE WHEN line = '' THEN ['']
                             WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL)
SELECT line_id, line, (list_position(a, 'word') - 1)::INTEGER AS first_pos
FROM arr WHERE list_position(a, 'word') IS NOT NULL AND list_position(a, 'word') > 0
"""


def token_stream_rows(lines_df: DataFrame) -> DataFrame:
    """Token rows carrying the arrival order: arrival_ts, line_id, pos, word."""
    return token_rows(lines_df, "line", keep=["arrival_ts", "line_id"], token_col="word")


def running_word_counts(tokens: DataFrame) -> DataFrame:
    """line_id, pos, word, count = occurrences of the word so far."""
    scanned = keyed_scan(tokens, ["word"], ARRIVAL_ORDER,
                         [Running("count", "count", F.lit(1))],
                         time_chunk("arrival_ts", CHUNK_SECONDS))
    return scanned.select("line_id", "pos", "word", "count")


def word_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of every token in arrival order (batch form)."""
    return running_word_counts(token_stream_rows(lines(spark, tables_dir)))


RUNNING_COUNT_SQL = """
WITH arr AS (
  SELECT line_id, arrival_ts, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL),
tok AS (SELECT line_id, arrival_ts, (unnest(range(len(a))))::INTEGER AS pos, unnest(a) AS word FROM arr)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM tok
"""


def word_rolling_reduce_no_stop_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word, folded by addition, after dropping the stop word."""
    tokens = token_stream_rows(lines(spark, tables_dir)).where(F.col("word") != STOP_WORD)
    return running_word_counts(tokens)


ROLLING_REDUCE_SQL = RUNNING_COUNT_SQL.replace(
    "FROM tok\n", "FROM tok WHERE word <> 'spark'\n")


def word_count_window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, each complete group of five consecutive occurrences."""
    tokens = token_stream_rows(lines(spark, tables_dir))
    numbered = row_numbers(tokens, ["word"], ARRIVAL_ORDER, time_chunk("arrival_ts", CHUNK_SECONDS))
    last = F.max(F.struct("k", "line_id", "pos"))
    out = count_window_tumbling(numbered, ["word"], "k", 5, [
        F.count(F.lit(1)).alias("total"), last.alias("__last")])
    return out.select("word", "window_no", "total",
                      F.col("__last.line_id").alias("last_line_id"),
                      F.col("__last.pos").alias("last_pos"))


WORD_COUNT_WINDOW_TUMBLING_SQL = """
WITH arr AS (
  SELECT line_id, arrival_ts, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL),
tok AS (SELECT line_id, arrival_ts, (unnest(range(len(a))))::INTEGER AS pos, unnest(a) AS word FROM arr),
num AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos) AS k FROM tok)
SELECT word, ((k - 1) // 5 + 1)::BIGINT AS window_no, count(*)::BIGINT AS total,
       arg_max(line_id, k) AS last_line_id, arg_max(pos, k)::INTEGER AS last_pos
FROM num GROUP BY word, (k - 1) // 5 HAVING count(*) = 5
"""


def word_count_window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, on every third occurrence, the count over its last five."""
    tokens = token_stream_rows(lines(spark, tables_dir))
    numbered = row_numbers(tokens, ["word"], ARRIVAL_ORDER, time_chunk("arrival_ts", CHUNK_SECONDS),
                           name="occ")
    at = F.max(F.when(F.col("occ") == F.col("k"), F.struct("line_id", "pos")))
    out = count_window_sliding(numbered, ["word"], "occ", 5, 3, [
        F.count(F.lit(1)).alias("total"), at.alias("__at")], at_col="k")
    return out.select("word", "k", "total", F.col("__at.line_id").alias("line_id"),
                      F.col("__at.pos").alias("pos"))


WORD_COUNT_WINDOW_SLIDING_SQL = """
WITH arr AS (
  SELECT line_id, arrival_ts, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL),
tok AS (SELECT line_id, arrival_ts, (unnest(range(len(a))))::INTEGER AS pos, unnest(a) AS word FROM arr),
num AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id, pos) AS k FROM tok),
win AS (SELECT *, count(*) OVER (PARTITION BY word ORDER BY k
                                 ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS total FROM num)
SELECT word, k::BIGINT AS k, total::BIGINT AS total, line_id, pos FROM win WHERE k % 3 = 0
"""


def word_arrival_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each word per 5-second tumbling window of arrival time."""
    tokens = token_stream_rows(lines(spark, tables_dir))
    return time_window_agg(tokens, ["word"], "arrival_ts", "5 seconds", None,
                           [F.count(F.lit(1)).alias("count")])


_TOK_TS = """
WITH arr AS (
  SELECT arrival_ts, CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM text_lines WHERE line IS NOT NULL),
tok AS (SELECT epoch_us(arrival_ts) AS us, arrival_ts, unnest(a) AS word FROM arr)
"""

WORD_ARRIVAL_TUMBLING_SQL = _TOK_TS + """
SELECT word, make_timestamptz(us // 5000000 * 5000000) AS window_start,
       make_timestamptz(us // 5000000 * 5000000 + 5000000) AS window_end, count(*)::BIGINT AS count
FROM tok GROUP BY word, us // 5000000
"""


def word_arrival_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each word in 10-second windows of arrival time sliding by 5."""
    tokens = token_stream_rows(lines(spark, tables_dir))
    return time_window_agg(tokens, ["word"], "arrival_ts", "10 seconds", "5 seconds",
                           [F.count(F.lit(1)).alias("count")])


WORD_ARRIVAL_SLIDING_SQL = _TOK_TS + """,
two AS (SELECT word, us // 5000000 - s AS b FROM tok, (VALUES (0), (1)) v(s))
SELECT word, make_timestamptz(b * 5000000) AS window_start,
       make_timestamptz(b * 5000000 + 10000000) AS window_end, count(*)::BIGINT AS count
FROM two GROUP BY word, b
"""


def word_arrival_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each word per arrival-time session closed by 20 s of silence."""
    tokens = token_stream_rows(lines(spark, tables_dir)).select("word", "arrival_ts")
    out = session_window_agg(tokens, ["word"], "arrival_ts", 20.0,
                             [F.count(F.lit(1)).alias("count")], chunk_seconds=60.0)
    return out.select("word", "session_start", "session_end", "count")


WORD_ARRIVAL_SESSION_SQL = _TOK_TS + """,
flag AS (SELECT word, arrival_ts, us,
         CASE WHEN lag(us) OVER (PARTITION BY word ORDER BY us) IS NULL
                OR us - lag(us) OVER (PARTITION BY word ORDER BY us) > 20000000 THEN 1 ELSE 0 END AS f
         FROM tok),
sess AS (SELECT *, sum(f) OVER (PARTITION BY word ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM flag)
SELECT word, min(arrival_ts) AS session_start, make_timestamptz(max(us) + 20000000) AS session_end,
       count(*)::BIGINT AS count
FROM sess GROUP BY word, sid
"""


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per hour of arrival time (HLL, 1% rsd)."""
    tokens = token_stream_rows(lines(spark, tables_dir))
    out = time_window_agg(tokens, [], "arrival_ts", "1 hour", None,
                          [F.approx_count_distinct("word", 0.01).cast("double")
                           .alias("distinct_words")])
    return out


def word_count_hash_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count hash after upserting the totals of non-blank lines."""
    kept = lines(spark, tables_dir).where(has_visible_char("line"))
    totals = word_counts(kept).select(F.col("word").alias("field"),
                                      F.col("count").cast("string").alias("value"))
    prior = read_table(spark, tables_dir, "word_hash")
    return upsert_hash(prior, totals)


HASH_UPSERT_SQL = """
WITH toks AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE regexp_matches(line, '[^\\x00-\\x20]')),
cnt AS (SELECT word AS field, count(*)::VARCHAR AS value FROM toks GROUP BY word)
SELECT field, value FROM cnt
UNION ALL
SELECT field, value FROM word_hash WHERE field NOT IN (SELECT field FROM cnt)
"""


def trending_words_hourly(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The words whose count rose most against the hour before, in each hour of arrival."""
    hour = F.timestamp_micros(F.unix_micros("arrival_ts") - F.pmod(F.unix_micros("arrival_ts"), F.lit(3_600_000_000)))
    counts = token_stream_rows(lines(spark, tables_dir)).groupBy(hour.alias("window_start"), "word").agg(F.count("*").alias("count"))
    none = F.lit(0).cast("long")
    shifted = counts.select((F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_start"), "word", none, F.col("count"))
    both = counts.withColumn("previous", none).union(shifted).groupBy("window_start", "word").agg(
        F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("window_start").orderBy(F.desc(F.col("count") - F.col("previous")), "word")
    ranked = both.where("count > previous").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("window_start", "rank", "word", "count", "previous")


TRENDING_SQL = _TOK_TS.rstrip() + """,
c AS (SELECT us // 3600000000 AS h, word, count(*) AS n FROM tok GROUP BY 1, 2),
d AS (SELECT c.h, c.word, c.n, coalesce(p.n, 0) AS p FROM c LEFT JOIN c AS p ON p.word = c.word AND p.h = c.h - 1)
SELECT make_timestamptz(h * 3600000000) AS window_start, rank::INTEGER AS rank, word, n::BIGINT AS count, p::BIGINT AS previous
FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n - p DESC, word) AS rank FROM d WHERE n > p) WHERE rank <= 10
"""
