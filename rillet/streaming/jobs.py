"""Streaming forms of the word and order jobs.

Each ``*_stream`` function maps a streaming DataFrame to a streaming
DataFrame; each ``start_*`` function attaches a checkpointed sink and
starts the query. Triggers are parameters: the production setting is a
1-second processing-time trigger (one checkpoint per second); a bounded
replay uses ``availableNow`` to process what is there and stop.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import has_visible_char, token_rows
from rillet.plans.queue import TYPED_RECORD, typed_records
from rillet.plans.words import POISON_TOKEN, STOP_WORD, clean_lines, fail_on_poison, poison_lines
from rillet.operators.scan import Running, time_chunk
from rillet.sinks.console import print_rows
from rillet.streaming.scan import count_windows_writer, running_writer
from rillet.streaming.sinks import batch_folder_writer
from rillet.streaming.tables import read_tables, tables_writer
from rillet.streaming.state import (
    StreamRunning, keyed_running_stream, sessions_stream)

EVERY_SECOND = {"processingTime": "1 second"}
RUNNING_COUNT = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or EVERY_SECOND)))


def tokens_stream(lines: DataFrame) -> DataFrame:
    """arrival_ts, line_id, pos, word for each token of a line stream."""
    return token_rows(lines, "line", keep=["arrival_ts", "line_id"], token_col="word")


def running_word_count_stream(lines: DataFrame, stop_word: str | None = None) -> DataFrame:
    """line_id, pos, word, count: one row per token with the word's running
    count; the optional ``stop_word`` is dropped first."""
    tokens = tokens_stream(lines)
    if stop_word is not None:
        tokens = tokens.where(F.col("word") != stop_word)
    return keyed_running_stream(tokens, ["word"], ["arrival_ts", "line_id", "pos"],
                                [StreamRunning("count", "count")], ["line_id", "pos", "word"])


def rolling_reduce_stream(lines: DataFrame) -> DataFrame:
    """Running count per word folded by addition, after dropping the stop
    word (case-sensitive), one row per remaining token."""
    return running_word_count_stream(lines, STOP_WORD)


def output_folder_name(start: float | None = None) -> str:
    """Folder name of a job's output: its start time, yyyy-MM-dd_HH-mm-ss (UTC)."""
    return time.strftime("%Y-%m-%d_%H-%M-%S", time.gmtime(start or time.time()))


def _first_folder(spark: SparkSession, out_root: str, checkpoint: str) -> str:
    """The output folder of the job with this checkpoint: named at its first start
    and kept beside the checkpoint, so a restart writes on into the same one."""
    note = f"{checkpoint.rstrip('/')}.output"
    try:
        if found := spark.read.text(note).first():
            return found.value
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    folder = f"{out_root.rstrip('/')}/{output_folder_name()}"
    spark.range(1).select(F.lit(folder).alias("value")).write.mode("overwrite").text(note)
    return folder


def start_running_word_count(lines: DataFrame, out_root: str, checkpoint: str,
                             trigger: dict | None = None,
                             stop_word: str | None = None) -> tuple[StreamingQuery, str]:
    """Write the running word counts as JSON text lines into a folder named
    by the job's first start under ``out_root``; returns (query, folder)."""
    folder = _first_folder(lines.sparkSession, out_root, checkpoint)
    counts = running_word_count_stream(lines, stop_word)
    text = counts.select(F.to_json(F.struct(*counts.columns)).alias("value"))
    q = _writer(text, checkpoint, trigger).format("text").option("path", folder).start()
    return q, folder


def read_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The rows written by :func:`start_running_word_count`."""
    text = spark.read.option("lineSep", "\n").schema("value string").text(folder)
    return text.select(F.from_json("value", RUNNING_COUNT).alias("r")).select("r.*")


def word_totals_stream(lines: DataFrame) -> DataFrame:
    """word, count over a line stream (update mode emits the changed totals)."""
    return tokens_stream(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_latest_per_key(agg: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None, batch_fn=None) -> StreamingQuery:
    """Emit changed aggregates each micro-batch into per-batch folders of
    ``out``; read the latest per key with
    :func:`rillet.streaming.sinks.read_latest`. ``batch_fn`` may wrap the
    writer (for example to also print the updates)."""
    write = batch_folder_writer(out)
    fn = batch_fn(write) if batch_fn else write
    return _writer(agg, checkpoint, trigger, "update").foreachBatch(fn).start()


def recoverable_counts_stream(lines: DataFrame, fail_mode: bool = False) -> DataFrame:
    """Word totals of the non-poison lines; in fail mode a poison line fails
    the query instead."""
    kept = fail_on_poison(lines, POISON_TOKEN) if fail_mode else clean_lines(lines, POISON_TOKEN)
    return word_totals_stream(kept)


def start_quarantine(lines: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write the poison lines (line_id, line, first_pos) to a file table."""
    return (_writer(poison_lines(lines, POISON_TOKEN), checkpoint, trigger)
            .format("parquet").option("path", out).start())


def user_order_counts_stream(orders: DataFrame) -> DataFrame:
    """user_id, orders, money_total over an order stream."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum(F.col("money").cast("long")).alias("money_total"))


def start_copy(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
               fmt: str = "parquet") -> StreamingQuery:
    """Copy a stream into a file table. The file sink commits each batch in
    its log, so readers see every row exactly once across restarts."""
    return _writer(df, checkpoint, trigger).format(fmt).option("path", out).start()


def late_window_stream(orders: DataFrame, window: str = "5 seconds",
                       delay: str = "3 seconds") -> DataFrame:
    """Money per user per event-time window with a watermark; rows behind
    the watermark of a closed window are dropped by the stream."""
    timed = orders.where(F.col("event_time").isNotNull()).withColumn(
        "event_ts", F.timestamp_millis("event_time")).withWatermark("event_ts", delay)
    agg = timed.groupBy("user_id", F.window("event_ts", window).alias("w")).agg(
        F.sum(F.col("money").cast("long")).alias("money"), F.count(F.lit(1)).alias("orders"))
    return agg.select("user_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "money", "orders")




def arrival_window_counts_stream(lines: DataFrame, size: str, slide: str | None = None,
                                 arrival: str | None = "arrival_ts") -> DataFrame:
    """word, window_start, window_end, count per arrival-time window.

    ``arrival`` names the recorded arrival column; ``None`` uses the clock
    (processing time). Run in update mode to emit the changed window counts
    every micro-batch, also while the source is idle.
    """
    tokens = token_rows(lines.withColumn("__arrival", F.col(arrival) if arrival
                                         else F.current_timestamp()),
                        "line", keep=["__arrival"], token_col="word")
    win = F.window("__arrival", size, slide) if slide else F.window("__arrival", size)
    agg = tokens.groupBy("word", win.alias("w")).agg(F.count(F.lit(1)).alias("count"))
    return agg.select("word", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "count")


def hash_updates_stream(lines: DataFrame) -> DataFrame:
    """field, value: the total of each word of the non-blank lines as decimal text."""
    return word_totals_stream(lines.where(has_visible_char("line"))).select(
        F.col("word").alias("field"), F.col("count").cast("string").alias("value"))


def start_hash_upsert(lines: DataFrame, hash_name: str, client_factory, checkpoint: str,
                      trigger: dict | None = None, label: str | None = "word_count") -> StreamingQuery:
    """Count words of the non-blank lines and upsert every changed total, as
    decimal text, into hash ``hash_name`` of a key-value store; each
    micro-batch's changed totals are also printed with ``label``.

    Totals are idempotent, so a replayed micro-batch writes the same values.
    """
    from rillet.sinks.keyvalue import upsert_partitions

    def write(updates: DataFrame, _batch_id: int) -> None:
        if label:
            print_rows(updates, label)
        upsert_partitions(updates, hash_name, client_factory)

    return _writer(hash_updates_stream(lines), checkpoint, trigger, "update").foreachBatch(write).start()


ORDER_ARRIVAL = ["arrival_ts", "seq"]


def running_money_stream(orders: DataFrame) -> DataFrame:
    """seq, user_id, running_money: on every order, its user's money total
    so far (null until the first non-null money), from keyed state."""
    return keyed_running_stream(orders, ["user_id"], ORDER_ARRIVAL,
                                [StreamRunning("running_money", "sum", "money")],
                                ["seq", "user_id"])


def running_max_money_stream(orders: DataFrame) -> DataFrame:
    """seq, user_id, max_money: one long of state per user, replaced only by
    a strictly larger money; never expires."""
    out = keyed_running_stream(orders, ["user_id"], ORDER_ARRIVAL,
                               [StreamRunning("max_money", "max", "money")], ["seq", "user_id"])
    return out.select("seq", "user_id", F.col("max_money").cast("int").alias("max_money"))


def retract_stream(orders: DataFrame) -> DataFrame:
    """seq, user_id, is_add, total: the per-user money changelog on a stream;
    every order retracts its user's old total (if any) and adds the new."""
    states = keyed_running_stream(orders, ["user_id"], ORDER_ARRIVAL, [
        StreamRunning("n_before", "count", inclusive=False),
        StreamRunning("before", "sum", "money", inclusive=False),
        StreamRunning("after", "sum", "money")], ["seq", "user_id"])
    return changelog_rows(states)


def start_running_values(orders: DataFrame, measures: list[Running], emit, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write what ``emit`` makes of every order and its user's running ``measures`` to ``out``;
    read it with :func:`rillet.streaming.scan.read_running`. A user who places a third of all
    orders is spread over many tasks."""
    write = running_writer(["user_id"], ORDER_ARRIVAL, measures, time_chunk("arrival_ts"), out, emit)
    return _writer(orders.select("seq", "user_id", "money", "arrival_ts"), checkpoint, trigger).foreachBatch(write).start()


def start_running_money(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """seq, user_id, running_money: on every order, its user's money total so far."""
    return start_running_values(orders, [Running("running_money", "sum", F.col("money"))],
                                lambda rows: rows.select("seq", "user_id", "running_money"), out, checkpoint, trigger)


def start_running_max_money(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """seq, user_id, max_money: on every order, its user's largest money so far."""
    return start_running_values(orders, [Running("max_money", "max", F.col("money"))],
                                lambda rows: rows.select("seq", "user_id", "max_money"), out, checkpoint, trigger)


def start_max_records(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """seq, user_id, max_money, max_seq, max_arrival_ts: on every order, the record with its
    user's largest money so far; the earliest wins ties."""
    best = F.when(F.col("money").isNotNull(), F.struct(
        "money", (-F.unix_micros("arrival_ts")).alias("earliest"), (-F.col("seq")).alias("first")))
    return start_running_values(orders, [Running("best", "max", best)], lambda rows: rows.select(
        "seq", "user_id", F.col("best.money").alias("max_money"), (-F.col("best.first")).alias("max_seq"),
        F.timestamp_micros(-F.col("best.earliest")).alias("max_arrival_ts")), out, checkpoint, trigger)


def start_money_changelog(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """seq, user_id, is_add, total: every order retracts its user's old total, if there is one,
    and adds the new one."""
    return start_running_values(orders, [
        Running("n_before", "count", F.lit(1), inclusive=False), Running("before", "sum", F.col("money"), inclusive=False),
        Running("after", "sum", F.col("money"))], changelog_rows, out, checkpoint, trigger)


def changelog_rows(states: DataFrame) -> DataFrame:
    """seq, user_id, is_add, total of orders with their totals before and after."""
    pair = F.array(
        F.when(F.col("n_before") > 0, F.struct(F.lit(False).alias("is_add"), F.col("before").alias("total"))),
        F.struct(F.lit(True).alias("is_add"), F.col("after").alias("total")))
    rows = states.select("seq", "user_id", F.explode(pair).alias("c")).where(F.col("c").isNotNull())
    return rows.select("seq", "user_id", "c.is_add", "c.total")


def start_topic_tables(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       before_commit=None) -> StreamingQuery:
    """Load queue records into a table per topic and bad ones into table ``quarantine``.

    Records are told apart by topic, partition and offset, and kept in the query's state, so a
    redelivered one is left out however late it comes; use the RocksDB state store for long
    runs. Read the tables with :func:`read_topic_tables`.
    """
    once = records.dropDuplicates(["topic", "part_no", "msg_offset"])
    return _writer(typed_records(once), checkpoint, trigger).foreachBatch(tables_writer(out, before_commit=before_commit)).start()


def read_topic_tables(spark: SparkSession, out: str) -> DataFrame:
    """All records that :func:`start_topic_tables` has committed, with their ``table``."""
    return read_tables(spark, out, TYPED_RECORD)


def start_order_count_windows(orders: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                              size: int = 5, slide: int = 3) -> StreamingQuery:
    """user_id, k, money, seq: on every ``slide``-th order of a user, the money over that user's last
    ``size`` orders. Read it with :func:`rillet.streaming.scan.read_running`."""
    write = count_windows_writer(["user_id"], ORDER_ARRIVAL, "money", size, slide, time_chunk("arrival_ts"), out,
                                 lambda rows: rows.select("user_id", "k", F.col("total").alias("money"), "seq"), carry=["seq"])
    return _writer(orders.select("seq", "user_id", "money", "arrival_ts"), checkpoint, trigger).foreachBatch(write).start()


def word_sessions_stream(lines: DataFrame, gap_seconds: float = 20.0, arrival: str | None = "arrival_ts",
                         timeout: str | None = None, backlog: bool = False) -> DataFrame:
    """word, session_start, session_end, count per arrival-time session.

    With ``arrival=None`` the clock is the arrival time and sessions close
    after ``gap_seconds`` of wall-clock silence, also when no new line
    arrives; with a recorded arrival column they close when the watermark
    on it (declared by the caller with ``withWatermark``) passes their end, or,
    with ``timeout="processing"``, by the clock, too. ``backlog``: see
    :func:`rillet.streaming.state.sessions_stream`.
    """
    stamped = lines.withColumn("__arrival", F.col(arrival) if arrival else F.current_timestamp())
    tokens = token_rows(stamped, "line", keep=["__arrival"], token_col="word")
    return sessions_stream(tokens, ["word"], "__arrival", gap_seconds,
                           timeout or ("event" if arrival else "processing"), backlog)


def start_printed(df: DataFrame, out: str, checkpoint: str, label: str, trigger: dict | None = None,
                  mode: str = "append") -> StreamingQuery:
    """Print the rows of every micro-batch with ``label`` and write them to a folder of its own
    under ``out``; read them with :func:`rillet.streaming.sinks.read_batches` or ``read_latest``."""
    write = batch_folder_writer(out)

    def printed(batch: DataFrame, number: int) -> None:
        write(batch, number)
        print_rows(batch.sparkSession.read.schema(batch.schema).parquet(f"{out}/batch={number}"), label)
    return _writer(df, checkpoint, trigger, mode).foreachBatch(printed).start()
