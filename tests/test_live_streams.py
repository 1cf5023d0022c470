"""Live-stream behaviour: idle sessions close on the clock, window counts are
updated every micro-batch, and generated feeds respect their rate and tasks."""

import time

from pyspark.sql import functions as F

from rillet.plans import words
from rillet.sources import generate
from rillet.streaming.recovery import run_to_end, state_partitions
from rillet.streaming.state import sessions_stream


def _wait_for_rows(spark, path, timeout=90):
    deadline = time.monotonic() + timeout
    while time.monotonic() < deadline:
        try:
            if spark.read.parquet(path).count() > 0:
                return True
        except Exception:
            pass
        time.sleep(1)
    return False


def test_idle_session_closes_without_new_rows(spark, scratch):
    sch = "word string, t long"
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], sch).coalesce(1) \
        .write.parquet(f"{scratch}/in/b000")
    stream = spark.readStream.schema(sch).parquet(f"{scratch}/in/*") \
        .withColumn("ts", F.current_timestamp())
    with state_partitions(spark, 2):
        q = (sessions_stream(stream, ["word"], "ts", 2, timeout="processing").writeStream
             .format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(processingTime="1 second").start())
    try:
        assert _wait_for_rows(spark, f"{scratch}/out")
        rows = spark.read.parquet(f"{scratch}/out").collect()
        assert {r["word"]: r["count"] for r in rows} == {"a": 2, "b": 1}
    finally:
        q.stop()


def test_order_feed_stream_tasks_and_ranges(spark, scratch):
    feed = generate.order_feed_stream(spark, tasks=2, rate_per_task=5)
    q = (feed.writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(processingTime="1 second").start())
    try:
        assert _wait_for_rows(spark, f"{scratch}/out")
    finally:
        q.stop()
    df = spark.read.parquet(f"{scratch}/out").toPandas()
    assert len(df) > 0 and df.id.is_unique
    assert set(df.task) <= {0, 1} and set(df.user_id) <= {0, 1, 2}
    assert df.money.between(0, 100).all() and (df.create_time > 1_700_000_000).all()


def test_stream_lateness_follows_the_watermark_between_batches(spark, scratch):
    from rillet.streaming.jobs import late_window_stream
    # Made-up orders, (event second, money), in three micro-batches.
    base = 1_000_000
    batches = [[(1, 1), (8, 2)], [(2, 4)], [(30, 8)]]
    sch = "user_id int, money int, event_time long, seq long"
    seq = 0
    for i, rows in enumerate(batches):
        data = []
        for t, m in rows:
            data.append((0, m, (base + t) * 1000, seq))
            seq += 1
        spark.createDataFrame(data, sch).coalesce(1).write.parquet(f"{scratch}/in/b{i:03d}")
    stream = spark.readStream.schema(sch).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    with state_partitions(spark, 2):
        q = (late_window_stream(stream).writeStream.format("parquet")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start())
    run_to_end(q)
    got = {r.s - base: r.money for r in spark.read.parquet(f"{scratch}/out")
           .select(F.unix_seconds("window_start").alias("s"), "money").collect()}
    # The late row arrives in the very next batch and still counts on a stream;
    # the window at 30 s stays open because nothing moves the watermark past it.
    assert got == {0: 5, 5: 2}


def test_generated_streams_obey_the_table_laws(spark, scratch):
    from rillet.plans.io import NESTED_ORDERS
    nested = generate.generate_stream(spark, NESTED_ORDERS, seed=7, rows_per_second=50,
                                      sequences={"order_number": 1})
    late = generate.late_order_feed_stream(spark, rows_per_second=50, seed=7)
    qs = [nested.writeStream.format("parquet").option("path", f"{scratch}/nested")
          .option("checkpointLocation", f"{scratch}/ck1").trigger(processingTime="1 second").start(),
          late.writeStream.format("parquet").option("path", f"{scratch}/late")
          .option("checkpointLocation", f"{scratch}/ck2").trigger(processingTime="1 second").start()]
    try:
        assert _wait_for_rows(spark, f"{scratch}/nested") and _wait_for_rows(spark, f"{scratch}/late")
    finally:
        for q in qs:
            q.stop()
    n = spark.read.parquet(f"{scratch}/nested")
    assert n.count() > 0 and n.select("order_number").distinct().count() == n.count()
    assert n.where(F.col("buyer.first_name").isNull() | F.col("price").isNull()).count() == 0
    lt = spark.read.parquet(f"{scratch}/late").toPandas()
    assert len(lt) > 0 and lt.id.is_unique
    assert set(lt.arrival_ms - lt.event_time) <= {0, 1000, 2000, 3000, 4000}


def test_word_sessions_close_on_the_clock(spark, scratch):
    from rillet.streaming.jobs import word_sessions_stream
    # Made-up lines; they arrive once and the source then stays idle.
    spark.createDataFrame([(1, "a b a"), (2, "b")], "line_id long, line string") \
        .coalesce(1).write.parquet(f"{scratch}/in/b000")
    lines = spark.readStream.schema("line_id long, line string").parquet(f"{scratch}/in/*")
    with state_partitions(spark, 2):
        q = (word_sessions_stream(lines, 2, arrival=None).writeStream.format("parquet")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
             .trigger(processingTime="1 second").start())
    try:
        assert _wait_for_rows(spark, f"{scratch}/out")
        got = {r["word"]: r["count"] for r in spark.read.parquet(f"{scratch}/out").collect()}
        assert got == {"a": 2, "b": 2}
    finally:
        q.stop()


def test_timers_wait_for_a_backlog_and_close_the_rest(spark, scratch):
    from rillet.streaming.recovery import stop_without_state
    # Made-up words with their second of arrival; a null word is a key, too.
    runs = [[("a", 0), ("a", 2), ("b", 1), (None, 1)], [("a", 4), ("b", 9)], [("a", 5), (None, 2)]]
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, "word string, s int").write.parquet(f"{scratch}/in/b{i}")
        last = i == len(runs) - 1
        stream = spark.readStream.schema("word string, s int").parquet(f"{scratch}/in/*")
        with state_partitions(spark, 2, idle_batches=last):
            q = (sessions_stream(stream.withColumn("ts", F.timestamp_seconds("s")), ["word"], "ts", 2, backlog=not last)
                 .writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
                 .trigger(**({"processingTime": "1 second"} if last else {"availableNow": True})).start())
        stop_without_state(q) if last else run_to_end(q)
        time.sleep(2.5 if i == 0 else 0)  # longer than the gap: timers are due while rows still wait
    got = spark.read.parquet(f"{scratch}/out").select("word", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "count")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("a", 0, 7, 4), ("b", 1, 3, 1), ("b", 9, 11, 1), (None, 1, 4, 2)], key=str)
