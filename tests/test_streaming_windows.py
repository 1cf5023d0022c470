from pyspark.sql import functions as F
from rillet.streaming.recovery import run_to_end
from rillet.streaming.state import sessions_stream

# Made-up feed: two keys, a null key, null values.
ROWS = [(k, s, (None if s % 4 == 0 else s)) for s, k in enumerate(
    [1, 1, 2, 1, None, 1, 1, 2, 1, 1, 2, None, 1, 1, 2, 2, 1, 1, 1, 2])]
SCHEMA = "k int, s long, v long"


def _stage(spark, folder, rows, cuts):
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def test_sessions_stream_event_timeout(spark, scratch):
    # Times start well after the epoch: a row exactly at the initial watermark counts as late.
    rows = [("a", 1000 + t) for t in (0, 10, 20, 45, 200)] + [("b", 1000 + t) for t in (5, 100, 110)]
    rows = sorted(rows, key=lambda r: r[1])
    sch = "word string, t long"
    for i, (a, b) in enumerate([(0, 3), (3, 6), (6, 8)]):
        spark.createDataFrame(rows[a:b], sch).coalesce(1).write.parquet(f"{scratch}/in/b{i:03d}")
    stream = spark.readStream.schema(sch).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*") \
        .withColumn("ts", F.timestamp_seconds("t")).withWatermark("ts", "0 seconds")
    out = sessions_stream(stream, ["word"], "ts", 20, timeout="event")
    run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out")
               .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    got = sorted((r["word"], r["s"] - 1000, r["e"] - 1000, r["count"]) for r in spark.read.parquet(f"{scratch}/out").select(
        "word", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"),
        "count").collect())
    # Sessions still open when the input ends are not emitted in append mode.
    assert ("a", 0, 40, 3) in got and ("b", 5, 25, 1) in got
    assert all(e - s >= 20 for _, s, e, _ in got)
