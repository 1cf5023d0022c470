from pyspark.sql import functions as F

from rillet.plans import words
from rillet.sources.tables import TEXT_LINES, read_table
from rillet.streaming.jobs import rolling_reduce_stream
from rillet.streaming.recovery import run_to_end, state_partitions


def test_rolling_reduce_stream_equals_batch(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "text_lines")
    lo, hi = lines.select(F.min("arrival_ts"), F.max("arrival_ts")).first()
    cuts = [lo + (hi - lo) * f for f in (0.3, 0.7)]
    spans = [F.col("arrival_ts") < cuts[0],
             (F.col("arrival_ts") >= cuts[0]) & (F.col("arrival_ts") < cuts[1]),
             F.col("arrival_ts") >= cuts[1]]
    for i, cond in enumerate(spans):
        lines.where(cond).coalesce(1).write.parquet(f"{scratch}/in/b{i:03d}")
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    with state_partitions(spark, 2):
        q = (rolling_reduce_stream(stream).writeStream.format("parquet")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start())
    run_to_end(q)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in words.word_rolling_reduce_no_stop_word(spark, sf0001).collect())
    assert got == want and len(got) > 0
