import pytest
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.streaming.recovery import run_to_end, state_partitions
from rillet.streaming.state import StreamRunning, keyed_running_stream

# Made-up feed: a hot key, a null key, null values, two rows at one instant.
ROWS = [(1, 0, 5), (1, 0, None), (None, 1, 2), (1, 2, 7), (2, 2, 1), (None, 3, None),
        (1, 3, 7), (1, 9, 1), (2, 9, None), (1, 10, 3), (2, 11, 4), (1, 12, None)]
SCHEMA = "k int, t long, s long, v int"


def _rows():
    return [(k, t, s, v) for s, (k, t, v) in enumerate(ROWS)]


def _add(a, b):
    return a + b


MEASURES = [StreamRunning("n", "count"), StreamRunning("n_before", "count", inclusive=False),
            StreamRunning("tot", "sum", "v"), StreamRunning("before", "sum", "v", inclusive=False),
            StreamRunning("mx", "max", "v"), StreamRunning("folded", "reduce", "v", fn=_add)]


def _batch_truth(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).withColumn("ts", F.timestamp_seconds("t"))
    v = F.col("v").cast("long")
    out = keyed_scan(df, ["k"], ["ts", "s"], [
        Running("n", "count", F.lit(1)), Running("n_before", "count", F.lit(1), inclusive=False),
        Running("tot", "sum", v), Running("before", "sum", v, inclusive=False),
        Running("mx", "max", v), Running("folded", "sum", v)], time_chunk("ts", 2))
    return {r["s"]: tuple(r[m.name] for m in MEASURES) for r in out.collect()}


@pytest.mark.parametrize("cuts,rocksdb", [([12], False), ([3, 9], True), ([1, 2, 5, 11], False)])
def test_stream_equals_batch_for_any_cut(spark, scratch, cuts, rocksdb):
    truth = _batch_truth(spark)
    rows = _rows()
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/b{i:03d}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    stream = stream.withColumn("ts", F.timestamp_seconds("t"))
    out = keyed_running_stream(stream, ["k"], ["ts", "s"], MEASURES, ["s", "k"])
    with state_partitions(spark, 2, rocksdb=rocksdb):
        q = (out.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    run_to_end(q)
    got = {r["s"]: tuple(r[m.name] for m in MEASURES)
           for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == truth
