"""Replayed feeds: positions, restarts and the rate of each lane."""

import time

import pytest
from pyspark.sql import functions as F

from rillet.sources import replay
from rillet.streaming.jobs import start_copy


def _recorded(spark, folder):
    # A made-up feed of three lanes, one of them without a name; ties in t are ordered by n.
    rows = [(n, [0, 0, 0, 7, None][n % 5], n // 4, None if n % 3 else "x") for n in range(200)]
    df = spark.createDataFrame(rows, "n long, lane int, t long, s string").withColumn("at", F.timestamp_seconds("t"))
    replay.record_feed(df, "lane", ["t", "n"], F.col("t"), folder, block_rows=50)
    want, seen = set(), {}
    for n, lane, t, s in rows:
        seen[lane] = seen.get(lane, 0) + 1
        want.add((n, lane, t, s, seen[lane]))
    return want


def _rows(spark, out):
    return [(r.n, r.lane, r.t, r.s, r.position) for r in spark.read.parquet(out).where(F.unix_seconds("at") == F.col("t")).collect()]


def test_a_rate_needs_a_clock(spark, scratch):
    with pytest.raises(ValueError):
        replay.replay_feed(spark, scratch)
