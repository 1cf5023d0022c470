"""Small made-up inputs pinning the semantics of windows, sessions and
parsing rules."""

import pytest
from pyspark.sql import functions as F
from rillet.plans import queue


def _records(spark, values):
    rows = [("pairs", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, value string") \
        .withColumn("msg_ts", F.current_timestamp())


def test_pairs_rules(spark):
    good = queue.parse_pairs(_records(spark, ["a", "a,", "a,1,x", None, ""]))
    assert [(r.f0, r.f1) for r in good.collect()] == [("a", "1")]
    with pytest.raises(Exception, match="bad record"):
        queue.parse_pairs(_records(spark, ["a,1", "a"]), strict=True).collect()


def test_triple_reasons(spark):
    vals = [None, "a,b", "a,b,", "a,b, 12 ", "a,b,x1", "a,b,99999999999999999999", "a,b,+7,extra",
            ",,"]
    recs = _records(spark, vals).withColumn("topic", F.lit("triples_s"))
    bad = {r.msg_offset: r.reason for r in queue.quarantine(recs, queue.triple_reason).collect()}
    assert bad == {0: "null", 1: "fields", 2: "fields", 4: "number", 5: "number", 7: "fields"}
    good = queue.parse_triples(recs, "s").select("f0", F.unix_seconds("ts").alias("t")).collect()
    assert sorted((r.f0, r.t) for r in good) == [("a", 7), ("a", 12)]
