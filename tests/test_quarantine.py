"""Bad records go to a table of their own; printing and restarts keep every row."""

import glob
import subprocess
import sys

from pyspark.sql import functions as F

from rillet.plans import queue
from rillet.sinks.tables import write_quarantine
from rillet.streaming import jobs
from rillet.streaming.recovery import run_to_end

# Made-up triples: valid, a null, too few fields, no number, a number beyond 64 bits, a time beyond what a timestamp holds.
VALUES = ["a,b,5", None, "a,b", "a,b,x", "a,b,99999999999999999999", "a,b,1772409600000000", "a,b, 7 ,more"]


def test_good_and_bad_triples_are_the_input(spark):
    recs = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(VALUES)],
                                 "topic string, part_no int, msg_offset long, value string")
    good = queue.parse_triples(recs, "s").select("f0", "f1", F.unix_seconds("ts")).collect()
    bad = write_quarantine(queue.quarantine(recs, lambda: queue.triple_reason("s")), "test")
    assert sorted(tuple(r) for r in good) == [("a", "b", 5), ("a", "b", 7)]
    assert {r.msg_offset: r.reason for r in bad.collect()} == {
        1: "null", 2: "fields", 3: "number", 4: "number", 5: "range"}


def test_restarted_running_count_writes_on_into_its_folder(spark, scratch):
    schema = "line_id long, line string, arrival_ts timestamp"
    folders = set()
    for i, start in enumerate(["2026-01-01 00:00:00", "2026-01-01 00:00:05"]):
        spark.createDataFrame([(i, "x y x")], "line_id long, line string").withColumn(
            "arrival_ts", F.lit(start).cast("timestamp")).write.parquet(f"{scratch}/in/b{i}")
        lines = spark.readStream.schema(schema).parquet(f"{scratch}/in/*")
        q, folder = jobs.start_running_word_count(lines, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})
        run_to_end(q)
        folders.add(folder)
    assert len(folders) == 1 and len(glob.glob(f"{scratch}/out/*")) == 1
    rows = jobs.read_running_counts(spark, *folders).where("word = 'x'").collect()
    assert sorted(r["count"] for r in rows) == [1, 2, 3, 4]


def test_rows_are_printed_by_their_tasks():
    job = """
from rillet.session import build_session
from rillet.sinks.console import print_rows
spark = build_session("local[1]", 1)
print_rows(spark.createDataFrame([(1, None), (2, "b")], "n int, s string").coalesce(1), "shown")
spark.stop()
"""
    done = subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, timeout=120, check=True)
    assert "shown:1> (1,null)" in done.stdout + done.stderr and "shown:1> (2,b)" in done.stdout + done.stderr
