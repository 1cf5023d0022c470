"""Plan checks: batch jobs stay in the JVM, and a hot key is never handled
by a single task in the ordered operators."""

import pytest
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.plans import activity, orders, queue, users, words

BATCH_JOBS = [
    words.batch_word_count, words.word_rolling_reduce_no_stop_word, words.word_count_window_sliding,
    words.word_arrival_session, words.word_count_hash_upsert, orders.order_money_rolling_sum,
    orders.user_max_money_record, orders.retract_user_money_totals, orders.late_order_labels,
    orders.order_count_window_tumbling, orders.order_dedup_first_arrival,
    queue.parse_triples_quarantine, users.read_partitioned_users, activity.url_visit_sessions,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_have_no_python_evaluation(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_hot_key_is_spread_over_tasks(spark):
    # Made-up feed where one key holds most rows, spread over 40 seconds.
    n = 4000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 7).alias("k"),
        F.col("id").alias("s"), F.timestamp_seconds(F.col("id") / 100).alias("ts"))
    out = keyed_scan(df, ["k"], ["ts", "s"], [Running("n", "count", F.lit(1))], time_chunk("ts", 1))
    tasks = (out.where(F.col("k") == 0).select(F.spark_partition_id().alias("p"))
             .distinct().count())
    assert tasks > 1
    hot = out.where(F.col("k") == 0).agg(F.max("n"), F.count(F.lit(1))).first()
    assert hot[0] == hot[1]


KEYED_JOBS = [words.word_rolling_reduce_no_stop_word, words.word_count_window_tumbling,
              words.word_arrival_session, orders.order_money_rolling_sum,
              orders.user_max_money_record, orders.retract_user_money_totals,
              orders.order_count_window_sliding, activity.url_visit_sessions]


@pytest.mark.parametrize("job", KEYED_JOBS, ids=lambda j: j.__name__)
def test_keyed_jobs_never_gather_into_one_partition(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan, plan


def test_global_order_gathers_only_chunk_summaries(spark, sf0001):
    plan = orders.late_order_labels(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    single = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert len(single) >= 1
    for at in single:
        depth = len(lines[at]) - len(lines[at].lstrip(" :+-"))
        subtree = []
        for line in lines[at + 1:]:
            if len(line) - len(line.lstrip(" :+-")) <= depth:
                break
            subtree.append(line)
        first = next(x for x in subtree if "HashAggregate" in x or "Scan" in x)
        assert "HashAggregate" in first, plan


def test_narrow_chunks_spread_a_burst(spark):
    # Made-up burst: one key's rows all fall in the same second.
    n = 3000
    df = spark.range(n).select(F.lit(1).alias("k"), F.col("id").alias("s"),
                               F.timestamp_micros(F.col("id") * 100).alias("ts"))
    out = keyed_scan(df, ["k"], ["ts", "s"], [Running("n", "count", F.lit(1))],
                     time_chunk("ts", 0.01))
    tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
    assert sorted(r.n for r in out.collect()) == list(range(1, n + 1))


def _scan_lines(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_filters_reach_the_scan(spark, sf0001):
    scans = _scan_lines(orders.filter_money_threshold(spark, sf0001))
    assert scans and all("GreaterThan(money,10)" in s for s in scans)


@pytest.mark.parametrize("job,allowed", [
    (words.batch_word_count, {"line"}),
    (orders.order_money_rolling_sum, {"seq", "user_id", "money", "arrival_ts"}),
    (orders.late_order_labels, {"seq", "event_time", "arrival_ts"}),
    (activity.url_visit_sessions, {"username", "visit_ts"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_scans_read_only_needed_columns(spark, sf0001, job, allowed):
    import re
    for scan in _scan_lines(job(spark, sf0001)):
        cols = set(re.findall(r"(\w+):", scan.split("ReadSchema: struct<", 1)[1]))
        assert cols <= allowed, (cols, scan)
