import pytest
from pyspark.sql import functions as F

from rillet.operators import keyed
from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.plans import orders
from tests.compare import assert_same, duck

CASES = [
    ("order_money_grouped_sum", orders.GROUPED_SUM_SQL),
    ("order_money_rolling_sum", orders.ROLLING_SUM_SQL),
    ("user_running_max_money", orders.RUNNING_MAX_SQL),
    ("user_max_money_record", orders.MAX_RECORD_SQL),
    ("retract_user_money_totals", orders.RETRACT_SQL),
    ("order_dedup_first_arrival", orders.DEDUP_SQL),
    ("route_money_parity", orders.PARITY_SQL),
    ("filter_money_threshold", orders.THRESHOLD_SQL),
    ("user_money_tumbling_event", orders.TUMBLING_EVENT_SQL),
    ("late_order_labels", orders.LATE_LABELS_SQL),
    ("order_money_sliding_event", orders.SLIDING_EVENT_SQL),
    ("order_arrival_tumbling", orders.ARRIVAL_TUMBLING_SQL),
    ("order_count_window_tumbling", orders.COUNT_TUMBLING_SQL),
    ("order_count_window_sliding", orders.COUNT_SLIDING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_order_jobs_match_sql(spark, data_root, name, sql, dataset):
    tables = f"{data_root}/{dataset}"
    assert assert_same(getattr(orders, name)(spark, tables), sql, tables) > 0


def test_scan_equals_plain_window_with_tiny_chunks(spark):
    # Made-up rows: one hot key, a null key, nulls in the value, and ties in time.
    rows = [(k, t, s, v) for s, (k, t, v) in enumerate(
        [(1, 0, 5), (1, 0, None), (None, 1, 2), (1, 2, 7), (2, 2, 1), (None, 3, None),
         (1, 3, 7), (1, 9, 1), (2, 9, None), (1, 10, 3)])]
    df = spark.createDataFrame(rows, "k int, t long, s long, v int") \
        .withColumn("ts", F.timestamp_seconds("t"))
    for secs in (0.5, 1, 3, 1000):
        got = keyed_scan(df, ["k"], ["ts", "s"], [
            Running("sum", "sum", F.col("v").cast("long")),
            Running("cnt_before", "count", F.lit(1), inclusive=False),
            Running("mx", "max", F.col("v"))], time_chunk("ts", secs))
        got = {r["s"]: (r["sum"], r["cnt_before"], r["mx"]) for r in got.collect()}
        want = {}
        state = {}
        for k, t, s, v in rows:
            tot, n, mx = state.get(k, (None, 0, None))
            new_tot = tot if v is None else (v if tot is None else tot + v)
            new_mx = mx if v is None else (v if mx is None else max(mx, v))
            want[s] = (new_tot, n, new_mx)
            state[k] = (new_tot, n + 1, new_mx)
        assert got == want, secs


def test_max_record_ties_keep_earliest(spark):
    df = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 5, "b"), (1, 3, None, "c")],
                               "k int, s long, v int, id string") \
        .withColumn("ts", F.timestamp_seconds("s"))
    out = keyed.running_max_record(df, ["k"], ["ts", "s"], "v", [-F.col("s")], ["id"],
                                   time_chunk("ts", 1))
    assert [r["best"]["id"] for r in out.orderBy("s").collect()] == ["a", "a", "a"]


def test_late_labels_follow_the_formula(spark):
    # (time s, value) batches {(1,1),(8,2)}, {(2,4)}, {(30,8)}: window 0 keeps only 1.
    from rillet.operators.lateness import label_late
    rows = [(1, 1000, 1), (2, 8000, 2), (3, 2000, 4), (4, 30000, 8)]
    df = spark.createDataFrame(rows, "seq long, event_time long, v int") \
        .withColumn("arrival_ts", F.timestamp_seconds("seq"))
    out = label_late(df, "event_time", ["arrival_ts", "seq"], "arrival_ts", 5000, 3000)
    late = {r["seq"]: r["is_late"] for r in out.collect()}
    assert late == {1: False, 2: False, 3: True, 4: False}


def test_rebalance_profile_counts(spark, sf001):
    prof = orders.rebalance_partition_profile(spark, sf001, partitions=4).toPandas()
    kept = duck("SELECT count(*) AS n FROM order_events WHERE money > 10", sf001).n[0]
    assert prof[prof.stage == "before"].rows.sum() == kept
    after = prof[prof.stage == "after"]
    assert after.rows.sum() == kept and len(after) == 4
    assert after.rows.max() - after.rows.min() <= 1


def test_approx_distinct_users(spark, sf001):
    got = orders.approx_distinct_users_per_hour(spark, sf001).toPandas()
    exact = duck("""SELECT make_timestamptz(event_time // 3600000 * 3600000000) AS window_start,
                    count(DISTINCT user_id) AS n FROM order_events
                    WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""", sf001)
    got["window_start"] = got.window_start.astype("datetime64[us]")
    exact["window_start"] = exact.window_start.dt.tz_localize(None).astype("datetime64[us]")
    m = got.merge(exact, on="window_start")
    assert len(m) == len(exact) == len(got)
    assert ((m.distinct_users - m.n).abs() <= 0.05 * m.n).all()


def test_late_rows_from_a_later_batch(spark):
    # (time s, money) in arrival order; the row at 2 s arrives after 9 s was seen.
    from rillet.operators.lateness import label_late
    rows = [(1, 1000, 1), (2, 8000, 2), (3, 9000, 16), (4, 2000, 4), (5, 5000, 32), (6, 30000, 8)]
    df = spark.createDataFrame(rows, "seq long, event_time long, money int") \
        .withColumn("arrival_ts", F.timestamp_seconds("seq"))
    out = label_late(df, "event_time", ["arrival_ts", "seq"], "arrival_ts", 5000, 3000)
    kept = out.where(~F.col("is_late"))
    sums = {r.s: r.m for r in kept.groupBy(F.unix_seconds("window_start").alias("s"))
            .agg(F.sum("money").alias("m")).collect()}
    assert sums == {0: 1, 5: 50, 30: 8}
    assert out.where("is_late").count() == 1
