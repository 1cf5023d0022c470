"""Property tests: the chunked scans and count windows equal brute-force
folds for random feeds, chunk widths and window shapes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.scan import Running, chunk_large_keys, keyed_scan, time_chunk

ROW = st.tuples(st.sampled_from([0, 1, 2, 3, 4, 5, None]), st.integers(0, 12),
                st.one_of(st.none(), st.integers(-5, 50)))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(k, t, s, v) for s, (k, t, v) in enumerate(rows)]
    return data, spark.createDataFrame(data, "k int, t long, s long, v int") \
        .withColumn("ts", F.timestamp_seconds("t"))


def _ordered(data):
    return sorted(data, key=lambda r: (r[1], r[2]))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40), width=st.sampled_from([0.5, 1, 2, 5, 100]),
       factor=st.sampled_from([None, 2, 3]))
def test_scan_equals_brute_force(spark, rows, width, factor):
    data, df = _frame(spark, rows)
    v = F.col("v").cast("long")
    out = keyed_scan(df, ["k"], ["ts", "s"], [
        Running("sum", "sum", v), Running("before", "sum", v, inclusive=False),
        Running("n", "count", F.lit(1)), Running("mx", "max", F.col("v")),
        Running("mn_before", "min", F.col("v"), inclusive=False)], time_chunk("ts", width),
        carry_factor=factor)
    got = {r["s"]: (r["sum"], r["before"], r["n"], r["mx"], r["mn_before"]) for r in out.collect()}
    want, state = {}, {}
    for k, t, s, val in _ordered(data):
        tot, n, mx, mn = state.get(k, (None, 0, None, None))
        new_tot = tot if val is None else (val if tot is None else tot + val)
        new_mx = mx if val is None else (val if mx is None else max(mx, val))
        new_mn = mn if val is None else (val if mn is None else min(mn, val))
        want[s] = (new_tot, tot, n + 1, new_mx, mn)
        state[k] = (new_tot, n + 1, new_mx, new_mn)
    assert got == want


def test_only_the_largest_keys_are_cut_into_chunks(spark):
    # 500 keys of equal size and one that holds half of all rows.
    df = spark.range(4000).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000).alias("k"),
                                  F.timestamp_seconds("id").alias("ts"))
    cut = chunk_large_keys(df, "k", time_chunk("ts", 100), "chunk")
    keys = {r.k for r in cut.where("chunk is not null").select("k").distinct().collect()}
    assert keys == {-1, 1, 3, 5}  # as many as there are shuffle partitions, equal ones by key
    assert cut.count() == 4000
    assert cut.where("k = -1").select("chunk").distinct().count() == 40
    assert cut.where("k > 5 and chunk is not null").count() == 0
