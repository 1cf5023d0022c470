"""Running values on streams and streams written to several tables: any cut of the input and a
stop at any point give the rows of a plain loop. All rows are made up here."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rillet.operators.scan import Running, time_chunk
from rillet.streaming import jobs
from rillet.streaming.recovery import run_to_end
from rillet.streaming.scan import count_windows_writer, read_running, running_writer

ONCE = {"availableNow": True}
START = datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(2)
    return [(i, rng.choice([0, 0, 0, 0, 1, 2, None]), rng.choice([None, *range(20)]), START + timedelta(milliseconds=70 * i)) for i in range(400)]


def plain(orders):
    state, out = {}, {}
    for seq, user, money, at in orders:
        n, total, best = state.get(user, (0, None, None))
        after = total if money is None else (total or 0) + money
        if money is not None and (best is None or money > best[0]):
            best = (money, seq, at)
        state[user] = (n + 1, after, best)
        out[seq] = (user, n, total, after, best)
    return out


def feed(spark, orders, folder, cuts, start):
    """Land the orders in ``cuts`` files and run the query that ``start`` attaches after each."""
    schema = "seq long, user_id int, money int, arrival_ts timestamp"
    for i in range(cuts):
        part = orders[len(orders) * i // cuts:len(orders) * (i + 1) // cuts]
        spark.createDataFrame(part, schema).repartition(2).write.parquet(f"{folder}/in/b{i}")
        run_to_end(start(spark.readStream.schema(schema).parquet(f"{folder}/in/*")))


@pytest.mark.parametrize("cuts", [1, 5])
def test_running_values_equal_a_loop(spark, orders, scratch, cuts):
    feed(spark, orders, scratch, cuts, lambda s: jobs.start_running_money(s, f"{scratch}/sum", f"{scratch}/ck1", ONCE))
    feed(spark, [], f"{scratch}/none", 1, lambda s: jobs.start_running_money(s, f"{scratch}/empty", f"{scratch}/ck0", ONCE))
    want = plain(orders)
    assert {r.seq: (r.user_id, r.running_money) for r in read_running(spark, f"{scratch}/sum").collect()} == {
        s: (w[0], w[3]) for s, w in want.items()}


def test_best_records_and_changelogs_equal_a_loop(spark, orders, scratch):
    both = lambda s: (run_to_end(jobs.start_max_records(s, f"{scratch}/best", f"{scratch}/ck1", ONCE)),
                      jobs.start_money_changelog(s, f"{scratch}/log", f"{scratch}/ck2", ONCE))[1]
    feed(spark, orders, scratch, 3, both)
    want = plain(orders)
    got = {r.seq: (r.max_money, r.max_seq, r.max_arrival_ts) for r in read_running(spark, f"{scratch}/best").collect()}
    assert got == {s: w[4] or (None, None, None) for s, w in want.items()}
    log = sorted((r.seq, r.is_add, r.total) for r in read_running(spark, f"{scratch}/log").collect())
    assert [x[:2] for x in log] == [(s, a) for s, w in sorted(want.items()) for a in ([False, True] if w[1] else [True])]
    assert {x[::2] for x in log if not x[1]} == {(s, w[2]) for s, w in want.items() if w[1]}


def test_batches_run_again_and_compacted_totals_change_nothing(spark, orders, scratch):
    measures = [Running("n", "count", F.lit(1)), Running("low", "min", F.col("money"), inclusive=False)]
    write = running_writer(["user_id"], ["arrival_ts", "seq"], measures, time_chunk("arrival_ts"), f"{scratch}/out", compact_every=2)
    for i in range(8):
        batch = spark.createDataFrame(orders[50 * i:50 * i + 50], "seq long, user_id int, money int, arrival_ts timestamp")
        write(batch, i)
        if i in (2, 3):
            write(batch, i)
    got = {r.seq: (r.n, r.low) for r in read_running(spark, f"{scratch}/out").collect()}
    seen = {}
    for seq, user, money, _ in orders:
        n, low = seen.get(user, (0, None))
        assert got[seq] == (n + 1, low)
        seen[user] = (n + 1, low if money is None else money if low is None else min(low, money))


def test_count_windows_of_one_busy_user_are_shared_by_tasks(spark, scratch):
    # Made-up orders: one user places most of them, one has none but null money, one has no id.
    made = [(i, (7, 7, 7, None, 7, 8)[i % 6], None if i % 6 == 5 or i % 7 == 0 else i, START + timedelta(seconds=i // 3)) for i in range(600)]
    schema = "seq long, user_id int, money int, arrival_ts timestamp"
    write = count_windows_writer(["user_id"], ["arrival_ts", "seq"], "money", 5, 3, time_chunk("arrival_ts"), f"{scratch}/out",
                                 carry=["seq"], compact_every=2)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        for i, (a, b) in enumerate([(0, 1), (1, 4), (4, 300), (300, 302), (302, 302), (302, 600)]):
            for _ in range(2 if i in (2, 3) else 1):  # run again after a failure
                write(spark.createDataFrame(made[a:b], schema), i)
    finally:
        spark.conf.set(coalesce, before)
    seen, want = {}, {}
    for seq, user, money, _ in made:
        values = seen.setdefault(user, [])
        values.append(money)
        if len(values) % 3 == 0:
            known = [v for v in values[-5:] if v is not None]
            want[seq] = (user, len(values), sum(known) if known else None)
    found = read_running(spark, f"{scratch}/out").select("*", F.input_file_name().alias("file")).collect()
    assert len(found) == len(want) and {r.seq: (r.user_id, r.k, r.total) for r in found} == want
    assert len({r.file for r in found if r.user_id == 7 and r.seq >= 302}) > 1


def test_a_stop_before_the_commit_loses_and_doubles_nothing(spark, scratch):
    values = [("pairs", "a,1"), ("pairs", "a,"), ("pairs", None), ("triples_ms", "a,b,1772409600123"), ("triples_ms", "a,b, x"),
              ("triples_s", "a,b, 1772409600 ,more"), ("triples_s", "a,b,999999999999"), ("triples_s", ",,"), ("other", "a,b")]
    schema = "topic string, part_no int, msg_offset long, msg_ts timestamp, value string"
    failed = []

    def stop_once(batch):
        if batch == 1 and not failed:
            failed.append(batch)
            raise RuntimeError("made-up stop")

    for i in range(3):
        again = [(t, 0, n, START, v) for n, (t, v) in enumerate(values)]  # delivered every time
        own = [(t, 1, 100 * i + n, START, v) for n, (t, v) in enumerate(values)]
        spark.createDataFrame(again + own, schema).where("topic <> 'other'").write.parquet(f"{scratch}/in/b{i}")
        start = lambda: jobs.start_topic_tables(spark.readStream.schema(schema).parquet(f"{scratch}/in/*"), f"{scratch}/out", f"{scratch}/ck",
                                                ONCE, stop_once)
        if i == 1:
            with pytest.raises(Exception, match="made-up stop"):
                run_to_end(start())
            assert jobs.read_topic_tables(spark, f"{scratch}/out").count() == 16
        run_to_end(start())
    rows = jobs.read_topic_tables(spark, f"{scratch}/out").collect()
    assert len(rows) == len({(r.topic, r.part_no, r.msg_offset) for r in rows}) == 8 * 4
    found = {(r.value, r.reason, r.table) for r in rows if r.reason}
    assert found == {("a,", "fields", "quarantine"), (None, "null", "quarantine"), ("a,b, x", "number", "quarantine"),
                     ("a,b,999999999999", "time", "quarantine"), (",,", "fields", "quarantine")}
    assert {(r.table, r.f0, r.f1, r.event_ts) for r in rows if not r.reason} == {
        ("pairs", "a", "1", None), ("triples_ms", "a", "b", START + timedelta(milliseconds=123)), ("triples_s", "a", "b", START)}
