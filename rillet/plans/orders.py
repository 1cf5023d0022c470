"""Order-feed jobs: totals, running values per user, changelogs, routing,
de-duplication, event-time and arrival-time windows and lateness.

The feed's arrival order is (arrival_ts, seq). Money sums are 64-bit. A null
user_id is a key of its own. Running results use arrival-time chunks of
CHUNK_SECONDS so a hot user is never handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators import keyed, routing
from rillet.operators.fold import keyed_fold
from rillet.operators.lateness import label_late
from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.operators.windows import (
    count_window_sliding, count_window_tumbling, row_numbers, time_window_agg)
from rillet.session import job_folder
from rillet.sinks.console import print_rows
from rillet.sources.tables import read_table

ARRIVAL_ORDER = ["arrival_ts", "seq"]
# Arrival-time chunks of the ordered operators; hot chunks are re-cut by
# the millisecond.
CHUNK_SECONDS = 1.0
# Event-time window of the late-order jobs and the disorder it tolerates.
WINDOW_MS = 5_000
DELAY_MS = 3_000


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def _chunk():
    return time_chunk("arrival_ts", CHUNK_SECONDS)



def _money_sum():
    return F.sum(F.col("money").cast("long"))


def order_money_grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and total money per user over the whole feed."""
    return keyed.grouped_sum(orders(spark, tables_dir), ["user_id"], "money",
                             count_name="orders", sum_name="money_total")


GROUPED_SUM_SQL = """
SELECT user_id, count(*)::BIGINT AS orders, sum(money)::BIGINT AS money_total
FROM order_events GROUP BY user_id
"""


#: Checksums are remainders of this prime.
CHECKSUM_MODULUS = 1_000_000_007


def next_checksum(a, b):
    """Fold two (orders, checksum) records; the result depends on their order."""
    return a.orders + b.orders, (31 * a.checksum + b.checksum) % CHECKSUM_MODULUS


def user_order_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and checksum of each user. Two replays of the feed delivered the same orders in
    the same order if all checksums are equal."""
    record = {"orders": F.lit(1).cast("long"), "checksum": F.pmod("seq", F.lit(CHECKSUM_MODULUS))}
    return keyed_fold(orders(spark, tables_dir), ["user_id"], ARRIVAL_ORDER, record, next_checksum)


ORDER_CHECKSUM_SQL = """
SELECT user_id, count(*)::BIGINT AS orders,
       list_reduce(list(seq % 1000000007 ORDER BY arrival_ts, seq),
                   lambda a, b: (31 * a + b) % 1000000007)::BIGINT AS checksum
FROM order_events GROUP BY user_id
"""


def order_money_rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every order, its user's running money total in arrival order."""
    df = orders(spark, tables_dir).select("seq", "user_id", "money", "arrival_ts")
    out = keyed.running_sum(df, ["user_id"], ARRIVAL_ORDER, "money", _chunk(), "running_money")
    return out.select("seq", "user_id", "running_money")


ROLLING_SUM_SQL = """
SELECT seq, user_id, sum(money) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq
                                      ROWS UNBOUNDED PRECEDING)::BIGINT AS running_money
FROM order_events
"""


def user_running_max_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every order, its user's largest money so far (null while unset)."""
    df = orders(spark, tables_dir).select("seq", "user_id", "money", "arrival_ts")
    out = keyed.running_max(df, ["user_id"], ARRIVAL_ORDER, "money", _chunk(), "max_money")
    return out.select("seq", "user_id", "max_money")


RUNNING_MAX_SQL = """
SELECT seq, user_id, max(money) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq
                                      ROWS UNBOUNDED PRECEDING) AS max_money
FROM order_events
"""


def user_max_money_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every order, the record with its user's largest money so far;
    the earliest record wins ties."""
    df = orders(spark, tables_dir).select("seq", "user_id", "money", "arrival_ts",
                                          "order_id", "event_time")
    tie = [-F.unix_micros("arrival_ts"), -F.col("seq")]
    out = keyed.running_max_record(df, ["user_id"], ARRIVAL_ORDER, "money", tie,
                                   ["seq", "order_id", "event_time"], _chunk())
    return out.select("seq", "user_id", F.col("best.seq").alias("best_seq"),
                      F.col("best.order_id").alias("best_order_id"),
                      F.col("best.money").alias("best_money"),
                      F.col("best.event_time").alias("best_event_time"))


MAX_RECORD_SQL = """
WITH b AS (
  SELECT seq, user_id,
         max(CASE WHEN money IS NOT NULL THEN
             {'m': money, 'a': -epoch_us(arrival_ts), 's': -seq, 'id': order_id, 'et': event_time} END)
           OVER (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS r
  FROM order_events)
SELECT seq, user_id, -r.s AS best_seq, r.id AS best_order_id, r.m AS best_money,
       r.et AS best_event_time FROM b
"""


def retract_user_money_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of per-user money totals: retract the old, add the new."""
    df = orders(spark, tables_dir).select("seq", "user_id", "money", "arrival_ts")
    return keyed.retract_changelog(df, ["user_id"], ARRIVAL_ORDER, "money", _chunk(),
                                   carry=["seq", "user_id"])


RETRACT_SQL = """
WITH r AS (
  SELECT seq, user_id,
         count(*) OVER w - 1 AS n_before,
         sum(money) OVER w AS after,
         sum(money) OVER (PARTITION BY user_id ORDER BY arrival_ts, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM order_events
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING))
SELECT seq, user_id, false AS is_add, before::BIGINT AS total FROM r WHERE n_before > 0
UNION ALL
SELECT seq, user_id, true AS is_add, after::BIGINT AS total FROM r
"""


def order_dedup_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order_id: its first delivery and the number of deliveries."""
    df = orders(spark, tables_dir)
    out = keyed.first_delivery(df, "order_id", ARRIVAL_ORDER, ["user_id", "money", "event_time"])
    return out.select("order_id", "user_id", "money", "event_time", "arrival_ts", "seq",
                      "deliveries")


DEDUP_SQL = """
SELECT order_id, first(user_id ORDER BY arrival_ts, seq) AS user_id,
       first(money ORDER BY arrival_ts, seq) AS money,
       first(event_time ORDER BY arrival_ts, seq) AS event_time,
       min(arrival_ts) AS arrival_ts, first(seq ORDER BY arrival_ts, seq) AS seq,
       count(*)::BIGINT AS deliveries
FROM order_events GROUP BY order_id
"""


def parity_rules() -> dict:
    """Named outputs of the parity router; null money meets neither rule."""
    return {"even": F.pmod(F.col("money"), F.lit(2)) == 0,
            "odd": F.pmod(F.col("money"), F.lit(2)) != 0}


def route_money_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route orders to the side outputs even and odd by the parity of money.

    The input is read once: one write delivers every output into its own
    folder. The result is every routed row with the output it went to, read
    back from those folders; nothing goes to a main output.
    """
    df = orders(spark, tables_dir).select("seq", "money")
    path = job_folder(spark, "parity_outputs")
    routing.write_side_outputs(routing.tag_outputs(df, parity_rules()), path)
    return spark.read.parquet(path).select("seq", "money", "output")


PARITY_SQL = """
SELECT seq, money, CASE WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS output
FROM order_events WHERE money IS NOT NULL
"""


def filter_money_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose money is greater than 10, unchanged."""
    return orders(spark, tables_dir).where(F.col("money") > 10)


THRESHOLD_SQL = "SELECT * FROM order_events WHERE money > 10"


def rebalance_partition_profile(spark: SparkSession, tables_dir: str,
                                partitions: int = 4) -> DataFrame:
    """Rows per task of the money > 10 orders, before and after a round-robin
    rebalance over ``partitions`` tasks."""
    kept = orders(spark, tables_dir).where(F.col("money") > 10).select("seq")
    before = routing.partition_profile(kept, "before")
    after = routing.partition_profile(routing.rebalance(kept, partitions), "after")
    return before.unionByName(after)


def user_money_tumbling_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money per user per 5 s event-time window, late orders dropped. Every window is printed once, when
    all of the feed is read and it is closed."""
    df = orders(spark, tables_dir).select("user_id", "money", "event_time", "arrival_ts", "seq")
    labelled = label_late(df, "event_time", ARRIVAL_ORDER, "arrival_ts", WINDOW_MS, DELAY_MS,
                         CHUNK_SECONDS)
    kept = labelled.where(F.col("is_late") == F.lit(False))
    out = kept.groupBy("user_id", "window_start").agg(
        _money_sum().alias("money"), F.count(F.lit(1)).alias("orders"))
    end = F.col("window_start") + F.expr("INTERVAL 5 SECONDS")
    path = job_folder(spark, "closed_windows")
    out.select("user_id", "window_start", end.alias("window_end"), "money", "orders").write.parquet(path)
    closed = spark.read.parquet(path)
    print_rows(closed, "window")
    return closed


_LATE_BASE = """
WITH m AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM order_events),
l AS (
  SELECT *, event_time // 5000 * 5000 AS ws,
         CASE WHEN event_time IS NULL THEN NULL
              WHEN prev_max IS NULL THEN false
              ELSE prev_max - 3000 >= event_time // 5000 * 5000 + 5000 END AS is_late
  FROM m)
"""

TUMBLING_EVENT_SQL = _LATE_BASE + """
SELECT user_id, make_timestamptz(ws * 1000) AS window_start,
       make_timestamptz(ws * 1000 + 5000000) AS window_end,
       sum(money)::BIGINT AS money, count(*)::BIGINT AS orders
FROM l WHERE is_late = false GROUP BY user_id, ws
"""


def late_order_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its 5 s window start and whether it would be late."""
    df = orders(spark, tables_dir).select("seq", "event_time", "arrival_ts")
    out = label_late(df, "event_time", ARRIVAL_ORDER, "arrival_ts", WINDOW_MS, DELAY_MS,
                         CHUNK_SECONDS)
    return out.select("seq", "window_start", "is_late")


LATE_LABELS_SQL = _LATE_BASE + """
SELECT seq, make_timestamptz(ws * 1000) AS window_start, is_late FROM l
"""


def order_money_sliding_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money per user in 10 s event-time windows sliding every 5 s."""
    df = orders(spark, tables_dir).where(F.col("event_time").isNotNull()) \
        .select("user_id", "money", F.timestamp_millis("event_time").alias("ts"))
    return time_window_agg(df, ["user_id"], "ts", "10 seconds", "5 seconds",
                           [_money_sum().alias("money"), F.count(F.lit(1)).alias("orders")])


SLIDING_EVENT_SQL = """
WITH two AS (
  SELECT user_id, money, event_time // 5000 - s AS b
  FROM order_events, (VALUES (0), (1)) v(s) WHERE event_time IS NOT NULL)
SELECT user_id, make_timestamptz(b * 5000000) AS window_start,
       make_timestamptz(b * 5000000 + 10000000) AS window_end,
       sum(money)::BIGINT AS money, count(*)::BIGINT AS orders
FROM two GROUP BY user_id, b
"""


def order_arrival_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money per user per 5 s window of arrival (processing) time."""
    df = orders(spark, tables_dir).select("user_id", "money", "arrival_ts")
    return time_window_agg(df, ["user_id"], "arrival_ts", "5 seconds", None,
                           [_money_sum().alias("money"), F.count(F.lit(1)).alias("orders")])


ARRIVAL_TUMBLING_SQL = """
SELECT user_id, make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       sum(money)::BIGINT AS money, count(*)::BIGINT AS orders
FROM order_events GROUP BY user_id, epoch_us(arrival_ts) // 5000000
"""


def order_count_window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, money over each complete group of five consecutive orders."""
    df = orders(spark, tables_dir).select("user_id", "money", "seq", "arrival_ts")
    numbered = row_numbers(df, ["user_id"], ARRIVAL_ORDER, _chunk())
    out = count_window_tumbling(numbered, ["user_id"], "k", 5, [
        _money_sum().alias("money"), F.max(F.struct("k", "seq")).alias("__last")])
    return out.select("user_id", "window_no", "money", F.col("__last.seq").alias("last_seq"))


COUNT_TUMBLING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS k
           FROM order_events)
SELECT user_id, ((k - 1) // 5 + 1)::BIGINT AS window_no, sum(money)::BIGINT AS money,
       arg_max(seq, k) AS last_seq
FROM n GROUP BY user_id, (k - 1) // 5 HAVING count(*) = 5
"""


def order_count_window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, on every third order, money over that user's last five."""
    df = orders(spark, tables_dir).select("user_id", "money", "seq", "arrival_ts")
    numbered = row_numbers(df, ["user_id"], ARRIVAL_ORDER, _chunk(), name="occ")
    at_seq = F.max(F.when(F.col("occ") == F.col("k"), F.col("seq")))
    out = count_window_sliding(numbered, ["user_id"], "occ", 5, 3, [
        _money_sum().alias("money"), at_seq.alias("seq")], at_col="k")
    return out.select("user_id", "k", "money", "seq")


COUNT_SLIDING_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, seq) AS k
           FROM order_events),
w AS (SELECT *, sum(money) OVER (PARTITION BY user_id ORDER BY k
                                 ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m FROM n)
SELECT user_id, k::BIGINT AS k, m::BIGINT AS money, seq FROM w WHERE k % 3 = 0
"""


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per hour of event time (HLL, 1% rsd)."""
    df = orders(spark, tables_dir).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull()) \
        .select("user_id", F.timestamp_millis("event_time").alias("ts"))
    return time_window_agg(df, [], "ts", "1 hour", None, [
        F.approx_count_distinct("user_id", 0.01).cast("double").alias("distinct_users")])


def order_window_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and 5 s windows whose live sums are wrong, since orders came late or twice.

    The live side has every order but the late ones; the true side has the first delivery of
    each order.
    """
    df = orders(spark, tables_dir).select("order_id", "user_id", "money", "event_time", "arrival_ts", "seq")
    live = label_late(df, "event_time", ARRIVAL_ORDER, "arrival_ts", WINDOW_MS, DELAY_MS, CHUNK_SECONDS).where("not is_late")
    start = F.timestamp_millis(F.col("event_time") - F.pmod("event_time", F.lit(WINDOW_MS)))
    true = keyed.first_delivery(df, "order_id", ARRIVAL_ORDER, ["user_id", "money", "event_time"]).where("event_time is not null")
    both = live.select("user_id", "window_start", "money", F.lit(True).alias("live")).union(
        true.select("user_id", start, "money", F.lit(False)))
    rows = lambda side: F.count_if(side)
    money = lambda side: F.coalesce(F.sum(F.when(side, F.col("money").cast("long"))), F.lit(0).cast("long"))
    found = both.groupBy("user_id", "window_start").agg(
        rows(F.col("live")).alias("live_orders"), rows(~F.col("live")).alias("true_orders"),
        money(F.col("live")).alias("live_money"), money(~F.col("live")).alias("true_money"))
    return found.where("live_orders <> true_orders or live_money <> true_money")


RECONCILIATION_SQL = _LATE_BASE.rstrip() + """,
live AS (SELECT user_id, ws, count(*) AS n, coalesce(sum(money), 0) AS m FROM l WHERE is_late = false GROUP BY user_id, ws),
firsts AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_ts, seq) = 1),
tru AS (SELECT user_id, event_time // 5000 * 5000 AS ws, count(*) AS n, coalesce(sum(money), 0) AS m FROM firsts
        WHERE event_time IS NOT NULL GROUP BY user_id, event_time // 5000)
SELECT coalesce(live.user_id, tru.user_id) AS user_id, make_timestamptz(coalesce(live.ws, tru.ws) * 1000) AS window_start,
       coalesce(live.n, 0)::BIGINT AS live_orders, coalesce(tru.n, 0)::BIGINT AS true_orders,
       coalesce(live.m, 0)::BIGINT AS live_money, coalesce(tru.m, 0)::BIGINT AS true_money
FROM live FULL JOIN tru ON live.user_id IS NOT DISTINCT FROM tru.user_id AND live.ws = tru.ws
WHERE coalesce(live.n, 0) <> coalesce(tru.n, 0) OR coalesce(live.m, 0) <> coalesce(tru.m, 0)
"""


def watermark_delay_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delay that some order needs: how many need exactly it, and how many a longer one."""
    df = orders(spark, tables_dir).where("event_time is not null").select("event_time", "arrival_ts", "seq")
    before = Running("newest", "max", F.col("event_time"), inclusive=False)
    scanned = keyed_scan(df, [], ARRIVAL_ORDER, [before], _chunk(), carry_factor=3600)
    behind = F.col("newest") - (F.col("event_time") - F.pmod("event_time", F.lit(WINDOW_MS)) + WINDOW_MS)
    needed = F.when(behind >= 0, F.floor(behind / 1000) + 1).otherwise(0).cast("long")
    counts = scanned.groupBy(needed.alias("delay_s")).agg(F.count("*").alias("orders"))
    # One row per delay, at most the seconds that the feed spans.
    longer = Window.orderBy(F.desc("delay_s")).rowsBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.sum("orders").over(longer), F.lit(0))
    return counts.select("delay_s", "orders", late.alias("late_orders"), (late / F.sum("orders").over(Window.partitionBy())).alias("late_share"))


DELAY_STUDY_SQL = """
WITH b AS (SELECT event_time, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - (event_time // 5000 * 5000 + 5000) AS behind FROM order_events WHERE event_time IS NOT NULL),
d AS (SELECT CASE WHEN behind >= 0 THEN behind // 1000 + 1 ELSE 0 END AS delay_s, count(*) AS orders FROM b GROUP BY 1)
SELECT delay_s::BIGINT AS delay_s, orders::BIGINT AS orders, (sum(orders) OVER () - sum(orders) OVER (ORDER BY delay_s))::BIGINT AS late_orders,
       (sum(orders) OVER () - sum(orders) OVER (ORDER BY delay_s))::DOUBLE / sum(orders) OVER () AS late_share FROM d
"""


REPLAY_SQL = """
SELECT seq, task_id, row_number() OVER (PARTITION BY task_id ORDER BY arrival_ts, seq)::BIGINT AS position,
       order_id, user_id, money, event_time, arrival_ts
FROM order_events
"""
