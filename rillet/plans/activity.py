"""Card-swipe and click jobs: typed tables with declared watermarks exposed
to SQL, per-minute event-time counts and gap-closed visit sessions.

In batch form a watermark drops nothing; the same functions on a stream let
Spark drop rows behind the watermark and bound the state it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan, time_chunk
from rillet.operators.windows import session_window_agg, time_window_agg
from rillet.sources.tables import read_table

# Allowed disorder on the event times.
SWIPE_DELAY = "1 second"
VISIT_DELAY = "2 seconds"
# Visits more than this far apart start a new session.
SESSION_GAP_SECONDS = 30 * 60


def swipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card swipes with a 1 s watermark on swipe_ts."""
    return read_table(spark, tables_dir, "card_swipes").withWatermark("swipe_ts", SWIPE_DELAY)


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with a 2 s watermark on visit_ts."""
    return read_table(spark, tables_dir, "url_visits").withWatermark("visit_ts", VISIT_DELAY)


def card_swipes_watermarked(spark: SparkSession, tables_dir: str,
                            view: str = "card_swipes_view") -> DataFrame:
    """Every swipe, unchanged, selected through SQL from a watermarked view."""
    swipes(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


SWIPES_SQL = "SELECT swipe_ts, card_id, location, action FROM card_swipes"


def card_swipes_per_location_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swipes and distinct cards per location per minute of event time."""
    df = swipes(spark, tables_dir).where(F.col("swipe_ts").isNotNull())
    return time_window_agg(df, ["location"], "swipe_ts", "1 minute", None, [
        F.count(F.lit(1)).alias("swipes"), F.countDistinct("card_id").alias("cards")])


SWIPES_PER_MINUTE_SQL = """
SELECT location, make_timestamptz(epoch_us(swipe_ts) // 60000000 * 60000000) AS window_start,
       make_timestamptz(epoch_us(swipe_ts) // 60000000 * 60000000 + 60000000) AS window_end,
       count(*)::BIGINT AS swipes, count(DISTINCT card_id)::BIGINT AS cards
FROM card_swipes WHERE swipe_ts IS NOT NULL
GROUP BY location, epoch_us(swipe_ts) // 60000000
"""


def url_visits_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct URLs per user per minute of event time."""
    df = visits(spark, tables_dir).where(F.col("visit_ts").isNotNull())
    return time_window_agg(df, ["username"], "visit_ts", "1 minute", None, [
        F.count(F.lit(1)).alias("visits"), F.countDistinct("click_url").alias("urls")])


VISITS_PER_MINUTE_SQL = """
SELECT username, make_timestamptz(epoch_us(visit_ts) // 60000000 * 60000000) AS window_start,
       make_timestamptz(epoch_us(visit_ts) // 60000000 * 60000000 + 60000000) AS window_end,
       count(*)::BIGINT AS visits, count(DISTINCT click_url)::BIGINT AS urls
FROM url_visits WHERE visit_ts IS NOT NULL
GROUP BY username, epoch_us(visit_ts) // 60000000
"""


def url_visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits grouped into sessions closed by 30 idle minutes."""
    df = read_table(spark, tables_dir, "url_visits").where(F.col("visit_ts").isNotNull()) \
        .select("username", "visit_ts")
    out = session_window_agg(df, ["username"], "visit_ts", SESSION_GAP_SECONDS,
                             [F.count(F.lit(1)).alias("visits")], chunk_seconds=60.0)
    return out.select("username", "session_start", "session_end", "visits")


VISIT_SESSIONS_SQL = """
WITH t AS (SELECT username, visit_ts, epoch_us(visit_ts) AS us FROM url_visits
           WHERE visit_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY username ORDER BY us) <= 1800000000
                     THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY username ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT username, min(visit_ts) AS session_start,
       make_timestamptz(max(us) + 1800000000) AS session_end, count(*)::BIGINT AS visits
FROM s GROUP BY username, sid
"""


#: Two payments further apart than this raise no alert.
ALERT_SECONDS = 10 * 60


def card_location_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two payments in a row with one card, at different places within 10 minutes.

    Spelling variants of cards and places are folded and repeated rows count once. The scan
    finds each card's payment before, also for a card with a large share of all rows.
    """
    df = read_table(spark, tables_dir, "card_swipes")
    payments = df.where((F.lower(F.trim("action")) == "consumption") & F.col("swipe_ts").isNotNull()).select(
        F.replace("card_id", F.lit(" "), F.lit("")).alias("card_id"), "swipe_ts", F.lower(F.trim("location")).alias("location"))
    before = Running("before", "max", F.struct("swipe_ts", "location"), inclusive=False)
    found = keyed_scan(payments.dropna().distinct(), ["card_id"], ["swipe_ts", "location"], [before], time_chunk("swipe_ts", 60))
    near = F.unix_micros("swipe_ts") - F.unix_micros("before.swipe_ts") <= ALERT_SECONDS * 1_000_000
    return found.where((F.col("before.location") != F.col("location")) & near).select(
        "card_id", F.col("before.swipe_ts").alias("first_ts"), F.col("before.location").alias("first_location"),
        F.col("swipe_ts").alias("second_ts"), F.col("location").alias("second_location"))


LOCATION_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT replace(card_id, ' ', '') AS card_id, swipe_ts, lower(trim(location, ' ')) AS location FROM card_swipes
           WHERE lower(trim(action, ' ')) = 'consumption' AND swipe_ts IS NOT NULL AND card_id IS NOT NULL AND location IS NOT NULL),
l AS (SELECT *, lag(swipe_ts) OVER w AS first_ts, lag(location) OVER w AS first_location FROM p
      WINDOW w AS (PARTITION BY card_id ORDER BY swipe_ts, location))
SELECT card_id, first_ts, first_location, swipe_ts AS second_ts, location AS second_location FROM l
WHERE first_location <> location AND epoch_us(swipe_ts) - epoch_us(first_ts) <= 600000000
"""
