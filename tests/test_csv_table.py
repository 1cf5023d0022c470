import pytest
from pyspark.sql import functions as F

from rillet.sources.csv_table import read_csv_table, register_table
from rillet.sources.tables import CARD_SWIPES


def test_card_activity_file(spark, scratch):
    # Made-up card activity: one card in three cities.
    text = ("2018-04-13 12:00:00,1234123412341234,Beijing,Consumption\n"
            "2018-04-13 12:05:00,1234123412341234,Shanghai,Consumption\n"
            "2018-04-13 12:10:00,1234123412341234,Beijing,Withdrawal\n"
            "2018-04-13 12:20:00,1234123412341234,Shenzhen,Query\n")
    with open(f"{scratch}/cards.csv", "w") as fh:
        fh.write(text)
    df = read_csv_table(spark, f"{scratch}/cards.csv", CARD_SWIPES, "swipe_ts", "1 second")
    out = register_table(df, "cards_fixture")
    assert out.count() == 4
    assert out.where(F.col("swipe_ts").isNull()).count() == 0
    assert [r.location for r in out.orderBy("swipe_ts").collect()] == [
        "Beijing", "Shanghai", "Beijing", "Shenzhen"]


def test_bad_record_fails_fast(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("not a time,1,x,y\n")
    with pytest.raises(Exception):
        read_csv_table(spark, f"{scratch}/bad.csv", CARD_SWIPES).collect()
