import os

import pytest
from pyspark.sql import functions as F

from rillet.plans import io
from rillet.sources import files, generate
from rillet.sinks import files as file_sinks
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name,sql", [
    ("collection_and_sequence_source", io.COLLECTION_SEQUENCE_SQL),
    ("connect_lines_and_orders", io.CONNECT_SQL),
    ("text_sink_single_file", io.LINES_READ_BACK_SQL),
    ("text_sink_sharded", io.LINES_READ_BACK_SQL),
    ("kafka_publish_lines", io.PUBLISHED_SQL),
    ("read_text_sources", io.TEXT_SOURCES_SQL),
])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_io_jobs_match_sql(spark, data_root, name, sql, dataset):
    tables = f"{data_root}/{dataset}"
    assert assert_same(getattr(io, name)(spark, tables), sql, tables) > 0


def test_fixture_sources(spark):
    assert io.collection_source(spark, ["a b", "c", "a"]).count() == 3
    assert [r.n for r in io.sequence_source(spark, 1, 10).collect()] == list(range(1, 11))


def test_single_file_and_shards(spark, scratch):
    df = spark.createDataFrame([("x",), ("y\r",), ("",)], "value string").repartition(3)
    file_sinks.write_text_single(df, f"{scratch}/one")
    data = [f for f in os.listdir(f"{scratch}/one") if not f.startswith((".", "_"))]
    assert len(data) == 1
    assert sorted(r.value for r in files.read_text(spark, f"{scratch}/one").collect()) == ["", "x", "y"]
    file_sinks.write_text_sharded(df, f"{scratch}/two", 2)
    data = [f for f in os.listdir(f"{scratch}/two") if not f.startswith((".", "_"))]
    assert 1 <= len(data) <= 2


def test_gzip_and_folder_read(spark, scratch):
    import gzip
    os.makedirs(f"{scratch}/dir")
    for i, text in enumerate(["hello a\n", "hello b\r\n", "hello c"]):
        with open(f"{scratch}/dir/word{i}.txt", "w") as fh:
            fh.write(text)
    with open(f"{scratch}/dir/_ignored.txt", "w") as fh:
        fh.write("skip me\n")
    with gzip.open(f"{scratch}/words.txt.gz", "wt") as fh:
        fh.write("hello a\nhello b\n")
    got = sorted(r.value for r in files.read_text(spark, f"{scratch}/dir").collect())
    assert got == ["hello a", "hello b", "hello c"]
    got = sorted(r.value for r in files.read_text(spark, f"{scratch}/words.txt.gz").collect())
    assert got == ["hello a", "hello b"]


def test_generated_feeds(spark, sf001):
    n = duck("SELECT count(*) AS n FROM order_events", sf001).n[0]
    feed = io.generate_order_feed(spark, sf001).toPandas()
    assert len(feed) == n and feed.id.nunique() == n and (feed.id.str.len() == 36).all()
    assert set(feed.user_id) <= {0, 1, 2} and feed.money.between(0, 100).all()
    assert set(feed.task) == {0, 1} and abs((feed.task == 0).sum() - n / 2) <= 1
    assert feed.notna().all().all()
    late = io.generate_late_orders(spark, sf001).toPandas()
    assert len(late) == n and late.id.nunique() == n
    lag = late.arrival_ms - late.event_time
    assert set(lag) <= {0, 1000, 2000, 3000, 4000} and set(late.user_id) <= {0, 1}
    assert late.money.between(0, 99).all()


def test_generated_table_repeats_for_seed(spark, sf001):
    a = io.generate_table_nested(spark, sf001).toPandas()
    b = generate.generate_table(spark, io.NESTED_ORDERS, len(a), 42, {"order_number": 1},
                                partitions=7).toPandas()
    assert len(a) == duck("SELECT count(*) AS n FROM order_events", sf001).n[0]
    assert a.order_number.is_unique and a.notna().all().all()
    assert a.sort_values("order_number").reset_index(drop=True).astype(str).equals(
        b.sort_values("order_number").reset_index(drop=True).astype(str))
    df = io.generate_table_nested(spark, sf001)
    assert df.where(F.col("buyer.first_name").isNull() | F.col("buyer.last_name").isNull()).count() == 0
    ms = df.select((F.unix_micros("order_time") % 1000).alias("r")).where("r != 0").count()
    assert ms == 0


def test_console_lines(spark, sf001):
    out = io.console_sink(spark, sf001)
    assert out.count() == duck("SELECT count(*) AS n FROM order_events", sf001).n[0]
    assert out.where(~F.col("line").startswith("orders:")).count() == 0


def test_generator_covers_declared_types(spark):
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("flag", T.BooleanType()), T.StructField("tiny", T.ByteType()),
        T.StructField("small", T.ShortType()), T.StructField("ratio", T.DoubleType()),
        T.StructField("price", T.DecimalType(2, 2)), T.StructField("buyer", T.StringType()),
        T.StructField("day", T.DateType()), T.StructField("at", T.TimestampType())])
    df = generate.generate_table(spark, schema, 500, seed=3, string_length=2)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]
    rows = df.collect()
    assert len(rows) == 500 and all(all(v is not None for v in r) for r in rows)
    assert all(abs(float(r.price)) < 1 and len(r.buyer) == 2 for r in rows)
    assert len({r.flag for r in rows}) == 2
