"""Database connectors against an embedded Derby database and SQLite, with
made-up rows (no database server is involved)."""

import sqlite3
import uuid
from functools import partial

import pytest

from rillet.plans.queue import distinct_records
from rillet.sinks.committed import LineFileSink, read_line_files, write_committed
from rillet.sinks.queue import publish
from rillet.sinks.rows import DbApiRowSink, write_rows
from rillet.sources.queue import read_topic_folder

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
# Made-up people, with ids outside any read bounds and a null name.
PEOPLE = [(-5, "far below", 1), (1, "a", 2), (2, None, 3), (50, "b", None), (10_000, "far above", 4)]


def _derby(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    spark.createDataFrame(PEOPLE, "person_id long, name string, age int") \
        .write.jdbc(url, "people", mode="overwrite", properties=DERBY)
    return url


def test_second_publish_goes_on_with_offsets(spark, scratch):
    for text in ("a", "b"):
        publish(spark.createDataFrame([(text,), (text,)], "value string").coalesce(1), f"{scratch}/queue", "lines")
    stored = read_topic_folder(spark, f"{scratch}/queue", ["lines"])
    assert distinct_records(stored).count() == 4


def _connect(path):
    return sqlite3.connect(path, timeout=60)


def test_row_sink_inserts_every_row(spark, scratch):
    db = f"{scratch}/t.db"
    with sqlite3.connect(db) as conn:
        conn.execute("CREATE TABLE t (id INTEGER, name TEXT)")
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"n{i}") for i in range(200)],
                                 "id long, name string").repartition(5)
    write_rows(rows, DbApiRowSink(partial(_connect, db), "INSERT INTO t VALUES (?, ?)", ["id", "name"]))
    with sqlite3.connect(db) as conn:
        assert sorted(conn.execute("SELECT * FROM t").fetchall()) == sorted(tuple(r) for r in rows.collect())


class FailingSink(LineFileSink):
    """Fails at one row, after others have been written."""

    def process(self, row):
        if row.id == 150:
            raise ValueError("made-up failure")
        super().process(row)


def test_committed_rows_appear_all_or_not_at_all(spark, scratch):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"é {i}\n") for i in range(200)], "id long, name string").repartition(5)
    write_committed(rows.limit(3), LineFileSink(f"{scratch}/sink"))
    with pytest.raises(Exception, match="made-up failure"):
        write_committed(rows, FailingSink(f"{scratch}/sink"))
    assert read_line_files(spark, f"{scratch}/sink", "id long, name string").count() == 3
    write_committed(rows, LineFileSink(f"file://{scratch}/all"))
    got = read_line_files(spark, f"file://{scratch}/all", "id long, name string").collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in rows.collect())
