import sqlite3
from functools import partial

from pyspark.sql import functions as F

from rillet.plans import words
from rillet.sinks.keyvalue import upsert_hash
from rillet.sources.tables import TEXT_LINES, read_table
from rillet.streaming.jobs import start_hash_upsert
from rillet.streaming.recovery import run_to_end, state_partitions


class FileHash:
    """A stand-in key-value client storing hashes in a SQLite file (test only)."""

    def __init__(self, path):
        self.conn = sqlite3.connect(path, timeout=120)

    def hset(self, name, mapping):
        self.conn.executemany("INSERT OR REPLACE INTO kv (name, field, value) VALUES (?, ?, ?)",
                              [(name, k, v) for k, v in mapping.items()])
        self.conn.commit()

    def close(self):
        self.conn.close()


def test_stream_upsert_equals_batch_merge(spark, sf0001, scratch):
    db = f"{scratch}/kv.db"
    prior = read_table(spark, sf0001, "word_hash").toPandas()
    with sqlite3.connect(db) as conn:
        conn.execute("CREATE TABLE kv (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")
        conn.executemany("INSERT INTO kv VALUES ('word_count', ?, ?)", prior.itertuples(index=False))
    lines = read_table(spark, sf0001, "text_lines")
    lo, hi = lines.select(F.min("arrival_ts"), F.max("arrival_ts")).first()
    cut = lo + (hi - lo) / 2
    lines.where(F.col("arrival_ts") < cut).coalesce(1).write.parquet(f"{scratch}/in/b000")
    lines.where(F.col("arrival_ts") >= cut).coalesce(1).write.parquet(f"{scratch}/in/b001")
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    with state_partitions(spark, 2):
        q = start_hash_upsert(stream, "word_count", partial(FileHash, db), f"{scratch}/ck",
                              {"availableNow": True})
    run_to_end(q)
    with sqlite3.connect(db) as conn:
        got = dict(conn.execute("SELECT field, value FROM kv WHERE name = 'word_count'").fetchall())
    want = {r.field: r.value for r in words.word_count_hash_upsert(spark, sf0001).collect()}
    assert got == want


def test_upsert_keeps_other_fields_verbatim(spark):
    # Made-up prior hash content, junk values included.
    prior = spark.createDataFrame([("a", "n/a"), ("b", " 42"), ("c", "007")], "field string, value string")
    updates = spark.createDataFrame([("a", "3"), ("d", "1")], "field string, value string")
    got = {r.field: r.value for r in upsert_hash(prior, updates).collect()}
    assert got == {"a": "3", "b": " 42", "c": "007", "d": "1"}
