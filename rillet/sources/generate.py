"""Synthetic tables and feeds, generated in parallel from row ids.

Every value is a function of (seed, row id, field path) through ``xxhash64``,
so the same seed and row count give the same rows however the work is
partitioned, and no value passes through the driver. Bounded tables come
from ``spark.range``; unbounded feeds from the ``rate`` source, whose row
counter plays the role of the row id and whose timestamp is the creation
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Generated timestamps fall in the 30 days from this instant (epoch ms).
TS_BASE_MS = 1_767_225_600_000
TS_SPAN_MS = 30 * 24 * 3600 * 1000


def _h(seed: int, rid: Column, path: str) -> Column:
    return F.xxhash64(F.lit(seed), rid, F.lit(path))


def _uniform(seed: int, rid: Column, path: str, lo: int, hi: int) -> Column:
    """An integer drawn uniformly from lo..hi inclusive."""
    return F.pmod(_h(seed, rid, path), F.lit(hi - lo + 1)) + F.lit(lo)


def uuid_text(seed: int, rid: Column) -> Column:
    """Random-looking version-4 UUID text, distinct for distinct row ids.

    The last group encodes the row id (masked by the seed), which keeps the
    values distinct without any coordination between tasks.
    """
    a = F.lower(F.lpad(F.hex(_h(seed, rid, "uuid.a")), 16, "0"))
    b = F.lower(F.lpad(F.hex(_h(seed, rid, "uuid.b")), 16, "0"))
    mask = F.pmod(F.xxhash64(F.lit(seed), F.lit("uuid.mask")), F.lit(1 << 48))
    tail = F.lower(F.lpad(F.hex(F.pmod(rid, F.lit(1 << 48)).bitwiseXOR(mask)), 12, "0"))
    variant = F.substring(F.lit("89ab"), (F.pmod(_h(seed, rid, "uuid.v"), F.lit(4)) + 1).cast("int"), 1)
    return F.concat_ws("-", F.substring(a, 1, 8), F.substring(a, 9, 4),
                       F.concat(F.lit("4"), F.substring(a, 13, 3)),
                       F.concat(variant, F.substring(b, 1, 3)), tail)


def _value(dtype: T.DataType, seed: int, rid: Column, path: str,
           sequences: dict[str, int], string_length: int) -> Column:
    if path in sequences:
        return (rid + F.lit(sequences[path])).cast(dtype)
    h = _h(seed, rid, path)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_value(f.dataType, seed, rid, f"{path}.{f.name}", sequences,
                                 string_length).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.BooleanType):
        return F.pmod(h, F.lit(2)) == 0
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        bits = {T.ByteType: 7, T.ShortType: 15, T.IntegerType: 31, T.LongType: 62}[type(dtype)]
        return F.pmod(h, F.lit(1 << bits)).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        digits = min(dtype.precision, 18)
        unscaled = F.pmod(h, F.lit(10 ** digits))
        return (unscaled.cast(T.DecimalType(38, 0)) / F.lit(10 ** dtype.scale)).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return (F.pmod(h, F.lit(1 << 52)) / F.lit(float(1 << 52))).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lower(F.substring(F.lpad(F.hex(h), 16, "0"), 1, string_length))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_millis(F.lit(TS_BASE_MS) + F.pmod(h, F.lit(TS_SPAN_MS))).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.date_add(F.lit("2026-01-01").cast("date"), F.pmod(h, F.lit(365)).cast("int"))
    raise NotImplementedError(f"no generator for {dtype.simpleString()}")


def rows_for_schema(rid: Column, schema: T.StructType, seed: int,
                    sequences: dict[str, int] | None = None,
                    string_length: int = 10) -> list[Column]:
    """One generated column per top-level field of ``schema``.

    ``sequences`` maps field paths to a start value: such fields count up
    from it (distinct values), the rest are hash-drawn.
    """
    seqs = dict(sequences or {})
    return [_value(f.dataType, seed, rid, f.name, seqs, string_length).alias(f.name)
            for f in schema.fields]


def generate_table(spark: SparkSession, schema: T.StructType, rows: int, seed: int = 0,
                   sequences: dict[str, int] | None = None, partitions: int | None = None,
                   string_length: int = 10) -> DataFrame:
    """A bounded table of ``rows`` rows for ``schema``."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return ids.select(*rows_for_schema(F.col("id"), schema, seed, sequences, string_length))


def generate_stream(spark: SparkSession, schema: T.StructType, seed: int = 0,
                    rows_per_second: int = 1, partitions: int = 1,
                    sequences: dict[str, int] | None = None,
                    string_length: int = 10) -> DataFrame:
    """An unbounded stream of rows for ``schema`` obeying the same rules."""
    rate = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", partitions).load())
    return rate.select(*rows_for_schema(F.col("value"), schema, seed, sequences, string_length))


def order_feed(spark: SparkSession, rows: int, tasks: int = 2, seed: int = 0) -> DataFrame:
    """Orders made by ``tasks`` parallel tasks: id (UUID text), user_id 0..2,
    money 0..100, create_time (epoch seconds when made), task."""
    rid = F.col("id")
    return spark.range(0, rows, numPartitions=tasks).select(
        uuid_text(seed, rid).alias("id"),
        _uniform(seed, rid, "user_id", 0, 2).cast("int").alias("user_id"),
        _uniform(seed, rid, "money", 0, 100).cast("int").alias("money"),
        F.unix_seconds(F.current_timestamp()).alias("create_time"),
        F.spark_partition_id().alias("task"))


def order_feed_stream(spark: SparkSession, tasks: int = 2, rate_per_task: int = 1,
                      seed: int = 0) -> DataFrame:
    """The order feed as a stream: each task makes ``rate_per_task`` rows a
    second; create_time is the moment each row is made."""
    rate = (spark.readStream.format("rate").option("rowsPerSecond", tasks * rate_per_task)
            .option("numPartitions", tasks).load())
    rid = F.col("value")
    return rate.select(
        uuid_text(seed, rid).alias("id"),
        _uniform(seed, rid, "user_id", 0, 2).cast("int").alias("user_id"),
        _uniform(seed, rid, "money", 0, 100).cast("int").alias("money"),
        F.unix_seconds("timestamp").alias("create_time"),
        F.spark_partition_id().alias("task"))


def late_order_feed(spark: SparkSession, rows: int, seed: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """Orders whose event time lags arrival by 0..4 whole seconds:
    id, user_id 0..1, money 0..99, arrival_ms, event_time (epoch ms)."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    return _late_orders(ids, F.col("id"), F.unix_millis(F.current_timestamp()), seed)


def late_order_feed_stream(spark: SparkSession, rows_per_second: int = 1000,
                           seed: int = 0) -> DataFrame:
    """The late-order feed as a stream; arrival is when the row is made."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return _late_orders(rate, F.col("value"), F.unix_millis("timestamp"), seed)


def _late_orders(df: DataFrame, rid: Column, arrival_ms: Column, seed: int) -> DataFrame:
    lag = _uniform(seed, rid, "lag", 0, 4) * F.lit(1000)
    return df.select(
        uuid_text(seed, rid).alias("id"),
        _uniform(seed, rid, "user_id", 0, 1).cast("int").alias("user_id"),
        _uniform(seed, rid, "money", 0, 99).cast("int").alias("money"),
        arrival_ms.alias("arrival_ms"),
        (arrival_ms - lag).alias("event_time"))
