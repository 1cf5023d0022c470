"""Running values for every row of a stream, with hot keys spread over many tasks.

Keyed state gives all rows of a key in a micro-batch to one call. Here a micro-batch is
scanned like a table instead (:func:`rillet.operators.scan.keyed_scan`), after one row per key
that carries the totals of all earlier batches. The totals are a versioned table:
each batch writes those of its keys under its own number, and every ``compact_every``-th batch
those of all keys. A batch reads only earlier versions and replaces its own, so one that is
run again after a failure gives the same rows once. Count windows carry the last rows of each key
in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Running, keyed_scan
from rillet.operators.windows import count_window_sliding

_FOLD = {"sum": F.sum, "max": F.max, "min": F.min}


def _key(keys: Sequence[str]) -> Column:
    return F.struct(*keys)  # equal also where a key is null


def running_writer(keys: Sequence[str], order: Sequence[str], measures: Sequence[Running], chunk: Column, out: str,
                   emit: Callable[[DataFrame], DataFrame] = lambda rows: rows, compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the running ``measures`` to every row.

    The arguments are those of :func:`~rillet.operators.scan.keyed_scan`; batches follow each other
    in ``order``. ``emit`` makes the output rows of the scanned ones; they are written to
    ``out/rows/batch=<number>`` (see :func:`read_running`), the totals to ``out/totals``.
    """
    keys, values = list(keys), {m.name: f"__value_{m.name}" for m in measures}
    counts = [m.name for m in measures if m.kind == "count"]
    kinds = {m.name: "sum" if m.kind == "count" else m.kind for m in measures}
    fold = [_FOLD[kinds[name]](v).alias(v) for name, v in values.items()]

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        count = lambda m: F.when(m.value.isNotNull(), F.lit(1)).otherwise(0).cast("long")
        value = lambda m: count(m) if m.kind == "count" else m.value.cast("long") if m.kind == "sum" else m.value
        rows = batch.select("*", *[value(m).alias(values[m.name]) for m in measures], chunk.cast("long").alias("__chunk"),
                            F.lit(1).alias("__row")).persist()
        try:
            new = rows.groupBy(*keys).agg(*fold)
            carried = everything = None
            if number:
                first = (number - 1) // compact_every * compact_every
                versions = spark.read.schema(new.schema).option("basePath", f"{out}/totals").parquet(
                    *[f"{out}/totals/batch={i}" for i in range(first, number)])
                version = F.regexp_extract(F.input_file_name(), r"/batch=(\d+)/", 1).cast("long")
                latest = versions.withColumn("__version", version).groupBy(*keys).agg(
                    F.max_by(F.struct(*values.values()), "__version").alias("t")).select(*keys, "t.*")
                touched = rows.select(_key(keys).alias("__touched")).distinct()
                carried = latest.join(touched, _key(keys) == F.col("__touched"), "left_semi")
                everything = latest if number % compact_every == 0 else carried
            totals = new.union(everything).groupBy(*keys).agg(*fold) if number else new
            totals.write.mode("overwrite").parquet(f"{out}/totals/batch={number}")

            before = rows if carried is None else rows.unionByName(
                carried.withColumns({"__row": F.lit(0), "__chunk": F.lit(-(1 << 62))}), allowMissingColumns=True)
            scanned = keyed_scan(before, keys, ["__row", *order], [
                Running(m.name, kinds[m.name], F.col(values[m.name]), m.inclusive) for m in measures], F.col("__chunk"))
            found = scanned.where("__row = 1").drop("__row", "__chunk", *values.values())
            emit(found.fillna(0, counts) if counts else found).write.mode("overwrite").parquet(f"{out}/rows/batch={number}")
        finally:
            rows.unpersist()

    return write


def count_windows_writer(keys: Sequence[str], order: Sequence[str], value: str, size: int, slide: int, chunk: Column, out: str,
                         emit: Callable[[DataFrame], DataFrame] = lambda rows: rows, at_col: str = "k",
                         carry: Sequence[str] = (), compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for count windows: on every ``slide``-th row of a key, the sum ``total`` of
    non-null ``value`` over its last ``size`` rows, with the row number ``at_col`` and the ``carry`` columns of that row.

    The rows are those of :func:`rillet.streaming.state.count_windows_stream`, with hot keys spread over many
    tasks. The last ``size - 1`` rows of each key are kept in ``out/last``. Rows that
    are equal in ``order`` are taken by value. ``emit`` makes the output rows; read them with :func:`read_running`.
    """
    keys, carry, kept = list(keys), list(carry), max(size - 1, 1)

    def last_rows(numbered: DataFrame) -> DataFrame:
        # Of any ``kept`` rows in a row, each has another remainder.
        return numbered.groupBy(*keys, F.pmod("__k", F.lit(kept)).alias("__slot")).agg(
            F.max_by("__value", "__k").alias("__value"), F.max("__k").alias("__k")).drop("__slot")

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.select(*keys, *[F.col(c).alias(f"__order_{i}") for i, c in enumerate(order)], F.col(value).cast("long").alias("__value"),
                            *[F.col(c).alias(f"__carry_{i}") for i, c in enumerate(carry)], chunk.cast("long").alias("__chunk"),
                            F.lit(1).alias("__new"), F.lit(None).cast("long").alias("__k"))
        earlier = None
        if number:
            first = (number - 1) // compact_every * compact_every
            schema = rows.select(*keys, "__value", "__k").schema
            earlier = last_rows(batch.sparkSession.read.schema(schema).parquet(*[f"{out}/last/batch={i}" for i in range(first, number)]))
            touched = rows.select(_key(keys).alias("__touched")).distinct()
            rows = rows.unionByName(earlier.join(touched, _key(keys) == F.col("__touched"), "left_semi").withColumns(
                {"__new": F.lit(0), "__chunk": F.lit(-(1 << 62))}), allowMissingColumns=True)
        ordered = ["__new", "__k", *[c for c in rows.columns if c.startswith("__order_")], "__value", *[c for c in rows.columns if c.startswith("__carry_")]]
        numbered = keyed_scan(rows, keys, ordered, [
            Running("__before", "max", F.col("__k")), Running("__since", "sum", F.col("__new"))], F.col("__chunk")).select(
            *keys, "__value", "__new", (F.coalesce("__before", F.lit(0)) + F.col("__since")).alias("__k"),
            *[F.col(f"__carry_{i}") for i in range(len(carry))]).persist()
        try:
            last = numbered.select(*keys, "__value", "__k")
            last_rows(last.unionByName(earlier) if number and number % compact_every == 0 else last) \
                .write.mode("overwrite").parquet(f"{out}/last/batch={number}")
            at = lambda c: F.max(F.when(F.col("__k") == F.col(at_col), F.col(c)))
            found = count_window_sliding(numbered, keys, "__k", size, slide, [
                F.sum("__value").alias("total"), at("__new").alias("__fresh"),
                *[at(f"__carry_{i}").alias(c) for i, c in enumerate(carry)]], at_col)
            emit(found.where("__fresh = 1").drop("__fresh")).write.mode("overwrite").parquet(f"{out}/rows/batch={number}")
        finally:
            numbered.unpersist()

    return write


def read_running(spark, out: str) -> DataFrame:
    """All rows that :func:`running_writer` or :func:`count_windows_writer` has written to ``out``."""
    return spark.read.parquet(f"{out}/rows").drop("batch")
