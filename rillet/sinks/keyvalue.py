"""Key-value hash sink: keep the latest value per field.

The hash is modelled as a table of (field, value) rows so that it stays
distributed; it is never held as one map in one place. An upsert replaces
the value of every field that has an update and keeps every other field
verbatim. Because the values are totals, not deltas, replaying an update
batch after a failure leaves the same content.

For a live key-value store, :func:`upsert_partitions` sends each partition's
updates through a client made by a user-supplied factory, one connection
per task, in pipelined batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_hash(prior: DataFrame, updates: DataFrame,
                key: str = "field", value: str = "value") -> DataFrame:
    """Content of the hash ``prior`` after writing ``updates`` into it.

    Both inputs have columns (key, value) with unique keys. Keys compare
    exactly. A shuffle join on the key; no side is collected.
    """
    p = prior.select(F.col(key).alias("__k"), F.col(value).alias("__old"))
    u = updates.select(F.col(key).alias("__k"), F.col(value).alias("__new"))
    merged = p.join(u, on="__k", how="full_outer")
    return merged.select(F.col("__k").alias(key),
                         F.when(F.col("__new").isNotNull() | F.col("__old").isNull(),
                                F.col("__new")).otherwise(F.col("__old")).alias(value))


def upsert_partitions(updates: DataFrame, hash_name: str,
                      client_factory: Callable[[], object], batch_size: int = 500,
                      key: str = "field", value: str = "value") -> None:
    """Write ``updates`` into hash ``hash_name`` of a live key-value store.

    ``client_factory`` is called once per task and must return an object with
    ``hset(name, mapping)`` and an optional ``close()``. Rows are sent in
    pipelined batches of ``batch_size`` fields.
    """
    def write(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for row in rows:
                batch[row[key]] = row[value]
                if len(batch) >= batch_size:
                    client.hset(hash_name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(hash_name, mapping=batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    updates.select(key, value).foreachPartition(write)
