"""Starting, finishing and restarting streaming queries.

A query's progress (source offsets, state, sink commits) lives in its
checkpoint folder, so restarting the same query with the same checkpoint
resumes after the last committed micro-batch. ``run_with_restarts`` gives a
fixed-delay restart policy: a failed query is started again from its
checkpoint up to ``restarts`` times, ``delay_seconds`` apart.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# Restart policy of the recoverable jobs: 2 attempts, 3 s apart.
RESTARTS = 2
RESTART_DELAY_SECONDS = 3.0


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the ``availableNow`` trigger to finish,
    raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_without_state(query: StreamingQuery, poll_seconds: float = 0.5) -> StreamingQuery:
    """Stop a running query once its input idles and timers have cleared all of its state."""
    while query.isActive:
        last = query.lastProgress
        if last and not last["numInputRows"] and not sum(s["numRowsTotal"] for s in last["stateOperators"]):
            query.stop()
        time.sleep(poll_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def run_with_restarts(start: Callable[[], StreamingQuery], restarts: int = RESTARTS,
                      delay_seconds: float = RESTART_DELAY_SECONDS,
                      on_failure: Callable[[Exception, int], None] | None = None) -> int:
    """Run ``start()`` to the end, restarting it after failures.

    ``start`` must start the query with the same checkpoint every time.
    Returns the number of restarts used; re-raises the last error once the
    budget is spent.
    """
    attempt = 0
    while True:
        try:
            run_to_end(start())
            return attempt
        except Exception as err:
            if on_failure:
                on_failure(err, attempt)
            if attempt >= restarts:
                raise
            attempt += 1
            time.sleep(delay_seconds)


# State store kept in RocksDB on local disk, checkpointed to the shared
# folder: for keyed state larger than executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None, rocksdb: bool = False,
                     idle_batches: bool = True):
    """Start queries inside this block with ``partitions`` shuffle/state
    partitions (default: the cluster's default parallelism), and with the
    RocksDB state store when ``rocksdb`` is set. Without ``idle_batches`` they run no
    micro-batch without rows; ``availableNow`` runs of queries with clock timers end only then.

    A stateful query fixes its number of state partitions in its first
    checkpoint, and each query copies the session settings when it starts,
    so the setting is restored as soon as the block ends without affecting
    running queries. Size it to the cores that run the stream: every state
    partition costs a task and a state-store commit per micro-batch.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    if not idle_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if rocksdb:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
