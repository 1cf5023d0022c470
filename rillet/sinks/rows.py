"""User-written row sinks with a per-task lifecycle.

A :class:`RowSink` follows Spark's ``ForeachWriter`` protocol: ``open`` once
per task (and epoch on a stream), ``process`` for every row, ``close`` at
the end, also when the task fails (with the error). The same object drives a
batch write (:func:`write_rows`) and a stream (``writeStream.foreach``).
A retried task runs again from ``open``, so delivery is at least once.

:class:`DbApiRowSink` inserts rows one by one through a Python DB-API
connection made by a picklable factory, one connection per task, committed
at ``close`` and rolled back on error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame


class RowSink:
    """Base class: override ``open``, ``process`` and ``close``."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


class DbApiRowSink(RowSink):
    """Insert each row with ``insert_sql`` (``?`` placeholders) over a
    DB-API connection from ``connect()``."""

    def __init__(self, connect: Callable[[], object], insert_sql: str, columns: Sequence[str]):
        self.connect = connect
        self.insert_sql = insert_sql
        self.columns = list(columns)
        self.conn = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect()
        return True

    def process(self, row) -> None:
        self.conn.execute(self.insert_sql, tuple(row[c] for c in self.columns))

    def close(self, error: BaseException | None) -> None:
        if self.conn is None:
            return
        try:
            if error is None:
                self.conn.commit()
            else:
                self.conn.rollback()
        finally:
            self.conn.close()
            self.conn = None


def write_rows(df: DataFrame, sink: RowSink) -> None:
    """Deliver every row of a batch DataFrame through ``sink``, per task."""
    def run(rows: Iterable) -> None:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        if not sink.open(pid, 0):
            return
        err = None
        try:
            for row in rows:
                sink.process(row)
        except BaseException as e:
            err = e
            raise
        finally:
            sink.close(err)

    df.foreachPartition(run)
