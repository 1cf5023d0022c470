"""User-written row sinks whose rows appear only when all tasks have succeeded.

:func:`write_committed` drives a :class:`CommittedSink` as a Spark data source writer: each task
opens the sink, gives it its rows one by one, closes it, also on an error, and reports what
it wrote. When all tasks are done, the driver publishes exactly the reports of the attempts
that count. Rows of failed and repeated attempts never appear, and neither do those of a failed job.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from rillet.sinks.rows import RowSink


class CommittedSink(RowSink):
    """Override ``report`` and ``publish`` besides the methods of a :class:`RowSink`."""

    def report(self):
        """What a task has written, once it has closed the sink; anything that can be pickled."""

    def publish(self, reports: list) -> None:
        """Make what the tasks reported visible to readers, all at once."""
        raise NotImplementedError


@dataclass
class _Report(WriterCommitMessage):
    value: object


class _Writer(DataSourceWriter):
    def __init__(self, sink: CommittedSink):
        self.sink = sink

    def write(self, rows) -> _Report:
        self.sink.open(TaskContext.get().partitionId(), 0)
        error = None
        try:
            for row in rows:
                self.sink.process(row)
        except BaseException as e:
            error = e
            raise
        finally:
            self.sink.close(error)
        return _Report(self.sink.report())

    def commit(self, messages) -> None:
        self.sink.publish([m.value for m in messages if m is not None])


def write_committed(df: DataFrame, sink: CommittedSink) -> None:
    """Deliver all rows of ``df`` through ``sink``, or none."""
    format_name = f"rows_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema, overwrite):
            return _Writer(sink)

    df.sparkSession.dataSource.register(Source)
    df.write.format(format_name).mode("append").save()


class LineFileSink(CommittedSink):
    """One file of JSON lines per task in ``folder``, a path or URI that all tasks reach."""

    def __init__(self, folder: str):
        self.folder, self.file = folder, None

    def _create(self, kind: str, name: str):
        files, path = FileSystem.from_uri(self.folder)
        files.create_dir(f"{path}/{kind}", recursive=True)
        return files.open_output_stream(f"{path}/{kind}/{name}", compression=None)

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.name = f"{partition_id:06d}-{uuid.uuid4().hex}.json"
        self.file = self._create("rows", self.name)
        return True

    def process(self, row) -> None:
        self.file.write(json.dumps(row.asDict(), ensure_ascii=False, default=str).encode() + b"\n")

    def close(self, error: BaseException | None) -> None:
        if self.file:
            self.file.close()
            self.file = None

    def report(self) -> str:
        return self.name

    def publish(self, reports: list[str]) -> None:
        with self._create("published", f"{uuid.uuid4().hex}.txt") as f:
            f.write("".join(f"{name}\n" for name in reports).encode())


def read_line_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The published rows of a :class:`LineFileSink`'s folder."""
    rows = spark.read.schema(schema).json(f"{folder}/rows")
    published = spark.read.text(f"{folder}/published").withColumnRenamed("value", "__published")
    named = rows.select("*", "_metadata.file_name")
    return named.join(published, named.file_name == published["__published"], "left_semi").drop("file_name")
