"""Replay a recorded feed as a live source, with an offset and a rate for each of its lanes.

A lane is what one task, device or queue partition sent, in its order. :func:`record_feed`
numbers each lane's rows and stores them in blocks, so that any range of positions is read
without the rest. :func:`replay_feed` streams them; how far each lane has come is kept in the
query's checkpoint, so a query that is started again goes on there.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillet.operators.scan import Running, keyed_scan

def record_feed(df: DataFrame, lane: str, order: Sequence[str], chunk: Column, folder: str, block_rows: int = 100_000) -> None:
    """Store ``df`` below ``folder`` for replays, each ``lane`` in ``order``.

    ``chunk`` cuts large lanes for numbering, as in :func:`rillet.operators.scan.keyed_scan`. A
    column ``position``, the row's place in its lane from 1, is added. A task reads up to ``block_rows`` rows.
    """
    numbered = keyed_scan(df, [lane], order, [Running("position", "count", F.lit(1))], chunk)
    blocks = numbered.withColumns({
        "replay_lane": F.coalesce(F.col(lane).cast("string"), F.lit("")), "replay_block": F.floor((F.col("position") - 1) / block_rows)})
    blocks.repartition("replay_lane", "replay_block").sortWithinPartitions("replay_lane", "replay_block", "position").select(
        *df.columns, "position", F.md5("replay_lane").alias("replay_lane"), "replay_block").write.partitionBy(
        "replay_lane", "replay_block").parquet(f"{folder}/rows")
    numbered.groupBy(F.md5(F.coalesce(F.col(lane).cast("string"), F.lit(""))).alias("lane")).agg(
        F.max("position").alias("rows"), F.lit(block_rows).alias("block_rows")).write.parquet(f"{folder}/lanes")


class _Range(InputPartition):
    def __init__(self, lane: str, block: int, start: int, end: int):
        self.lane, self.block, self.start, self.end = lane, block, start, end


class _Reader(DataSourceStreamReader):
    def __init__(self, schema: StructType, folder: str, rate: float | None, clock: str | None):
        self.schema, self.folder, self.rate, self.clock = schema, folder, rate, clock
        self.lanes = self.began = None

    def _rows(self) -> dict[str, int]:
        if self.lanes is None:
            files, path = FileSystem.from_uri(self.folder)
            lanes = ds.dataset(f"{path}/lanes", filesystem=files, format="parquet").to_table().to_pylist()
            self.lanes = {r["lane"]: r["rows"] for r in lanes}
            self.size = max((r["block_rows"] for r in lanes), default=1)
        return self.lanes

    def _seconds(self) -> float:
        """Time since the replay's first start, which is noted in the file ``clock``."""
        if self.began is None:
            files, path = FileSystem.from_uri(self.clock)
            if files.get_file_info(path).type == FileType.NotFound:
                files.create_dir(path.rpartition("/")[0], recursive=True)
                with files.open_output_stream(path) as f:
                    f.write(str(time.time()).encode())
            with files.open_input_stream(path) as f:
                self.began = float(f.read())
        return time.time() - self.began

    def initialOffset(self) -> dict:
        return dict.fromkeys(self._rows(), 0)

    def latestOffset(self) -> dict:
        if self.rate is None:
            return self._rows()
        due = int(self._seconds() * self.rate)
        return {lane: min(due, rows) for lane, rows in self._rows().items()}

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        self._rows()
        n = self.size
        return [_Range(lane, block, max(block * n, start[lane]), min((block + 1) * n, end[lane]))
                for lane in end if end[lane] > start[lane] for block in range(start[lane] // n, (end[lane] - 1) // n + 1)]

    def read(self, part: _Range) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(self.folder)
        block = ds.dataset(f"{path}/rows/replay_lane={part.lane}/replay_block={part.block}",
                           filesystem=files, format="parquet")
        position = ds.field("position")
        rows = block.to_table(columns=self.schema.names, filter=(position > part.start) & (position <= part.end))
        yield from rows.cast(to_arrow_schema(self.schema)).to_batches(max_chunksize=10_000)


def replay_feed(spark: SparkSession, folder: str, rate: float | None = 1.0, clock: str | None = None) -> DataFrame:
    """Stream the rows that :func:`record_feed` stored in ``folder``, with their ``position``.

    Each lane sends ``rate`` rows a second since the replay first began; without a rate, all that is
    left at once. The begin is noted in the new file ``clock``, which belongs to one replay, like its
    checkpoint. As in any live feed, rows that fell due while the query was stopped come when it starts.
    With the ``availableNow`` trigger a run has one micro-batch: after a stop it may only finish the one
    that was cut off, and the next run takes the rest.
    """
    if rate is not None and clock is None:
        raise ValueError("a replay with a rate needs a file for its clock")
    rows = spark.read.option("basePath", f"{folder}/rows").parquet(f"{folder}/rows").drop("replay_lane", "replay_block").schema

    class Replay(DataSource):
        @classmethod
        def name(cls) -> str:
            return "recorded_feed"

        def schema(self) -> StructType:
            return rows

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _Reader(schema, folder, rate, clock)

    spark.dataSource.register(Replay)
    return spark.readStream.format("recorded_feed").load()
