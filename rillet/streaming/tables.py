"""Write one stream into several tables with a single commit per micro-batch.

All rows of a micro-batch, whatever table they are for, are written by one job under the
batch's number, and the number is then listed as committed. Readers see listed batches only. A
stop before that leaves nothing visible, and the batch replaces its files when it runs again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tables_writer(out: str, table: str = "table", before_commit: Callable[[int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that deals rows to the tables that column ``table`` names.

    ``before_commit`` is called with the batch's number once its rows are written.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").partitionBy(table).parquet(f"{out}/rows/batch={number}")
        if before_commit:
            before_commit(number)
        commit = batch.sparkSession.range(1).select(F.lit(number).cast("long").alias("committed"))
        commit.write.mode("overwrite").parquet(f"{out}/commits/batch={number}")
    return write


def read_tables(spark: SparkSession, out: str, columns: str, table: str = "table") -> DataFrame:
    """The committed rows of all tables, with the column ``table``; filter it to read only one.

    ``columns`` lists the other columns of the written rows with their types.
    """
    rows = spark.read.schema(f"{columns}, batch bigint, {table} string").parquet(f"{out}/rows")
    commits = spark.read.schema("committed bigint").parquet(f"{out}/commits").select("committed")
    return rows.join(commits, F.col("batch") == F.col("committed"), "left_semi").drop("batch")
