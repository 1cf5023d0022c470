"""A versioned table of the newest record per key, merged from files that keep arriving.

Each merge reads only the files that no earlier one has read, and writes a new version: the
newest record of every key, and the names of the files in it. A version appears to readers when
one last row names it, so they never see half a merge, and a merge that failed leaves nothing
visible. Folders of older versions stay until their owner drops them. One job merges at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import job_folder

_COMMITS = "version long, current string, files string"


def _newest(spark: SparkSession, table: str):
    """The commit row of the newest version, if there is one."""
    try:
        return spark.read.schema(_COMMITS).json(f"{table}/commits").orderBy(F.desc("version")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise


def new_files(spark: SparkSession, root: str, table: str) -> list[str]:
    """Paths of the files below ``root`` that no version of ``table`` holds yet."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    if newest := _newest(spark, table):
        files = files.join(spark.read.schema("path string").parquet(newest.files), "path", "left_anti")
    return [r.path for r in files.collect()]


def merge_newest(records: DataFrame, files: Sequence[str], table: str, key: str, order: Sequence[str]) -> None:
    """Merge ``records``, read from ``files``, into ``table``: per ``key``, the record that is
    largest in ``order`` (nulls come first), and in ``lines`` how many there were."""
    spark = records.sparkSession
    order, values = list(order), [c for c in records.columns if c not in (key, *order)]
    kept = lambda df, n: df.select(key, F.struct(*order, *values).alias("newest"), n.alias("lines"))
    rows, names = kept(records, F.lit(1).cast("long")), spark.createDataFrame([(f,) for f in files], "path string")
    newest = _newest(spark, table)
    if newest:
        rows = rows.union(kept(spark.read.parquet(newest.current), F.col("lines")))
        names = names.union(spark.read.schema("path string").parquet(newest.files))
    current, listed = job_folder(spark, "current_rows"), job_folder(spark, "current_files")
    rows.groupBy(key).agg(F.max("newest").alias("newest"), F.sum("lines").alias("lines")).select(
        key, "newest.*", "lines").write.parquet(current)
    names.write.parquet(listed)
    version = newest.version + 1 if newest else 1
    spark.createDataFrame([(version, current, listed)], _COMMITS).coalesce(1).write.mode("append").json(f"{table}/commits")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of ``table``: one row per key."""
    newest = _newest(spark, table)
    if not newest:
        raise ValueError(f"nothing has been merged into {table} yet")
    return spark.read.parquet(newest.current)
