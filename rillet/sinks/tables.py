"""Declared tables: create a named table with a schema and fill it with
``INSERT INTO ... SELECT``.

The table's data lives in a folder the caller provides (for example a job
folder under the checkpoint root), so a declared sink is shared storage,
not a local warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rillet.session import job_folder


def declare_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                  fmt: str = "parquet") -> None:
    """Create table ``name`` (empty) with ``schema`` stored at ``location``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} LOCATION '{location}'")


def write_quarantine(bad: DataFrame, name: str) -> DataFrame:
    """Write bad rows to a new table under the checkpoint root and return that table."""
    path = job_folder(bad.sparkSession, f"quarantine_{name}")
    bad.write.parquet(path)
    return bad.sparkSession.read.schema(bad.schema).parquet(path)


def insert_select(spark: SparkSession, target: str, query: str) -> DataFrame:
    """Run ``INSERT INTO target <query>`` and return the target table."""
    spark.sql(f"INSERT INTO {target} {query}")
    return spark.table(target)
